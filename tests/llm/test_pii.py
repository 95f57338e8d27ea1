"""Test PII pattern matching against reference regexes, and bootstrapping on synthetic contexts.

All addresses, numbers and credentials in this module are fake.
"""

import hashlib
import random
import re

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tillhouse.llm.pii import find_personal_data, redact_personal_data
from tillhouse.llm.queries import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def formatted(text):
    return [
        (*match.span(), kind)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def collect_bootstrapped_kinds(docs, **kwargs):
    """Map each detected value to its PII kind, excluding the kinds in ``PATTERNS``."""
    rows = find_personal_data(docs, **kwargs).join(docs, "doc_id").collect()
    spans = (
        (row.text, span)
        for row in rows
        for span in row.spans
        if span.kind not in PATTERNS
    )
    return {text[span.start : span.stop]: span.kind for text, span in spans}


def test_query_counts_and_hashes_pattern_matches(spark, sample_dir, sample_texts):
    result = collect_by_doc_id(personal_data(spark, sample_dir))
    assert result.keys() == sample_texts.keys()
    for doc_id, row in result.items():
        spans = formatted(sample_texts[doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{stop}" for start, stop, kind in spans
        )
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


def test_detection_matches_reference_regexes_on_random_fragments(spark):
    fragments = [
        *"_@.-+()1😀éx",
        *"a@b.c 255 256 0001 1.2.3.4 4111111111111111 +4930123456".split(),
    ]
    rng = random.Random(0)
    texts = {
        i: "".join(rng.choices([*fragments, " ", " ", "\n"], k=i % 40))
        for i in range(600)
    }
    texts[-1] = " ".join(f"😀 user{i}@example.org" for i in range(1500))
    result = collect_by_doc_id(find_personal_data(documents(spark, texts), turns=0))
    seeds = {
        text[start:stop]
        for text in texts.values()
        for start, stop, _ in formatted(text)
    }
    for doc_id, text in texts.items():
        spans = result[doc_id].spans
        assert [span[:3] for span in spans if span.kind in PATTERNS] == sorted(
            formatted(text)
        )
        assert all(text[span.start : span.stop] in seeds for span in spans)


def test_each_bootstrap_iteration_expands_one_hop_from_seeds(spark):
    seeds = [f"+49 30 5550{i:03}" for i in range(30)]
    one_hop = [f"030/55{i:04}" for i in range(10)]
    two_hop = "555 0199"
    texts = [f"Ring us on {number} today" for number in seeds + one_hop]
    texts += [f"Pager: {number}" for number in [*one_hop, two_hop]]
    texts += [
        f"Order {value} shipped" for value in [*seeds[:8], *range(700000, 700030)]
    ]
    texts += [f"Once {seeds[0]}"] * 50 + ["Once 12345678"]
    docs = documents(spark, dict(enumerate(texts)))
    assert collect_bootstrapped_kinds(docs, turns=1) == dict.fromkeys(
        one_hop, "likely_phone"
    )
    assert collect_bootstrapped_kinds(docs) == dict.fromkeys(
        [*one_hop, two_hop], "likely_phone"
    )


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    numbers = [f"QX{i:06}" for i in range(12)]
    docs = documents(
        spark, {i: f"Passport no. {number}." for i, number in enumerate(numbers)}
    )
    seeds = spark.createDataFrame(
        [(n, "passport") for n in numbers[:10]], ["value", "kind"]
    )
    expected = dict.fromkeys(numbers, "passport") | dict.fromkeys(
        numbers[10:], "likely_passport"
    )
    assert collect_bootstrapped_kinds(docs, seeds=seeds) == expected


def test_labelled_values_seed_pii_kinds_without_patterns(spark):
    keys = [hashlib.sha1(bytes([i])).hexdigest() for i in range(12)]
    texts = [f'API_KEY = "{key}"' for key in keys[:10]]
    texts += [f"Authorization: Bearer {key}" for key in keys]
    texts += ["SSN: 000-12-3456", "iban:XX00123456789012", "commit 0a1b2c3d4e5f6a7b"]
    texts += ["a token 7654321 of thanks", "betoken: 87654321"]
    expected = dict.fromkeys(keys, "secret") | dict.fromkeys(keys[10:], "likely_secret")
    expected |= {"000-12-3456": "government_id", "XX00123456789012": "account"}
    assert (
        collect_bootstrapped_kinds(documents(spark, dict(enumerate(texts)))) == expected
    )


def test_short_value_is_redacted_only_where_labelled(spark):
    docs = documents(spark, {1: "password: 123456", 2: "a town of 123456 people"})
    texts = {
        doc_id: row.text
        for doc_id, row in collect_by_doc_id(redact_personal_data(docs)).items()
    }
    assert texts == {1: "password: [SECRET]", 2: "a town of 123456 people"}


def test_redaction_merges_overlaps_and_handles_long_character_runs(spark):
    texts = {
        1: "\ufeff😀 a@example.org, root@10.0.0.1 and 4111 1111 1111 1111!",
        2: "1" * 300_000 + " " + "a" * 300_000 + " b@" + "c." * 50_000 + "d",
    }
    result = collect_by_doc_id(redact_personal_data(documents(spark, texts)))
    assert result[1].text == "\ufeff😀 [EMAIL], [EMAIL] and [CARD]!"
    assert result[2].text == texts[2][:600_002] + "[EMAIL]"


def test_handles_edge_cases_and_empty_input(odd, nothing):
    assert collect_by_doc_id(find_personal_data(odd)) == {
        doc_id: (doc_id, []) for doc_id in EDGE_CASE_TEXTS
    }
    redacted_docs = redact_personal_data(odd)
    assert redacted_docs.columns == odd.columns
    assert {
        doc_id: row.text for doc_id, row in collect_by_doc_id(redacted_docs).items()
    } == EDGE_CASE_TEXTS
    assert find_personal_data(nothing).collect() == []
