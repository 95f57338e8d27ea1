"""Test license detection on texts with known licenses, and banded against full alignment."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
)
from tillhouse.llm.license_templates import (
    BSD_THIRD_CLAUSE,
    LICENSE_TEXTS,
    build_standard_templates,
)
from tillhouse.llm.licenses import GAP, MATCH, MISMATCH, align_in_band, scan_licenses
from tillhouse.llm.queries import license_findings

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
}
SHORT_STRINGS = st.text("abc", max_size=12)


@settings(deadline=None, database=None)
@given(SHORT_STRINGS, SHORT_STRINGS)
def test_full_width_band_matches_smith_waterman(template, words):
    scores = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
    for i, a in enumerate(template):
        for j, b in enumerate(words):
            diagonal = scores[i][j] + (MATCH if a == b else MISMATCH)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
            )
    assert align_in_band(template, words, 0, 12)[0] == max(map(max, scores))


def test_query_finds_license_notices_in_sample(spark, sample_dir, sample_texts):
    result = collect_by_doc_id(license_findings(spark, sample_dir))
    assert result.keys() == sample_texts.keys() and any(
        row.license for row in result.values()
    )
    for doc_id, text in sample_texts.items():
        for notice, name in NOTICES.items():
            if (start := text.find(notice)) >= 0:
                assert f"{name}:{start}:{start + len(notice)}" in result[
                    doc_id
                ].spans.split(",")
        if "licens" not in text.lower() and "rights" not in text.lower():
            assert result[doc_id].n_matches == 0


def test_partially_matches_edited_text_and_distinguishes_similar_licenses(spark):
    edited_words = LICENSE_TEXTS["MIT"].split()
    edited_words[10:14], edited_words[40:40] = [], random_words(0, 5)
    filler = " ".join(random_words(1, 50))
    texts = {
        1: f"😀 {filler} {' '.join(edited_words).upper()} {filler}",
        2: LICENSE_TEXTS["BSD-2-Clause"] + BSD_THIRD_CLAUSE,
        3: LICENSE_TEXTS["BSD-2-Clause"],
        4: "Released under the Tin License. " + LICENSE_TEXTS["MIT"][:200],
        5: "All rights reserved. All rights reserved. So it is. Licensed under CC BY-NC-SA 4.0",
    }
    result = collect_by_doc_id(
        scan_licenses(documents(spark, texts), build_standard_templates(spark))
    )
    assert {
        i: [match.license for match in row.matches] for i, row in result.items()
    } == {
        1: ["MIT"],
        2: ["BSD-3-Clause"],
        3: ["BSD-2-Clause"],
        4: [],
        5: ["All-Rights-Reserved", "All-Rights-Reserved", "CC-BY-NC-SA-4.0"],
    }
    assert [match.coverage for match in result[5].matches] == [1, 1, 1]
    (match,) = result[1].matches
    assert texts[1][match.start : match.stop] + "." == " ".join(edited_words).upper()
    assert match.coverage == match.n_matched / (match.n_matched + 4)


def test_handles_edge_cases_and_empty_input(spark, odd, nothing):
    suffix = " ".join(EDGE_CASE_TEXTS[5].split()[-30:])
    rows = [("a", suffix, None), ("b", suffix, ""), ("b", suffix, ""), ("c", "one", "")]
    rows += [("d", None, None), (None, suffix, None)]
    templates = spark.createDataFrame(
        rows, "license string, text string, required string"
    )
    result = collect_by_doc_id(scan_licenses(odd, templates))
    text_length = len(EDGE_CASE_TEXTS[5])
    assert result.pop(5).matches == [
        (text_length - len(suffix), text_length, "b", 60, 30, 1.0)
    ]
    assert result == {doc_id: (doc_id, []) for doc_id in EDGE_CASE_TEXTS.keys() - {5}}
    assert scan_licenses(nothing, templates).collect() == []
