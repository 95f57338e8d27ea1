"""Test text metrics against plain Python, sketches against exact quantiles, filters against labels."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import collect_by_doc_id, documents, random_words, split_words
from tests.plans import get_query_plan
from tillhouse.llm import sketches
from tillhouse.llm.quality_rules import evaluate_quality, filter_by_quality
from tillhouse.llm.queries import quality_verdicts, read_table

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {i + k for i, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)}
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_sample_metrics_match_python_reference(spark, sample_dir, sample_texts):
    result = collect_by_doc_id(
        quality_verdicts(spark, sample_dir).select("doc_id", *BASE_COLUMNS)
    )
    assert result == {
        doc_id: (doc_id, *expected_counts(text))
        for doc_id, text in sample_texts.items()
    }


def test_verdicts_match_held_out_labels(spark, large_dir):
    verdicts_df = quality_verdicts(spark, large_dir).filter("NOT base_failed")
    labelled_df = verdicts_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    keep_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.02


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    def make_text(seed, with_symbols):
        return " ".join(word + "#" * with_symbols for word in random_words(seed, 80))

    rows = [(i, make_text(i, i == 0), "en", "news") for i in range(60)]
    rows += [(100 + i, make_text(i, True), "md", None) for i in range(60)]
    rows += [
        (200, make_text(1, True), "en", "tiny"),
        (201, make_text(1, True), "md", "tiny"),
    ]
    result = collect_by_doc_id(evaluate_quality(documents(spark, rows)))
    assert {doc_id: row.reasons for doc_id, row in result.items() if not row.kept} == {
        0: "symbols",
        200: "symbols",
    }


def test_merged_sketches_match_single_sketch_and_are_accurate(spark):
    rng = random.Random(0)
    values = [rng.lognormvariate(0, 2) for _ in range(4000)]
    df = spark.createDataFrame(
        [(1, i % 7, v) for i, v in enumerate(values)], ["k", "part", "v"]
    )
    merged_df = sketches.merge_sketches(
        sketches.build_sketches(df, ["k", "part"], "v"), ["k"]
    )
    assert sorted(merged_df.collect()) == sorted(
        sketches.build_sketches(df, ["k"], "v").collect()
    )
    estimates = sketches.estimate_quantiles(
        merged_df, ["k"], low=0.01, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.01, 0.5, 0.99], method="inverted_cdf")
    assert estimates[2:] == pytest.approx(exact, rel=sketches.RELATIVE_ACCURACY)


def test_handles_edge_cases_and_empty_input(odd, nothing):
    verdicts_df = evaluate_quality(odd)
    expected = Counter(
        (row.doc_id, *expected_counts(row.text)) for row in odd.collect()
    )
    assert Counter(verdicts_df.select("doc_id", *BASE_COLUMNS).collect()) == expected
    filtered_df = filter_by_quality(odd)
    assert filtered_df.columns == odd.columns
    assert get_query_plan(filtered_df).count(") ArrowEvalPython") == 1
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        -(2**63),
        5,
        7,
        7,
        8,
        2**63 - 1,
    ]
    assert evaluate_quality(nothing).collect() == []
