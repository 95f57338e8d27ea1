"""Test spaced-seed matching against a brute-force check of every benchmark item alignment."""

import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
)
from tests.plans import assert_scalable_plan
from tillhouse.llm.decontamination import (
    SeedScheme,
    find_benchmark_overlaps,
    summarize_contamination,
    decontaminate,
)
from tillhouse.llm.queries import benchmark_contamination, read_table


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def brute_force_overlaps(words, item):
    window_size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
    for shift in range(-len(item), len(words)) if window_size >= 8 else ():
        positions = range(max(0, -shift), min(len(item), len(words) - shift))
        is_match = {pos: item[pos] == words[pos + shift] for pos in positions}
        match_starts = [
            pos
            for pos in range(positions.start, positions.stop - window_size + 1)
            if sum(is_match[pos + i] for i in range(window_size))
            >= window_size - max_mismatches
        ]
        if match_starts:
            start, stop = match_starts[0], match_starts[-1] + window_size
            match_count = sum(is_match[pos] for pos in range(start, stop))
            yield start + shift, stop + shift, start, match_count, len(item)


def test_finds_all_overlaps_regardless_of_substitution_position(spark):
    rng = random.Random(0)
    items = [
        random_words(i, length, vocabulary=4)
        for i, length in enumerate([7, 8, 12, 13, 14, 30, 60])
    ]
    texts = []
    for seed in range(200):
        excerpt = rng.choice(items)[rng.choice([0, 0, 3]) :]
        for _ in range(rng.randrange(len(excerpt) // 3 + 1)):
            excerpt[rng.randrange(len(excerpt))] = "changed"
        texts.append(
            random_words(seed, rng.choice([0, 9]), 4)
            + excerpt
            + random_words(-seed, seed % 3, 4)
        )
    docs = documents(
        spark, {i: ", ".join(words).upper() for i, words in enumerate(texts)}
    )
    overlaps = find_benchmark_overlaps(
        docs, benchmark(spark, enumerate(map(" ".join, items)))
    )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in brute_force_overlaps(words, item)
    ]
    assert 50 < len({row[0] for row in expected}) < 150
    assert sorted(overlaps.collect()) == sorted(expected)
    assert_scalable_plan(overlaps)


def test_query_flags_contaminated_documents(spark, sample_dir, sample_texts):
    def extract_ngrams(text, n):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[i:] for i in range(n))))

    def find_overlapping_ids(n):
        items = read_table(spark, sample_dir, "benchmark").collect()
        item_ngrams = set().union(*(extract_ngrams(item.text, n) for item in items))
        return {
            doc_id
            for doc_id, text in sample_texts.items()
            if extract_ngrams(text, n) & item_ngrams
        }

    result = collect_by_doc_id(benchmark_contamination(spark, sample_dir))
    assert result.keys() == sample_texts.keys()
    assert (
        set()
        < find_overlapping_ids(13)
        <= {i for i, row in result.items() if row.contaminated}
        <= find_overlapping_ids(6)
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedScheme(masks=["1111111"])


def test_handles_edge_cases_and_empty_input(spark, odd, nothing):
    suffix = " ".join(EDGE_CASE_TEXTS[5].split()[-20:])
    items = benchmark(
        spark, [(2, suffix), (1, suffix), (None, "again " * 15), (3, None), (4, "")]
    )
    result = collect_by_doc_id(summarize_contamination(odd, items))
    assert result.pop(5) == (5, True, 1, 20, 1)
    assert result.pop(9) == (9, True, 290, 15, None)
    assert result == {
        i: (i, False, 0, 0, None) for i in EDGE_CASE_TEXTS.keys() - {5, 9}
    }
    clean_docs = decontaminate(odd, items)
    assert (
        clean_docs.columns == odd.columns
        and collect_by_doc_id(clean_docs).keys() == result.keys()
    )
    assert find_benchmark_overlaps(odd, items.limit(0)).collect() == []
    assert summarize_contamination(nothing, items).collect() == []
