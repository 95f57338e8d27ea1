"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from functools import partial
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    split_words,
)
from tillhouse.llm import jaccard
from tillhouse.llm.corpus import checkpoint
from tillhouse.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_join
from tillhouse.llm.queries import near_duplicates
from tillhouse.storage import scratch


def brute_force_jaccard(texts, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {hash(tuple(words[i : i + shingle_size])) for i in starts}
    components = {doc_id: {doc_id} for doc_id in shingles}
    edge_counts = dict.fromkeys(shingles, 0)
    for a, b in combinations(
        sorted(filter(shingles.get, shingles), key=lambda i: len(shingles[i])), 2
    ):
        overlap = (
            len(shingles[a] & shingles[b])
            if 100 * len(shingles[a]) >= threshold_pct * len(shingles[b])
            else 0
        )
        if 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            edge_counts[a] += 1
            edge_counts[b] += 1
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        i: (i, len(shingles[i]), min(components[i]), edge_counts[i]) for i in shingles
    }


def make_near_duplicate_texts():
    """Generate texts with chained small edits, duplicates, serial numbers and shared boilerplate."""
    rng, texts, boilerplate = random.Random(0), [], random_words(999, 30)
    for seed in range(12):
        versions = [
            random_words(seed, rng.choice([2, 8, 40, 90])) + boilerplate * (seed % 2)
        ]
        for _ in range(25):
            words = list(rng.choice(versions))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = random_words(
                rng.randrange(10**6), rng.randrange(3)
            )
            versions.append(words)
        texts += versions + [[*versions[0], f"serial{n}"] for n in range(3)]
    rng.shuffle(texts)
    return {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}


def make_large_cluster(size):
    """Generate variants of one text from a shared edit pool; 1% miss the similarity threshold."""
    rng, texts = random.Random(0), {}
    for doc_id in range(size):
        words = random_words(0, 300)
        for pos in rng.sample(range(0, 300, 6), 2 if doc_id % 100 else 9):
            words[pos] = "edited"
        texts[doc_id] = " ".join(words)
    return texts


def drop_edge_counts(expected):
    return {doc_id: row[:3] for doc_id, row in expected.items()}


def test_query_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    assert collect_by_doc_id(near_duplicates(spark, sample_dir)) == brute_force_jaccard(
        sample_texts, 4, 85
    )


@pytest.mark.parametrize(
    "width, percent, members", [(4, 85, 512), (5, 80, 3), (1, 50, 7)]
)
def test_finds_all_edges_regardless_of_group_size(
    spark, monkeypatch, width, percent, members
):
    monkeypatch.setattr(jaccard, "GROUP_MEMBERS", members)
    texts = make_near_duplicate_texts()
    result = jaccard_join(documents(spark, texts), width, percent)
    assert collect_by_doc_id(result) == brute_force_jaccard(texts, width, percent)


@pytest.mark.parametrize("width, percent, members", [(5, 80, 1), (1, 50, 3)])
def test_hub_optimization_preserves_components(
    spark, monkeypatch, width, percent, members
):
    monkeypatch.setattr(jaccard, "GROUP_MEMBERS", members)
    monkeypatch.setattr(jaccard, "CROWD", 2)
    texts = make_near_duplicate_texts()
    result = jaccard_components(documents(spark, texts), width, percent)
    assert collect_by_doc_id(result) == drop_edge_counts(
        brute_force_jaccard(texts, width, percent)
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts, original_paired = [], jaccard._paired

    def record_pair_count(groups, pairs):
        pair_counts.append(pairs.count())
        return original_paired(groups, pairs)

    monkeypatch.setattr(jaccard, "_paired", record_pair_count)
    monkeypatch.setattr(jaccard, "GROUP_MEMBERS", 2)
    texts = make_large_cluster(400)
    result = collect_by_doc_id(jaccard_components(documents(spark, texts)))
    assert result == drop_edge_counts(brute_force_jaccard(texts, 5, 80))
    assert len({row.component_id for row in result.values()}) == 5
    # About 200 groups are each compared with a hub and four outliers, instead of all 20,000 pairs.
    assert sum(pair_counts) <= 5 * 200


def test_hot_key_without_large_component_is_grouped_only_once(spark, monkeypatch):
    row_counts = {"_groups": [], "_spokes": []}

    def record_row_count(name, func, df):
        result = func(df)
        row_counts[name].append(result.count())
        return result

    for name in row_counts:
        monkeypatch.setattr(
            jaccard, name, partial(record_row_count, name, getattr(jaccard, name))
        )
    monkeypatch.setattr(jaccard, "CROWD", 1)
    texts = make_near_duplicate_texts()
    result = collect_by_doc_id(jaccard_components(documents(spark, texts)))
    assert result == drop_edge_counts(brute_force_jaccard(texts, 5, 80))
    assert row_counts["_spokes"][0] > 0 and len(row_counts["_groups"]) == 1


@pytest.mark.parametrize("join", [jaccard_join, jaccard_components])
def test_cleans_up_intermediate_checkpoints(spark, monkeypatch, tmp_path, join):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    texts = {1: "a b c d e f g h i j", 2: "a b c d e f g h i j k", 3: "z"}
    docs = checkpoint(documents(spark, texts))
    result = collect_by_doc_id(join(docs))
    assert [result[doc_id].component_id for doc_id in texts] == [1, 1, 3]
    assert docs.count() == 3 and len(list(tmp_path.iterdir())) == 2


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, length):
        return " ".join(f"{prefix}{i}" for i in range(length))

    texts = {
        1: make_text("a", 100),
        2: make_text("a", 85),
        3: make_text("b", 100),
        4: make_text("b", 84),
    }
    result = collect_by_doc_id(jaccard_join(documents(spark, texts), 1, 85))
    assert [result[i].component_id for i in texts] == [1, 1, 3, 4]


def test_handles_edge_cases_and_empty_input(odd, nothing):
    assert collect_by_doc_id(jaccard_join(odd)) == brute_force_jaccard(
        EDGE_CASE_TEXTS, 5, 80
    )
    deduped_docs = drop_near_duplicates(odd)
    assert deduped_docs.columns == odd.columns
    assert collect_by_doc_id(deduped_docs).keys() == EDGE_CASE_TEXTS.keys() - {
        3,
        2**63 - 1,
    }
    assert jaccard_join(nothing).collect() == []
