"""Test substring deduplication against brute-force word n-gram counts."""

from collections import Counter

from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    split_words,
)
from tillhouse.catalogue import load_sql_definition
from tillhouse.llm import repeats
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.substring_dedup import remove_repeated_passages


def assert_matches_brute_force(df, texts, ngram_size):
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    ngrams_by_doc = {
        doc_id: [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    result = collect_by_doc_id(remove_repeated_passages(df, ngram_size))
    assert result.keys() == texts.keys()
    for doc_id, row in result.items():
        starts = [
            i for i, ngram in enumerate(ngrams_by_doc[doc_id]) if counts[ngram] > 1
        ]
        removed_indices = {start + i for start in starts for i in range(ngram_size)}
        assert row.text == " ".join(
            w for i, w in enumerate(words_by_doc[doc_id]) if i not in removed_indices
        )
        assert (row.n_words, row.n_removed) == (
            len(words_by_doc[doc_id]),
            len(removed_indices),
        )
        assert [i for start, stop in row.removed for i in range(start, stop)] == sorted(
            removed_indices
        )
        assert all(a.stop < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_query_matches_sql_definition(spark, sample_dir):
    result = repeated_passages(spark, sample_dir)
    assert_matches_sql(result, load_sql_definition(repeated_passages), sample_dir)


def test_removes_passage_only_if_it_meets_minimum_length(spark):
    def pad_passage(seed, passage):
        return " ".join(
            [*random_words(seed, 20), *passage, *random_words(seed + 50, 20)]
        )

    texts = {
        i: pad_passage(i, random_words(100 + i // 2, 34 + i // 2)) for i in range(4)
    }
    result = collect_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    assert [result[i].n_removed for i in range(4)] == [0, 0, 35, 35]


def test_multi_level_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "TEXT_BYTES_PER_BUCKET", 700)
    monkeypatch.setattr(repeats, "FAN_OUT", 3)
    texts = {
        7 * i - 99: " ".join(random_words(i, i % 60, vocabulary=9)) for i in range(120)
    }
    assert_matches_brute_force(documents(spark, texts), texts, 4)


def test_handles_edge_cases_and_empty_input(odd, nothing):
    assert_matches_brute_force(odd, EDGE_CASE_TEXTS, 35)
    assert_matches_brute_force(odd.filter("doc_id IN (-1, 0)"), {-1: None, 0: ""}, 35)
    assert_matches_brute_force(nothing, {}, 35)
