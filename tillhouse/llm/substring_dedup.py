"""Substring deduplication: remove every passage that occurs more than once in a corpus."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    zip_with,
)

from tillhouse.llm.corpus import select_document_texts
from tillhouse.llm.expressions import let
from tillhouse.llm.repeats import WindowHashes, find_repeated_intervals
from tillhouse.llm.words import HASH_BASES, TokenizedTexts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def remove_repeated_passages(documents: DataFrame, window_size: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``window_size`` words that occurs more than once.

    Each window gets two Rabin-Karp hashes: one selects its bucket, and 64 bits of the other are
    its key within that bucket. Repeated windows are merged into maximal intervals. All occurrences
    are removed, including repeats within one document. Duplicates are detected only in the
    original input, not in the text left after removal.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word
    intervals and ``text``, which holds the remaining words joined by single spaces.

    Null or empty texts have no words, and texts shorter than the window keep all their words. Long
    texts are not truncated. Rows with a null id are dropped and the rest are deduplicated by id, so
    a duplicate row does not count as a repeated passage. Other columns are ignored. Empty input
    returns an empty result.
    """
    if window_size < 1:
        raise ValueError("a window holds at least one word")
    texts = select_document_texts(documents)
    repeats = find_repeated_intervals(
        texts, partial(_hash_windows, window_size), window_size
    )
    intervals = coalesce("intervals", array())
    result = let(
        regexp_extract_all("text", lit(WORD_PATTERN), 0),
        lambda words: _remove_intervals(words, intervals),
    )
    return texts.join(repeats, "doc_id", "left").select("doc_id", inline(array(result)))


def _hash_windows(width: int, texts: pa.Array) -> WindowHashes:
    words = TokenizedTexts(texts)
    starts, stops = words.windows(width)
    rows = words.rows[starts]
    keys, partition_hashes = (
        words.rabin_karp(starts, stops, base) for base in HASH_BASES
    )
    return WindowHashes(rows, starts - words.bounds[rows], keys, partition_hashes)


def _remove_intervals(words: Column, intervals: Column) -> Column:
    remaining_slices = zip_with(
        array_prepend(intervals["stop"], 0),
        array_append(intervals["start"], size(words)),
        lambda start, stop: F.slice(words, start + 1, stop - start),
    )
    n_removed = aggregate(
        intervals,
        lit(0),
        lambda acc, interval: acc + interval["stop"] - interval["start"],
    )
    return struct(
        size(words).cast("bigint").alias("n_words"),
        n_removed.cast("bigint").alias("n_removed"),
        intervals.alias("removed"),
        array_join(flatten(remaining_slices), " ").alias("text"),
    )
