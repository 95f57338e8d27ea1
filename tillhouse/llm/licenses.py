"""Fuzzy matching of license texts and notices in documents.

Winnowing keeps the minimum hash in each sliding window of a template's word trigrams (Schleimer,
Wilkerson and Aiken, SIGMOD 2003). These fingerprints form an inverted index that is joined with
every trigram of every document, so that even a three-word notice is found. Templates with enough
fingerprint hits are then aligned with the text, within a band around each hit.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import broadcast_if_small, checkpoint, select_document_texts
from tillhouse.llm.expressions import (
    ALPHANUMERIC_WORD_PATTERN,
    indices,
    let,
    masked_hashes,
    word_hashes,
)
from tillhouse.llm.words import make_text_udf

TRIGRAM_MASKS = ("111",)
WINNOW_WINDOW = 4
MIN_HIT_SHARE = 0.2
MATCH, MISMATCH, GAP = 2, -1, -1

ALIGNMENTS_TYPE = (
    "array<struct<start: int, stop: int, score: int, n_matched: int, coverage: double>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    min_coverage: float = 0.7,
    band: int = 16,
) -> DataFrame:
    """Return each document's ``doc_id`` and license ``matches``, ordered by position in the text.

    A template has a ``license``, a ``text`` and nullable ``required`` words. A match has the
    ``license``, a ``start`` and exclusive ``stop`` in code points, the alignment ``score``, the
    matched word count ``n_matched``, and ``coverage``, the fraction of template words matched. It
    contains all required words and deviates at most ``band`` words from its hit's diagonal. Case
    and punctuation are ignored.

    Overlapping matches resolve to the highest score times coverage, with ties going to the license
    name that sorts last. Null or empty texts and templates under three words never match. Long
    texts are not truncated. Rows with a null id are dropped; duplicate ids and duplicate templates
    count once. Other columns are ignored; empty input returns no rows.
    """
    texts = select_document_texts(documents)
    required = coalesce("required", lit("")).alias("required")
    templates = templates.select(
        "license", col("text").alias("wording"), required
    ).dropna()
    templates = templates.distinct().withColumn(
        "template", xxhash64(*templates.columns)
    )
    templates = checkpoint(templates)

    candidates = checkpoint(_find_candidates(texts, build_fingerprint_index(templates)))
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    align_udf = make_text_udf(
        partial(_align_batch, min_coverage, band), ALIGNMENTS_TYPE
    )
    alignments = candidate_texts.join(
        candidates.join(templates, "template"), "doc_id"
    ).select(
        "doc_id", "license", inline(align_udf("text", "wording", "required", "hits"))
    )
    match = struct("start", "stop", "license", "score", "n_matched", "coverage")
    best_matches = _resolve_overlapping_matches(sort_array(collect_set(match))).alias(
        "matches"
    )
    doc_matches = texts.select("doc_id").join(
        alignments.groupBy("doc_id").agg(best_matches), "doc_id", "left"
    )
    return doc_matches.withColumn("matches", coalesce("matches", array()))


def strength(match: Column) -> Column:
    """Build a match's ranking key. A full match outranks a partial match of a longer template."""
    weight = (match["score"] * match["coverage"]).alias("weight")
    return struct(
        weight, *(match[name].alias(name) for name in ("license", "coverage"))
    )


def build_fingerprint_index(templates: DataFrame) -> DataFrame:
    """Index each winnowed ``seed`` with its ``template``, position and template fingerprint count."""
    words = templates.select("template", word_hashes("wording").alias("words"))
    trigrams = sort_array(collect_list(struct("at", "seed")))
    keyed_by_hash = transform(
        trigrams, lambda trigram: struct(trigram["seed"], trigram["at"])
    )

    def winnow(hashes: Column) -> Column:
        starts = indices(greatest(size(hashes) - WINNOW_WINDOW + 1, lit(1)))
        minima = transform(
            starts, lambda start: array_min(F.slice(hashes, start + 1, WINNOW_WINDOW))
        )
        return array_distinct(minima)

    fingerprints = masked_hashes(words, TRIGRAM_MASKS).groupBy("template")
    fingerprints = fingerprints.agg(let(keyed_by_hash, winnow).alias("picks"))
    n_fingerprints = size("picks").alias("fingerprints")
    return fingerprints.select(
        "template", n_fingerprints, inline("picks").alias("seed", "template_at")
    )


def align_in_band(
    template: Sequence[str], words: Sequence[str | None], shift: int, band: int
) -> tuple[int, int, int, int]:
    """Run banded Smith-Waterman around the diagonal that aligns template word 0 with word ``shift``.

    Returns the best score, the number of matched words, and the match's start and stop indices in
    ``words``. Each cell stores its path's match count and start, so no traceback is needed.
    """
    best, prev_row = (0, 0, 0, 0), {}
    for row, template_word in enumerate(template):
        curr_row = {}
        for pos in range(
            max(row + shift - band, 0), min(row + shift + band + 1, len(words))
        ):
            score, n_matched, start = prev_row.get(pos - 1, (0, 0, pos))
            is_match = words[pos] == template_word
            cell = (
                score + (MATCH if is_match else MISMATCH),
                n_matched + is_match,
                start,
            )
            for gap_source in (prev_row.get(pos), curr_row.get(pos - 1)):
                if gap_source:
                    cell = max(cell, (gap_source[0] + GAP, *gap_source[1:]))
            if cell[0] > 0:
                curr_row[pos] = cell
                if cell[:2] > best[:2]:
                    best = (*cell, pos + 1)
        prev_row = curr_row
    return best


def _find_candidates(texts: DataFrame, index: DataFrame) -> DataFrame:
    """Find candidate document-template pairs to align, with the first hit on each diagonal."""
    trigrams = masked_hashes(
        texts.select("doc_id", word_hashes("text").alias("words")), TRIGRAM_MASKS
    )
    hits = trigrams.join(broadcast_if_small(checkpoint(index)), "seed")
    pair_keys = ["doc_id", "template", "fingerprints"]
    diagonals = hits.groupBy(
        *pair_keys, (col("at") - col("template_at")).alias("shift")
    )
    diagonals = diagonals.agg(F.min("at").alias("at"), count("*").alias("count"))
    ranked_hits = sort_array(collect_list(struct("count", "at", "shift")), asc=False)
    pairs = diagonals.groupBy(*pair_keys).agg(
        F.sum("count").alias("n"), ranked_hits.alias("hits")
    )
    has_enough_hits = col("n") >= MIN_HIT_SHARE * col("fingerprints")
    return pairs.filter(has_enough_hits).select("doc_id", "template", "hits")


def _align_batch(min_coverage: float, band: int, *columns: pa.Array) -> pa.Array:
    word_pattern = regex.compile(ALPHANUMERIC_WORD_PATTERN)
    results = []
    prev_text = None
    for text, template_text, required, hits in zip(
        *(column.to_pylist() for column in columns)
    ):
        # A document's candidates are contiguous, so it is tokenized once for all of them.
        if text != prev_text:
            prev_text, word_matches = text, list(word_pattern.finditer(text))
            words = [match[0].lower() for match in word_matches]
        template = word_pattern.findall(template_text.lower())
        required_words = set(word_pattern.findall(required.lower()))
        unmatched, matches = list(words), []
        for hit in hits if required_words.issubset(words) else ():
            while hit["at"] < len(unmatched) and unmatched[hit["at"]]:
                score, n_matched, start, stop = align_in_band(
                    template, unmatched, hit["shift"], band
                )
                coverage = n_matched / len(template)
                if (
                    not n_matched
                    or coverage < min_coverage
                    or not required_words <= set(unmatched[start:stop])
                ):
                    break
                span = word_matches[start].start(), word_matches[stop - 1].end()
                matches.append((*span, score, n_matched, coverage))
                unmatched[start:stop] = [None] * (stop - start)
        results.append(matches)
    fields = dict.fromkeys(("start", "stop", "score", "n_matched"), pa.int32())
    return pa.array(results, pa.list_(pa.struct({**fields, "coverage": pa.float64()})))


def _resolve_overlapping_matches(matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        previous = element_at(acc, -1)
        replaced = array_append(F.slice(acc, 1, size(acc) - 1), match)
        return (
            when(match["start"] >= previous["stop"], array_append(acc, match))
            .when(strength(match) > strength(previous), replaced)
            .otherwise(acc)
        )

    return let(
        matches, lambda ordered: aggregate(ordered, F.slice(ordered, 1, 1), merge_match)
    )
