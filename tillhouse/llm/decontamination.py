"""Finding benchmark passages in training documents by spaced seeds, with built-in functions only.

A mask such as ``11110111`` hashes the words under its ones and ignores those under its zeros, so
a changed word there does not hide a copy. Benchmark and documents are joined on these hashes, and
the words around each hit are then compared one by one (Kucherov, Noe and Roytberg, "Multiseed
lossless filtration", 2005).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_remove,
    col,
    count,
    inline,
    least,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import (
    broadcast_if_small,
    checkpoint,
    select_document_texts,
    sanitized_text,
    exclude_documents,
)
from tillhouse.llm.expressions import indices, let, masked_hashes, word_hashes


@dataclass(frozen=True)
class SeedScheme:
    """An overlap is ``window`` aligned words of which at most ``substitutions`` differ.

    The masks must be lossless: wherever the differences fall, one of them fits between.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("11110111", "1110110011", "11010010111")

    def __post_init__(self):
        placed = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(ones.isdisjoint(changed) for ones in placed):
                raise ValueError(
                    f"the masks miss an overlap whose words {changed} are changed"
                )


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """One row for each alignment under which a document overlaps a benchmark item.

    Words are runs of letters and digits, compared without case. Returns ``doc_id``, ``item_id``,
    the ``start`` and ``stop`` of the overlap among the document's words, its ``item_start``, the
    number of equal words ``n_matched`` and the item's length ``item_words``.

    An item shorter than the window must occur whole and unchanged; one shorter than every mask,
    like a null or empty text on either side, matches nothing. Items with the same words count
    once, under their least id, which may be null. Long texts are read whole. Documents without
    an id are left out and rows that share one count once. Other columns are ignored, and an empty
    table on either side gives no rows.
    """
    return _find_overlaps(select_document_texts(documents), benchmark, scheme)


def summarize_contamination(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Sum up :func:`benchmark_overlaps` for every document, clean ones included.

    Returns ``doc_id``, ``contaminated``, ``n_overlaps``, and the ``n_matched`` and ``item_id`` of
    the overlap with the most equal words. The least item id wins a tie.
    """
    texts = select_document_texts(documents)
    overlaps = _find_overlaps(texts, benchmark, scheme)
    found = overlaps.groupBy("doc_id").agg(
        count("*").alias("n_overlaps"),
        F.max("n_matched").cast("bigint").alias("n_matched"),
        min_by("item_id", struct(-col("n_matched"), "item_id")).alias("item_id"),
    )
    every = texts.select("doc_id").join(found, "doc_id", "left")
    flag = col("n_overlaps").isNotNull().alias("contaminated")
    counts = ["n_overlaps", "n_matched"]
    return every.select("doc_id", flag, *counts, "item_id").fillna(0, counts)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """The documents without :func:`benchmark_overlaps`, with all their columns."""
    return exclude_documents(
        documents, find_benchmark_overlaps(documents, benchmark, scheme)
    )


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, scheme: SeedScheme
) -> DataFrame:
    items = checkpoint(
        benchmark.groupBy(word_hashes(sanitized_text()).alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("words"))
    )
    alignments = checkpoint(_find_candidate_alignments(texts, items, scheme))
    suspects = texts.join(
        broadcast_if_small(alignments.select("doc_id")), "doc_id", "left_semi"
    )

    def around(shift: Column | int) -> Column:
        return F.slice("words", col("first") + shift + 1, col("last") - col("first"))

    seen = (
        _hash_texts(suspects)
        .join(alignments, "doc_id")
        .withColumn("seen", around(col("shift")))
    )
    equal = array_compact(
        zip_with("seen", around(0), lambda a, b: (a == b).cast("int"))
    )
    verified = let(equal, lambda flags: _verify_overlap(flags, scheme))
    paired = seen.drop("words").join(items, "item")
    return paired.select("doc_id", "item_id", inline(verified))


def _hash_texts(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", word_hashes("text").alias("words"))


def _find_candidate_alignments(
    texts: DataFrame, items: DataFrame, scheme: SeedScheme
) -> DataFrame:
    """Each ``shift`` of an item against a document that has a hit, and the item's words to compare.

    Every overlap holds a hit, so none reaches further than a window from the outermost ones.
    """
    index = masked_hashes(items.select("item", "words"), scheme.masks)
    index = broadcast_if_small(checkpoint(index.withColumnRenamed("at", "item_at")))
    hits = masked_hashes(_hash_texts(texts), scheme.masks).join(index, "seed")
    return hits.groupBy(
        "doc_id", "item", (col("at") - col("item_at")).alias("shift")
    ).agg(
        F.min(col("item_at") - least(lit(scheme.window), "item_at", "at")).alias(
            "first"
        ),
        (F.max("item_at") + scheme.window).alias("last"),
    )


def _verify_overlap(equal: Column, scheme: SeedScheme) -> Column:
    """The overlap as an array of one struct, given 1 or 0 for each aligned word; null if none."""
    width = least(size("words"), lit(scheme.window))
    needed = when(width == scheme.window, width - scheme.substitutions).otherwise(width)

    def matched(start: Column, length: Column) -> Column:
        return size(array_remove(F.slice(equal, start + 1, length), 0))

    def overlap(windows: Column) -> Column:
        start = array_min(windows)
        stop = array_max(windows) + width
        found = struct(
            (col("first") + col("shift") + start).alias("start"),
            (col("first") + col("shift") + stop).alias("stop"),
            (col("first") + start).alias("item_start"),
            matched(start, stop - start).alias("n_matched"),
            size("words").alias("item_words"),
        )
        return when(size(windows) > 0, array(found))

    starts = indices(size(equal) - width + 1)
    return let(F.filter(starts, lambda start: matched(start, width) >= needed), overlap)
