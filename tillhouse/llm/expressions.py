"""Text expressions implemented using only Spark built-in functions."""

import codecs
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    concat,
    decode,
    element_at,
    encode,
    explode,
    get,
    greatest,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

ALPHANUMERIC_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), body)[0]


def indices(count: Column) -> Column:
    """Return the array of integers in ``[0, count)``, which is empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def scan(numbers: Column, merge_fn: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of an integer array: 0, then each running result of ``merge_fn``.

    Each append copies the array, so the input is processed in blocks to keep long arrays cheap.
    """

    def append_next(acc: Column, x: Column) -> Column:
        return array_append(acc, merge_fn(element_at(acc, -1), x))

    def scan_blocks(values: Column) -> Column:
        def append_block(acc: Column, block_index: Column) -> Column:
            block = F.slice(values, block_index * SCAN_BLOCK_SIZE + 1, SCAN_BLOCK_SIZE)
            block_results = aggregate(block, F.slice(acc, -1, 1), append_next)
            return concat(acc, F.slice(block_results, 2, SCAN_BLOCK_SIZE))

        block_indices = indices(ceil(size(values) / SCAN_BLOCK_SIZE).cast("int"))
        return aggregate(block_indices, array(lit(0)).cast("array<int>"), append_block)

    return let(numbers, scan_blocks)


def matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``stop`` and ``value`` of each leftmost, non-overlapping regex match.

    Offsets are in code points. Spark does not report them, so they are computed as a cumulative
    sum of match and gap lengths. ``pattern`` must not match the empty string.
    """

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        stops = F.slice(
            scan(lengths, lambda acc, length: acc + length), 2, size(values)
        )
        return when(size(values) > 0, zip_with(values, stops, build_span)).otherwise(
            array()
        )

    def build_span(value: Column, stop: Column) -> Column:
        start = stop - F.length(value)
        return struct(start.alias("start"), stop.alias("stop"), value.alias("value"))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so :func:`slice_code_points` can index it directly."""
    return encode(text, "UTF-32")


def slice_code_points(encoded_text: Column, start: Column, stop: Column) -> Column:
    """Decode the ``[start, stop)`` range of :func:`code_points` output, clamping both bounds."""
    start = greatest(start, lit(0))
    byte_slice = substring(encoded_text, start * 4 + 1, (stop - start) * 4)
    # Prepend a byte order mark so the decoder does not consume a leading U+FEFF in the text.
    return decode(concat(lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")


def word_hashes(text: Column | str) -> Column:
    """Return a case-insensitive hash of each alphanumeric token."""
    words = regexp_extract_all(lower(text), lit(ALPHANUMERIC_WORD_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word))


def masked_hashes(df: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Explode the ``words`` array into one row per position ``at`` and mask that fits there.

    ``seed`` is a hash of the mask and the words at its 1 positions; 0 positions are ignored.
    """
    passthrough_cols = [column for column in df.columns if column != "words"]
    position = col("at")

    def hash_seed(mask: str) -> Column:
        seed_words = (
            get("words", position + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        )
        return when(
            position + len(mask) <= size("words"),
            xxhash64(lit(int(mask, 2)), *seed_words),
        )

    # A non-outer explode would add a filter on the array size, which tokenizes each text again.
    exploded_df = df.select("*", posexplode_outer("words").alias("at", "word"))
    seeds_df = exploded_df.select(
        *passthrough_cols, "at", explode(array(*map(hash_seed, masks))).alias("seed")
    )
    return seeds_df.filter(col("seed").isNotNull())
