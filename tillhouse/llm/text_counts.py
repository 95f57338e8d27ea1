"""Per-document text statistics: word, symbol, capitalization and repetition counts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillhouse.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    interval_mask,
    duplicate_masks,
    make_text_udf,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_dup_line_words",
    "n_upper_words",
)


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` for a non-null text column; see :func:`count_words`."""
    return make_text_udf(
        _count_batch, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )(text)


def count_words(texts: pa.Array, words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text.

    In order, they count: words; code points in words; matches of ``SYMBOL_PATTERN``; non-blank
    lines that duplicate an earlier line; words covered by a trigram that repeats within the text;
    words in the duplicate lines; and uppercase words.
    """

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return words.total(vocab_values.to_numpy(zero_copy_only=False)[words.codes])

    starts, stops = words.windows(REPEAT_WINDOW)
    _, is_repeated = duplicate_masks(
        words.rabin_karp(starts, stops), words.rows[starts]
    )
    dup_lines, dup_line_words = _count_duplicate_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        "n_dup_lines": dup_lines,
        "n_repeat_words": words.total(
            interval_mask(len(words.rows), starts[is_repeated], stops[is_repeated])
        ),
        "n_dup_line_words": dup_line_words,
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
    }


def _count_batch(texts: pa.Array) -> pa.Array:
    return pa.record_batch(count_words(texts, TokenizedTexts(texts))).to_struct_array()


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    rows = pc.list_parent_indices(lines_per_text).to_numpy()
    is_first, _ = duplicate_masks(
        rows << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    word_counts = TokenizedTexts(lines.filter(~is_first)).counts
    offsets = lengths_to_offsets(np.bincount(rows[~is_first], minlength=len(texts)))
    return np.diff(lengths_to_offsets(word_counts > 0)[offsets]), np.diff(
        lengths_to_offsets(word_counts)[offsets]
    )
