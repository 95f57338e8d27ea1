"""Executor-side helpers for processing the words in a batch of texts as flat arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20

# Odd multipliers for two independent polynomial hashes modulo 2^64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` to bound task memory usage.

    Workers are reused across tasks, so unused pool memory is released between slices.
    """
    pa.system_memory_pool().release_unused()
    offsets = chunk_offsets(target_bytes, pc.binary_length(texts).to_numpy())
    for start, stop in pairwise(offsets.tolist()):
        pa.default_memory_pool().release_unused()
        yield slice(start, stop)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the document ids and texts for each slice of a task's batches."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], target_bytes):
            yield batch["doc_id"][row_slice].to_numpy(), batch["text"][row_slice]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any extra columns."""

    def apply(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        slices = iter_slices(texts) if len(texts) else [slice(0, 0)]
        return pa.concat_arrays(
            [
                func(*(c[row_slice] for c in (texts, *extra_cols)))
                for row_slice in slices
            ]
        )

    return arrow_udf(apply, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_offsets(chunk_size: int, lengths: np.ndarray) -> np.ndarray:
    """Return offsets that split items into chunks whose ``lengths`` sum to about ``chunk_size``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // chunk_size, prepend=-1)
    )
    return np.append(starts, len(lengths))


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def interval_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def duplicate_masks(
    hashes: np.ndarray, group_ids: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: each hash's first occurrence in its group, and all occurrences of duplicates."""
    keys = (
        hashes
        if group_ids is None
        else hashes ^ group_ids.astype(np.uint64) * np.uint64(HASH_BASES[1])
    )
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    is_first, is_duplicated = np.zeros((2, len(keys)), bool)
    is_first[np.minimum.reduceat(order, np.flatnonzero(is_run_start))] = True
    is_duplicated[order[~(is_run_start & np.roll(is_run_start, -1))]] = True
    return is_first, is_duplicated


class TokenizedTexts:
    """Texts split on ASCII whitespace into a flat, dictionary-encoded array of words.

    Word ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``. Text ``r`` has
    ``counts[r]`` words, starting at offset ``bounds[r]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(self.rows, minlength=len(texts))
        self.bounds = lengths_to_offsets(self.counts)
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[self.codes]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def windows(
        self, window_size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of each sliding window of words within a text.

        With ``keep_short``, a text of fewer than ``window_size`` words yields a single window.
        """
        starts = np.arange(len(self.rows))
        text_stops = self.bounds[1:][self.rows]
        is_valid = starts + window_size <= text_stops
        if keep_short:
            is_valid |= starts == self.bounds[self.rows]
        return starts[is_valid], np.minimum(starts + window_size, text_stops)[is_valid]

    def rabin_karp(
        self, starts: np.ndarray, stops: np.ndarray, base: int = HASH_BASES[0]
    ) -> np.ndarray:
        """Compute the polynomial hash of each window in constant time, regardless of its size.

        The rolling hash is vectorized: each window's hash is the difference of two prefix sums,
        shifted to position 0 by a power of the base's modular inverse.
        """
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.hashes), factor, np.uint64))
            for factor in (base, pow(base, -1, 2**64))
        )
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
