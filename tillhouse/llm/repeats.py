"""Find word windows that occur more than once in a corpus by counting their hashes.

One row per window would make the shuffle several times larger than the corpus. Instead, each task
packs its windows for a hash bucket into one compressed shuffle block (the ``parcel`` column), at
little more than the size of the hash per window. Spark groups the blocks by bucket, and each bucket
is counted independently.

* The number of buckets scales with the corpus size to keep each bucket small.
* A hash that repeats within a slice of texts is resolved map-side and shuffled only once, so a
  passage found in a third of all documents does not skew its bucket.
* A task emits at most ``FAN_OUT`` blocks per slice. With more buckets than that, blocks are first
  partitioned by bucket range and then repartitioned, so they stay large at any scale.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import checkpoint, measure_corpus_size
from tillhouse.llm.expressions import let
from tillhouse.llm.words import duplicate_masks, iter_text_slices

TEXT_BYTES_PER_BUCKET = 6 << 20
FAN_OUT = 1024
SHUFFLE_BLOCK_SCHEMA = "first_bucket bigint, parcel binary"

# Row indices of the entries matrix (one column per entry). Key 0 marks a known duplicate window.
KEY, BUCKET, DOC_ID, POSITION = range(4)
RESOLVED_KEY = 0


class WindowHashes(NamedTuple):
    """Hashed windows of a slice of texts. Windows are equal if both independent hashes match."""

    rows: np.ndarray
    positions: np.ndarray
    keys: np.ndarray
    routes: np.ndarray


def find_repeated_intervals(
    texts: DataFrame, windows_of: Callable[[pa.Array], WindowHashes], width: int
) -> DataFrame:
    """Return the maximal ``intervals`` covered by repeated windows, for documents that have any.

    A window covers ``width`` positions from its start. Intervals are sorted structs of ``start``
    and exclusive ``stop``; overlapping and adjacent intervals are merged.
    """
    buckets = measure_corpus_size(texts)[1] // TEXT_BYTES_PER_BUCKET + 1
    span = 1
    while span * FAN_OUT < buckets:
        span *= FAN_OUT

    blocks = texts.mapInArrow(
        partial(_emit_window_blocks, windows_of, buckets, span), SHUFFLE_BLOCK_SCHEMA
    )
    while span > 1:
        # Salt each range of ``span`` buckets so that ``span`` tasks repartition it in parallel.
        salted = blocks.withColumn("share", pmod(xxhash64("parcel"), lit(span)))
        span //= FAN_OUT
        blocks = salted.groupBy("first_bucket", "share").applyInArrow(
            _make_repartitioner(span), SHUFFLE_BLOCK_SCHEMA
        )

    repeats = blocks.groupBy("first_bucket").applyInArrow(
        _find_repeated_positions, "doc_id bigint, position int"
    )
    positions = sort_array(collect_list("position"))
    intervals = let(
        positions, lambda sorted_positions: _merge_intervals(sorted_positions, width)
    ).alias("intervals")
    return checkpoint(repeats.repartition("doc_id").groupBy("doc_id").agg(intervals))


def _emit_window_blocks(
    windows_of: Callable[[pa.Array], WindowHashes],
    buckets: int,
    span: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in iter_text_slices(batches):
        rows, positions, keys, partition_hashes = windows_of(texts)
        keys = np.maximum(keys, RESOLVED_KEY + 1)
        bucket_ids = (partition_hashes >> 24).view(np.int64) % buckets
        entries = np.stack([keys.view(np.int64), bucket_ids, doc_ids[rows], positions])
        is_first, is_repeated = duplicate_masks(keys, bucket_ids)
        resolved = entries[:, is_repeated]
        # Resolved entries can go to any bucket; hashing the slice's ids distributes slices evenly.
        resolved[KEY], resolved[BUCKET] = (
            RESOLVED_KEY,
            hash(tuple(doc_ids.tolist())) % buckets,
        )
        yield from _build_shuffle_blocks(
            np.hstack([entries[:, is_first], resolved]), span
        ).to_batches()


def _make_repartitioner(span: int) -> Callable[[pa.Table], pa.Table]:
    return lambda parcels: _build_shuffle_blocks(_deserialize_blocks(parcels), span)


def _find_repeated_positions(parcels: pa.Table) -> pa.Table:
    entries = _deserialize_blocks(parcels)
    is_repeated = duplicate_masks(entries[KEY])[1] | (entries[KEY] == RESOLVED_KEY)
    doc_ids, positions = entries[DOC_ID:, is_repeated]
    return pa.table({"doc_id": doc_ids, "position": positions.astype(np.int32)})


def _build_shuffle_blocks(entries: np.ndarray, span: int) -> pa.Table:
    """Build one shuffle block for each non-empty range of ``span`` buckets."""
    # Without a C-contiguous layout, ``take`` would copy the whole matrix for every block.
    entries = np.ascontiguousarray(entries)
    partition_ids = (entries[BUCKET] // span % FAN_OUT).astype(np.uint16)
    order = np.argsort(partition_ids, kind="stable")
    partitions = [
        indices
        for indices in np.split(order, np.cumsum(np.bincount(partition_ids)))
        if len(indices)
    ]
    first_buckets = pa.array(
        [entries[BUCKET, indices[0]] // span * span for indices in partitions],
        pa.int64(),
    )
    blocks = pa.array(
        [_serialize_entries(entries.take(indices, axis=1)) for indices in partitions],
        pa.binary(),
    )
    return pa.table({"first_bucket": first_buckets, "parcel": blocks})


def _serialize_entries(entries: np.ndarray) -> bytes:
    """Delta-encode ids and positions, byte-shuffle to group the resulting zeros, and compress."""
    entries[DOC_ID:] = np.diff(entries[DOC_ID:], prepend=0)
    byte_planes = entries.view(np.uint8).reshape(4, -1, 8).transpose(0, 2, 1)
    return zstandard.compress(byte_planes.tobytes(), 1)


def _deserialize_blocks(parcels: pa.Table) -> np.ndarray:
    return np.hstack(
        [_deserialize_entries(block.as_py()) for block in parcels["parcel"]]
    )


def _deserialize_entries(parcel: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(parcel), np.uint8).reshape(
        4, 8, -1
    )
    entries = byte_planes.transpose(0, 2, 1).copy().view(np.int64).reshape(4, -1)
    entries[DOC_ID:] = np.cumsum(entries[DOC_ID:], axis=1)
    return entries


def _merge_intervals(positions: Column, width: int) -> Column:
    def make_gap_predicate(step: int) -> Callable[[Column, Column], Column]:
        return lambda position, i: coalesce(
            F.abs(get(positions, i + step) - position) > width, lit(True)
        )

    return zip_with(
        F.filter(positions, make_gap_predicate(-1)),
        F.filter(positions, make_gap_predicate(1)),
        lambda first, last: struct(first.alias("start"), (last + width).alias("stop")),
    )
