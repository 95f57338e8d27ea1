"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are split into pieces no longer than one sequence and hash-partitioned into shards of
bounded size. Each shard is packed independently, so token ids are shuffled only once.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit, pmod, substring, transform, xxhash64

from tillhouse.llm.corpus import measure_corpus_size, select_document_texts
from tillhouse.llm.tokenizing import END_ID, DocumentTokenizer, pack_token_ids
from tillhouse.llm.words import lengths_to_offsets, positions_in_runs

PIECES_PER_SHARD = 2048
PIECE_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary"
SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

Bin = tuple[int, list[int]]


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    max_padding: float = 0.01,
    end_id: int = END_ID,
    pad_id: int = 0,
) -> DataFrame:
    """Pack every document's token ids, followed by ``end_id``, into sequences of ``capacity``.

    Returns one row per sequence with a unique ``sequence_id``, ``n_tokens``, ``ids`` as
    little-endian unsigned 32-bit integers, and its document ``pieces``. ``ids`` is padded to
    ``capacity`` unless ``n_tokens`` is a power of two. A document that fits in a sequence is split
    only if its shard would otherwise exceed the minimum sequence count by more than the fraction
    ``max_padding``.

    Null or empty texts produce only ``end_id``, and long texts fill whole sequences first. Ties are
    broken by id, so the result does not depend on partitioning. Rows with a null id are dropped
    and duplicate ids count once. Other columns are ignored; empty input returns no rows.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError("the capacity must be positive and the padding not negative")
    texts = select_document_texts(documents)
    n_docs, corpus_size = measure_corpus_size(texts)
    n_shards = (n_docs + corpus_size // capacity) // PIECES_PER_SHARD + 1
    tokenizer = DocumentTokenizer(texts.sparkSession, tokenizer_path, end_id)
    pieces = texts.mapInArrow(partial(_pieces, tokenizer, capacity), PIECE_SCHEMA)
    sharded = pieces.withColumn(
        "shard", pmod(xxhash64("doc_id", "start"), lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity, max_padding, pad_id), SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and its slice of the sequence's ``ids``."""
    with_ids = transform(
        "pieces",
        lambda p: p.withField(
            "ids", substring("ids", p["offset"] * 4 + 1, p["length"] * 4)
        ),
    )
    return sequences.select("sequence_id", inline(with_ids))


def partition_by_differencing(lengths: Sequence[int], count: int) -> list[Bin]:
    """Partition items into at most ``count`` balanced bins, sorted by descending load.

    Each item starts in its own partition, with all other bins empty. The two most imbalanced
    partitions are merged, pairing the fullest bin of one with the emptiest of the other, until
    one partition remains. A bin is a (load, items) tuple; empty bins are not stored.
    """
    heap = [(-length, item, [(length, [item])]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        n_merges = max(len(left) + len(right) - count, 0)
        left_tail, right_tail = (
            [bins.pop() for _ in range(n_merges)] for bins in (left, right)
        )
        left += right + [
            (a[0] + b[0], a[1] + b[1]) for a, b in zip(left_tail, reversed(right_tail))
        ]
        left.sort(key=itemgetter(0), reverse=True)
        min_load = left[-1][0] if len(left) == count else 0
        heapq.heappush(heap, (min_load - left[0][0], tiebreaker, left))
    return heap[0][2] if heap else []


def pack_bins(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[Bin] | None:
    """Increase the bin count from the minimum until all items fit; return None past ``max_padding``."""
    n_bins = min_bins = -(-sum(lengths) // capacity)
    while n_bins <= min_bins * (1 + max_padding):
        bins = partition_by_differencing(lengths, n_bins)
        overflow = sum(max(load - capacity, 0) for load, _ in bins)
        if not overflow:
            return bins
        n_bins += -(-overflow // capacity)
    return None


def _pieces(
    tokenizer: DocumentTokenizer, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, bounds in tokenizer(batches):
        rows, starts, piece_bounds = _split_runs(bounds, capacity)
        columns = [
            doc_ids[rows],
            starts,
            np.diff(bounds)[rows],
            pack_token_ids(ids, piece_bounds),
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "doc_tokens", "ids"])


def _split_runs(
    bounds: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs into pieces and return their run indices, offsets within the run, and bounds."""
    counts = -(-np.diff(bounds) // max_length)
    run_indices = np.repeat(np.arange(len(counts)), counts)
    starts = positions_in_runs(counts) * max_length
    return run_indices, starts, np.append(bounds[run_indices] + starts, bounds[-1])


def _pack_shard(
    shard: pa.Table, capacity: int, max_padding: float, pad_id: int
) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    id_buffers = shard["ids"].to_pylist()
    bounds = lengths_to_offsets([len(buffer) // 4 for buffer in id_buffers])
    bins, max_length = None, capacity
    while bins is None:
        rows, starts, piece_bounds = _split_runs(bounds, max_length)
        lengths = np.diff(piece_bounds)
        bins = pack_bins(lengths.tolist(), capacity, max_padding)
        max_length = -(-max_length // 2)

    def concat_and_pad(load: int, items: list[int]) -> bytes:
        parts = [
            id_buffers[rows[i]][4 * starts[i] : 4 * (starts[i] + lengths[i])]
            for i in items
        ]
        pad_length = 0 if load.bit_count() == 1 else capacity - load
        return b"".join([*parts, pad_id.to_bytes(4, "little") * pad_length])

    loads, piece_counts = np.array([(load, len(items)) for load, items in bins]).T
    order = np.concatenate([items for _, items in bins])
    piece_columns = {
        "doc_id": shard["doc_id"].to_numpy()[rows[order]],
        "start": shard["start"].to_numpy()[rows[order]] + starts[order],
        "length": lengths[order],
        "doc_tokens": shard["doc_tokens"].to_numpy()[rows[order]],
        "offset": lengths_to_offsets(lengths[order])[:-1]
        - np.repeat(lengths_to_offsets(loads)[:-1], piece_counts),
    }
    pieces = pa.record_batch(piece_columns).to_struct_array()
    return pa.table(
        {
            "sequence_id": (shard["shard"][0].as_py() << 24) + np.arange(len(bins)),
            "n_tokens": loads,
            "ids": pa.array(
                [concat_and_pad(*packed_bin) for packed_bin in bins], pa.binary()
            ),
            "pieces": pa.ListArray.from_arrays(
                lengths_to_offsets(piece_counts), pieces
            ),
        }
    )
