"""Store a corpus as a single compressed stream of token ids, ordered by document id.

The stream is split into shards, one per task and file, and each shard into segments of whole
documents. A segment holds its token ids as :mod:`~tillhouse.llm.pfor` blocks, an index of block
offsets, and its documents' ids and lengths. Segments are stored as Parquet rows, so Spark commits
the files on any file system, retries failed tasks, and prunes segments by document id range.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillhouse.llm import pfor
from tillhouse.llm.corpus import select_document_texts
from tillhouse.llm.tokenizing import END_ID, DocumentTokenizer, pack_token_ids
from tillhouse.llm.words import lengths_to_offsets, interval_mask, chunk_offsets

# Spark reads 4,096 rows per batch, so keep each segment to about 16 kB.
SEGMENT_TOKENS = 1 << 13
DECODE_BATCH_TOKENS = 1 << 21
SEGMENT_SCHEMA = (
    "shard bigint, shard_start bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, "
    "doc_ids array<bigint>, doc_tokens array<bigint>, block_starts array<bigint>, blocks binary"
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
FULL_ID_RANGE = (-(2**63), 2**63 - 1)


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_path: str,
    percentile: int = 90,
    end_id: int = END_ID,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to the new directory ``location``.

    Each block's bit width fits ``percentile`` percent of its ids; the rest are PFOR exceptions.

    Null or empty texts are stored as just ``end_id``, and long texts are not truncated. Rows with a
    null id are dropped and the rest are deduplicated by id, so the sort order has no ties. Other
    columns are ignored. Empty input produces a directory that reads back as an empty DataFrame.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be 1 to 100")
    texts = (
        select_document_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    tokenizer = DocumentTokenizer(documents.sparkSession, tokenizer_path, end_id)
    segments = texts.mapInArrow(
        partial(_write_shard, tokenizer, percentile), SEGMENT_SCHEMA
    )
    segments.write.parquet(location)


def read_token_files(
    spark: SparkSession, location: str, doc_range: tuple[int, int] = FULL_ID_RANGE
) -> DataFrame:
    """Read the documents with an id in the inclusive ``doc_range``, decoding only their blocks.

    Returns ``doc_id``, its ``start`` offset in the full token stream, ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(location)
    # One row per write task, so the unpartitioned window and the broadcast are both small.
    shard_sizes = segments.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    preceding_tokens = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_offsets = broadcast(
        shard_sizes.select("shard", preceding_tokens.alias("origin"))
    )
    low, high = doc_range
    matching_segments = segments.filter(
        (col("last_doc_id") >= low) & (col("first_doc_id") <= high)
    )
    return matching_segments.join(shard_offsets, "shard").mapInArrow(
        partial(_read_segments, low, high), DOCUMENT_SCHEMA
    )


def _write_shard(
    tokenizer: DocumentTokenizer, percentile: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a partition as one shard, using its first document id as the shard id.

    All segments in a slice of texts are encoded in a single call.
    """
    shard_id, tokens_written = None, 0
    for doc_ids, token_ids, token_offsets in tokenizer(batches):
        shard_id = doc_ids[0] if shard_id is None else shard_id
        doc_offsets = chunk_offsets(SEGMENT_TOKENS, np.diff(token_offsets))
        segment_sizes = np.diff(token_offsets[doc_offsets])
        segment_stops = token_offsets[doc_offsets[1:]]
        pad_indices = np.repeat(segment_stops, -segment_sizes % pfor.BLOCK_SIZE)
        data, block_starts = pfor.encode(
            np.insert(token_ids, pad_indices, token_ids[pad_indices - 1]), percentile
        )
        block_counts = -(-segment_sizes // pfor.BLOCK_SIZE)
        byte_offsets = np.append(block_starts, len(data))[
            lengths_to_offsets(block_counts)
        ]
        relative_block_starts = block_starts - np.repeat(
            byte_offsets[:-1], block_counts
        )
        yield pa.record_batch(
            {
                "shard": np.full(len(segment_sizes), shard_id),
                "shard_start": tokens_written + segment_stops - segment_sizes,
                "n_tokens": segment_sizes,
                "first_doc_id": doc_ids[doc_offsets[:-1]],
                "last_doc_id": doc_ids[doc_offsets[1:] - 1],
                "doc_ids": pa.ListArray.from_arrays(doc_offsets, doc_ids),
                "doc_tokens": pa.ListArray.from_arrays(
                    doc_offsets, np.diff(token_offsets)
                ),
                "block_starts": pa.ListArray.from_arrays(
                    lengths_to_offsets(block_counts), relative_block_starts
                ),
                "blocks": [
                    data[start:stop]
                    for start, stop in zip(byte_offsets, byte_offsets[1:])
                ],
            }
        )
        tokens_written += len(token_ids)


def _read_segments(
    low: int, high: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = chunk_offsets(DECODE_BATCH_TOKENS, batch["n_tokens"].to_numpy())
        for start, stop in zip(offsets, offsets[1:]):
            yield _decode_documents(batch[start:stop], low, high)


def _decode_documents(segments: pa.RecordBatch, low: int, high: int) -> pa.RecordBatch:
    """Decode the documents with an id in ``[low, high]`` from the segments' concatenated blocks."""
    doc_ids, lengths, relative_block_starts = (
        segments[name].flatten().to_numpy()
        for name in ("doc_ids", "doc_tokens", "block_starts")
    )
    doc_counts, block_counts = (
        segments[name].value_lengths().to_numpy()
        for name in ("doc_ids", "block_starts")
    )
    data = segments["blocks"].to_pylist()
    block_starts = relative_block_starts + np.repeat(
        lengths_to_offsets([*map(len, data)])[:-1], block_counts
    )

    in_range = (low <= doc_ids) & (doc_ids <= high)
    rows = np.repeat(np.arange(len(segments)), doc_counts)[in_range]
    local_starts = (
        lengths_to_offsets(lengths)[:-1][in_range]
        - lengths_to_offsets(segments["n_tokens"].to_numpy())[rows]
    )
    doc_starts, lengths = (
        lengths_to_offsets(block_counts)[rows] * pfor.BLOCK_SIZE + local_starts,
        lengths[in_range],
    )
    block_mask = interval_mask(
        len(block_starts),
        doc_starts // pfor.BLOCK_SIZE,
        -(-(doc_starts + lengths) // pfor.BLOCK_SIZE),
    )
    decoded = pfor.decode(b"".join(data), block_starts[block_mask])
    doc_starts -= (
        np.cumsum(~block_mask)[doc_starts // pfor.BLOCK_SIZE] * pfor.BLOCK_SIZE
    )
    token_ids = np.concatenate(
        [
            decoded[:0],
            *(decoded[start : start + n] for start, n in zip(doc_starts, lengths)),
        ]
    )

    global_starts = (
        segments["origin"].to_numpy() + segments["shard_start"].to_numpy()
    )[rows] + local_starts
    columns = [
        doc_ids[in_range],
        global_starts,
        lengths,
        pack_token_ids(token_ids, lengths_to_offsets(lengths)),
    ]
    return pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])
