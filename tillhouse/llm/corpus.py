"""Shared Spark helpers for document ID deduplication, checkpointing and broadcast joins."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
)

from tillhouse.storage.scratch import materialize, removed_with

MAX_BROADCAST_ROWS = 1_000_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null ID are dropped, since no result could reference them. Among duplicates, the
    row with the lexicographically greatest text is kept. Only duplicate rows are regrouped.
    """
    valid_df = documents.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_df
    duplicate_ids = broadcast_if_small(checkpoint(duplicate_ids))
    duplicates_df = valid_df.join(duplicate_ids, "doc_id", "left_semi").select(
        struct("*").alias("row")
    )
    sort_key = struct("row.text", col("row").cast("string"))
    deduped_df = (
        duplicates_df.groupBy("row.doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )
    return valid_df.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduped_df)


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and :func:`sanitized_text` after applying :func:`deduplicate_by_id`."""
    texts = deduplicate_by_id(documents.select(col("doc_id").cast("bigint"), "text"))
    return texts.select("doc_id", sanitized_text())


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_by_id` and drop documents whose ID is in ``excluded_df``."""
    excluded_ids = broadcast_if_small(
        checkpoint(excluded_df.select("doc_id").distinct())
    )
    return deduplicate_by_id(documents).join(excluded_ids, "doc_id", "left_anti")


def measure_corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in bytes."""
    row_count, total_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    return row_count, total_bytes or 0


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared folder and clean up its upstream shuffle files.

    Spark otherwise keeps them until garbage collection, so disk usage would grow with each step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_result(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``build_fn`` and delete its intermediate tables."""
    with ExitStack() as cleanup:
        with removed_with(cleanup):
            result = build_fn()
        return checkpoint(result)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table of a few numeric columns if it is within the row limit."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
