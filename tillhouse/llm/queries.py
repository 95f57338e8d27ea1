"""Predefined queries that run the corpus operators on the tables in a data directory.

Each returns a compact summary of its operator's output, for reporting or comparing runs.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillhouse.llm.cotraining import classify_quality
from tillhouse.llm.decontamination import summarize_contamination
from tillhouse.llm.jaccard import jaccard_join
from tillhouse.llm.license_templates import build_standard_templates
from tillhouse.llm.licenses import scan_licenses, strength
from tillhouse.llm.packing import pack_sequences, explode_pieces
from tillhouse.llm.pii import FORMATS, find_personal_data
from tillhouse.llm.quality_rules import evaluate_quality
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import resolve_tokenizer_path
from tillhouse.storage.scratch import scratch_location

PACKING_TOKENIZER = "word_bpe_49k.json"
STORAGE_TOKENIZER = "byte_bpe_50k.json"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus Parquet table from ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document shares a 13-gram with a benchmark item, allowing two mismatches."""
    return summarize_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the rules for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality(read_table(spark, data_dir))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "reasons")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the 4,096-token training sequences."""
    return build_training_pieces(read_table(spark, data_dir)).drop("ids")


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` and return each piece's position, token ``ids`` and their checksum."""
    pieces = explode_pieces(
        pack_sequences(documents, resolve_tokenizer_path(PACKING_TOKENIZER))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a hash of its deduplicated text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir))
    text_hash = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's ``FORMATS`` spans, plus all its spans as a string."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def serialize_spans(*spans: Column) -> Column:
        fields = ("kind", "start", "stop")
        span_strings = transform(
            concat(*spans), lambda span: concat_ws(":", *(span[f] for f in fields))
        )
        return array_join(span_strings, ",")

    other_spans = F.filter("spans", lambda span: ~span["kind"].isin(*FORMATS))
    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FORMATS
        ),
        sha2(serialize_spans(*map(filter_spans, FORMATS)), 256).alias("base_sha256"),
        serialize_spans(*map(filter_spans, FORMATS), other_spans).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and links at 85% Jaccard similarity on 4-word shingles."""
    return jaccard_join(read_table(spark, data_dir), shingle_words=4, percent=85)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict each document's probability of being high quality."""
    return classify_quality(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and summarize each document."""
    location = posixpath.join(scratch_location(spark), "tokens")
    write_token_files(
        read_table(spark, data_dir), location, resolve_tokenizer_path(STORAGE_TOKENIZER)
    )
    stored_docs = read_token_files(spark, location)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, if any, and the spans of all its matches."""
    scan_results = scan_licenses(
        read_table(spark, data_dir), build_standard_templates(spark)
    )
    best_match = array_max(transform("matches", strength))
    fields = ("license", "start", "stop")
    spans = transform(
        "matches", lambda match: concat_ws(":", *(match[f] for f in fields))
    )
    return scan_results.select(
        "doc_id",
        size("matches").cast("bigint").alias("n_matches"),
        best_match["license"].alias("license"),
        best_match["coverage"].alias("coverage"),
        array_join(spans, ",").alias("spans"),
    )
