"""Read and write WARC 1.1 files as DataFrames with one row per record.

Each record has a text ``head`` (the version line and header fields) and a binary ``block``.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    conv,
    get,
    length,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
)

from tillhouse.llm.expressions import let

LINE_END = "\r\n"
HEADER_END = LINE_END * 2
BATCH_BYTES = 8 << 20
RECORD_SCHEMA = pa.schema(
    {"head": pa.binary(), "block": pa.binary(), "error": pa.string()}
)

# The base-32 alphabets of Spark's ``conv`` and of RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``. Each task loads one file at a time.

    A corrupt file yields the records before the corruption, then one row with only ``error`` set.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = files.mapInArrow(_read_files, "head binary, block binary, error string")
    return records.withColumn("head", make_valid_utf8(col("head").cast("string")))


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records to a new directory at ``path``, one file per partition."""
    serialized = concat(concat("head", lit(HEADER_END)).cast("binary"), "block")
    output_df = records.dropna(subset=["head", "block"]).select(
        serialized.cast("string")
    )
    output_df.write.text(path, compression=compression, lineSep=HEADER_END)


def build_record_header(fields: Mapping[str, Column], block: Column) -> Column:
    """Build the WARC header for ``block``, adding its digest and length and omitting null fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": length(block),
    }
    lines = (
        concat(lit(f"{name}: "), regexp_replace(value.cast("string"), r"[\r\n]+", " "))
        for name, value in fields.items()
    )
    return concat_ws(LINE_END, lit("WARC/1.1"), *lines)


def parse_header_fields(header: Column) -> Column:
    """Parse the lines after the first into ``name``/``value`` structs, keeping order and duplicates."""

    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substring(line, length(name) + 2, length(line)), lit(" \t"))
        return struct(name.alias("name"), value.alias("value"))

    lines = split(regexp_replace(header, r"\r\n[ \t]+", " "), LINE_END)
    return transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_line
    )


def field(fields: Column | str, name: str) -> Column:
    """Return the first value for ``name`` (case-insensitive) from :func:`parse_header_fields`, or null."""

    def matches_name(entry: Column) -> Column:
        return (octet_length(entry["name"]) == len(name)) & entry["name"].rlike(
            f"(?i)^{name}$"
        )

    return get(F.filter(fields, matches_name), 0)["value"]


def digest(data: Column) -> Column:
    """Compute a ``sha1:<base32>`` digest, the format used for WARC blocks and payloads."""

    def format_digest(hex_digest: Column) -> Column:
        chunks = (
            conv(substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 40, 10)
        )
        digits = concat(*(lpad(chunk, 8, "0") for chunk in chunks))
        return concat(lit("sha1:"), translate(digits, CONV_DIGITS, BASE32_DIGITS))

    return let(sha1(data), format_digest)


def record_id(*names: Column) -> Column:
    """Build a name-based UUID, so record ids are deterministic across reruns and task retries."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(
        md5(concat_ws(" ", *names)), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(*batch.columns):
            for row in _parse_records(path.as_py(), content.as_buffer()):
                rows.append(row)
                buffered_bytes += sum(map(len, row.values()))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_records(path: str, content: pa.Buffer) -> Iterator[dict]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if line.strip():
                yield _parse_record(line, stream)
    except (ValueError, EOFError, OSError, zlib.error) as exc:
        yield {"error": f"{path}: {exc}"}


def _parse_record(version_line: bytes, stream: io.BufferedIOBase) -> dict:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("no version line where a record should start")
    lines = [version_line]
    while (line := stream.readline()).strip():
        lines.append(line)
    header = b"".join(lines).rstrip(b"\r\n")
    length_match = re.search(rb"(?im)^content-length:[ \t]*([0-9]{1,10})\s*$", header)
    if not length_match:
        raise ValueError("a record has no length")
    block = stream.read(int(length_match[1]))
    if len(block) < int(length_match[1]):
        raise ValueError("the last record is cut short")
    return {"head": header, "block": block}
