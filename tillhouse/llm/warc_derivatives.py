"""Derive metadata and plain-text records from WARC responses without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring,
    substring_index,
    to_json,
    trim,
    when,
)

from tillhouse.llm.expressions import let
from tillhouse.llm.html_text import extract_links, extract_title, extract_visible_text
from tillhouse.llm.payloads import decode_payload
from tillhouse.llm.warc import (
    HEADER_END,
    digest,
    field,
    parse_header_fields,
    build_record_header,
    record_id,
)

HTML_TYPES = ("text/html", "application/xhtml+xml")
HEADER_CHARSET = r"""(?i)charset=["']?+([\w-]++)"""

# A page declares its charset within its first bytes. UTF-16 declarations are ignored, since a page
# whose meta tag is readable as UTF-8 cannot be UTF-16.
META_CHARSET = r"""(?i)<meta\s[^<>]*?charset=["']?+(?!utf-16)([\w-]++)"""
META_BYTES = 1024


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a ``metadata`` record for each response, plus a ``conversion`` record for text payloads.

    Both reference the response in WARC-Refers-To and copy its URI, date and digests. The metadata
    record references the conversion in WARC-Concurrent-To. Its block is JSON containing all source
    WARC and HTTP headers, the result of block digest validation, and the page's title and links.
    Returns ``head`` and ``block`` for ``write_warc``, plus ``warc_type``, ``record_id``,
    ``refers_to``, ``target_uri`` and ``source_payload_digest`` for querying.

    Non-response records and records with a null head are skipped. A null block is treated as empty.
    Missing digests are computed and a missing id is derived from the record. HTML and plain text
    are converted without truncation, even if chunked or compressed. The charset comes from the HTTP
    header, falling back to the page's meta tag and then UTF-8. Other media types produce metadata
    only, as do undecodable payloads, which also set ``conversion_error``. Records are not
    deduplicated, extra columns are ignored, and empty input produces empty output.
    """
    block = coalesce("block", lit(b"")).alias("block")
    responses = records.filter(
        col("head").rlike(r"(?im)^WARC-Type:[ \t]*response[ \t]*$")
    )
    responses = _with_columns_no_inline(
        responses.select("head", block),
        warc=parse_header_fields(col("head")),
        http_head=substring_index(col("block").cast("string"), HEADER_END, 1),
        computed_digest=digest(col("block")),
    )
    responses = _with_columns_no_inline(
        responses,
        http=parse_header_fields(make_valid_utf8("http_head")),
        payload=substring("block", octet_length("http_head") + 5, length("block")),
    )
    codings = (
        field("http", name) for name in ("Content-Encoding", "Transfer-Encoding")
    )
    fallback_id = record_id(col("head"), col("computed_digest"))
    responses = _with_columns_no_inline(
        responses,
        source_id=coalesce(field("warc", "WARC-Record-ID"), fallback_id),
        media_type=_media_type(),
        codings=concat_ws(",", *codings),
        charset=_charset(),
    )
    responses = _with_columns_no_inline(
        responses.withColumn("decoded", _decode_payload()),
        metadata_id=record_id(col("source_id"), lit("metadata")),
        conversion_id=record_id(col("source_id"), lit("conversion")),
        uri=field("warc", "WARC-Target-URI"),
        date=field("warc", "WARC-Date"),
        block_digest=coalesce(field("warc", "WARC-Block-Digest"), "computed_digest"),
        payload_digest=coalesce(
            field("warc", "WARC-Payload-Digest"), digest(col("payload"))
        ),
        is_html=col("media_type").isin(*HTML_TYPES),
        content=_text_content(),
    )
    html = when(col("is_html"), col("content"))
    text = when(col("is_html"), extract_visible_text(col("content"))).otherwise(
        col("content")
    )
    concurrent_to = when(col("content").isNotNull(), col("conversion_id"))
    derived_records = array(
        _build_derived_record(
            "metadata", "application/json", _metadata_json(html), concurrent_to
        ),
        _build_derived_record(
            "conversion", "text/plain; charset=utf-8", text, lit(None)
        ),
    )
    return responses.select(inline(array_compact(derived_records)))


def _with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so Spark does not duplicate their expressions at each use."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*aliased))))


def _media_type() -> Column:
    return lower(trim(substring_index(field("http", "Content-Type"), ";", 1)))


def _charset() -> Column:
    def extract_charset(text: Column, pattern: str) -> Column:
        return get(regexp_extract_all(text, lit(pattern), 1), 0)

    payload_prefix = make_valid_utf8(substring("payload", 1, META_BYTES).cast("string"))
    return coalesce(
        extract_charset(field("http", "Content-Type"), HEADER_CHARSET),
        when(
            _media_type().isin(*HTML_TYPES),
            extract_charset(payload_prefix, META_CHARSET),
        ),
        lit("utf-8"),
    )


def _is_text() -> Column:
    return col("media_type").isin(*HTML_TYPES, "text/plain")


def _is_plain_utf8() -> Column:
    return col("codings").rlike("(?i)^(identity,?)*$") & col("charset").rlike(
        "(?i)^utf-?8$"
    )


def _decode_payload() -> Column:
    """Decode text payloads in Python, sending only those that Spark cannot decode natively."""
    payload = when(_is_text() & ~_is_plain_utf8(), col("payload"))
    return decode_payload(payload, col("codings"), col("charset"))


def _text_content() -> Column:
    """Return the payload as a string, or null if it is not text or could not be decoded."""
    utf8 = make_valid_utf8(col("payload").cast("string"))
    return when(_is_text() & _is_plain_utf8(), utf8).otherwise(col("decoded.text"))


def _metadata_json(html: Column) -> Column:
    header_digest = field("warc", "WARC-Block-Digest")
    status = regexp_extract("http_head", r"^HTTP/\S+ ([0-9]{3})", 1).try_cast("int")
    digest_matches = when(
        header_digest.rlike("^sha1:[A-Z2-7]{32}$"),
        header_digest == col("computed_digest"),
    )
    metadata = {
        "warc_headers": col("warc"),
        "http_status": status,
        "http_headers": col("http"),
        "block_digest": col("block_digest"),
        "block_digest_matches": digest_matches,
        "payload_digest": col("payload_digest"),
        "payload_length": length("payload"),
        "conversion_error": col("decoded.error"),
        "title": extract_title(html),
        "links": extract_links(html),
    }
    return to_json(struct(*(value.alias(name) for name, value in metadata.items())))


def _build_derived_record(
    warc_type: str, content_type: str, content: Column, concurrent_to: Column
) -> Column:
    """Build a derived record as a struct, or null if ``content`` is null."""
    fields = {
        "WARC-Type": lit(warc_type),
        "WARC-Record-ID": col(f"{warc_type}_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("uri"),
        "WARC-Refers-To": col("source_id"),
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Source-Block-Digest": col("block_digest"),
        "WARC-Source-Payload-Digest": col("payload_digest"),
        "Content-Type": lit(content_type),
    }

    def build_record(block: Column) -> Column:
        record = struct(
            lit(warc_type).alias("warc_type"),
            col(f"{warc_type}_id").alias("record_id"),
            col("source_id").alias("refers_to"),
            col("uri").alias("target_uri"),
            col("payload_digest").alias("source_payload_digest"),
            build_record_header(fields, block).alias("head"),
            block.alias("block"),
        )
        return when(block.isNotNull(), record)

    return let(content.cast("binary"), build_record)
