"""Test reading, deriving and writing WARC records. All records are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib
from html.parser import HTMLParser

import pytest
import zstandard
from pyspark.sql.functions import col, lit

from tillhouse.llm.html_text import (
    BLOCK_ELEMENTS,
    HIDDEN_ELEMENTS,
    extract_visible_text,
)
from tillhouse.llm.payloads import MAX_DECOMPRESSED_BYTES
from tillhouse.llm.queries import read_table
from tillhouse.llm.warc import read_warc, write_warc
from tillhouse.llm.warc_derivatives import derive_records

PAGE = (
    "<html><title> A &amp; B </title><script>x = '</p>'</script><!-- <p>no</p> -->"
    "<h1 title='a>b'>Caf&eacute;  &#x1F600;</h1><p>1 < 2 <b>bo</b>ld &amp;lt; &nosuch;<br>"
    "\r\n\r\nWARC/1.1\r\n<a class=x href='/a?b=1&amp;c=2'>link</a>"
).encode()
PAGE_TEXT = "Café 😀\n1 < 2 bold &lt; &nosuch;\nWARC/1.1\nlink"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(name, payload, http_headers="Content-Type: text/html", kind="response"):
    block = (
        f"HTTP/1.1 200 OK\r\n{http_headers}\r\nVia: a\r\nVia: b,\r\n c\r\n\r\n".encode()
        + payload
    )
    warc_header = (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{name}>\r\n"
        f"WARC-Date: 2026-01-01T00:00:00Z\r\nwarc-target-uri: http://example.org/{name}\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nContent-Length: {len(block)}"
    )
    return warc_header, block


def serialize_record(record):
    return record[0].encode() + b"\r\n\r\n" + record[1] + b"\r\n\r\n"


def fields(warc_header):
    return dict(line.split(": ", 1) for line in warc_header.split("\r\n")[1:])


def records(spark, rows):
    return spark.createDataFrame(rows, "head string, block binary")


def chunked(data):
    chunks = [data[start : start + 26] for start in range(0, len(data), 26)]
    return b"".join(
        b"%X;note=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def collect_derived_records(spark, rows):
    """Return the extracted texts and parsed metadata, each keyed by response name."""
    by_type = {"conversion": {}, "metadata": {}}
    for row in derive_records(records(spark, rows)).collect():
        by_type[row.warc_type][row.target_uri.rpartition("/")[2]] = row.block.decode()
    return by_type["conversion"], {
        name: json.loads(text) for name, text in by_type["metadata"].items()
    }


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    source = response("a", PAGE)
    conversion, metadata = sorted(derive_records(records(spark, [source])).collect())
    assert conversion.block.decode() == PAGE_TEXT
    assert (
        fields(metadata.head)["WARC-Concurrent-To"]
        == conversion.record_id
        != metadata.record_id
    )
    for record in (conversion, metadata):
        assert fields(record.head).items() >= {
            ("WARC-Type", record.warc_type),
            ("WARC-Record-ID", record.record_id),
            ("WARC-Refers-To", "<urn:x:a>"),
            ("WARC-Target-URI", "http://example.org/a"),
            ("WARC-Source-Block-Digest", sha1(source[1])),
            ("WARC-Source-Payload-Digest", sha1(PAGE)),
            ("WARC-Block-Digest", sha1(record.block)),
            ("Content-Length", str(len(record.block))),
        }
    parsed_metadata = json.loads(metadata.block)
    assert {
        entry["name"]: entry["value"] for entry in parsed_metadata["warc_headers"]
    } == fields(source[0])
    assert [entry["value"] for entry in parsed_metadata["http_headers"]] == [
        "text/html",
        "a",
        "b, c",
    ]
    assert (parsed_metadata["title"], parsed_metadata["links"]) == (
        "A & B",
        ["/a?b=1&c=2"],
    )
    assert (
        parsed_metadata["http_status"],
        parsed_metadata["block_digest_matches"],
    ) == (200, True)


def test_decodes_valid_payloads_and_reports_errors_for_invalid_ones(spark):
    unsized_compressor = zstandard.ZstdCompressor(write_content_size=False)
    valid = {
        "chunks": (chunked(PAGE), "identity\r\nTransfer-Encoding: chunked"),
        "both": (chunked(gzip.compress(PAGE)), "GZIP\r\nTransfer-Encoding: chunked"),
        "wrapped": (zlib.compress(PAGE), "deflate"),
        "raw": (zlib.compress(PAGE)[2:-4], "deflate"),
        "twice": (zstandard.compress(gzip.compress(PAGE)), "gzip, zstd"),
        "unsized": (unsized_compressor.compress(PAGE), "zstd"),
    }
    # Deliberately invalid: truncated payloads, a mislabelled encoding and a decompression bomb.
    invalid = {
        f"cut-{name}": (data[:-20], encoding)
        for name, (data, encoding) in valid.items()
    }
    invalid["unknown"] = (PAGE, "br")
    invalid["bomb"] = (gzip.compress(bytes(MAX_DECOMPRESSED_BYTES + 1), 1), "gzip")
    cases = valid | invalid
    header_prefix = "Content-Type: text/html\r\nContent-Encoding: "
    rows = [
        response(name, data, header_prefix + encoding)
        for name, (data, encoding) in cases.items()
    ]
    texts, metadata = collect_derived_records(spark, rows)
    assert texts == dict.fromkeys(valid, PAGE_TEXT)
    assert {
        name for name in cases if "conversion_error" in metadata[name]
    } == invalid.keys()
    assert all(
        metadata[name]["payload_digest"] == sha1(data)
        for name, (data, _) in cases.items()
    )


def test_detects_charset_from_http_header_with_meta_tag_fallback(spark):
    html_header = "Content-Type: text/html"
    meta_tag = b'<meta charset="windows-1251">'
    cases = {
        "header": (
            "日本語".encode("shift_jis"),
            f"{html_header}; charset=Shift_JIS",
            "日本語",
        ),
        "page": (meta_tag + "чек".encode("cp1251"), html_header, "чек"),
        "both": (meta_tag + "чек".encode(), f"{html_header}; charset=UTF-8", "чек"),
        "quotes": (b"\x93hi\x94", f'{html_header}; charset="iso-8859-1"', "“hi”"),
        "unknown": ("é".encode(), f"{html_header}; charset=hex", "é"),
        "wide": (b"<meta charset=utf-16>narrow", html_header, "narrow"),
        "plain": (
            meta_tag + "é".encode(),
            "Content-Type: text/plain",
            meta_tag.decode() + "é",
        ),
    }
    texts, _ = collect_derived_records(
        spark, [response(name, *case[:2]) for name, case in cases.items()]
    )
    assert texts == {name: case[2] for name, case in cases.items()}


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_files_round_trip(spark, tmp_path, compression):
    source_df = records(spark, [response("a", PAGE), response("b", bytes(range(256)))])
    expected_df = source_df.unionByName(
        derive_records(source_df).select("head", "block")
    )
    write_warc(expected_df, str(tmp_path / "out"), compression)
    actual_df = read_warc(spark, str(tmp_path / "out"))
    assert sorted(actual_df.collect()) == sorted(
        (*row, None) for row in expected_df.collect()
    )


def test_truncated_file_yields_complete_records_and_an_error(spark, tmp_path):
    first = response("a", PAGE)
    second = response("b", PAGE)
    # Both files are deliberately truncated.
    (tmp_path / "plain.warc").write_bytes(
        (serialize_record(first) + serialize_record(second))[:-40]
    )
    gzip_members = gzip.compress(serialize_record(first)) + gzip.compress(
        serialize_record(second)
    )
    (tmp_path / "members.warc.gz").write_bytes(gzip_members[:-40])
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [row[:2] for row in rows if not row.error] == [first, first]
    assert sum(bool(row.error) for row in rows) == 2


def test_visible_text_matches_html_parser_on_sample(spark, sample_dir):
    class VisibleTextParser(HTMLParser):
        text, hidden = "", False

        def handle_starttag(self, tag, attrs):
            self.text += " " * (tag in BLOCK_ELEMENTS)
            self.hidden = tag in HIDDEN_ELEMENTS

        def handle_endtag(self, tag):
            self.text += " " * (tag in BLOCK_ELEMENTS)
            self.hidden = False

        def handle_data(self, data):
            self.text += "" if self.hidden else data

    pages_df = read_table(spark, sample_dir, "pages")
    for html, text in pages_df.select(
        "html", extract_visible_text(col("html"))
    ).collect():
        parser = VisibleTextParser()
        parser.feed(html)
        parser.close()
        assert text.split() == parser.text.split()


def test_handles_edge_cases_and_empty_input(spark):
    long_html = b"<p>word</p>" * 50_000 + b"<a " * 50_000
    rows = [
        (None, None),
        ("WARC/1.1\r\nWARC-Type: response", None),
        response("request", PAGE, kind="request"),
        response("image", b"\x89PNG\xff", "Content-Type: image/png"),
        response(
            "zipped", b"\x1f\x8b", "Content-Type: text/html\r\nContent-Encoding: gzip"
        ),
        response(
            "latin", b"caf\xe9 <b>", "Content-Type: text/plain; charset=ISO-8859-1"
        ),
        response("broken", b"caf\xe9<script>never closed"),
        response("long", long_html),
        *[response("empty", b"")] * 2,
    ]
    df = records(spark, rows).withColumns({"payload": lit(1), "warc_type": lit(2)})
    derived = derive_records(df).collect()
    texts = [
        (row.refers_to, row.block.decode())
        for row in derived
        if row.warc_type != "metadata"
    ]
    assert len(derived) - len(texts) == 8 and all(row.refers_to for row in derived)
    assert sorted(texts) == [
        ("<urn:x:broken>", "caf\ufffd"),
        *[("<urn:x:empty>", "")] * 2,
        ("<urn:x:latin>", "café <b>"),
        ("<urn:x:long>", ("word\n" * 50_000 + "<a " * 50_000).strip()),
    ]
    assert derive_records(df.limit(0)).collect() == []
