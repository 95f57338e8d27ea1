"""Test piecewise against whole-text tokenization, and round trips of PFOR blocks and token files."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, reference_token_ids
from tillhouse.llm import pfor, tokenizing
from tillhouse.llm.queries import (
    PACKING_TOKENIZER,
    STORAGE_TOKENIZER,
    read_table,
    stored_tokens,
)
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import Encoder, resolve_tokenizer_path

CHARACTERS = " \n\t\x1c\x85\xa0\u1680\u2003\u3000\u0301éΣİ😀'.-1"
FRAGMENTS = [*CHARACTERS, " ", " the", "s", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
)
VALUES = st.one_of(st.integers(0, 40), st.integers(0, 2**32 - 1))


def assert_same_ids(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
def test_piecewise_encoding_matches_whole_text_when_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 2000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(tokenizer)
    assert encoder.by_pieces
    property_test = given(TEXTS)(
        lambda texts: assert_same_ids(encoder, tokenizer, texts)
    )
    examples(max_examples=300, deadline=None, database=None)(property_test)()


def test_falls_back_to_whole_text_when_normalizer_spans_spaces():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORAGE_TOKENIZER))
    tokenizer.normalizer = normalizers.Replace("the kind", "sort")
    encoder = Encoder(tokenizer)
    assert not encoder.by_pieces
    assert_same_ids(encoder, tokenizer, ["", "a kind of the kind"])


@examples(deadline=None, database=None)
@given(
    st.lists(st.tuples(VALUES, st.integers(1, 70)), max_size=20), st.integers(1, 100)
)
def test_pfor_blocks_round_trip_together_and_individually(runs, percentile):
    values = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    encoded, offsets = pfor.encode(values, percentile)
    decoded = pfor.decode(encoded, offsets)
    assert decoded[: len(values)].tolist() == values.tolist()
    assert (
        pfor.decode(encoded, offsets[-1:]).tolist()
        == decoded[-pfor.BLOCK_SIZE :].tolist()
    )


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = 50_000 + np.arange(pfor.BLOCK_SIZE, dtype=np.uint32) % 8
    values[77] = 50_000 + 2**18
    assert len(pfor.encode(values)[0]) == 7 + 3 * 16 + 3
    assert len(pfor.encode(values, percentile=100)[0]) == 7 + 19 * 16


def expected_stream(texts):
    ids_by_doc = dict(
        sorted(
            reference_token_ids(
                resolve_tokenizer_path(STORAGE_TOKENIZER), texts
            ).items()
        )
    )
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    return {
        doc_id: (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, token_ids), offset in zip(ids_by_doc.items(), offsets)
    }


def test_stored_tokens_query_round_trips_sample(spark, sample_dir, sample_texts):
    stream = expected_stream(sample_texts)
    expected = {
        doc_id: (*row[:3], zlib.crc32(row[3])) for doc_id, row in stream.items()
    }
    assert collect_by_doc_id(stored_tokens(spark, sample_dir)) == expected


def test_reads_doc_id_range_across_shards(
    spark, sample_dir, sample_texts, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = tmp_path / "tokens"
    expected = expected_stream(sample_texts)
    corpus_df = read_table(spark, sample_dir)
    write_token_files(
        corpus_df, str(output_dir), resolve_tokenizer_path(STORAGE_TOKENIZER)
    )
    assert len(list(output_dir.glob("*.parquet"))) > 3
    actual = collect_by_doc_id(read_token_files(spark, str(output_dir), (301, 707)))
    assert actual == {doc_id: expected[doc_id] for doc_id in range(301, 708)}


def test_handles_edge_cases_and_empty_input(spark, odd, nothing, tmp_path):
    for name, df, texts in (("odd", odd, EDGE_CASE_TEXTS), ("nothing", nothing, {})):
        write_token_files(
            df, str(tmp_path / name), resolve_tokenizer_path(STORAGE_TOKENIZER)
        )
        assert collect_by_doc_id(
            read_token_files(spark, str(tmp_path / name))
        ) == expected_stream(texts)
        assert read_token_files(spark, str(tmp_path / name), (100, 200)).collect() == []
