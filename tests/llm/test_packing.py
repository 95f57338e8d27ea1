"""Test that sequence packing emits every token exactly once, with little padding."""

import zlib
from collections import defaultdict

import numpy as np

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, reference_token_ids
from tillhouse.llm import packing
from tillhouse.llm.packing import partition_by_differencing, pack_bins, pack_sequences
from tillhouse.llm.queries import PACKING_TOKENIZER, packed_pieces
from tillhouse.llm.tokenizing import resolve_tokenizer_path


def unpack_sequences(sequences, capacity):
    """Validate the packed sequences and reassemble each document's token IDs."""
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    pieces, tokens_by_doc = [], defaultdict(list)
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            offset += piece.length
            pieces.append((piece, token_ids[piece.offset : offset]))
        assert offset == sequence.n_tokens <= capacity and not any(token_ids[offset:])
        assert len(token_ids) == (offset if offset.bit_count() == 1 else capacity)
    for piece, token_ids in sorted(pieces):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += token_ids
    assert all(
        piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece, _ in pieces
    )
    return tokens_by_doc


def test_differencing_balances_bin_loads():
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)] == [
        16,
        14,
    ]
    assert [load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)] == [
        11,
        11,
        8,
    ]
    assert [
        load for load, _ in partition_by_differencing([5, 5, 5, 4, 4, 3, 3, 1], 3)
    ] == [11, 10, 9]


def test_bin_count_increases_until_all_items_fit():
    assert len(pack_bins([8, 7, 6, 5, 4], 16, max_padding=1)) == 2
    assert len(pack_bins([8, 7, 6, 5, 4], 15, max_padding=1)) == 3
    assert pack_bins([8, 7, 6, 5, 4], 15, max_padding=0) is None


def test_query_packs_sample_with_little_padding(spark, sample_dir, sample_texts):
    expected = reference_token_ids(
        resolve_tokenizer_path(PACKING_TOKENIZER), sample_texts
    )
    pieces = packed_pieces(spark, sample_dir).collect()
    doc_lengths = defaultdict(int)
    seq_lengths = {}
    for piece in sorted(pieces):
        token_ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.start == doc_lengths[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4").tobytes())
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths.get(piece.sequence_id, 0)
        seq_lengths[piece.sequence_id] = piece.offset + piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert max(seq_lengths.values()) <= 4096 and sum(
        seq_lengths.values()
    ) > 0.985 * 4096 * len(seq_lengths)


def test_splits_poorly_fitting_documents_and_is_partition_independent(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 200)
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    texts = dict.fromkeys(range(300), "word " * 34)
    docs = documents(spark, texts)
    sequences = pack_sequences(docs, path, capacity=64).collect()
    assert unpack_sequences(sequences, 64) == reference_token_ids(path, texts)
    assert len(sequences) < 1.05 * 300 * 35 / 64
    assert sorted(pack_sequences(docs.repartition(5), path, 64).collect()) == sorted(
        sequences
    )


def test_handles_edge_cases_and_empty_input(odd, nothing):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    assert unpack_sequences(
        pack_sequences(odd, path).collect(), 4096
    ) == reference_token_ids(path, EDGE_CASE_TEXTS)
    empty_doc_sequences = pack_sequences(
        odd.filter("doc_id IN (-1, 0)"), path
    ).collect()
    assert unpack_sequences(empty_doc_sequences, 4096) == {-1: [2], 0: [2]}
    assert pack_sequences(nothing, path).collect() == []
