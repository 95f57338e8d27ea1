"""Tokenize text with the ``tokenizers`` library, caching token ids per word.

A tokenizer that pre-tokenizes into words never merges across a word's leading space or with its
trailing punctuation. Texts are split at those boundaries, each distinct piece is tokenized once,
and its ids are reused for every occurrence. This produces the same ids several times faster. Other
tokenizers fall back to encoding whole texts.
"""

import os
import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.words import lengths_to_offsets, iter_text_slices

END_ID = 2
SLICE_BYTES = 6 << 20
MEMO_BYTES = 64 << 20
PIECES_PER_CALL = 64

# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
NON_SPACE_BYTES = bytes(
    byte for byte in range(0x21, 0x100) if byte not in UNICODE_SPACE_LEAD_BYTES
)
LETTERS = string.ascii_letters.encode()

# Punctuation that does not appear in contractions or special tokens.
PUNCTUATION = b'!"#$%&()*,-./:;?'

# Piecewise encoding is enabled only if it matches whole-text encoding on this text and on the
# tokenizer's added tokens.
PROBE_TEXT = "It's one of the 12 345  cafés ,\n\n in the U.S. - and \t so on , of the kind.\nEnd "


class TokenBatch(NamedTuple):
    """Flattened uint32 token ids: document ``doc_ids[i]`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    doc_ids: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``ids`` at ``offsets`` and pack each sequence as little-endian uint32 bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * 4),
        pa.py_buffer(ids.view("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class DocumentTokenizer:
    """Tokenizes a task's documents. The tokenizer file is read once on the driver and broadcast."""

    def __init__(self, spark: SparkSession, path: str, end_id: int = END_ID):
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"json": Tokenizer.from_file(path).to_str()}
        )

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(Tokenizer.from_str(worker_state["json"]))
        for doc_ids, texts in iter_text_slices(batches, SLICE_BYTES):
            ids, offsets = worker_state["encoder"].encode(texts)
            ids_with_eos = np.insert(ids, offsets[1:], self._end_id)
            yield TokenBatch(doc_ids, ids_with_eos, offsets + np.arange(len(offsets)))


class Encoder:
    """Wraps a tokenizer with a cache limited to ``MEMO_BYTES``. Does not add special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        added_tokens = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [PROBE_TEXT, PROBE_TEXT[::-1], "a".join(PUNCTUATION.decode()), added_tokens]
        )
        self.by_pieces = np.array_equal(
            self._by_pieces(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return self._by_pieces(texts) if self.by_pieces else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(t.as_py(), add_special_tokens=False) for t in texts
        )
        ids = pa.array((encoding.ids for encoding in encodings), pa.list_(pa.uint32()))
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, offsets, data = pa.concat_arrays([texts.cast(pa.string())]).buffers()
        text_offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
        text = data[: text_offsets[-1]].to_pybytes()
        is_boundary = _word_start_mask(text)
        is_boundary[1:-1] |= (
            _byte_mask(LETTERS, text)[:-1] & _byte_mask(PUNCTUATION, text)[1:]
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.string(),
            len(piece_offsets) - 1,
            [None, pa.py_buffer(piece_offsets), data],
        )
        encoded = pieces.dictionary_encode()
        ids = self._recall(encoded.dictionary).take(encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the token ids of distinct pieces, tokenizing and caching any misses.

        A full cache evicts its newer half, since older entries tend to be more frequent.
        """
        while self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        matches = pc.index_in(self._pieces, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_pieces = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(new_pieces)) + len(
            self._pieces
        )
        new_ids = self._tokenize(new_pieces)
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece.

        Tokenizer calls are expensive, so pieces that start a word are concatenated into one call
        and the output is split by character offset.
        """
        piece_strings = pieces.to_pylist()
        can_concat = _word_start_mask("".join(piece_strings).encode())
        can_concat = can_concat[lengths_to_offsets(pc.binary_length(pieces).to_numpy())]
        can_concat[::PIECES_PER_CALL] = False
        char_offsets = lengths_to_offsets(pc.utf8_length(pieces).to_numpy())
        ids = [np.empty(0, np.uint32)]
        token_starts = [np.empty(0, np.int64)]
        for start, stop in pairwise(np.flatnonzero(~can_concat).tolist()):
            text = "".join(piece_strings[start:stop])
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.append(np.array(encoding.ids, np.uint32))
            token_starts.append(
                np.array([pos for pos, _ in encoding.offsets], np.int64)
                + char_offsets[start]
            )
        offsets = np.searchsorted(np.concatenate(token_starts), char_offsets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), np.concatenate(ids))


def _word_start_mask(text: bytes) -> np.ndarray:
    """Mark spaces followed by a byte that cannot start whitespace, in a mask of ``len(text) + 1``."""
    is_start = np.zeros(len(text) + 1, bool)
    is_start[:-2] = _byte_mask(b" ", text)[:-1] & _byte_mask(NON_SPACE_BYTES, text)[1:]
    return is_start


def _byte_mask(byte_set: bytes, text: bytes) -> np.ndarray:
    return np.frombuffer(
        text.translate(bytes(byte in byte_set for byte in range(256))), bool
    )
