"""Patched frame-of-reference (PFOR) codec for unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Each block stores 128 values as deltas from the block minimum, bit-packed at the width required by
a given percentile of the deltas. Deltas that do not fit are stored as exceptions. Block layout:

====================  ==================================================================
4 bytes               block minimum, little-endian
1 byte each           bit width, exception count, patch size in bytes
16 bytes per bit      bit planes: bit 0 of all deltas, then bit 1, up to the bit width
per exception         1-byte position, then the bits above the bit width, little-endian
====================  ==================================================================
"""

import numpy as np

from tillhouse.llm.words import lengths_to_offsets, positions_in_runs

BLOCK_SIZE = 128
PLANE_BYTES = BLOCK_SIZE // 8
HEADER_DTYPE = np.dtype(
    [("least", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)


def encode(values: np.ndarray, percentile: int = 90) -> tuple[bytes, np.ndarray]:
    """Encode ``values`` and return the encoded bytes and the byte offset of each block.

    The final block is padded by repeating the last value.
    """
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
    blocks = padded.astype(np.uint32, copy=False).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minima, cutoffs, maxima = (
        sorted_blocks[:, i] for i in (0, -(-percentile * BLOCK_SIZE // 100) - 1, -1)
    )
    deltas = blocks - minima[:, None]
    widths = _bit_lengths(cutoffs - minima)
    block_indices, positions = np.nonzero(
        deltas > ((1 << widths) - 1).astype(np.uint32)[:, None]
    )

    headers = np.empty(len(blocks), HEADER_DTYPE)
    exception_counts = np.bincount(block_indices, minlength=len(blocks))
    patch_bytes = (_bit_lengths(maxima - minima) - widths + 7) // 8
    for name, column in zip(
        HEADER_DTYPE.names, (minima, widths, exception_counts, patch_bytes)
    ):
        headers[name] = column
    offsets = lengths_to_offsets(
        HEADER_DTYPE.itemsize
        + PLANE_BYTES * widths
        + exception_counts * (1 + patch_bytes)
    )
    data = np.zeros(offsets[-1], np.uint8)
    block_starts = offsets[:-1]
    data[_span_indices(block_starts, HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, HEADER_DTYPE.itemsize)

    for bit in range(widths.max(initial=0)):
        if bit % 8 == 0:
            byte_plane = (deltas >> bit).astype(np.uint8)
        bit_planes = np.packbits(byte_plane & (1 << bit % 8)).reshape(-1, PLANE_BYTES)
        data[_bit_plane_indices(block_starts[widths > bit], bit)] = bit_planes[
            widths > bit
        ]

    _, exception_offsets = _locate_exceptions(headers, block_starts)
    data[exception_offsets] = positions
    patches = deltas[block_indices, positions] >> widths[block_indices]
    for byte in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes[block_indices] > byte
        data[exception_offsets[has_byte] + 1 + byte] = (
            patches[has_byte] >> 8 * byte & 0xFF
        )
    return data.tobytes(), block_starts


def decode(encoded: bytes, block_starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets ``block_starts``, which may select any subset of blocks."""
    data = np.frombuffer(encoded, np.uint8)
    headers = (
        data[_span_indices(block_starts, HEADER_DTYPE.itemsize)]
        .reshape(-1)
        .view(HEADER_DTYPE)
    )
    widths = headers["width"]
    byte_planes = np.zeros(
        (-(-int(widths.max(initial=0)) // 8), len(block_starts), BLOCK_SIZE), np.uint8
    )
    for bit in range(widths.max(initial=0)):
        bit_planes = np.zeros((len(block_starts), PLANE_BYTES), np.uint8)
        bit_planes[widths > bit] = data[
            _bit_plane_indices(block_starts[widths > bit], bit)
        ]
        byte_planes[bit // 8] |= np.unpackbits(bit_planes).reshape(
            -1, BLOCK_SIZE
        ) * np.uint8(1 << bit % 8)
    values = np.repeat(headers["least"], BLOCK_SIZE).reshape(-1, BLOCK_SIZE)
    for byte, byte_plane in enumerate(byte_planes):
        values += byte_plane.astype(np.uint32) << 8 * byte

    block_indices, exception_offsets = _locate_exceptions(headers, block_starts)
    patches = np.zeros(len(block_indices), np.uint32)
    for byte in range(headers["patch_bytes"].max(initial=0)):
        has_byte = headers["patch_bytes"][block_indices] > byte
        patches[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    values[block_indices, data[exception_offsets]] += patches << widths[block_indices]
    return values.reshape(-1)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _span_indices(starts: np.ndarray, size: int) -> np.ndarray:
    return starts[:, None] + np.arange(size)


def _bit_plane_indices(block_starts: np.ndarray, bit: int) -> np.ndarray:
    return _span_indices(
        block_starts + HEADER_DTYPE.itemsize + bit * PLANE_BYTES, PLANE_BYTES
    )


def _locate_exceptions(
    headers: np.ndarray, block_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception."""
    widths, exception_counts, patch_bytes = (
        headers[name].astype(np.int64) for name in HEADER_DTYPE.names[1:]
    )
    block_indices = np.repeat(np.arange(len(block_starts)), exception_counts)
    list_starts = block_starts + HEADER_DTYPE.itemsize + PLANE_BYTES * widths
    return block_indices, list_starts[block_indices] + positions_in_runs(
        exception_counts
    ) * (1 + patch_bytes[block_indices])
