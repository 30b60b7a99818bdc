"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

A block stores 128 values as deltas from the block minimum:

    4 bytes    the minimum value, little-endian
    1 byte     the bit width w needed for the chosen percentile of the deltas
    1 byte     the number of exceptions: deltas that need more than w bits
    1 byte     the byte width h needed for the high bits of the largest exception
    16w bytes  w bit planes, least significant first, each with one bit of every delta
    remainder  per exception, 1 byte of position and h bytes of high bits

Encoding and decoding are vectorized: blocks are rows of one matrix, padded to a common length.
"""

from __future__ import annotations

import math

import numpy as np

from vigilake.llm.arrays import concat_ranges

BLOCK_VALUES = 128

_PLANE_BYTES = BLOCK_VALUES // 8
_HEADER_DTYPE = np.dtype(
    [("least", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high", "<u4")])


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more full blocks of `values` and return the bytes and each block's byte length."""
    blocks = values.astype("<u4", copy=False).reshape(-1, BLOCK_VALUES)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["least"] = blocks.min(axis=1)
    deltas = blocks - headers["least"][:, None]
    rank = math.ceil(BLOCK_VALUES * percentile / 100) - 1
    headers["width"] = _bit_lengths(np.partition(deltas, rank)[:, rank])

    high_bits = deltas >> headers["width"][:, None]
    block_indices, positions = np.nonzero(high_bits != 0)
    exception_counts = headers["exceptions"] = np.bincount(
        block_indices, minlength=len(blocks)
    )
    headers["high_bytes"] = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8
    exceptions = np.zeros((len(blocks), exception_counts.max()), _EXCEPTION_DTYPE)
    slots = block_indices, concat_ranges(0, exception_counts)
    exceptions["position"][slots], exceptions["high"][slots] = (
        positions,
        high_bits[block_indices, positions],
    )

    planes = []
    for bit in range(headers["width"].max()):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        planes.append(
            np.packbits(delta_bytes & (1 << bit % 8)).reshape(-1, _PLANE_BYTES)
        )
    padded = np.hstack(
        [headers[:, None].view(np.uint8), *planes, exceptions.view(np.uint8)]
    )
    used_mask = _used_bytes_mask(headers)
    return padded[used_mask], np.count_nonzero(used_mask, axis=1)


def decode_blocks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks that start at `offsets` and span all of `data`."""
    headers = data[offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )[:, 0]
    used_mask = _used_bytes_mask(headers)
    padded = np.zeros(used_mask.shape, np.uint8)
    padded[used_mask] = data

    max_width = int(headers["width"].max())
    planes_end = _HEADER_DTYPE.itemsize + max_width * _PLANE_BYTES
    planes = padded[:, _HEADER_DTYPE.itemsize : planes_end].reshape(
        len(offsets), max_width, _PLANE_BYTES
    )
    values = np.zeros((len(offsets), BLOCK_VALUES), "<u4")
    for shift in range(0, max_width, 8):
        bits = range(shift, min(shift + 8, max_width))
        delta_bytes = sum(
            np.unpackbits(planes[:, bit].ravel()) * np.uint8(1 << bit % 8)
            for bit in bits
        )
        values |= delta_bytes.reshape(values.shape).astype("<u4") << shift

    exception_counts = headers["exceptions"].astype(np.int64)
    block_indices = np.repeat(np.arange(len(offsets)), exception_counts)
    padded_exceptions = (
        padded[:, planes_end:]
        .ravel()
        .view(_EXCEPTION_DTYPE)
        .reshape(len(offsets), exception_counts.max())
    )
    exceptions = padded_exceptions[block_indices, concat_ranges(0, exception_counts)]
    values[block_indices, exceptions["position"]] |= (
        exceptions["high"] << headers["width"][block_indices]
    )
    values += headers["least"][:, None]
    return values.ravel()


def _used_bytes_mask(headers: np.ndarray) -> np.ndarray:
    """Return a boolean mask of each block's non-padding bytes in the padded matrix."""
    widths, exception_counts, high_bytes = (
        headers[name][:, None] for name in _HEADER_DTYPE.names[1:]
    )
    plane_indices = np.arange(widths.max(), dtype=np.uint8).repeat(_PLANE_BYTES)
    slots, byte_indices = np.indices(
        (exception_counts.max(), _EXCEPTION_DTYPE.itemsize), np.uint8
    ).reshape(2, -1)
    header_mask = np.ones((len(headers), _HEADER_DTYPE.itemsize), bool)
    return np.hstack(
        [
            header_mask,
            plane_indices < widths,
            (slots < exception_counts) & (byte_indices <= high_bytes),
        ]
    )


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
