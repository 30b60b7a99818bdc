"""Fuzzy hash keys for 64-bit fingerprints: any two within Hamming distance 3 share a key.

The binary Golay code is perfect: each 23-bit word lies within three bits of exactly one of 4,096
codewords. Decoding a word and its one-bit neighbours gives at most six codeword indices. Two words
that differ in one bit thus produce each other's codeword index, and both keep the lower of the two.

A fingerprint is split into two 23-bit segments and two 9-bit tails. A key concatenates codeword
indices of the segments with exact bits, 30 to 35 bits in total, so unrelated fingerprints rarely
collide. There are about 37 keys per fingerprint.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3
SEGMENT_BITS, INDEX_BITS, TAIL_BITS = 23, 12, 9

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101

# The bit offset and width of each part of a fingerprint.
_A = (0, SEGMENT_BITS)
_B = (SEGMENT_BITS, SEGMENT_BITS)
_C = (2 * SEGMENT_BITS, TAIL_BITS)
_D = (2 * SEGMENT_BITS + TAIL_BITS, TAIL_BITS)

# Each key kind lists the segments to decode, which may differ in one bit each, and the parts that
# must match exactly. Together they cover every distribution of three differing bits over the parts.
_KEY_KINDS = (
    # Each segment differs in at most one bit, and one tail matches exactly.
    ((_A, _B), (_C,)),
    ((_A, _B), (_D,)),
    # Both tails differ, which leaves at most one differing bit for the segments.
    ((_A,), (_B,)),
    ((_B,), (_A,)),
    # One segment differs in two or three bits, which leaves at most one for the other parts.
    ((_A,), (_C, _D)),
    ((), (_A, _C)),
    ((), (_A, _D)),
    ((_B,), (_C, _D)),
    ((), (_B, _C)),
    ((), (_B, _D)),
)


def codewords() -> np.ndarray:
    """Return the 4,096 codewords in index order."""
    indices = np.arange(1 << INDEX_BITS)
    terms = [(indices >> bit & 1) * (_GENERATOR << bit) for bit in range(INDEX_BITS)]
    return np.bitwise_xor.reduce(terms)


@cache
def home_indices() -> np.ndarray:
    """Return a lookup table from each 23-bit word to the index of its nearest codeword."""
    decode_table = np.empty(1 << SEGMENT_BITS, np.int16)
    codebook = codewords()
    for num_errors in range(4):
        for error_bits in combinations(range(SEGMENT_BITS), num_errors):
            decode_table[codebook ^ sum(1 << bit for bit in error_bits)] = np.arange(
                len(codebook)
            )
    return decode_table


def nearby_indices(segments: np.ndarray) -> np.ndarray:
    """Return each segment's codeword index and any lower indices of its one-bit neighbours.

    Each row is deduplicated and padded with -1 to six columns.
    """
    flip_masks = np.append(0, 1 << np.arange(SEGMENT_BITS))
    indices = home_indices()[segments[:, None] ^ flip_masks]
    indices = np.sort(np.where(indices <= indices[:, :1], indices, -1))
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices)[:, -6:]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys of the signed 64-bit `fingerprints`, and the fingerprint of each key."""
    parts = {
        (offset, width): (fingerprints >> offset) % 2**width
        for offset, width in (_A, _B, _C, _D)
    }
    segment_indices = {segment: nearby_indices(parts[segment]) for segment in (_A, _B)}
    all_keys, all_rows = [], []
    for kind, (fuzzy_segments, exact_parts) in enumerate(_KEY_KINDS):
        rows = np.arange(len(fingerprints))
        keys = np.zeros(len(fingerprints), np.int64)
        for offset, width in exact_parts:
            keys = keys << width | parts[offset, width]
        for segment in fuzzy_segments:
            indices = segment_indices[segment][rows]
            row_idx, col_idx = np.nonzero(indices >= 0)
            rows = rows[row_idx]
            keys = keys[row_idx] << INDEX_BITS | indices[row_idx, col_idx]
        all_keys.append(keys * len(_KEY_KINDS) + kind)
        all_rows.append(rows)
    return np.concatenate(all_keys), fingerprints[np.concatenate(all_rows)]
