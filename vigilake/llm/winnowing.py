"""Winnowed fingerprints of word sequences (Schleimer, Wilkerson and Aiken, 2003).

Winnowing selects the minimum of every w consecutive k-gram hashes, taking the rightmost on a tie.
The selection depends only on those w + k - 1 words, so two texts that share a run of that length
select the same k-gram from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vigilake.llm.arrays import (
    list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    splitmix64,
    struct_column,
)
from vigilake.llm.texts import Words, hash_words, split_words

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

# A seed is a selected k-gram with its context: `back` holds the preceding words in reverse order,
# and `on` holds the words from the start of the k-gram onward.
SEEDS_SCHEMA = "array<struct<fingerprint: long, position: long, back: array<binary>, on: array<binary>>>"


def normalized_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing ASCII letters and dropping ASCII punctuation."""
    return split_words(pc.ascii_lower(texts), SEPARATORS)


def winnowing_span(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return the winnowing span for each test item length, capped at `window`.

    Lengths below `window` are rounded down to a power of two to limit the number of distinct spans.
    """
    powers = 1 << np.log2(np.maximum(lengths, 1)).astype(np.int64)
    return np.where(lengths >= window, window, powers)


def winnow(
    hashes: np.ndarray, offsets: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and hashes of the selected k-grams.

    Any `span` consecutive words of a text fully contain at least one selected k-gram.
    """
    k = span // 2 + 1
    kgram_hashes = np.full(len(hashes), span, np.uint64)
    for shift in range(k):
        kgram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        kgram_hashes += np.roll(hashes, -shift)
    kgram_hashes = splitmix64(kgram_hashes)

    min_hashes = kgram_hashes.copy()
    min_shifts = np.zeros(len(kgram_hashes), np.int32)
    for shift in range(1, span - k + 1):
        shifted_hashes = np.roll(kgram_hashes, -shift)
        np.maximum(
            min_shifts, (shifted_hashes <= min_hashes) * np.int32(shift), out=min_shifts
        )
        np.minimum(min_hashes, shifted_hashes, out=min_hashes)
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - span + 1, 0)
    )
    is_selected = np.zeros(len(kgram_hashes), bool)
    is_selected[window_starts + min_shifts[window_starts]] = True
    starts = np.flatnonzero(is_selected)
    return starts, kgram_hashes[starts].view(np.int64)


def extract_seeds(
    words: Words,
    spans: Iterable[int],
    window: int,
    seed_filter: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> pa.Array:
    """Return each text's seeds for all `spans`, with the context words within `window` of each.

    `seed_filter` takes a span and its seeds' text indices and fingerprints, and returns which
    seeds to keep.
    """
    hashes = hash_words(words.values)
    text_indices = offsets_to_row_indices(words.offsets)
    seed_arrays = [np.empty((2, 0), np.int64)]
    for span in spans:
        starts, fingerprints = winnow(hashes, words.offsets, span)
        keep = seed_filter(span, text_indices[starts], fingerprints)
        seed_arrays.append(np.stack([starts[keep], fingerprints[keep]]))
    merged = np.hstack(seed_arrays)
    starts, fingerprints = merged.take(np.argsort(merged[0]), axis=1)

    positions = starts - words.offsets[text_indices[starts]]
    left_lengths = np.minimum(positions, window - 1)
    right_lengths = np.minimum(words.offsets[text_indices[starts] + 1] - starts, window)
    seeds = struct_column(
        fingerprint=fingerprints,
        position=positions,
        back=list_column(
            words.values.take(-concat_ranges(1 - starts, left_lengths)),
            lengths_to_offsets(left_lengths),
        ),
        on=list_column(
            words.values.take(concat_ranges(starts, right_lengths)),
            lengths_to_offsets(right_lengths),
        ),
    )
    return list_column(seeds, np.searchsorted(starts, words.offsets))
