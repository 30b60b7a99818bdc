"""Feature hashing of words and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vigilake.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from vigilake.llm.texts import hash_words, split_words


class FeatureBag(NamedTuple):
    """Sparse feature vector for one text: distinct hash slots and their relative frequencies."""

    slots: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class HashedFeatures:
    """Hash slots for a batch of texts, with word features stored once per distinct word.

    `word_slots` has one column per character of each distinct word. Slot 0 means no feature.
    """

    word_slots: np.ndarray
    word_offsets: np.ndarray
    tokens: np.ndarray
    token_offsets: np.ndarray
    pair_slots: np.ndarray
    pair_offsets: np.ndarray

    def average(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean embedding of each text. `embeddings` has one row per dimension."""
        counts = self._sums(self.word_slots > 0, self.pair_slots > 0)
        sums = [
            self._sums(v.take(self.word_slots), v.take(self.pair_slots))
            for v in embeddings
        ]
        return np.column_stack(sums) / counts[:, None]

    def bags(self) -> Iterator[FeatureBag]:
        """Yield an L1-normalized sparse feature vector for each text."""
        word_lengths = np.diff(self.word_offsets)
        word_slots = self.word_slots.astype(np.int32)
        for token_range, pair_range in zip(
            pairwise(self.token_offsets), pairwise(self.pair_offsets)
        ):
            word_ids = self.tokens[slice(*token_range)]
            token_slots = word_slots.take(
                concat_ranges(self.word_offsets[word_ids], word_lengths[word_ids]),
                axis=1,
            )
            features = np.append(
                token_slots[token_slots > 0], self.pair_slots[slice(*pair_range)]
            )
            slots, counts = np.unique(features.astype(np.int32), return_counts=True)
            yield FeatureBag(slots, (counts / len(features)).astype(np.float32))

    def _sums(self, char_values: np.ndarray, pair_values: np.ndarray) -> np.ndarray:
        word_sums = row_sums(
            char_values.sum(axis=0, dtype=np.float32), self.word_offsets
        )
        text_sums = row_sums(word_sums.take(self.tokens), self.token_offsets)
        return text_sums + row_sums(pair_values, self.pair_offsets)


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Extracts word, character n-gram and optional word bigram features from text.

    N-grams include word boundary markers. `ngram_lengths` must be ascending and end at 2 or more.
    An empty word is appended to every text, so even empty or null texts have features.
    """

    ngram_lengths: tuple[int, ...]
    word_pairs: bool
    lower_case: bool
    slot_bits: int = 19

    def of(self, texts: pa.Array) -> HashedFeatures:
        """Return the features of `texts`, which must be valid UTF-8."""
        words = split_words(
            pc.utf8_lower(texts) if self.lower_case else texts
        ).with_ends()
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_numpy().astype(np.intp)
        hashes = hash_words(encoded.dictionary).astype(np.uint32)
        pair_counts = (
            np.diff(words.offsets) - 1 if self.word_pairs else np.zeros(len(texts), int)
        )
        pair_starts = concat_ranges(words.offsets[:-1], pair_counts)
        # Subtracting hashes maps all repeated-word bigrams to one slot, so repetition is learned once.
        pair_slots = self._slots(
            hashes[tokens[pair_starts]] - hashes[tokens[pair_starts + 1]]
        )
        word_features = self._word_slots(encoded.dictionary, hashes)
        return HashedFeatures(
            *word_features,
            tokens,
            words.offsets,
            pair_slots,
            lengths_to_offsets(pair_counts),
        )

    def _word_slots(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        padded = to_byte_buffers(pc.binary_join_element_wise(b"", words, b"", b" "))[
            0
        ].tobytes()
        code_points = np.frombuffer(padded.decode().encode("utf-32-le"), "<u4")
        word_ends = np.flatnonzero(code_points == ord(" "))[1::2]
        slots = np.empty((len(self.ngram_lengths), len(code_points)), np.intp)
        ngram_hashes = np.zeros_like(code_points)
        for length in range(1, self.ngram_lengths[-1] + 1):
            ngram_hashes = ngram_hashes * np.uint32(0x01000193) + np.roll(
                code_points, 1 - length
            )
            if length in self.ngram_lengths:
                row = slots[self.ngram_lengths.index(length)]
                # Skip lone boundary markers: they carry no information but would dominate every text.
                row[:] = self._slots(ngram_hashes) * (ngram_hashes != ord(" "))
                row[(word_ends - np.arange(length - 1)[:, None]).clip(0)] = 0
        # The longest n-gram never starts at a word's end, so reuse that entry for the whole word.
        slots[-1, word_ends] = self._slots(hashes)
        return slots, np.append(0, word_ends + 1)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint32(0x9E3779B1) >> (32 - self.slot_bits)).astype(
            np.intp
        ) + 1
