"""Tokenization with the `tokenizers` library, using a cache so repeated words are encoded once.

A byte-level tokenizer never merges the end of a word with the whitespace or punctuation after it.
Texts are split at those boundaries and the token ids of each piece are cached. This gives the same
ids as encoding the full text, several times faster. Other tokenizers receive unsplit texts.
"""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vigilake.llm.arrays import (
    binary_column,
    to_byte_buffers,
    list_column,
    lengths_to_offsets,
    chunk_by_size,
)

# The cache of pieces and their token ids is cleared when it exceeds this size.
_MEMORY_BYTES = 64 << 20
# Limit the text per tokenizer call, because the returned `Encoding` objects are large.
_ENCODE_CHUNK_BYTES = 32 << 10


class TextEncoder:
    """Encodes texts with the tokenizer defined by `tokenizer_json`, adding no special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._by_pieces = _splits_after_words(config)
        added_token_chars = "".join(
            token["content"] for token in config.get("added_tokens", [])
        )
        self._marks = "".join(
            char for char in string.punctuation if char not in added_token_chars
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and offsets for valid UTF-8 `texts`. Nulls yield no tokens."""
        data, offsets = to_byte_buffers(texts)
        if self._by_pieces:
            split_offsets = _find_split_offsets(data, offsets, self._marks)
            pieces = (
                binary_column(data, split_offsets).view(pa.string()).dictionary_encode()
            )
            ids = self._recall(pieces.dictionary).take(pieces.indices)
            return (
                ids.values.to_numpy(),
                ids.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
            )
        ids = self._tokenize(binary_column(data, offsets).view(pa.string()))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        ids, lengths = [np.empty(0, np.uint32)], []
        for chunk in chunk_by_size(
            pc.binary_length(texts).to_numpy(), _ENCODE_CHUNK_BYTES
        ):
            chunk_texts = texts[chunk].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk_texts, add_special_tokens=False
            )
            chunk_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(chunk_ids), np.uint32))
            lengths += map(len, chunk_ids)
        return list_column(pa.array(np.concatenate(ids)), lengths_to_offsets(lengths))

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct `pieces`, tokenizing only cache misses."""
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        # Build the hash table on the input pieces (the smaller side) and probe it with the cache.
        matches = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, self._tokenize(misses)])
        self._pieces, self._ids = pa.concat_arrays([self._pieces, misses]), ids
        return ids.take(cache_indices)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _splits_after_words(config: dict) -> bool:
    """Return True if no token can span the boundary between a word and the whitespace after it."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", [])
        )
    )


def _find_split_offsets(
    data: np.ndarray, offsets: np.ndarray, punctuation: str
) -> np.ndarray:
    """Return offsets of text boundaries, whitespace after words and `punctuation` after letters."""
    space_offsets = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (
        data.take(space_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    maybe_whitespace = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    punct_offsets = np.flatnonzero(_is_one_of(data, punctuation))
    after_letter = _is_one_of(
        data.take(punct_offsets - 1, mode="clip"), string.ascii_letters
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    for positions in (
        offsets,
        space_offsets[(prev1 > 0x20) & ~maybe_whitespace],
        punct_offsets[after_letter],
    ):
        is_boundary[positions] = True
    return np.flatnonzero(is_boundary)


def _is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)
