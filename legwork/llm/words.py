"""Vectorised word splitting and hashing that avoids allocating a Python object per word."""

import string
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from legwork.llm.batches import (
    to_binary_array,
    distinct,
    counts_to_indices,
    offsets_from_counts,
)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ``separators`` to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace.encode())
SPLIT_ON_PUNCTUATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
SPLIT_PRESERVING_CASE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words stored as slices of ``data``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def to_arrow(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return to_binary_array(
            offsets_from_counts(self.lengths), self.data.translate(None, b" ")
        )

    def stems(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``length`` bytes (at most 8)."""
        return mix64(self._load(self.starts, np.minimum(self.lengths, length)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = self.stems(8) + self.lengths.astype(np.uint64)
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_words] - 1) // 8
        parent_indices, chunk_indices = counts_to_indices(extra_chunk_counts)
        word_indices = long_words[parent_indices]
        offsets = 8 * (chunk_indices + 1)
        chunks = self._load(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        chunk_hashes = mix64(chunks ^ mix64(offsets.astype(np.uint64)))
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, offsets_from_counts(extra_chunk_counts)[:-1]
        )
        return mix64(hashes)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def split_words(texts: Sequence[bytes], translation_table: bytes) -> Words:
    """Split UTF-8 texts into words using a byte translation table.

    Pass ``SPLIT_ON_WHITESPACE``, ``SPLIT_ON_PUNCTUATION`` or ``SPLIT_PRESERVING_CASE``.
    """
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = edges[::2] + 1
    bounds = np.searchsorted(
        starts, offsets_from_counts([len(text) + 1 for text in texts])
    )
    return Words(data, starts, edges[1::2] - edges[::2], bounds)


def build_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A shorter text produces one shingle of all its words, and a text with no words produces none.
    """
    words = split_words(texts, SPLIT_ON_WHITESPACE)
    # Zero-pad each text so that a partial shingle never includes words from the next text.
    padded_bounds = words.bounds + width * np.arange(len(words.bounds))
    padded = np.zeros(padded_bounds[-1] + width, np.uint64)
    padded[np.arange(len(words.starts)) + width * words.owners()] = words.hashes()
    shingles = combine_hashes([padded[shift : shift - width] for shift in range(width)])
    shingle_sets = []
    for start, stop in pairwise(padded_bounds.tolist()):
        n_words = stop - start - width
        shingle_sets.append(
            distinct(
                shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
            )
        )
    return shingle_sets


def combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine unsigned arrays element-wise into order-dependent 64-bit hashes."""
    combined = np.zeros(columns[0].shape, np.uint64)
    for column in columns:
        combined *= _GOLDEN_RATIO
        combined += column
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
