"""Vectorised word splitting, with words stored as offsets into a shared byte buffer."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staycourse.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_from_sizes,
    to_binary_array,
    mix64,
    concat_ranges,
    segment_sums,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _make_translation_table(separator_pattern: bytes, lower: bool) -> bytes:
    table = bytes(range(256))
    return re.sub(separator_pattern, b" ", table.lower() if lower else table)


# Byte translation tables for each splitting mode. Each maps its separators to a space.
PRESERVE_CASE = _make_translation_table(rb"[\x09-\x0D]", lower=False)
LOWER_CASE = _make_translation_table(rb"[\x09-\x0D]", lower=True)
ALPHANUMERIC = _make_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", lower=True)


@dataclass(frozen=True)
class Words:
    """The words of a text column, in order. Null texts have no words."""

    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    # Text i contains the words in the half-open range [bounds[i], bounds[i + 1]).
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Split texts into words using one of the tables above. Lowercasing is ASCII-only."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Surround each text with spaces, and pad the end so eight-byte reads stay in bounds.
        content = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(content, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = offsets_from_sizes([len(text) + 1 for text in encoded])
        return cls(content, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def letters(self) -> np.ndarray:
        """Return the concatenated bytes of all words, without separators."""
        return np.frombuffer(self.content.translate(None, b" "), np.uint8)

    def strings(self) -> pa.BinaryArray:
        """Return a binary array with one element per word."""
        return to_binary_array(
            self.letters(), offsets_from_sizes(self.ends - self.starts)
        )

    def phrase(self, first: int, count: int) -> bytes:
        """Join ``count`` consecutive words with single spaces, starting at index ``first``."""
        return b" ".join(
            self.content[self.starts[first] : self.ends[first + count - 1]].split()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self._eight_bytes(self.starts, lengths)) + lengths.astype(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        block_idx = concat_ranges(1, extra_blocks)
        blocks = self._eight_bytes(
            self.starts[word_idx] + 8 * block_idx, lengths[word_idx] - 8 * block_idx
        )
        hashes[long_words] += segment_sums(
            mix64(blocks + block_idx.astype(np.uint64) * GOLDEN_GAMMA),
            offsets_from_sizes(extra_blocks),
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and each text's offsets into them.

        A text with at least one but fewer than ``width`` words produces a single shingle.
        """
        counts = self.counts
        # Zero padding after each text prevents shingles from crossing text boundaries.
        text_starts = self.bounds[:-1] + width * np.arange(len(counts))
        padded = np.zeros(self.bounds[-1] + width * (len(counts) + 1), np.uint64)
        padded[concat_ranges(text_starts, counts)] = self.hashes()
        shingle_hashes = padded[:-width].copy()
        for shift in range(1, width):
            shingle_hashes *= GOLDEN_GAMMA
            shingle_hashes += padded[shift : shift - width]
        sizes = np.maximum(counts - width + 1, counts > 0)
        return mix64(
            shingle_hashes[concat_ranges(text_starts, sizes)]
        ), offsets_from_sizes(sizes)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(
            len(self.content) - 7, "<u8", self.content, strides=(1,)
        )
        return unaligned_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
