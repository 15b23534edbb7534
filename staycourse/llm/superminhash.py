"""Shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from staycourse.llm.arrays import (
    GOLDEN_GAMMA,
    offsets_from_sizes,
    mix64,
    segment_ids_from_sizes,
    concat_ranges,
    segment_sums,
)
from staycourse.llm.words import LOWER_CASE, Words

# A prime, so that any stride visits every slot once.
SIGNATURE_SIZE = 251

_EMPTY_SLOT = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct word shingles of a batch of texts, as sorted segments of 64-bit hashes."""

    elements: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build one shingle set per text.

        A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
        """
        hashes, offsets = Words.of(texts, LOWER_CASE).shingles(shingle_size)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        offsets = np.searchsorted(unique_indices, offsets)
        return cls(hashes[unique_indices], offsets, np.diff(offsets))

    def reach(
        self, query: int, candidates: np.ndarray, threshold_percent: int
    ) -> np.ndarray:
        """Test each candidate's Jaccard similarity to a non-empty query set against a threshold."""
        query_hashes = self.elements[self.bounds[query] : self.bounds[query + 1]]
        sizes = self.sizes[candidates]
        candidate_hashes = self.elements[concat_ranges(self.bounds[candidates], sizes)]
        in_query = (
            query_hashes.take(
                np.searchsorted(query_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        intersection = segment_sums(
            in_query.astype(np.int64), offsets_from_sizes(sizes)
        )
        return 100 * intersection >= threshold_percent * (
            len(query_hashes) + sizes - intersection
        )

    def signatures(self) -> np.ndarray:
        """Compute each set's signature, with one byte per slot.

        The fraction of matching slots estimates the Jaccard similarity of two sets.

        Each element generates the value ``rank + uniform`` for the slot at each rank of its own
        permutation, and each slot keeps the minimum. As an element cannot rank first twice, the
        slots are negatively correlated and the estimate has lower variance than plain MinHash. A
        set stops early once all its slots are filled, since later ranks cannot lower a minimum. The
        permutations are affine, which gives two slots the same joint ranks as a full shuffle.
        """
        min_hashes = np.full((len(self.sizes), SIGNATURE_SIZE), _EMPTY_SLOT)
        unfilled = np.flatnonzero(self.sizes)
        offset = segment_ids_from_sizes(self.sizes) * SIGNATURE_SIZE
        state = self.elements.copy()
        slot = ((state >> 32) * SIGNATURE_SIZE >> 32).astype(np.int16)
        stride = ((state & 0xFFFFFFFF) * (SIGNATURE_SIZE - 1) >> 32).astype(
            np.int16
        ) + 1
        for rank in range(SIGNATURE_SIZE):
            state += GOLDEN_GAMMA
            np.minimum.at(
                min_hashes.ravel(), offset + slot, mix64(state) >> 8 | rank << 56
            )
            has_empty_slots = min_hashes[unfilled].max(axis=1) == _EMPTY_SLOT
            if not has_empty_slots.any():
                break
            if not has_empty_slots.all():
                active = np.repeat(has_empty_slots, self.sizes[unfilled])
                offset = offset[active]
                state = state[active]
                slot = slot[active]
                stride = stride[active]
                unfilled = unfilled[has_empty_slots]
            slot += stride
            slot -= np.int16(SIGNATURE_SIZE) * (slot >= SIGNATURE_SIZE)
        return min_hashes.astype(np.uint8)
