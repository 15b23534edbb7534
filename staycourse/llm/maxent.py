"""A hashed maximum-entropy language model with a hierarchical softmax.

Words are predicted through nested classes (Goodman, 2001). Each level is a softmax over ``CHOICES``
subclasses, so a token costs a few small softmaxes instead of one over the vocabulary. The logits at
each level are the subclass log frequencies plus one weight row per context feature. Rows are
indexed by hashing the feature and class (Mikolov et al., 2011), so the model has a fixed size.
Classes are split into subclasses of roughly equal probability mass until each word is a leaf, so
the context predicts the word itself: common words take one or two levels, rare words more. With
all weights at zero, this reduces to the unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from staycourse.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges

CHOICES = 16
# Lookback distances of each context feature: bigram, trigram and skip-gram.
FEATURES = ((1,), (1, 2), (2,))

# A row's learning rate is 1 / (PRECISION + CURVATURE * update count), where PRECISION comes from a
# Gaussian prior and CURVATURE is the precision added per update.
PRECISION = 8.0
CURVATURE = 0.15

_BATCH_TOKENS = 2048
_MAX_WEIGHT = 8.0


class _SoftmaxLevel(NamedTuple):
    """Targets and predicted probabilities for one softmax level of a batch of tokens."""

    tokens: np.ndarray
    rows: np.ndarray
    taken: np.ndarray
    chances: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A word class hierarchy and hashed weights, with an equal number of rows per feature.

    Class 0 is the root and contains all words. A word or class has the position ``CHOICES * c + i``
    if it is child ``i`` of class ``c``.
    """

    word_places: np.ndarray
    class_places: np.ndarray
    # Indexed by class and subclass; -inf for empty subclasses.
    log_priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, levels: int, hash_bits: int) -> MaxEnt:
        """Build a unigram model from positive word frequencies.

        The first ``levels`` levels group adjacent words; deeper levels group by similar frequency.
        """
        words = np.arange(len(frequencies))
        class_ids = np.zeros(len(frequencies), int)
        word_positions = np.empty_like(words)
        class_positions = [[-1]]
        priors = []
        while len(words):
            if len(priors) == levels:
                words = words[np.lexsort([-frequencies[words], class_ids])]
            offset = sum(map(len, priors))
            sizes = np.bincount(class_ids)
            probs = (
                frequencies[words]
                / np.bincount(class_ids, frequencies[words])[class_ids]
            )
            midpoints = probs.cumsum() - probs / 2 - class_ids
            mass_bins = (midpoints * CHOICES).astype(int).clip(0, CHOICES - 1)
            positions = CHOICES * class_ids + np.where(
                sizes[class_ids] > CHOICES, mass_bins, concat_ranges(0, sizes)
            )
            priors.append(np.bincount(positions, probs, CHOICES * len(sizes)))
            word_positions[words] = offset + positions
            needs_split = np.bincount(positions)[positions] > 1
            split_positions, class_ids = np.unique(
                positions[needs_split], return_inverse=True
            )
            class_positions.append(offset + split_positions)
            words = words[needs_split]
        with np.errstate(divide="ignore"):
            log_priors = (
                np.log(np.concatenate(priors)).astype(np.float32).reshape(-1, CHOICES)
            )
        weights = np.zeros((len(FEATURES) << hash_bits, CHOICES), np.float32)
        return cls(word_positions, np.concatenate(class_positions), log_priors, weights)

    def log10_chances(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each token's conditional log10 probability. ``sizes`` holds the text lengths."""
        log_probs = np.zeros(len(tokens))
        for batch in self._batches(tokens, sizes):
            log_probs[batch.tokens] += np.log10(
                batch.chances.take(batch.taken).clip(1e-37, 1)
            )
        return log_probs

    def descend(
        self, tokens: np.ndarray, sizes: np.ndarray, update_counts: np.ndarray
    ) -> None:
        """Run mini-batch gradient descent, incrementing the per-row ``update_counts`` in place."""
        # View the weights as complex numbers to update two per addition.
        columns = self.weights.view(np.complex64).T
        for batch in self._batches(tokens, sizes):
            gradients = batch.chances
            gradients.ravel()[batch.taken] -= 1
            for rows in batch.rows:
                prev_counts = update_counts.take(rows)
                np.add.at(update_counts, rows, 1)
                # Updates in a batch use the same weights, so cap their combined step size at 1.
                steps = -1 / (
                    PRECISION
                    + CURVATURE * prev_counts
                    + (update_counts.take(rows) - prev_counts)
                )
                delta = (gradients * steps.astype(np.float32)[:, None]).view(
                    np.complex64
                )
                for column, column_delta in zip(columns, delta.T):
                    np.add.at(column, rows, column_delta)
        self.weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=self.weights)

    def evidence_against(
        self, baseline: MaxEnt, update_counts: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return each row's precision-weighted delta from ``baseline``, then its update count.

        The results can be summed across tasks.
        """
        precision = PRECISION + CURVATURE * update_counts[rows, None]
        delta = (self.weights[rows] - baseline.weights[rows]) * precision
        return np.column_stack([delta, update_counts[rows]]).astype(np.float32)

    def updated(self, updates: np.ndarray) -> MaxEnt:
        """Return a new model with the summed updates of all tasks applied.

        In effect, deltas are added for rarely updated rows and averaged for frequent ones.
        """
        delta = updates[:, :-1] / (PRECISION + CURVATURE * updates[:, -1:])
        weights = (self.weights + delta).clip(-_MAX_WEIGHT, _MAX_WEIGHT)
        return replace(self, weights=weights.astype(np.float32))

    def _batches(
        self, tokens: np.ndarray, sizes: np.ndarray
    ) -> Iterator[_SoftmaxLevel]:
        rows_per_feature = len(self.weights) // len(FEATURES)
        history = _build_history(tokens, sizes)
        offsets = rows_per_feature * np.arange(len(FEATURES))[:, None]
        ones = np.ones(CHOICES, np.float32)
        for start in range(0, len(tokens), _BATCH_TOKENS):
            indices = np.arange(start, min(start + _BATCH_TOKENS, len(tokens)))
            contexts = _hash_contexts(history.take(indices, 1))
            positions = self.word_places.take(tokens[indices])
            while len(indices):
                classes = positions // CHOICES
                hashes = contexts + mix64(classes.astype(np.uint64))
                rows = (hashes.view(np.int64) & (rows_per_feature - 1)) + offsets
                probs = self.log_priors.take(classes, axis=0)
                for feature_rows in rows:
                    probs += self.weights.take(feature_rows, axis=0)
                np.exp(probs, out=probs)
                probs /= (probs @ ones)[:, None]
                targets = CHOICES * (np.arange(len(classes)) - classes) + positions
                yield _SoftmaxLevel(indices, rows, targets, probs)
                non_root = np.flatnonzero(classes)
                indices = indices.take(non_root)
                contexts = contexts.take(non_root, 1)
                positions = self.class_places.take(classes.take(non_root))


def _build_history(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return lagged tokens: row d - 1 holds the 1-based id at lag d, or 0 before a text starts."""
    history = np.zeros((max(map(max, FEATURES)), len(tokens)), np.uint32)
    positions = concat_ranges(0, sizes)
    for distance, row in enumerate(history, start=1):
        row[distance:] = (tokens[:-distance] + 1) * (positions[distance:] >= distance)
    return history


def _hash_contexts(history: np.ndarray) -> np.ndarray:
    contexts = np.ones((len(FEATURES), history.shape[1]), np.uint64)
    for context, distances in zip(contexts, FEATURES):
        for distance in distances:
            context *= GOLDEN_GAMMA
            context += history[distance - 1]
    return mix64(contexts)
