"""Exact path-dependent Shapley values of one tree's dropout output, for a batch of records.

Each encoded feature is a player. A leaf's weight is a product over the players on its path. A
player in the coalition contributes 1 if the record satisfies its splits and 0 otherwise; any other
player contributes its cover fraction. If each player joins with probability t, a Shapley value is
the integral over t of the player's expected marginal contribution (Owen, 1972). The integrand is a
polynomial, so Gauss-Legendre quadrature with a few points is exact. A leaf's values depend only on
which players' splits the record fails, so they are computed once per mismatch bitmask and then
looked up (Yang, 2021).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

import numpy as np

from staycourse.models.trees import LEAF, OUTPUTS, TEST, FeatureMatrix, right_split_mask

Players = Mapping[tuple[int, int | None], int]


def shapley_values(
    tree: np.ndarray, columns: np.ndarray | FeatureMatrix, players: Players
) -> np.ndarray:
    """Return one row per record: a Shapley value per player, then the tree's expected output.

    ``players`` maps each (input index, category code) pair to a player index; the code is None for
    numeric splits.
    """
    splits, cover, output = (
        tree[fields].tolist() for fields in (TEST, "cover", OUTPUTS[0])
    )
    left_child = (2 * np.cumsum(tree["input"] != LEAF) - 1).tolist()
    result = np.zeros((len(players) + 1, columns.shape[1]))
    expected = 0.0

    # Each entry holds a node, the cover fraction of each player on its path, and a per-record
    # bitmask of the players whose splits the record fails.
    stack = [(0, {}, np.zeros(columns.shape[1], np.int64))]
    while stack:
        node, fractions, mismatch_masks = stack.pop()
        column, is_categorical, split_value, _ = splits[node]
        if column != LEAF:
            player = players[column, split_value if is_categorical else None]
            goes_right = right_split_mask(columns, *splits[node])
            bit = np.int64(1 << [*fractions, player].index(player))
            for child, mismatch in enumerate(
                (goes_right, ~goes_right), start=left_child[node]
            ):
                fraction = fractions.get(player, 1.0) * cover[child] / cover[node]
                stack.append(
                    (
                        child,
                        fractions | {player: fraction},
                        mismatch_masks | mismatch * bit,
                    )
                )
        elif output[node]:
            expected += output[node] * cover[node] / cover[0]
            patterns, pattern_indices = _patterns(mismatch_masks, len(fractions))
            values = output[node] * _leaf_shapley_values(
                np.array([*fractions.values()]), patterns
            )
            for player, pattern_values in zip(fractions, values):
                result[player] += pattern_values.take(pattern_indices)
    result[-1] = expected
    return result.T


def _patterns(
    mismatch_masks: np.ndarray, num_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit patterns to evaluate and each record's index into them."""
    if 2**num_bits <= len(mismatch_masks):
        return np.arange(2**num_bits), mismatch_masks
    return np.unique(mismatch_masks, return_inverse=True)


def _leaf_shapley_values(fractions: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Compute the Shapley value per player and bit pattern for a leaf whose output is 1."""
    t, weights = _quadrature_points(len(fractions) // 2 + 1)
    mismatch = (patterns >> np.arange(len(fractions))[:, None] & 1).astype(float)
    mismatch_factor = fractions[:, None] * (1 - t)
    match_factor = mismatch_factor + t
    path_ratio = np.exp(np.log(mismatch_factor / match_factor).T @ mismatch)
    weights = weights * match_factor.prod(axis=0)
    gain = (1 - fractions[:, None]) * weights / match_factor @ path_ratio
    loss = weights / (1 - t) @ path_ratio
    return gain - mismatch * (gain + loss)


@cache
def _quadrature_points(count: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss(count)
    return (points + 1) / 2, weights / 2
