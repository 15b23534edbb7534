"""Multiclass histogram-based gradient boosting with leaf-wise tree growth.

MLlib's boosted classifier is binary only and does not regularise leaf values. A model here needs
about 20,000 sequential splits, so a Spark pass per split would be dominated by overhead. Instead,
each hyperparameter configuration and fold runs as one task over the size-limited training sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staycourse import policy
from staycourse.models.ensembles import BroadcastTrees
from staycourse.models.predictors import TreePredictor
from staycourse.models.training_set import TrainingSet, TreeSample
from staycourse.models.trees import OUTPUTS, TREE_SCHEMA, allocate_nodes, trees_to_arrow
from staycourse.operators.encoding import Feature
from staycourse.operators.matrices import DictionaryEncodedArray, log_softmax

# Gradients are quantised to multiples of this value so their sums and differences are exact.
_GRADIENT_UNIT = 2.0**-24

# Maximum number of distinct bin combinations in a feature bundle.
_MAX_BUNDLE_BINS = 1024


@dataclass(frozen=True)
class BoostingLearner:
    """Class-balanced gradient-boosted trees with no depth limit.

    Numeric inputs with more than ``max_bins`` distinct values are binned at ``max_bins`` quantiles.
    A ``check_share`` fraction of the records is held out for validation. Training stops early when
    the mean validation log loss improves by less than ``tolerance`` over ``patience`` rounds.
    """

    shares_passes: ClassVar[bool] = True

    learning_rate: float = 0.05
    max_leaves: int = 31
    max_rounds: int = 250
    max_bins: int = 255
    l2_penalty: float = 1.0
    min_leaf_curvature: float = 3.0
    check_share: float = 0.1
    patience: int = 10
    tolerance: float = 1e-4
    seed: int = policy.SEED

    @staticmethod
    def fit_all(
        training: TrainingSet,
        configs: Sequence[tuple[BoostingLearner, Sequence[Feature]]],
    ) -> list[TreePredictor]:
        """Train one model per configuration in parallel, each with early stopping."""
        spark = training.records.sparkSession
        class_weights = training.class_weights
        sample = training.tree_sample

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for model_id in batch["id"].to_pylist():
                    trees = _fit_boosted_trees(
                        *configs[model_id], sample.value, class_weights
                    )
                    yield trees_to_arrow(trees, model=pa.repeat(model_id, len(trees)))

        # Safe to collect: a model has at most max_rounds x 3 trees of under 2 x max_leaves nodes.
        model_ids = spark.range(len(configs), numPartitions=len(configs))
        all_trees = model_ids.mapInArrow(
            fit_partition, f"model long, {TREE_SCHEMA}"
        ).toArrow()
        models = (
            all_trees.filter(pc.field("model") == model_id)
            for model_id in range(len(configs))
        )
        return [
            TreePredictor(BroadcastTrees(spark, model.drop_columns("model")))
            for model in models
        ]


def _fit_boosted_trees(
    params: BoostingLearner,
    features: Sequence[Feature],
    sample: TreeSample,
    class_weights: np.ndarray,
) -> list[np.ndarray]:
    grower = _LeafwiseGrower(params, sample, features)
    weights = class_weights[sample.label]
    is_holdout = (
        np.random.default_rng(params.seed).random(len(weights)) < params.check_share
    )
    one_hot = sample.label == np.arange(len(OUTPUTS))[:, None]
    scores = np.zeros(one_hot.shape)
    trees = []
    losses = []
    for _ in range(params.max_rounds):
        log_p = log_softmax(scores)
        if is_holdout.any():
            losses.append(
                -np.average((log_p * one_hot).sum(axis=0), weights=weights * is_holdout)
            )
        earlier = losses[: -params.patience]
        recent = losses[-params.patience :]
        if earlier and min(recent) > min(earlier) - params.tolerance:
            break
        # Pack gradient (real) and hessian (imaginary) into a complex number to sum both at once.
        p = np.exp(log_p)
        gradients = (p - one_hot + 1j * (p * (1 - p))) * (
            weights * ~is_holdout / _GRADIENT_UNIT
        )
        trees += map(grower.grow, np.rint(gradients) * _GRADIENT_UNIT, scores, OUTPUTS)
    return trees


@dataclass(eq=False)
class _Node:
    """A tree node with its row indices, gradient/hessian histogram and totals, and best split."""

    rows: np.ndarray
    histogram: np.ndarray
    total: complex
    bin: int
    gain: float
    children: tuple[_Node, ...] = ()


class _FeatureBundles:
    """Binned records, with low-cardinality inputs bundled to share a single histogram update.

    Each distinct combination of bins within a bundle is a joint bin (``kind`` in attribute names).
    """

    def __init__(self, columns: np.ndarray, n_bins: int) -> None:
        bundles: list[tuple[list[int], DictionaryEncodedArray]] = []
        encoded_columns = [DictionaryEncodedArray.of(column) for column in columns]
        for col_idx, encoded in sorted(
            enumerate(encoded_columns), key=lambda item: -len(item[1].values)
        ):
            for bundle_idx, (members, joint_bins) in enumerate(bundles):
                pair_codes = (
                    joint_bins.places.astype(np.intp) * len(encoded.values)
                    + encoded.places
                )
                if (
                    len((merged := DictionaryEncodedArray.of(pair_codes)).values)
                    <= _MAX_BUNDLE_BINS
                ):
                    bundles[bundle_idx] = [*members, col_idx], merged
                    break
            else:
                bundles.append(([col_idx], encoded))

        self._bins = n_bins
        self._kinds = 0
        by_record = []
        bin_mappings = []
        for members, joint_bins in bundles:
            by_record.append(joint_bins.places.astype(np.intp) + self._kinds)
            joint_ids, first_rows = np.unique(by_record[-1], return_index=True)
            bin_mappings += [
                (joint_ids, columns[col_idx].take(first_rows).astype(np.intp))
                for col_idx in members
            ]
            self._kinds += len(joint_ids)
        self._by_record = np.column_stack(by_record).astype(
            np.min_scalar_type(self._kinds)
        )
        self._from_kind, self._to_bin = map(np.concatenate, zip(*bin_mappings))

    def histogram(self, rows: np.ndarray, gradients: np.ndarray) -> np.ndarray:
        """Sum the gradients of the given rows by bin."""
        by_joint_bin = np.zeros(self._kinds, complex)
        by_bin = np.zeros(self._bins, complex)
        # Process rows in chunks so the repeated gradients stay in the CPU cache.
        for start in range(0, len(rows), 2048):
            chunk = rows[start : start + 2048]
            joint_bins = self._by_record.take(chunk, axis=0).astype(np.intp)
            np.add.at(
                by_joint_bin,
                joint_bins.ravel(),
                gradients.take(chunk).repeat(joint_bins.shape[1]),
            )
        np.add.at(by_bin, self._to_bin, by_joint_bin.take(self._from_kind))
        return by_bin


class _LeafwiseGrower:
    """Grows regression trees by always splitting the leaf with the highest gain."""

    def __init__(
        self, params: BoostingLearner, sample: TreeSample, features: Sequence[Feature]
    ) -> None:
        used_inputs = sorted({feature.input_no for feature in features})
        bin_ends = np.flatnonzero(
            _bin_boundary_mask(sample, params.max_bins)
            & np.isin(sample.input, used_inputs)
        )
        self._settings = params
        cell_bins = bin_ends.searchsorted(np.arange(len(sample.input)))
        self._columns = cell_bins.astype(np.min_scalar_type(len(bin_ends))).take(
            sample.cells.T[used_inputs]
        )
        self._bundles = _FeatureBundles(self._columns, len(bin_ends))
        self._input = sample.input[bin_ends]
        self._is_code = sample.is_code[bin_ends]
        self._column = np.searchsorted(used_inputs, self._input)
        self._first_column = self._column.searchsorted(1)
        self._offered = sample.cell_features(features)[bin_ends] < len(features)
        value = sample.value[bin_ends]
        next_value = sample.value.take(bin_ends + 1, mode="clip")
        midpoint = (value + next_value) / 2
        self._cut = np.where(self._is_code | (midpoint >= next_value), value, midpoint)

    def grow(
        self, gradients: np.ndarray, scores: np.ndarray, output: str
    ) -> np.ndarray:
        """Grow a tree for one class and add its leaf values to ``scores`` in place."""
        params = self._settings
        all_rows = np.arange(len(gradients))
        root = self._node(all_rows, self._bundles.histogram(all_rows, gradients))
        leaves = [root]
        while len(leaves) < params.max_leaves:
            parent = max(leaves, key=lambda leaf: leaf.gain)
            if parent.gain <= 0:
                break
            parent.children = self._split(parent, gradients)
            leaves.remove(parent)
            leaves += parent.children

        in_level_order = [root]
        for node in in_level_order:
            in_level_order += node.children
        tree = allocate_nodes(len(in_level_order))
        for entry, node in zip(tree, in_level_order):
            gradient = node.total.real
            hessian = node.total.imag
            entry["cover"] = hessian + _GRADIENT_UNIT * len(node.rows)
            if node.children:
                entry["input"], entry["cut"] = (
                    self._input[node.bin],
                    self._cut[node.bin],
                )
                entry["is_code"] = self._is_code[node.bin]
            else:
                entry[output] = (
                    -params.learning_rate * gradient / (hessian + params.l2_penalty)
                )
                scores[node.rows] += entry[output]
        return tree

    def _split(self, parent: _Node, gradients: np.ndarray) -> tuple[_Node, ...]:
        """Split a node, scanning the smaller child and using histogram subtraction for the larger."""
        bins = self._columns[self._column[parent.bin]].take(parent.rows)
        goes_right = (
            bins == parent.bin if self._is_code[parent.bin] else bins > parent.bin
        )
        child_rows = parent.rows.compress(~goes_right), parent.rows.compress(goes_right)
        smaller = min(child_rows, key=len)
        smaller_hist = self._bundles.histogram(smaller, gradients)
        larger_hist = parent.histogram - smaller_hist
        return tuple(
            self._node(rows, smaller_hist if rows is smaller else larger_hist)
            for rows in child_rows
        )

    def _node(self, rows: np.ndarray, histogram: np.ndarray) -> _Node:
        # Each input's bins sum to the node total, so one cumulative sum covers all inputs.
        left = histogram.cumsum()
        total = left[self._first_column - 1]
        left = np.where(self._is_code, total - histogram, left - total * self._column)
        right = total - left
        allowed = np.minimum(left.imag, right.imag) >= self._settings.min_leaf_curvature
        split_scores = (allowed & self._offered) * (
            self._worth(left) + self._worth(right)
        )
        best_bin = int(split_scores.argmax())
        return _Node(
            rows,
            histogram,
            total,
            best_bin,
            split_scores[best_bin] - self._worth(total),
        )

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + self._settings.l2_penalty)


def _bin_boundary_mask(sample: TreeSample, max_bins: int) -> np.ndarray:
    """Mark upper bin edges: every value of categorical or low-cardinality inputs, else quantiles."""
    n_rows = len(sample.label)
    counts = np.bincount(sample.cells.ravel())
    cumulative = counts.cumsum()
    at_quantile = (
        cumulative * max_bins // n_rows > (cumulative - counts) * max_bins // n_rows
    )
    # A frequent value, such as "all units approved", does not share a bin with lower values.
    precedes_frequent = np.append(counts[1:] * max_bins >= n_rows, True)
    is_low_cardinality = np.bincount(sample.input)[sample.input] <= max_bins
    return sample.is_code | is_low_cardinality | at_quantile | precedes_frequent
