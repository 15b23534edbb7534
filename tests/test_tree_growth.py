import numpy as np
import pytest

from staycourse.models import boosting, trees
from staycourse.models.training_set import TreeSample
from staycourse.models.trees import LEAF, TEST, right_split_mask
from staycourse.operators.encoding import Feature

WEIGHTS = np.array([1.1, 1.9, 0.6])


def make_random_sample(num_records, cardinalities, num_numeric):
    """Return a random sample with noisy input-derived labels, and its features (excluding level 0)."""
    rng = np.random.default_rng(5)
    columns = [
        rng.integers(num_levels, size=num_records) for num_levels in cardinalities
    ]
    columns += [
        rng.normal(size=num_records).round(decimals) for decimals in range(num_numeric)
    ]
    labels = (sum(columns) + rng.normal(size=num_records)).astype(int) % 3
    feature_specs = [
        (i, level)
        for i, num_levels in enumerate(cardinalities)
        for level in range(1, num_levels)
    ]
    feature_specs += [(i, None) for i in range(len(cardinalities), len(columns))]
    features = sorted(
        Feature(f"{level}/{i}", str(i), i, level) for i, level in feature_specs
    )
    return (
        TreeSample.of(
            np.column_stack(columns).astype(float), labels, len(cardinalities)
        ),
        features,
    )


def members_by_node(tree, columns):
    node_masks = [np.ones(columns.shape[1], bool)]
    for split, node_mask in zip(tree[TEST].tolist(), node_masks):
        if split[0] != LEAF:
            right_mask = right_split_mask(columns, *split)
            node_masks += [node_mask & ~right_mask, node_mask & right_mask]
    return node_masks


def test_low_cardinality_features_are_bundled_without_changing_histograms():
    sample, _ = make_random_sample(5000, [2, 3, 4, 5, 2000], 1)
    bundles = boosting._FeatureBundles(sample.cells.T, len(sample.value))
    row_indices = np.arange(0, 5000, 2)
    gradients = np.arange(5000) * (1 + 2j)
    expected = np.zeros(len(sample.value), complex)
    np.add.at(expected, sample.cells[row_indices], gradients[row_indices, None])
    assert np.array_equal(bundles.histogram(row_indices, gradients), expected)
    assert bundles._by_record.shape[1] == 2
