import pickle

import numpy as np
import pyarrow as pa
import pytest

from staycourse.operators.encoding import Feature
from staycourse.operators.matrices import DesignMatrix, coalesce_batches


def make_random_design(num_rows, cardinalities, num_numeric):
    """Generate random inputs and their feature definitions.

    Level 0 of each categorical column has no one-hot feature, and the last level never occurs.
    """
    rng = np.random.default_rng(3)
    columns = [rng.integers(count, size=num_rows) for count in cardinalities]
    columns += [rng.normal(size=num_rows).round(1) for _ in range(num_numeric)]
    feature_specs = [
        (idx, level + 1)
        for idx, count in enumerate(cardinalities)
        for level in range(count)
    ]
    feature_specs += [(idx, None) for idx in range(len(cardinalities), len(columns))]
    features = sorted(
        Feature(f"{level}/{idx}", str(idx), idx, level) for idx, level in feature_specs
    )
    return np.column_stack(columns).astype(float), features


@pytest.mark.parametrize(
    ("records", "levels", "numbers"),
    [(900, [2, 3, 300, 2, 20, 30], 4), (1, [2, 5], 2), (50, [], 3), (50, [4, 200], 0)],
)
def test_design_matrix_operations_match_dense_one_hot_matrix(records, levels, numbers):
    inputs, features = make_random_design(records, levels, numbers)
    encoded = [
        inputs.T[idx] if level is None else inputs.T[idx] == level
        for *_, idx, level in features
    ]
    dense = np.array([*encoded, np.ones(records)])
    design = DesignMatrix(inputs, features)
    weights, coefficients = (
        np.random.default_rng(4).normal(size=(3, n)) for n in dense.T.shape
    )
    assert np.allclose(design.scores(coefficients), coefficients @ dense, rtol=1e-12)
    assert np.allclose(design.sums(weights), weights @ dense.T, rtol=1e-12)
    assert np.allclose(
        design.products(weights), dense * weights[:, None] @ dense.T, rtol=1e-12
    )


def test_serialized_design_matrix_is_much_smaller_than_inputs():
    inputs, features = make_random_design(10_000, [2, 3, 20, 30], 8)
    assert len(pickle.dumps(DesignMatrix(inputs, features))) < inputs.nbytes / 6


def test_coalesce_batches_preserves_rows_and_order():
    table = pa.table({"id": range(25)})
    batches = list(coalesce_batches(table.to_batches(4), 10))
    assert (
        list(map(len, batches)) == [12, 12, 1]
        and pa.Table.from_batches(batches) == table
    )
