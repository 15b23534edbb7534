import numpy as np
import pytest

from staycourse.models import trees
from staycourse.models.trees import (
    OUTPUTS,
    allocate_nodes,
    leaf_outputs,
    varied_outputs,
)


@pytest.mark.parametrize("values", [1, 254, 255, 256, 65_535, 65_536])
@pytest.mark.parametrize("is_code", [False, True])
def test_rank_dtype_does_not_overflow_at_any_cardinality(monkeypatch, values, is_code):
    monkeypatch.setattr(trees, "SMALL_TREE", 0)
    tree = allocate_nodes(3)
    feature_values = np.arange(values, dtype=float)
    tree["input"][0], tree["is_code"][0], tree[OUTPUTS[0]][2] = 0, is_code, 1
    for split_value in (-1, 0, values // 2, values - 1, values, np.nan):
        tree["cut"][0] = split_value
        right_mask = (
            feature_values == split_value if is_code else feature_values > split_value
        )
        assert np.array_equal(
            leaf_outputs(tree, feature_values[None])[:, 0], right_mask
        )
