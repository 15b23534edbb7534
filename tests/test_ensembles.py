import re

import numpy as np
import pyarrow as pa
import pytest

from staycourse.models import ensembles
from staycourse.models.ensembles import NUMBERED_TREES, TreeTable
from staycourse.models.trees import (
    OUTPUTS,
    allocate_nodes,
    leaf_outputs,
    pack_tree,
    trees_to_arrow,
    unpack_tree,
)
from tests.helpers import assert_same_rows


def make_random_tree(seed, inner):
    rng = np.random.default_rng(seed)
    tree = allocate_nodes(2 * inner + 1)
    tree["input"][:inner], tree["cut"][:inner] = rng.integers(
        [2, 50], size=(inner, 2)
    ).T
    tree["is_code"][:inner], tree["null_right"][:inner] = rng.random((2, inner)) < 0.2
    tree["cover"], tree["gain"] = rng.random((2, len(tree)))
    for name in OUTPUTS:
        tree[name] = np.append(rng.random(inner), rng.integers(4, size=inner + 1) / 4)
    return tree


def test_packed_tree_is_compact_and_preserves_outputs():
    tree = make_random_tree(1, inner=5000)
    columns = np.random.default_rng(2).choice([*range(50), np.nan], (2, 1000))
    packed = pack_tree(tree, with_cover=False)
    assert len(packed) < tree.nbytes / 8
    assert np.array_equal(
        leaf_outputs(unpack_tree(packed), columns), leaf_outputs(tree, columns)
    )
    assert np.array_equal(
        unpack_tree(pack_tree(tree, with_cover=True))["cover"], tree["cover"]
    )


@pytest.fixture(scope="module")
def table(spark):
    trees = trees_to_arrow(
        [make_random_tree(seed, 7) for seed in range(20)], tree_no=pa.array(range(20))
    )
    return TreeTable(spark.createDataFrame(pa.table(trees), NUMBERED_TREES), 20)


def make_records(spark, count):
    return spark.range(count).selectExpr(
        "id", "array(double(id % 50), id % 47) AS inputs"
    )


@pytest.mark.parametrize("count", [0, 50_000])
def test_partitioned_scoring_matches_broadcast_scoring(
    spark, table, monkeypatch, count
):
    monkeypatch.setattr(ensembles, "TREES_PER_TASK", 7)
    monkeypatch.setattr(ensembles, "_RECORDS_AT_ONCE", 12_000)
    records_df = make_records(spark, count)
    assert_same_rows(table.outputs(records_df), table.broadcast().outputs(records_df))


def test_scoring_large_input_avoids_unnecessary_record_replication(
    spark, table, capsys
):
    table.outputs(make_records(spark, 20_000_000)).explain("extended")
    tree_replication_factor = 20_000_000 // ensembles.RECORDS_PER_TASK
    upper_bounds = re.findall(r"explode\(sequence\(0, (\d+)", capsys.readouterr().out)
    assert {int(bound) + 1 for bound in upper_bounds} == {1, tree_replication_factor}


def test_saved_forest_scores_large_input_without_shuffle(
    spark, table, output, monkeypatch, capsys
):
    monkeypatch.setattr(ensembles, "BROADCAST_NODES", 0)
    loaded_forest = ensembles.load_trees(output, table.save(output))

    def count_shuffles():
        loaded_forest.outputs(make_records(spark, 20_000_000)).explain()
        return capsys.readouterr().out.count("Exchange")

    records_df = make_records(spark, 60_000)
    assert_same_rows(loaded_forest.outputs(records_df), table.outputs(records_df))
    assert count_shuffles() == 0
    monkeypatch.setattr(ensembles, "PACKED_NODES", loaded_forest.nodes - 1)
    assert count_shuffles() == 2
