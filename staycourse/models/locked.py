"""Load the locked forest, an externally trained model delivered as a table of trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.cluster import collect_at_most
from staycourse.functions.features import CATEGORICAL_PREFIX, NUMERIC_PREFIX
from staycourse.models.ensembles import (
    BROADCAST_NODES,
    NUMBERED_TREES,
    BroadcastTrees,
    TreeTable,
)
from staycourse.models.predictors import TreePredictor
from staycourse.models.risk_model import RiskModel
from staycourse.models.trees import LEAF, NODE, trees_to_arrow
from staycourse.operators.encoding import MAX_FEATURES, Feature, RawInputs
from staycourse.schema import PROBABILITY_COLUMNS, STUDENT_ROLES
from staycourse.shipping import ship_package


def load_locked_forest(
    forest_df: DataFrame, broadcast_nodes: int = BROADCAST_NODES
) -> RiskModel:
    """Build a model from ``tree_id`` and ``nodes``, rejecting forests that use forbidden columns.

    The trees read raw columns, without scaling or imputation. They are broadcast if they total at
    most ``broadcast_nodes`` nodes; otherwise they stay a DataFrame.
    """
    node_counts_df = (
        forest_df.select(F.inline("nodes")).groupBy("feature", "code").count()
    )
    node_counts = collect_at_most(
        node_counts_df, MAX_FEATURES, "features in the locked forest"
    )
    split_features = [
        (row.feature, row.code) for row in node_counts if row.feature is not None
    ]
    STUDENT_ROLES.require_model_inputs(column for column, _ in split_features)

    num_nodes = sum(row["count"] for row in node_counts)
    num_leaves = sum(row["count"] for row in node_counts if row.feature is None)
    # Every full binary tree has one more leaf than it has internal nodes.
    num_trees = 2 * num_leaves - num_nodes
    if not num_trees:
        raise ValueError("the locked forest has no trees")

    input_cols = STUDENT_ROLES.model_inputs
    if num_nodes <= broadcast_nodes:
        converted = _convert_batch(forest_df.toArrow().sort_by("tree_id"), input_cols)
        trees = BroadcastTrees(forest_df.sparkSession, pa.table(converted))
    else:
        trees = TreeTable(_convert_forest(forest_df, input_cols), num_trees)
    features = sorted(
        _feature(column, code, input_cols) for column, code in split_features
    )
    return RiskModel(
        RawInputs(list(input_cols)), features, TreePredictor(trees, num_trees)
    )


def _feature(column: str, code: int | None, input_cols: Sequence[str]) -> Feature:
    name = (
        NUMERIC_PREFIX + column
        if code is None
        else f"{CATEGORICAL_PREFIX}{column}_{code}"
    )
    return Feature(name, column, input_cols.index(column), code)


def _convert_forest(forest_df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_convert_batch(batch, input_cols) for batch in batches)

    ship_package(forest_df.sparkSession)
    return forest_df.mapInArrow(convert_batches, NUMBERED_TREES)


def _convert_batch(
    batch: pa.Table | pa.RecordBatch, input_cols: Sequence[str]
) -> pa.RecordBatch:
    trees = [_to_level_order(nodes.as_py(), input_cols) for nodes in batch["nodes"]]
    return trees_to_arrow(
        trees, tree_no=pa.array(batch["tree_id"].to_pylist(), pa.int64())
    )


def _to_level_order(nodes: list[dict], input_cols: Sequence[str]) -> np.ndarray:
    queue, converted = [nodes[0]], []
    for node in queue:
        if node["feature"] is None:
            split = (LEAF, False, 0.0, False)
            outputs = [node[name] for name in PROBABILITY_COLUMNS]
        else:
            is_categorical = node["code"] is not None
            split_value = node["code"] if is_categorical else node["threshold"]
            split = (
                input_cols.index(node["feature"]),
                is_categorical,
                split_value,
                not node["null_left"],
            )
            outputs = [0.0] * len(PROBABILITY_COLUMNS)
            queue += [nodes[node["left_child"]], nodes[node["right_child"]]]
        converted.append((*split, node["cover"], 0.0, *outputs))
    return np.array(converted, NODE)
