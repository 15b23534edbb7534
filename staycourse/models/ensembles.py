"""Distributed inference for tree ensembles.

A small ensemble is broadcast. A fully grown forest has millions of nodes, so it stays a DataFrame.
Its trees are serialized and split into groups, and every record is replicated once per group: a
task holds one tree group in memory and streams one shard of records through it. Small inputs use
many groups to keep all cores busy; large inputs use few to limit shuffle volume. If the input is
large and a saved forest is small enough once serialized, the serialized trees are broadcast
instead, which avoids replicating and shuffling the records.

Both ensemble types sum a per-tree function over their trees. The ``inputs`` array column is
replaced by the ``totals`` array column; the remaining columns must uniquely identify a row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from staycourse.cluster import (
    BATCH_BYTES,
    BATCH_SETTING,
    BUSY_ROWS,
    repartition_if_small,
    get_parallelism,
    set_default_conf,
)
from staycourse.models.shapley import Players, shapley_values
from staycourse.models.trees import (
    OUTPUTS,
    TREE_SCHEMA,
    FeatureMatrix,
    leaf_outputs,
    pack_tree,
    trees_from_arrow,
    unpack_tree,
    varied_outputs,
)
from staycourse.operators.matrices import (
    coalesce_batches,
    matrix_from_arrow,
    matrix_to_arrow,
)
from staycourse.shipping import ship_package
from staycourse.sources.outputs import OutputFolder

# An ensemble of up to this many nodes (about 50 bytes each) may be broadcast.
BROADCAST_NODES = 500_000

# A saved forest of up to this many nodes may be broadcast serialized (about 6 bytes per node).
PACKED_NODES = 25_000_000

NUMBERED_TREES = f"tree_no long, {TREE_SCHEMA}"

# Task sizing: maximum trees, approximate total records, and records held in memory at once.
TREES_PER_TASK = 150
RECORDS_PER_TASK = 500_000
_RECORDS_AT_ONCE = 50_000

TreeFunction = Callable[[np.ndarray, FeatureMatrix], np.ndarray]


class _Ensemble:
    def outputs(self, encoded_df: DataFrame) -> DataFrame:
        """Sum each record's leaf outputs across all trees."""
        return self._add_up(encoded_df, leaf_outputs, len(OUTPUTS))

    def varied_outputs(
        self, encoded_df: DataFrame, grids: Mapping[int, np.ndarray]
    ) -> DataFrame:
        """Compute ``outputs`` at every grid value of the given inputs, concatenated per record."""
        width = len(OUTPUTS) * sum(map(len, grids.values()))
        return self._add_up(encoded_df, partial(varied_outputs, grids=grids), width)

    def contributions(self, encoded_df: DataFrame, players: Players) -> DataFrame:
        """Return each record's summed Shapley values, followed by the expected output."""
        tree_fn = partial(shapley_values, players=players)
        return self._add_up(encoded_df, tree_fn, len(players) + 1, with_cover=True)

    def _add_up(
        self,
        encoded_df: DataFrame,
        tree_fn: TreeFunction,
        width: int,
        with_cover: bool = False,
    ) -> DataFrame:
        raise NotImplementedError


class BroadcastTrees(_Ensemble):
    """Trees broadcast to every executor. Inference needs no shuffle and supports streaming."""

    def __init__(self, spark: SparkSession, trees: pa.Table) -> None:
        ship_package(spark)
        self._table = trees
        self._shared = spark.sparkContext.broadcast(list(trees_from_arrow(trees)))

    def save(self, folder: OutputFolder) -> dict:
        """Write the trees and return the metadata that ``load_trees`` needs."""
        indexed = self._table.append_column(
            "position", pa.array(range(len(self._table)), "int32")
        )
        folder.write_table("trees", folder.spark.createDataFrame(indexed))
        return {"layout": "broadcast"}

    def _add_up(
        self,
        encoded_df: DataFrame,
        tree_fn: TreeFunction,
        width: int,
        with_cover: bool = False,
    ) -> DataFrame:
        broadcast_trees = self._shared

        def apply_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _append_totals(batch, broadcast_trees.value, tree_fn, width)

        return encoded_df.mapInArrow(apply_trees, _totals_schema(encoded_df))


@dataclass(frozen=True)
class TreeTable(_Ensemble):
    """A DataFrame of ``count`` trees, one per row. ``nodes`` is a saved forest's node count."""

    trees: DataFrame
    count: int
    nodes: int | None = None

    def save(self, folder: OutputFolder) -> dict:
        """Write the trees and return the metadata that ``load_trees`` needs."""
        (num_nodes,) = (
            folder.write_table("trees", self.trees)
            .selectExpr("sum(size(input))")
            .first()
        )
        return {"layout": "table", "count": self.count, "nodes": num_nodes}

    def broadcast(self) -> BroadcastTrees:
        """Collect the trees and broadcast them to every executor. Only for small forests."""
        sorted_trees = self.trees.toArrow().sort_by("tree_no")
        return BroadcastTrees(
            self.trees.sparkSession, sorted_trees.drop_columns("tree_no")
        )

    def _add_up(
        self,
        encoded_df: DataFrame,
        tree_fn: TreeFunction,
        width: int,
        with_cover: bool = False,
    ) -> DataFrame:
        ship_package(encoded_df.sparkSession)
        set_default_conf(encoded_df.sparkSession, BATCH_SETTING, BATCH_BYTES)
        size = encoded_df.count()
        can_broadcast = self.nodes is not None and self.nodes <= PACKED_NODES
        if can_broadcast and size >= _RECORDS_AT_ONCE and not with_cover:
            return self._in_place(
                repartition_if_small(encoded_df, size), tree_fn, width
            )
        return self._in_groves(encoded_df, size, tree_fn, width, with_cover)

    def _in_place(
        self, encoded_df: DataFrame, tree_fn: TreeFunction, width: int
    ) -> DataFrame:
        broadcast_trees = self._shared

        def apply_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, _RECORDS_AT_ONCE):
                yield _append_totals(
                    chunk, map(unpack_tree, broadcast_trees.value), tree_fn, width
                )

        return encoded_df.mapInArrow(apply_trees, _totals_schema(encoded_df))

    @cached_property
    def _shared(self) -> Broadcast[list[bytes]]:
        packed = self._packed(with_cover=False).toArrow().sort_by("_no")
        return self.trees.sparkSession.sparkContext.broadcast(
            packed["_tree"].to_pylist()
        )

    def _in_groves(
        self,
        encoded_df: DataFrame,
        size: int,
        tree_fn: TreeFunction,
        width: int,
        with_cover: bool,
    ) -> DataFrame:
        key_cols = encoded_df.drop("inputs").columns
        num_groups, num_shards = _plan_tiles(
            self.count, size, get_parallelism(encoded_df)
        )

        def apply_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree_group = []

            def iter_record_batches() -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    tree_group.extend(packed := batch["_tree"].drop_null().to_pylist())
                    yield batch.select([*key_cols, "inputs"])[len(packed) :]

            for chunk in coalesce_batches(
                filter(len, iter_record_batches()), _RECORDS_AT_ONCE
            ):
                yield _append_totals(
                    chunk, map(unpack_tree, tree_group), tree_fn, width
                )

        shard_expr = f"pmod(xxhash64({', '.join(key_cols)}), {num_shards})"
        records_df = _replicate_rows(
            encoded_df, num_groups, f"copy + {num_groups} * {shard_expr}"
        )
        trees_df = _replicate_rows(
            self._packed(with_cover),
            num_shards,
            f"pmod(_no, {num_groups}) + {num_groups} * copy",
        )
        # These partitions are small but compute-heavy, so avoid coalescing and hash collisions.
        partitioned_df = records_df.unionByName(trees_df, True).repartitionById(
            num_groups * num_shards, "_task"
        )
        trees_first_df = partitioned_df.sortWithinPartitions(
            F.asc_nulls_last("_no")
        ).drop("_task", "_no")
        partial_sums_df = trees_first_df.mapInArrow(
            apply_trees, _totals_schema(trees_first_df.drop("_tree"))
        )
        sum_exprs = ", ".join(f"sum(totals[{index}])" for index in range(width))
        return partial_sums_df.groupBy(*key_cols).agg(
            F.expr(f"array({sum_exprs}) AS totals")
        )

    def _packed(self, with_cover: bool) -> DataFrame:
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                trees = [
                    pack_tree(tree, with_cover)
                    for tree in trees_from_arrow(pa.table(batch))
                ]
                yield pa.record_batch(
                    {"_no": batch["tree_no"], "_tree": pa.array(trees, "binary")}
                )

        return self.trees.mapInArrow(pack_batches, "_no long, _tree binary")


def load_trees(folder: OutputFolder, metadata: dict) -> BroadcastTrees | TreeTable:
    """Load an ensemble written by ``save``, broadcasting it if it is small enough."""
    trees_df = folder.read_table("trees")
    if metadata["layout"] == "broadcast":
        sorted_trees = trees_df.toArrow().sort_by("position")
        return BroadcastTrees(folder.spark, sorted_trees.drop_columns("position"))
    table = TreeTable(trees_df, metadata["count"], metadata["nodes"])
    return table.broadcast() if metadata["nodes"] <= BROADCAST_NODES else table


def _plan_tiles(trees: int, records: int, cores: int) -> tuple[int, int]:
    """Return tree group and record shard counts that bound task size and leave few cores idle."""
    min_shards = max(1, math.ceil(records / RECORDS_PER_TASK))
    full_batch_shards = max(min_shards, records // _RECORDS_AT_ONCE)
    num_groups = min(
        trees, max(math.ceil(trees / TREES_PER_TASK), cores // full_batch_shards)
    )
    shards_to_fill_cores = (
        math.ceil(num_groups * min_shards / cores) * cores // num_groups
    )
    return num_groups, max(min_shards, min(shards_to_fill_cores, records // BUSY_ROWS))


def _replicate_rows(df: DataFrame, count: int, task_expr: str) -> DataFrame:
    """Replicate each row ``count`` times, deriving ``_task`` from the replica index ``copy``."""
    replicated_df = df.selectExpr("*", f"explode(sequence(0, {count - 1})) AS copy")
    return replicated_df.withColumn("_task", F.expr(f"int({task_expr})")).drop("copy")


def _append_totals(
    batch, trees: Iterable[np.ndarray], tree_fn: TreeFunction, width: int
):
    totals = np.zeros((batch.num_rows, width))
    if batch.num_rows:
        feature_matrix = FeatureMatrix(matrix_from_arrow(batch["inputs"]).T.copy())
        for tree in trees:
            totals += tree_fn(tree, feature_matrix)
    return batch.append_column("totals", matrix_to_arrow(totals)).drop_columns("inputs")


def _totals_schema(encoded_df: DataFrame) -> StructType:
    key_fields = [field for field in encoded_df.schema if field.name != "inputs"]
    return StructType([*key_fields, StructField("totals", ArrayType(DoubleType()))])
