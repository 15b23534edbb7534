"""Exact distributed ranks and running totals that avoid single-task bottlenecks.

A plain window sends a whole group to one task. Here the rows are range-partitioned by sort key
into slices, so a large group spans many slices. Each slice is processed independently and offset
by the totals of the preceding slices. Slices that are read twice are checkpointed, because their
boundaries are sampled and would change on recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from staycourse.cluster import (
    broadcast_if_small,
    has_at_most_rows,
    materialize,
    get_shuffle_partitions,
)

SortOrder = Sequence[Column | str]

# Up to this many rows across all groups, plain windows are cheaper than slicing.
WINDOW_ROWS = 100_000

_PIECE = ["_group", "_slice"]
# An approximate boundary is off by at most 1 / _BOUND_ACCURACY of the rows in a slice.
_BOUND_ACCURACY = 10


def fits_window(df_or_count: DataFrame | int) -> bool:
    """Return whether a materialized DataFrame or row count is small enough for a plain window."""
    return (
        has_at_most_rows(df_or_count, WINDOW_ROWS)
        if isinstance(df_or_count, DataFrame)
        else df_or_count <= WINDOW_ROWS
    )


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order: SortOrder,
    by: Sequence[str] = (),
    small: bool = False,
) -> DataFrame:
    """Add an inclusive running total ``<col>_upto`` and a ``<col>_total`` within each group.

    ``order`` must be unique within a group. ``small`` is the result of ``fits_window``.
    """
    if by and small:
        return _with_window_totals(df, value_cols, order, by)
    sliced_df = materialize(_slice_without_shuffle(df, order, by))
    subtotals_df = (
        sliced_df.groupBy(*_PIECE).sum(*value_cols).toDF(*_PIECE, *value_cols)
    )
    offsets_df = _with_window_totals(
        subtotals_df, value_cols, ["_slice"], ["_group"]
    ).selectExpr(
        *_PIECE,
        *[f"{name}_upto - {name} AS {name}_before" for name in value_cols],
        *[f"{name}_total" for name in value_cols],
    )
    running_window = _cumulative_window(["_task", *_PIECE], order)
    within_slice_df = _repartition_by_slice(sliced_df).withColumns(
        {f"{name}_upto": F.sum(name).over(running_window) for name in value_cols}
    )
    running_totals = {
        f"{name}_upto": F.expr(f"{name}_upto + {name}_before") for name in value_cols
    }
    totals_df = _with_offsets(within_slice_df, offsets_df, by).withColumns(
        running_totals
    )
    return totals_df.drop("_task", *_PIECE, *[f"{name}_before" for name in value_cols])


def count_ordered_pairs(
    df: DataFrame,
    first_col: str,
    second_col: str,
    order: SortOrder,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum two count columns per group and count their ordered ``pairs``.

    A pair is a ``first_col`` item that precedes a ``second_col`` item. Pairs within the same row
    count as half. The slices are read only once, so they need no checkpoint.
    """

    def aggregate_pairs(
        counts_df: DataFrame,
        order: SortOrder,
        group_cols: Sequence[str],
        row_pairs_expr: str,
        *extra_aggs: Column,
    ) -> DataFrame:
        preceding_count = F.sum(first_col).over(
            _cumulative_window(group_cols, order)
        ) - F.col(first_col)
        # Use doubles because the pair count overflows a bigint at a few billion records.
        sum_exprs = {
            first_col: first_col,
            second_col: second_col,
            "pairs": f"double(earlier) * {second_col} + {row_pairs_expr}",
        }
        totals = [F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()]
        return (
            counts_df.withColumn("earlier", preceding_count)
            .groupBy(*group_cols)
            .agg(*totals, *extra_aggs)
        )

    sliced_df = _repartition_by_slice(_slice_without_shuffle(df, order, by))
    per_slice_df = aggregate_pairs(
        sliced_df, order, ["_task", *by, "_slice"], f"{first_col} / 2 * {second_col}"
    )
    # Return the group key as an aggregate to block predicate pushdown from downstream joins. The
    # filtered rows would differ from those used for the boundaries and be computed twice.
    group_key = F.any_value(F.struct(*by)).alias("_group")
    per_group_df = aggregate_pairs(per_slice_df, ["_slice"], by, "pairs", group_key)
    return per_group_df.select("_group.*", first_col, second_col, "pairs")


def with_row_number(
    df: DataFrame,
    order: SortOrder,
    by: Sequence[str] = (),
    name: str = "position",
    small: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group as ``name``, along with ``group_size``.

    ``order`` must be unique within a group. Without grouping keys, rows are shuffled only once
    and the output is globally sorted. ``small`` is the result of ``fits_window``.
    """
    if by and small:
        counted_df = _with_window_totals(
            df.withColumn("_row", F.lit(1)), ["_row"], order, by
        )
        output_cols = {"group_size": F.col("_row_total"), name: F.col("_row_upto")}
        return counted_df.withColumns(output_cols).drop(
            "_row", "_row_upto", "_row_total"
        )
    sorted_df = _slice_by_range(df, order, by).sortWithinPartitions(*by, *order)
    sliced_df = materialize(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )
    return _number_sliced_rows(sliced_df, by, name)


def with_presorted_row_number(
    sorted_df: DataFrame, name: str = "position"
) -> DataFrame:
    """Number rows like ``with_row_number``, for a checkpoint that is already globally sorted."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return _number_sliced_rows(
        sorted_df.withColumns({"_group": F.lit(0), **position_cols}), (), name
    )


def _number_sliced_rows(
    sliced_df: DataFrame, by: Sequence[str], name: str
) -> DataFrame:
    slice_stats_df = sliced_df.groupBy(*_PIECE).agg(
        F.expr("count(*) AS rows"), F.expr("min(_row) AS first")
    )
    offsets_df = _with_window_totals(
        slice_stats_df, ["rows"], ["_slice"], ["_group"]
    ).selectExpr(
        *_PIECE, "rows_upto - rows + 1 - first AS _shift", "rows_total AS group_size"
    )
    numbered_df = _with_offsets(sliced_df, offsets_df, by).withColumn(
        name, F.expr("_row + _shift")
    )
    return numbered_df.drop(*_PIECE, "_row", "_shift")


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order_cols`` (nulls last).

    Spark keeps only each task's top row per key before the shuffle, so hot keys cause no skew.
    """
    latest_first_window = Window.partitionBy(*key).orderBy(
        *map(F.desc_nulls_last, order_cols)
    )
    numbered_df = df.withColumn("_age", F.row_number().over(latest_first_window))
    return numbered_df.filter(F.col("_age") == 1).drop("_age")


def report_rank(
    value_col: str, tiebreak_col: str, by: Sequence[str] = (), decimals: int | None = 12
) -> Column:
    """Return a 1-based descending rank for small reports (one row per feature, not per record).

    Values are rounded to ``decimals`` so that floating-point summation order cannot break ties.
    """
    sort_key = F.col(value_col) if decimals is None else F.round(value_col, decimals)
    return F.row_number().over(
        Window.partitionBy(*by).orderBy(sort_key.desc(), tiebreak_col)
    )


def with_bucket_index(
    df: DataFrame, edges_col: str, value_col: str, max_edges: int, name: str
) -> DataFrame:
    """Add the number of bucket edges below ``value_col`` as ``name``, using binary search.

    ``edges_col`` must be an ascending array of at most ``max_edges`` elements.
    """
    bucket_index = F.col(name)
    bucketed_df = df.withColumn(name, F.lit(0))
    for step in (2**bit for bit in reversed(range(max_edges.bit_length()))):
        is_above_edge = F.get(edges_col, bucket_index + (step - 1)) < F.col(value_col)
        bucketed_df = bucketed_df.withColumn(
            name, bucket_index + F.when(is_above_edge, step).otherwise(0)
        )
    return bucketed_df


def _group(by: Sequence[str]) -> Column:
    # Wrap the grouping keys in a struct to make joins on them null-safe.
    return F.struct(*by) if by else F.lit(0)


def _slice_by_range(df: DataFrame, order: SortOrder, by: Sequence[str]) -> DataFrame:
    partitioned_df = df.repartitionByRange(*by, *order)
    return partitioned_df.withColumns(
        {"_group": _group(by), "_slice": F.spark_partition_id()}
    )


def _slice_without_shuffle(
    df: DataFrame, order: SortOrder, by: Sequence[str]
) -> DataFrame:
    """Assign slices like ``_slice_by_range``, skipping the shuffle for one numeric sort key."""
    sort_key, *other_keys = order
    is_numeric = isinstance(sort_key, str) and isinstance(
        df.schema[sort_key].dataType, NumericType
    )
    if other_keys or not is_numeric:
        return _slice_by_range(df, order, by)
    num_slices = max(2, get_shuffle_partitions(df))
    # A single task merges the quantile sketches, so sample only one task's share of the rows.
    sampled_key = F.when(
        F.pmod(F.xxhash64(*df.columns), num_slices) == 0, F.col(sort_key)
    )
    quantiles = F.expr(
        f"array({', '.join(f'{edge / num_slices}D' for edge in range(1, num_slices))})"
    )
    edges = df.agg(
        F.percentile_approx(sampled_key, quantiles, _BOUND_ACCURACY * num_slices)
    ).scalar()
    with_edges_df = df.withColumns({"_group": _group(by), "_edges": edges})
    return with_bucket_index(
        with_edges_df, "_edges", sort_key, num_slices - 1, "_slice"
    ).drop("_edges")


def _cumulative_window(by: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_window_totals(
    df: DataFrame, value_cols: Sequence[str], order: SortOrder, by: Sequence[str]
) -> DataFrame:
    running_window = _cumulative_window(by, order)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = {name: F.sum(name) for name in value_cols}
    running_totals = {
        f"{name}_upto": expr.over(running_window) for name, expr in sum_exprs.items()
    }
    group_totals = {
        f"{name}_total": expr.over(full_window) for name, expr in sum_exprs.items()
    }
    return df.withColumns(running_totals | group_totals)


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    # A window's default hash partitioning would send several slices of a group to the same task.
    num_partitions = get_shuffle_partitions(sliced_df)
    partition_id = (
        F.pmod(F.hash("_group"), num_partitions) + F.col("_slice")
    ) % num_partitions
    return sliced_df.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )


def _with_offsets(
    sliced_df: DataFrame, offsets_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    if not by:
        # There is only one offset per slice, so broadcasting is safe.
        return sliced_df.join(F.broadcast(offsets_df), _PIECE)
    return sliced_df.join(broadcast_if_small(materialize(offsets_df)), _PIECE)
