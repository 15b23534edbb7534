"""Partial dependence and individual conditional expectation (ICE) of the dropout probability."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycourse.cluster import materialize
from staycourse.operators.quantiles import compute_quantiles, value_counts
from staycourse.operators.sampling import sample_records

VARIED_FEATURES = ("progress_index", "approval_rate")
GRID_POINTS = 25
GRID_QUANTILES = {"low": 0.05, "high": 0.95}
NUM_ICE_CURVES = 60

GRID_POINT_COLUMNS = ("feature", "grid_index", "feature_value")

Grids = Mapping[str, Sequence[float]]

# A model's ``responses`` method, which returns ``p_dropout`` per ``record_id`` and grid point.
ResponseFn = Callable[[DataFrame, Grids], DataFrame]


def build_feature_grids(
    records: DataFrame, features: Sequence[str] = VARIED_FEATURES
) -> Grids:
    """Build an evenly spaced grid between each feature's ``GRID_QUANTILES``.

    A feature with no non-null values gets an empty grid.
    """
    bounds = compute_quantiles(
        materialize(value_counts(records, features)), GRID_QUANTILES, ["column_name"]
    )
    grids = {name: [] for name in features}
    for name, _, low, high in bounds.dropna().collect():
        grids[name] = np.linspace(low, high, GRID_POINTS).tolist()
    return grids


def average_curves(
    records: DataFrame, response_fn: ResponseFn, grids: Grids
) -> DataFrame:
    """Compute partial dependence: the mean probability over all records at each grid point."""
    feature_window = Window.partitionBy("feature")
    return (
        response_fn(records, grids)
        .groupBy(*GRID_POINT_COLUMNS)
        .agg(
            F.count("*").alias("records"), F.avg("p_dropout").alias("mean_probability")
        )
        .withColumn("curve_minimum", F.min("mean_probability").over(feature_window))
        .withColumn("curve_maximum", F.max("mean_probability").over(feature_window))
    )


def individual_curves(
    records: DataFrame,
    response_fn: ResponseFn,
    grids: Grids,
    num_curves: int = NUM_ICE_CURVES,
) -> DataFrame:
    """Compute ICE curves for a random sample of records."""
    curve_no = F.row_number().over(
        Window.partitionBy("feature", "grid_index").orderBy("record_id")
    )
    return response_fn(sample_records(records, num_curves), grids).select(
        "feature",
        curve_no.alias("curve_no"),
        "grid_index",
        "feature_value",
        "record_id",
        "p_dropout",
    )


def expand_over_grid(df: DataFrame, grids: Grids) -> DataFrame:
    """Explode each row over all grid points; ``point_no`` is a 0-based index across all grids."""
    points_sql = ", ".join(
        f"('{feature}', {index}, {value!r}D)"
        for feature, grid in grids.items()
        for index, value in enumerate(grid, start=1)
    )
    array_type = "array<struct<feature string, grid_index int, feature_value double>>"
    explode_sql = (
        f"posexplode(CAST(array({points_sql}) AS {array_type})) AS (point_no, point)"
    )
    return df.selectExpr("*", explode_sql).select(*df.columns, "point_no", "point.*")


def build_grid_variants(records: DataFrame, grids: Grids) -> DataFrame:
    """Replicate each record per grid point, setting that point's feature to the grid value."""
    overrides = {
        name: F.when(F.col("feature") == name, F.col("feature_value")).otherwise(
            F.col(name)
        )
        for name in grids
    }
    return expand_over_grid(records, grids).withColumns(overrides)
