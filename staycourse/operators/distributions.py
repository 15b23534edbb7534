"""Distribution statistics for numeric columns: summaries, outliers, box plots, KDE and drift."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.cluster import materialize
from staycourse.functions.arithmetic import sum_where
from staycourse.operators.frames import (
    skew_join,
    unpivot_columns,
    reindex_report,
    union_all,
)
from staycourse.operators.ordering import fits_window, with_running_totals
from staycourse.operators.quantiles import (
    FIVE_NUMBER_QUANTILES,
    QUARTILES,
    compute_quantiles,
    value_counts,
)
from staycourse.schema import STUDENT_ROLES, ColumnRoles

# Fences lie this many IQRs beyond the quartiles; the tolerance absorbs floating-point error.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

_NEGLIGIBLE_DENSITY = 1e-12


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation and exact five-number summary per column."""
    counts, summary = _compute_five_number_summary(df, columns)
    # Centre the moments on the median to limit floating-point cancellation in the variance.
    sum_dev, sum_sq_dev = (f"sum(power(value - median, {k}) * rows)" for k in (1, 2))
    stddev = f"sqrt(try_divide(abs({sum_sq_dev} - power({sum_dev}, 2) / n), n - 1))"
    stats = (
        counts.join(F.broadcast(summary), "column_name")
        .groupBy(*summary.columns)
        .agg(F.expr(f"median + {sum_dev} / n AS mean"), F.expr(f"{stddev} AS std"))
    )
    return reindex_report(stats, "column_name", columns).selectExpr(
        "column_name AS feature",
        "coalesce(n, 0) AS n",
        "mean",
        "std",
        *FIVE_NUMBER_QUANTILES,
    )


def outlier_fences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for each column."""
    counts, summary = _compute_five_number_summary(df, columns)
    fences = summary.drop("n").withColumns(_fence_columns())
    outlier_count = sum_where(_is_outlier(F.col("value")), "rows")
    report = (
        counts.join(F.broadcast(fences), "column_name")
        .groupBy(*fences.columns)
        .agg(
            outlier_count.alias("flag_count"),
            (outlier_count / F.sum("rows")).alias("flag_share"),
        )
    )
    return reindex_report(report, "column_name", columns).fillna(0, ["flag_count"])


def approx_outlier_fences(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate IQR fences per group and column, with exact counts of their outliers.

    Only mergeable quantile sketches are shuffled, so groups can be of any size. Fences are
    materialized before counting because a different merge order can change the quantiles slightly.
    """
    accuracy = math.ceil(1 / rank_error)
    sketches = [
        f"named_struct('column_name', '{name}', 'n', count(`{name}`), 'minimum', min(`{name}`),"
        f" 'maximum', max(`{name}`), 'quartiles', percentile_approx(`{name}`,"
        f" array(0.25, 0.5, 0.75), {accuracy}))"
        for name in columns
    ]
    values = df.selectExpr(*by, *[f"double(`{name}`) AS `{name}`" for name in columns])
    quartile_cols = {
        name: F.col("quartiles")[i] for i, name in enumerate(["q1", "median", "q3"])
    }
    fences = materialize(
        values.groupBy(*by)
        .agg(F.expr(f"array({', '.join(sketches)}) AS sketches"))
        .selectExpr(*by, "inline(sketches)")
        .filter("n > 0")
        .withColumns(quartile_cols)
        .withColumns(_fence_columns())
        .drop("quartiles")
    )
    keys = [*by, "column_name"]
    long_df = unpivot_columns(values, columns, keep=by).dropna(subset="value")
    outlier_counts = (
        skew_join(long_df, fences, keys, "n")
        .filter(_is_outlier(F.col("value")))
        .groupBy(*keys)
        .agg(F.count("*").alias("flag_count"))
    )
    return fences.join(outlier_counts, keys, "left").fillna(0, ["flag_count"])


def box_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per column and group with non-null values."""
    keys = ["column_name", *by]
    counts = materialize(value_counts(df, columns, by).dropna(subset="value"))
    fences = materialize(
        compute_quantiles(counts, QUARTILES, keys).withColumns(_fence_columns())
    )
    is_outlier = _is_outlier(F.col("value"))
    inlier_value = F.when(~is_outlier, F.col("value"))
    return (
        skew_join(counts, fences, keys, "n")
        .groupBy(F.col("column_name").alias("feature"), *by)
        .agg(
            F.sum("rows").alias("n"),
            F.min(F.least(inlier_value, "q1")).alias("whisker_low"),
            *[F.max(name).alias(name) for name in ("q1", "median", "q3")],
            F.max(F.greatest(inlier_value, "q3")).alias("whisker_high"),
            sum_where(is_outlier, "rows").alias("outliers"),
        )
    )


def kernel_density(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    grid_size: int = 200,
    cut: float = 3.0,
) -> DataFrame:
    """Compute a Gaussian KDE per group on an evenly spaced grid, using Scott's bandwidth.

    The grid extends ``cut`` bandwidths beyond the data. The kernel is evaluated once per
    distinct value rather than per record. Groups with a single distinct value are omitted.
    """
    non_null = df.select(*by, F.col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    counts = non_null.groupBy(*by, "value").agg(F.count("*").alias("rows"))
    group_stats = materialize(
        non_null.groupBy(*by).agg(
            F.expr("count(*) AS n"),
            F.expr("stddev_samp(value) * power(count(*), -0.2) AS bandwidth"),
            F.expr("min(value) AS lowest"),
            F.expr("max(value) AS highest"),
        )
    )
    value = F.col("value")
    rows = F.col("rows")
    bandwidth = F.col("bandwidth")
    start = F.col("lowest") - cut * bandwidth
    end = F.col("highest") + cut * bandwidth
    distance = (F.col("grid_value") - value) / bandwidth
    kernel = F.exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    density = F.sum(kernel * rows) / F.sum(rows)
    return (
        skew_join(counts, group_stats, by, "n")
        .filter("highest > lowest")
        .withColumn("grid_index", F.explode(F.sequence(F.lit(1), F.lit(grid_size))))
        .withColumn(
            "grid_value",
            start + (end - start) * (F.col("grid_index") - 1) / (grid_size - 1),
        )
        .groupBy(*by, "grid_index")
        .agg(
            F.max("grid_value").alias("grid_value"),
            F.when(density < _NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density"),
            F.max(bandwidth).alias("bandwidth"),
        )
    )


def compute_feature_drift(
    train: DataFrame, holdout: DataFrame, roles: ColumnRoles = STUDENT_ROLES
) -> DataFrame:
    """Measure the distribution drift of each model input between the training and holdout sets.

    For a numeric input ``drift`` is the exact Kolmogorov-Smirnov distance; for a categorical one
    it is the largest absolute difference in the proportion of any category.
    """
    splits = {"train": train, "holdout": holdout}
    split_counts = union_all(
        value_counts(df, roles.model_inputs).withColumn("side", F.lit(split))
        for split, df in splits.items()
    )
    aggregates = []
    for split in splits:
        in_split = F.col("side") == split
        is_null = F.col("value").isNull()
        aggregates.append(sum_where(in_split & ~is_null, "rows").alias(split))
        aggregates.append(sum_where(in_split & is_null, "rows").alias(f"{split}_nulls"))
    counts = materialize(split_counts.groupBy("column_name", "value").agg(*aggregates))
    use_window = fits_window(counts)
    cumulative = with_running_totals(
        counts, list(splits), ["value"], ["column_name"], use_window
    )

    is_categorical = F.col("column_name").isin(*roles.categorical)

    def proportion(split: str) -> Column:
        count = F.when(is_categorical, F.col(split)).otherwise(F.col(f"{split}_upto"))
        return F.try_divide(count, f"{split}_total")

    def null_rate(split: str) -> Column:
        nulls = F.sum(f"{split}_nulls")
        return F.try_divide(nulls, nulls + F.sum(split)).alias(f"{split}_null_share")

    unseen_rate = F.try_divide(
        sum_where(F.col("train") == 0, "holdout"), F.sum("holdout")
    )
    drift = cumulative.groupBy("column_name").agg(
        *map(null_rate, splits),
        F.max(F.abs(proportion("train") - proportion("holdout"))).alias("drift"),
        F.when(is_categorical & (F.sum("train") > 0), unseen_rate).alias(
            "unseen_share"
        ),
    )
    kind = F.when(is_categorical, "categorical").otherwise("numeric")
    report = reindex_report(drift, "column_name", roles.model_inputs)
    return report.select("column_name", kind.alias("feature_kind"), *drift.columns[1:])


def _compute_five_number_summary(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized value counts and a five-number summary with one row per column."""
    counts = materialize(value_counts(df, columns))
    return counts, compute_quantiles(counts, FIVE_NUMBER_QUANTILES, ["column_name"])


def _fence_columns() -> dict[str, Column]:
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}


def _is_outlier(value: Column) -> Column:
    below = value < F.col("lower_fence") - FENCE_TOLERANCE
    return below | (value > F.col("upper_fence") + FENCE_TOLERANCE)
