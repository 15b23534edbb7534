"""Exact quantiles that scale to high-cardinality data.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
pre-aggregates to value counts, which also removes skew from hot values. If many distinct values
remain, they are aggregated into narrow buckets, and only the buckets that contain a target
position are sorted by individual value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.cluster import broadcast_if_small, materialize
from staycourse.operators.frames import union_all
from staycourse.operators.ordering import fits_window, with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FIVE_NUMBER_QUANTILES = {"minimum": 0.0, **QUARTILES, "maximum": 1.0}

# Any non-decreasing function gives the same quantiles; a log scale suits values of any magnitude.
_BUCKET_SQL = "rint(signum(value) * log1p(abs(value)) * 2048)"


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    agg_exprs: Sequence[str] = ("count(*) AS rows",),
) -> DataFrame:
    """Count ``rows``, or evaluate custom ``agg_exprs``, per ``column_name`` and ``value``.

    Null is counted as a value. Grouping uses the column index, which is faster than the name.
    """
    values_sql = ", ".join(f"double(`{name}`)" for name in columns)
    names_sql = ", ".join(f"'{name}'" for name in columns)
    return (
        df.selectExpr("*", f"posexplode(array({values_sql})) AS (column_no, value)")
        .groupBy(*by, "column_no", "value")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            f"get(array({names_sql}), column_no) AS column_name", "* EXCEPT (column_no)"
        )
    )


def compute_quantiles(
    counts: DataFrame, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n`` and the named quantiles per group from materialized value counts.

    ``counts`` holds the number of ``rows`` per ``value``. Quantile q is interpolated linearly at
    position q(n - 1) of the n non-null values.
    """
    non_null_counts = counts.selectExpr(*by, "value", "nvl2(value, rows, 0) AS known")
    positions = [f"{q!r}D * (known_total - 1)" for q in quantiles.values()]
    aggs = [
        F.expr(f"{interpolated_quantile_sql(q)} AS {name}")
        for name, q in quantiles.items()
    ]
    cumulative_df = cumulative_counts_near(non_null_counts, positions, by)
    return cumulative_df.groupBy(*by).agg(F.expr("sum(known) AS n"), *aggs)


def cumulative_counts_near(
    counts: DataFrame, positions: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute running totals by ``value`` such that ``value_at`` is exact at ``positions``.

    ``counts`` should be materialized. Every column other than ``by`` and ``value`` is a count,
    with ``known`` counting the non-null values. ``positions`` are SQL expressions over the totals.
    Away from those positions, a row may represent a whole bucket of values.
    """
    count_cols = [name for name in counts.columns if name not in (*by, "value")]

    def add_totals(df: DataFrame, is_small: bool) -> DataFrame:
        return with_running_totals(df, count_cols, ["value"], by, is_small)

    if fits_window(counts):
        return add_totals(counts, is_small=True)
    bucketed_df = counts.selectExpr("*", f"{_BUCKET_SQL} AS band")
    keys = [*by, "band"]
    sums = [F.expr(f"sum({name}) AS {name}") for name in count_cols]
    buckets = materialize(
        bucketed_df.groupBy(*keys).agg(F.expr("max(value) AS value"), *sums)
    )
    in_bucket_sql = "position -> position BETWEEN known_upto - known - 1 AND known_upto"
    is_target = F.expr(
        f"known > 0 AND exists(array({', '.join(positions)}), {in_bucket_sql})"
    )
    flagged_df = materialize(
        add_totals(buckets, fits_window(buckets)).withColumn("wanted", is_target)
    )

    target_buckets = flagged_df.filter("wanted").select(*keys)
    detail_df = bucketed_df.join(broadcast_if_small(target_buckets), keys, "left_semi")
    coarse_df = flagged_df.filter("NOT wanted")
    reduced_df = materialize(
        union_all(df.select(*counts.columns) for df in (detail_df, coarse_df))
    )
    return add_totals(reduced_df, fits_window(reduced_df))


def value_at(position: str) -> str:
    """Build a SQL aggregate over cumulative counts for the value at a 0-based sorted position."""
    return f"min(value) FILTER (WHERE known_upto > {position})"


def interpolated_quantile_sql(
    q: float, size: str = "known_total", lookup: Callable[[str], str] = value_at
) -> str:
    """Build a SQL aggregate that interpolates sorted values at position q(size - 1).

    ``lookup`` returns the SQL for the value at a given position.
    """
    position = f"({q!r}D * ({size} - 1))"
    lower = lookup(f"floor({position})")
    upper = lookup(f"ceil({position})")
    interpolated = (
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )
    return f"IF({lower} = {upper}, {lower}, {interpolated})"
