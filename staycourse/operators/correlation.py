"""Spearman rank correlation with pairwise deletion of missing values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.cluster import materialize, can_broadcast
from staycourse.operators.frames import skew_join, create_literal_df
from staycourse.operators.ordering import fits_window, with_running_totals


def spearman(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's ``rho`` and the ``pair_rows`` count for every ordered pair of columns.

    Each pair is ranked over the rows where both values are non-null, so a value has one rank per
    paired column. Ranks are computed on distinct values and joined back to the rows, which takes
    two scans regardless of the number of pairs.
    """
    indices = range(len(columns))
    values = df.selectExpr(
        *[f"double(`{name}`) AS value_{a}" for a, name in enumerate(columns)]
    )
    ranks = materialize(_centred_ranks(values, indices))

    sum_squares = (
        ranks.selectExpr("a", "posexplode(arrays_zip(counts, ranks)) AS (b, tie)")
        .groupBy("a", "b")
        .agg(
            F.sum("tie.counts").alias("pair_rows"),
            F.expr("sum(tie.counts * tie.ranks * tie.ranks)").alias("squares"),
        )
    )
    transposed = sum_squares.selectExpr(
        "b AS a", "a AS b", "squares AS partner_squares"
    )
    pairs = create_literal_df(
        df.sparkSession,
        [(a, b, columns[a], columns[b]) for a in indices for b in indices],
        "a int, b int, column_a string, column_b string",
    )
    for pair_stats in (sum_squares, transposed, _rank_products(values, ranks, indices)):
        pairs = pairs.join(F.broadcast(pair_stats), ["a", "b"], "left")
    return pairs.selectExpr(
        "column_a",
        "column_b",
        "coalesce(pair_rows, 0) AS pair_rows",
        "try_divide(IF(a = b, squares, products), sqrt(squares * partner_squares)) AS rho",
    )


def _centred_ranks(values: DataFrame, indices: range) -> DataFrame:
    """Return the count and centred average rank of each value of column ``a`` per paired column."""
    count_cols = [f"with_{b}" for b in indices]
    long_df = values.select(
        "*", F.posexplode(F.array(*values.columns)).alias("a", "value")
    )
    counts = materialize(
        long_df.filter(F.col("value").isNotNull())
        .groupBy("a", "value")
        .agg(*[F.expr(f"count(value_{b}) AS {count_cols[b]}") for b in indices])
    )
    centred = ", ".join(
        f"{name}_upto - ({name} + {name}_total) / 2" for name in count_cols
    )
    return with_running_totals(
        counts, count_cols, ["value"], ["a"], fits_window(counts)
    ).selectExpr(
        "a",
        "value",
        f"array({', '.join(count_cols)}) AS counts",
        f"array({centred}) AS ranks",
    )


def _rank_products(values: DataFrame, ranks: DataFrame, indices: range) -> DataFrame:
    """Sum the product of the two ranks over all rows for each pair of columns."""
    cardinalities = Counter(dict(ranks.groupBy("a").count().collect()))
    broadcastable = [a for a in indices if can_broadcast(cardinalities[a])]
    # Materialize the small lookups separately so that reading them does not scan the large ones.
    small_ranks = (
        ranks
        if broadcastable == list(indices)
        else materialize(ranks.filter(F.col("a").isin(broadcastable)))
    )
    # Columns that need a shuffle join come first, while the rows are still narrow.
    for a in sorted(indices, key=lambda column: -cardinalities[column]):
        projection = [
            f"value AS value_{a}",
            f"ranks AS ranks_{a}",
            f"counts[{a}] AS uses_{a}",
        ]
        lookup = (
            (small_ranks if a in broadcastable else ranks)
            .filter(f"a = {a}")
            .selectExpr(*projection)
        )
        values = skew_join(
            values, lookup, [f"value_{a}"], f"uses_{a}", cardinalities[a]
        )
    rank_cols_sql = ", ".join(f"ranks_{a}" for a in indices)
    sums_sql = ", ".join(f"sum(get(own, {b}) * get(ranks_{b}, a))" for b in indices)
    return (
        values.selectExpr("*", f"posexplode(array({rank_cols_sql})) AS (a, own)")
        .groupBy("a")
        .agg(F.expr(f"array({sums_sql}) AS sums"))
        .selectExpr("a", "posexplode(sums) AS (b, products)")
    )
