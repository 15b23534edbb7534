import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staycourse.operators.frames import (
    compute_fingerprint,
    skew_join_with_key_counts,
    skew_join,
    create_literal_df,
)
from staycourse.operators.ordering import (
    get_latest_per_key,
    count_ordered_pairs,
    with_row_number,
    with_running_totals,
)
from staycourse.operators.quantiles import compute_quantiles, value_counts
from tests.helpers import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with half its rows on one key, some null keys and many tied scores."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 50 END AS team",
        "pmod(hash(id), 9) AS score",
        "pmod(hash(id, 1), 5) AS amount",
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbers_match_window_function(rows, by):
    order = [F.desc("score"), "id"]
    window = Window.partitionBy(*by)
    expected_df = rows.withColumn("group_size", F.count("*").over(window)).withColumn(
        "position", F.row_number().over(window.orderBy(*order)).cast("long")
    )
    assert_same_rows(with_row_number(rows, order, by), expected_df)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_window_function(rows, as_if_large, by):
    order = [F.desc("score"), "id"]
    window = Window.partitionBy(*by)
    expected_df = rows.withColumn(
        "amount_upto", F.sum("amount").over(window.orderBy(*order))
    )
    expected_df = expected_df.withColumn("amount_total", F.sum("amount").over(window))
    assert_same_rows(with_running_totals(rows, ["amount"], order, by), expected_df)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_ordered_pair_counts_match_window_function(rows, by):
    order = [F.desc("score"), "id"]
    running_total = F.sum("amount").over(Window.partitionBy(*by).orderBy(*order))
    expected_df = (
        rows.withColumn("pairs", (running_total - F.col("amount") / 2) * F.col("score"))
        .groupBy(*by)
        .agg(*[F.sum(name).alias(name) for name in ("amount", "score", "pairs")])
    )
    assert_same_rows(
        count_ordered_pairs(rows, "amount", "score", order, by), expected_df
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_totals_and_pair_counts_are_exact_for_tightly_clustered_sort_key(
    rows, as_if_large, by
):
    edge_cases = "array(NULL, double('NaN'), double('inf'), double('-inf'), 0D, 1e300)"
    rows = rows.selectExpr(
        "*", f"IF(id < 6, get({edge_cases}, int(id)), 0.3 + id * 1e-15) AS value"
    )
    window = Window.partitionBy(*by)
    expected_df = rows.withColumn(
        "amount_upto", F.sum("amount").over(window.orderBy("value"))
    )
    expected_df = expected_df.withColumn("amount_total", F.sum("amount").over(window))
    assert_same_rows(
        with_running_totals(rows, ["amount"], ["value"], by).drop("value"),
        expected_df.drop("value"),
    )
    sum_exprs = {
        "amount": "amount",
        "score": "score",
        "pairs": "(amount_upto - amount / 2) * score",
    }
    pairs_df = expected_df.groupBy(*by).agg(
        *[F.expr(f"sum({sum_exprs[name]}) AS {name}") for name in sum_exprs]
    )
    assert_same_rows(
        count_ordered_pairs(rows, "amount", "score", ["value"], by), pairs_df
    )


def test_running_totals_avoid_partition_skew_for_clustered_values(rows):
    clustered_df = rows.selectExpr(
        "amount", "IF(id = 0, -1e300, 0.3 + id * 1e-15) AS value"
    )
    totals_df = with_running_totals(clustered_df, ["amount"], ["value"])
    row_partitions = totals_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert row_partitions["task"].value_counts(normalize=True).max() < 0.25


def test_small_input_row_numbers_match_distributed_result(rows):
    distributed_df = with_row_number(rows, ["score", "id"], ["team"])
    assert_same_rows(
        with_row_number(rows, ["score", "id"], ["team"], small=True), distributed_df
    )


@pytest.mark.parametrize("listed", ["team < 40", "team > 0"])
def test_skew_join_distributes_matched_and_unmatched_hot_keys(
    rows, as_if_large, listed
):
    lookup_df = rows.where(listed).selectExpr("team", "team + 1 AS label").distinct()
    joined_df = skew_join_with_key_counts(rows, lookup_df, ["team"])
    assert_same_rows(
        joined_df, rows.join(lookup_df, "team", "left").select(*joined_df.columns)
    )
    row_partitions = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert row_partitions.query("team == 0")["task"].nunique() > 2


def test_skew_join_distributes_hot_key_when_lookup_is_too_large_to_broadcast(
    rows, as_if_large
):
    lookup_df = rows.where("team < 40").groupBy("team").agg(F.count("*").alias("uses"))
    joined_df = skew_join(rows, lookup_df, ["team"], "uses", lookup_df.count())
    assert_same_rows(
        joined_df, rows.join(lookup_df, "team", "left").select(*joined_df.columns)
    )
    row_partitions = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert row_partitions.query("team == 0")["task"].nunique() > 2


def test_skewed_group_is_ranked_across_multiple_partitions(rows):
    ranked_df = with_row_number(rows, ["score", "id"], ["team"]).where("team = 0")
    assert ranked_df.select(F.spark_partition_id()).distinct().count() > 2


def test_empty_input_returns_empty_output(rows):
    assert with_row_number(rows.limit(0), ["id"]).isEmpty()
    assert with_running_totals(rows.limit(0), ["amount"], ["id"]).isEmpty()


def assert_quantiles_match_numpy(spark, values):
    df = create_literal_df(spark, [[None], *values[:, None].tolist()], "x double")
    probabilities = {
        f"q{idx}": q for idx, q in enumerate([0.0, 0.05, 0.25, 0.3, 0.5, 0.95, 1.0])
    }
    n, *actual = compute_quantiles(value_counts(df, ["x"]), probabilities).first()
    assert n == len(values)
    assert actual == pytest.approx(
        np.quantile(values, list(probabilities.values())), rel=1e-14, abs=1e-15
    )


@pytest.mark.parametrize("size", [1, 2, 5, 400])
def test_quantiles_interpolate_like_numpy(spark, size):
    assert_quantiles_match_numpy(
        spark, np.random.default_rng(size).normal(size=size).round(1)
    )


def test_quantiles_are_exact_for_clustered_and_extreme_values(spark, as_if_large):
    rng = np.random.default_rng(0)
    clustered = 5 + 1e-9 * rng.random(700)
    near_zero = rng.uniform(-0.02, 0.02, 1500)
    assert_quantiles_match_numpy(
        spark, np.r_[clustered, near_zero, np.zeros(300), -1e300, 1e300]
    )


def test_latest_per_key_treats_null_as_oldest(spark):
    versions = [(1, None, 9), (1, 5, 1), (1, 5, 2), (2, None, 3), (2, None, 4)]
    df = create_literal_df(spark, versions, "key int, at int, id int")
    latest_df = get_latest_per_key(df, ["key"], ["at", "id"])
    assert sorted(latest_df.collect()) == [(1, 5, 2), (2, None, 4)]


def test_fingerprint_depends_on_content_not_partitioning(spark, rows):
    assert compute_fingerprint(rows) == compute_fingerprint(rows.repartition(3))
    assert compute_fingerprint(rows) != compute_fingerprint(
        rows.withColumn("amount", F.col("amount") + 1)
    )
    df, swapped_df = (
        create_literal_df(spark, [row], "a int, b int")
        for row in [(1, None), (None, 1)]
    )
    assert compute_fingerprint(df) != compute_fingerprint(swapped_df)
