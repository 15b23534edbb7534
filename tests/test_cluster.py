from pathlib import Path
from urllib.parse import urlparse

import pytest

from staycourse import cluster


@pytest.mark.parametrize(("rows", "fits"), [(0, True), (10, True), (11, False)])
def test_has_at_most_rows_counts_across_partitions(spark, rows, fits):
    assert (
        cluster.has_at_most_rows(cluster.materialize(spark.range(0, rows, 1, 6)), 10)
        == fits
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(cluster.SizeLimitExceededError, match="more than 3 years"):
        cluster.collect_at_most(spark.range(4), 3, "years")


def test_materialize_checkpoints_to_shared_dir_and_prevents_recomputation(spark):
    shared_dir = Path(urlparse(cluster.get_shared_dir(spark)).path)
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    materialized_df = cluster.materialize(
        spark.range(5).selectExpr("reflect('java.lang.Math', 'random')")
    )
    assert set(shared_dir.rglob("rdd-*")) - existing_checkpoints
    assert materialized_df.collect() == materialized_df.select("*").collect()


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        cluster.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_once_memoizes_across_concurrent_calls(spark):
    calls = []

    @cluster.once
    def count_rows(num_rows):
        calls.append(num_rows)
        return spark.range(num_rows).count()

    assert cluster.map_concurrently(spark, count_rows, [3, 3, 5, 3]) == [3, 3, 5, 3]
    assert sorted(calls) == [3, 5]
