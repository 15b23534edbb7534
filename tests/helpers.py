"""Test helpers for comparing results, querying DuckDB and building small input directories."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse import cluster
from staycourse.operators import frames, ordering
from staycourse.settings import CONF_PREFIX
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import SCHEMAS, table_path

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])
SMALL_DATA_DIR = str(DATA_ROOT / "sf0.001")
MEDIUM_DATA_DIR = str(DATA_ROOT / "sf0.01")


def query_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(query).to_arrow_table()


def load(name: str, data_dir: str = SMALL_DATA_DIR) -> pa.Table:
    """Read a raw input table from Parquet."""
    return pq.read_table(table_path(data_dir, name))


def make_data_dir(
    data_dir: Path, **tables: pa.Table | pd.DataFrame | Iterable[dict]
) -> str:
    """Write the given tables to a data directory, using the small dataset for all others."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        default_table = load(name)
        table = tables.get(name, default_table)
        if isinstance(table, pd.DataFrame):
            table = pa.Table.from_pandas(
                table, default_table.schema, preserve_index=False
            )
        elif not isinstance(table, pa.Table):
            table = pa.Table.from_pylist(list(table), default_table.schema)
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


@contextmanager
def size_checks_failing(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths by disabling broadcasts and single-partition sorts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cluster, "BROADCAST_ROWS", 0)
        patch.setattr(ordering, "WINDOW_ROWS", 0)
        patch.setattr(frames, "COMMON_KEYS", 3)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def fit_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a library setting in the Spark conf."""
    spark.conf.set(CONF_PREFIX + name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(CONF_PREFIX + name)


def get_failed_checks(report_df: DataFrame) -> set[str]:
    """Return the names of a report's failed checks."""
    return {row.check_name for row in report_df.where("NOT passed").collect()}


def replace_where(
    df: DataFrame, column: str, condition: str, value: object
) -> DataFrame:
    """Set ``column`` to ``value`` in rows that match the SQL ``condition``."""
    return df.withColumn(
        column, F.when(F.expr(condition), value).otherwise(F.col(column))
    )


@contextmanager
def damaged(output: OutputFolder, table: str, *change: object) -> Iterator[None]:
    """Corrupt an output table using ``replace_where`` and restore it on exit."""
    original_df = cluster.materialize(output.read_table(table))
    output.write_table(table, replace_where(original_df, *change))
    try:
        yield
    finally:
        output.write_table(table, original_df)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatched = [
            name for name in row if not _values_match(row[name], expected_row[name])
        ]
        assert not mismatched, f"{mismatched} differ: {row} is not {expected_row}"


def pairwise_roc_auc(scores, is_positive) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive)
    return float(
        np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() / 2 + 0.5
    )


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        exact_key = [
            repr(value) for value in row.values() if not isinstance(value, float | list)
        ]
        return exact_key, [
            round(value, 6) for value in row.values() if isinstance(value, float)
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
