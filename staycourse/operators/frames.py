"""DataFrame reshaping and join helpers shared by the operators."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycourse.cluster import materialize, can_broadcast

# A key is hot if it covers over 1 / COMMON_KEYS of all rows, so fewer keys than this can be hot.
COMMON_KEYS = 20_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small literal DataFrame with accurate size statistics and no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_report(report_df: DataFrame) -> DataFrame:
    """Materialize a small report (one row per feature, group or case, not per record).

    The result has a single partition, so ranking, grouping or comparing it needs no shuffle.
    """
    return create_literal_df(
        report_df.sparkSession, report_df.collect(), report_df.schema.toDDL()
    ).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    kind: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a ``value`` of type ``kind``, keeping nulls."""
    cast_exprs = [f"CAST(`{name}` AS {kind}) AS `{name}`" for name in columns]
    projected_df = df.selectExpr(*[f"`{name}`" for name in keep], *cast_exprs)
    return projected_df.unpivot(list(keep), None, "column_name", "value")


def attach_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row summary to every row."""
    summary_struct = summary_df.select(F.struct(*summary_df.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    count_col: str,
    rows: int | None = None,
) -> DataFrame:
    """Left-join a materialized lookup table to a DataFrame with skewed join keys.

    A small lookup is broadcast in full. Otherwise only the hot keys, identified by ``count_col``,
    are broadcast and the rest use a shuffle join. ``rows`` is the lookup's row count, if known.
    """
    if can_broadcast(lookup_df if rows is None else rows):
        return df.join(F.broadcast(lookup_df), list(key), "left")
    value_cols = [name for name in lookup_df.columns if name not in key]
    hot_keys_df = lookup_df.where(
        F.col(count_col) > lookup_df.agg(F.sum(count_col) / COMMON_KEYS).scalar()
    )
    hot_lookup_df = hot_keys_df.select(*key, F.struct(*value_cols).alias("_common"))
    salted_lookup_df = lookup_df.select(
        *key, F.hash(*key).alias("_salt"), F.struct(*value_cols).alias("_rare")
    )
    # Salt already matched rows and null keys by partition ID so they do not skew the shuffle.
    needs_lookup = reduce(operator.and_, map(F.isnotnull, key), F.isnull("_common"))
    salt = F.when(needs_lookup, F.hash(*key)).otherwise(F.spark_partition_id())
    return (
        df.join(F.broadcast(hot_lookup_df), list(key), "left")
        .withColumn("_salt", salt)
        .join(salted_lookup_df, [*key, "_salt"], "left")
        .withColumn("_found", F.coalesce("_common", "_rare"))
        .select(*df.columns, "_found.*")
    )


def skew_join_with_key_counts(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run ``skew_join`` with a lookup table that has no key frequency column.

    Unless the lookup is small, a first pass counts all keys in ``df``, including unmatched ones.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(key), "left")
    counted_lookup_df = (
        df.groupBy(*key)
        .agg(F.count("*").alias("_uses"))
        .join(lookup_df, list(key), "left")
    )
    return skew_join(df, materialize(counted_lookup_df), key, "_uses").drop("_uses")


def reindex_report(df: DataFrame, key_col: str, names: Sequence[str]) -> DataFrame:
    """Return exactly the report rows listed in ``names``, filling missing ones with nulls."""
    index_df = create_literal_df(
        df.sparkSession, [[name] for name in names], f"{key_col} string"
    )
    return index_df.join(
        F.broadcast(df.where(F.col(key_col).isin(*names))), key_col, "left"
    )


def compute_fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order and partitioning."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    checksum_expr = f"sum(CAST(xxhash64({hash_args}) AS decimal(38, 0)))"
    row_count, checksum = df.selectExpr("count(*)", checksum_expr).first()
    return f"{row_count}-{int(checksum or 0) % 2**64:016x}"
