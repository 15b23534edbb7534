"""Data quality and profiling metrics for student records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.cluster import broadcast_if_small, materialize
from staycourse.functions.arithmetic import sum_columns, is_true, total, sum_where
from staycourse.functions.decisions import is_dropout
from staycourse.functions.features import format_code_label, is_labelled, lookup_value
from staycourse.functions.groups import SUBGROUP_LABELS
from staycourse.functions.quality import (
    BINARY_RULES,
    RANGE_RULES,
    ValidationRule,
    is_blank,
    missing_cells,
)
from staycourse.operators.frames import (
    create_literal_df,
    unpivot_columns,
    reindex_report,
)
from staycourse.operators.quantiles import value_counts
from staycourse.operators.records import filter_labelled, with_derived_columns
from staycourse.schema import (
    DERIVED_COLUMNS,
    OCCUPATION_COLUMNS,
    OUTCOMES,
    SOURCE_COLUMNS,
    STUDENT_ROLES,
    UNKNOWN_OCCUPATION_CODE,
    ColumnRoles,
)


def quality_counts(students: DataFrame) -> DataFrame:
    """Return a one-row summary of source size, missing values, duplicates and placeholder codes."""
    placeholder_counts = [
        F.count_if(F.col(name) == UNKNOWN_OCCUPATION_CODE).alias(
            f"{name}_{UNKNOWN_OCCUPATION_CODE}"
        )
        for name in OCCUPATION_COLUMNS
    ]
    source_df = students.select(*SOURCE_COLUMNS)
    return with_derived_columns(source_df).agg(
        F.count("*").alias("raw_rows"),
        F.lit(len(SOURCE_COLUMNS)).alias("raw_columns"),
        total(missing_cells(SOURCE_COLUMNS)).alias("missing_cells"),
        F.count_if(is_blank(F.col("outcome"))).alias("blank_cells"),
        F.lit(_count_duplicates(source_df)).cast("bigint").alias("exact_duplicates"),
        *placeholder_counts,
        F.count_if(~is_true(is_labelled())).alias("unlabelled_rows"),
        total(missing_cells(DERIVED_COLUMNS)).alias("derived_missing"),
    )


def _count_duplicates(df: DataFrame) -> int:
    """Count exact duplicate rows, excluding the first occurrence of each.

    Grouping by all columns would make each task hold all its full rows in memory. Instead, rows
    are first counted by hash, and only those with a repeated hash are compared on all columns.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*df.columns))
    dup_hashes = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates_df = hashed_df.join(broadcast_if_small(dup_hashes), "_hash", "left_semi")
    return (
        candidates_df.groupBy(*df.columns)
        .count()
        .agg(total(F.col("count") - 1))
        .first()[0]
    )


def count_rule_violations(
    students: DataFrame, rules: Sequence[ValidationRule] = BINARY_RULES + RANGE_RULES
) -> DataFrame:
    """Count checked records, nulls and violations for each rule in a single pass."""
    rule_structs = ", ".join(
        f"named_struct('column_name', '{rule.column_name}', 'rule_kind', '{rule.rule_kind}',"
        f" 'low', {rule.low}D, 'high', {rule.high}D, 'checked', count(*),"
        f" 'null_values', count_if(`{rule.column_name}` IS NULL),"
        f" 'violations', count_if({rule.broken_sql()}))"
        for rule in rules
    )
    return students.selectExpr(f"array({rule_structs}) AS rules").select(
        F.inline("rules")
    )


def profile_columns(
    records: DataFrame, columns: Sequence[str], roles: ColumnRoles = STUDENT_ROLES
) -> DataFrame:
    """Return each column's role, null count, distinct count and mode (smallest value on ties)."""
    role = lookup_value("column_name", {name: roles.role_of(name) for name in columns})
    not_null = F.col("value").isNotNull()
    profile_df = (
        value_counts(records, columns)
        .groupBy("column_name")
        .agg(
            sum_where(~not_null, "rows").alias("null_values"),
            F.count("value").alias("distinct_values"),
            F.min_by(
                "value", F.when(not_null, F.struct(-F.col("rows"), "value"))
            ).alias("top_value"),
            F.max(F.when(not_null, F.col("rows"))).alias("top_count"),
        )
    )
    reindexed_df = reindex_report(profile_df, "column_name", columns)
    return reindexed_df.fillna(
        0, ["null_values", "distinct_values", "top_count"]
    ).select(
        "column_name",
        role.alias("column_role"),
        F.col("column_name").isin(*roles.model_inputs).alias("is_model_input"),
        *profile_df.columns[1:],
        (F.col("distinct_values") <= 1).alias("is_constant"),
    )


def outcome_shares(records: DataFrame) -> DataFrame:
    """Return the count and share of each outcome, with the baseline recall of random outreach."""
    counts = records.agg(
        *[F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES]
    )
    outcome_structs = [
        F.struct(
            F.lit(name).alias("outcome"),
            F.lit(order).alias("outcome_order"),
            F.col(name).alias("students"),
            F.try_divide(name, sum_columns(OUTCOMES)).alias("share"),
            F.lit(policy.CAPACITY_PCT / 100).alias(
                f"random_recall_at_{policy.CAPACITY_PCT}pct"
            ),
        )
        for order, name in enumerate(OUTCOMES, start=1)
    ]
    return counts.select(F.inline(F.array(*outcome_structs)))


def dropout_rates_by_code(
    records: DataFrame, columns: Sequence[str], code_labels: DataFrame
) -> DataFrame:
    """Compute the observed dropout rate per column and label, merging codes that share a label.

    Records are aggregated by code before joining the labels, so frequent codes cause no skew.
    """
    long_df = unpivot_columns(
        filter_labelled(records), columns, keep=["outcome"], kind="int"
    )
    code_counts = (
        long_df.filter(F.col("value").isNotNull())
        .groupBy("column_name", F.col("value").alias("code"))
        .agg(F.count("*").alias("students"), F.count_if(is_dropout()).alias("dropouts"))
    )
    label = format_code_label(F.col("column_name"), F.col("code"), F.col("code_label"))
    return (
        code_counts.join(code_labels, ["column_name", "code"], "left")
        .groupBy(F.col("column_name").alias("feature"), label.alias("group_name"))
        .agg(
            F.count("*").alias("codes"),
            F.sum("students").alias("students"),
            F.sum("dropouts").alias("dropouts"),
        )
        .withColumn("dropout_rate", F.col("dropouts") / F.col("students"))
    )


def subgroup_rates(
    records: DataFrame, labels: Mapping[str, Mapping[int, str]] = SUBGROUP_LABELS
) -> DataFrame:
    """Compute the observed dropout rate for each subgroup of the columns in ``labels``."""
    labels_df = create_literal_df(
        records.sparkSession,
        [
            (column, *entry)
            for column, codes in labels.items()
            for entry in codes.items()
        ],
        "column_name string, code int, code_label string",
    )
    return dropout_rates_by_code(records, list(labels), labels_df).drop("codes")
