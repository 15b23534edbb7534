"""Integrity checks on stored datasets, predictions and audit tables.

Checks report failures rather than raise. The ``*_offences`` and ``find_*_violations`` functions
list each ``record_id`` with the ``check_name`` it violates. Audit checks return one row per checked
item, with a boolean ``ok`` column.
"""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.cluster import map_concurrently
from staycourse.functions.arithmetic import sum_columns, is_true, safe_divide, sum_where
from staycourse.functions.decisions import (
    has_probabilities,
    is_alert,
    is_dropout,
    is_probability,
    outreach_capacity,
    thresholded_prediction,
)
from staycourse.functions.features import known_outcome
from staycourse.functions.groups import DIMENSIONS
from staycourse.operators import fairness
from staycourse.operators.attribution import ADDITIVITY_TOLERANCE
from staycourse.operators.frames import (
    attach_summary,
    create_literal_df,
    reindex_report,
    union_all,
)
from staycourse.operators.response import GRID_POINTS, VARIED_FEATURES
from staycourse.schema import OUTCOMES, PROBABILITY_COLUMNS, STUDENT_ROLES

logger = logging.getLogger(__name__)

# Exceptions that can be raised when reading a missing or corrupt table or document.
UNREADABLE = (
    OSError,
    ValueError,
    LookupError,
    TypeError,
    PySparkException,
    Py4JJavaError,
)

REPORT_SCHEMA = "check_name string, observed double, passed boolean"
_VERDICT_SCHEMA = "check_name string, checked long, failed long, passed boolean"

MAX_SHARE_DRIFT = 0.002
SUM_TOLERANCE = 1e-5

ID_CHECKS = ("repeated_ids", "shared_ids", "lost_ids")

# Non-blocking quality checks. A missed target is reported but is not an integrity failure.
QUALITY_TARGETS = (
    "train_share_drift",
    "test_share_drift",
    "dropout_recall",
    "dropout_precision",
    "capture_rate",
    "wide_generalization_gaps",
)

# Tolerance for reconciling aggregates recomputed from stored tables.
RECONCILED_WITHIN = 1e-9


class IntegrityError(RuntimeError):
    """Raised when stored results are incomplete or inconsistent."""


class CheckCounts(NamedTuple):
    """Counts of checked and failed items for one check."""

    checked: int
    failed: int


def require_intact(report: DataFrame) -> None:
    """Raise ``IntegrityError`` if any check other than a quality target failed."""
    failed = report.filter(
        ~F.col("passed") & ~F.col("check_name").isin(*QUALITY_TARGETS)
    )
    observed_by_check = {row.check_name: row.observed for row in failed.collect()}
    if observed_by_check:
        raise IntegrityError(f"failed checks: {observed_by_check}")


def report_from_counts(spark: SparkSession, **counts: int) -> DataFrame:
    """Build a report from precomputed violation counts. A check passes if its count is 0."""
    rows = [(name, float(count), count == 0) for name, count in counts.items()]
    return create_literal_df(spark, rows, REPORT_SCHEMA)


def combine_reports(
    spark: SparkSession, parts: Mapping[Sequence[str], Callable[[], DataFrame]]
) -> DataFrame:
    """Run reports concurrently and combine them. Unreadable input fails that report's checks."""

    def collect_report(names: Sequence[str]) -> list[Sequence]:
        try:
            return parts[names]().collect()
        except UNREADABLE as error:
            logger.warning("checks %s cannot read their input: %s", names, error)
            return [(name, None, False) for name in names]

    reports = map_concurrently(spark, collect_report, parts)
    return create_literal_df(
        spark, [row for report in reports for row in report], REPORT_SCHEMA
    )


def check_results_report(
    spark: SparkSession,
    verdicts: Mapping[str, Callable[[], DataFrame | Iterable[bool] | CheckCounts]],
    due: Mapping[str, int] | None = None,
) -> DataFrame:
    """Report ``checked`` and ``failed`` counts per check. Unreadable input fails all its items.

    ``due`` gives the expected item count for each check; by default the actual count is reported.
    """

    def run_check(name: str) -> tuple[str, int, int, bool]:
        try:
            checked, failed = count_check_results(verdicts[name]())
        except UNREADABLE as error:
            logger.warning("check %s cannot read its input: %s", name, error)
            checked = failed = max(1, due[name]) if due else 1
        return name, due[name] if due else checked, failed, failed == 0

    rows = map_concurrently(spark, run_check, verdicts)
    return create_literal_df(spark, rows, _VERDICT_SCHEMA)


def violation_report(violations: DataFrame, names: Sequence[str]) -> DataFrame:
    """Report the violation count for each named check. A check passes if its count is 0."""
    counts = [
        sum_where(F.col("check_name") == name, "offences").alias(name) for name in names
    ]
    return _to_report(violations.agg(*counts), F.col("observed") == 0)


def lost_records(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the source records whose id is missing from ``stored``.

    Spark greatly underestimates the size of the id column in a wide, compressed table and would
    broadcast millions of ids. A sort-merge join holds one partition at a time and can spill.
    """
    return source.join(
        stored.select("record_id").hint("merge"), "record_id", "left_anti"
    )


def find_split_violations(
    stored: Mapping[str, DataFrame], lost: DataFrame
) -> DataFrame:
    """Find ids duplicated within a dataset, shared across datasets, or present in ``lost``."""
    dataset_counts = [F.count_if(F.col("home") == name).alias(name) for name in stored]
    id_counts = (
        _union_datasets(stored, "record_id").groupBy("record_id").agg(*dataset_counts)
    )
    violations = _unpivot_violations(
        id_counts,
        repeated_ids=sum_columns(
            F.greatest(F.col(name) - 1, F.lit(0)) for name in stored
        ),
        shared_ids=sum_columns(F.signum(name) for name in stored) > 1,
    )
    return violations.unionByName(_unpivot_violations(lost, lost_ids=F.lit(True)))


def split_report(stored: Mapping[str, DataFrame], violations: DataFrame) -> DataFrame:
    """Combine the id, column and outcome drift checks into one report."""
    id_report = violation_report(violations, ID_CHECKS)
    return union_all(
        [
            id_report,
            column_report(violations.sparkSession, stored),
            drift_report(stored),
        ]
    )


def column_report(spark: SparkSession, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Count future columns present in any dataset and audit columns missing from any dataset."""
    column_sets = [set(df.columns) for df in stored.values()]
    return report_from_counts(
        spark,
        future_columns=len(set(STUDENT_ROLES.future) & set.union(*column_sets)),
        missing_audit_columns=len(
            set(STUDENT_ROLES.audit_only) - set.intersection(*column_sets)
        ),
    )


def drift_report(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Report each dataset's maximum deviation from the overall outcome distribution."""

    def max_drift(name: str) -> Column:
        indicators = [
            (F.col("outcome") == outcome).cast("double") for outcome in OUTCOMES
        ]
        diffs = [
            F.abs(F.avg(F.when(F.col("home") == name, x)) - F.avg(x))
            for x in indicators
        ]
        return F.greatest(*diffs).alias(f"{name}_share_drift")

    combined = _union_datasets(stored, "outcome")
    return _to_report(
        combined.agg(*map(max_drift, stored)), F.col("observed") < MAX_SHARE_DRIFT
    )


def selected_columns_match(df: DataFrame, names: Sequence[str]) -> bool:
    """Check that ``names`` are unique and the columns are exactly id, ``names``, then outcome."""
    return len(set(names)) == len(names) and df.columns == [
        "record_id",
        *names,
        "outcome",
    ]


def find_non_finite_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the rows where any of the named columns is null, NaN or infinite."""
    return df.filter(
        F.exists(F.array(*names), lambda value: ~is_true(F.abs(value) < math.inf))
    )


def probability_offences(scores: DataFrame) -> DataFrame:
    """Find rows whose probabilities are invalid, or are valid but do not sum to 1."""
    is_valid = is_true(has_probabilities())
    has_bad_sum = F.abs(sum_columns(PROBABILITY_COLUMNS) - 1) > SUM_TOLERANCE
    return _unpivot_violations(
        scores, bad_probabilities=~is_valid, bad_sums=is_valid & has_bad_sum
    )


def reconciliation_offences(scores: DataFrame, students: DataFrame) -> DataFrame:
    """Find scores without a student, students without a score, and mismatched outcomes."""

    def nest_outcome(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "record_id", F.struct(known_outcome().alias("outcome")).alias(alias)
        )

    return _unpivot_violations(
        nest_outcome(scores, "score").join(
            nest_outcome(students, "student"), "record_id", "full"
        ),
        unknown_records=F.isnull("student"),
        unscored_students=F.isnull("score"),
        outcome_mismatches=F.col("score.outcome") != F.col("student.outcome"),
    )


def find_decision_violations(predictions: DataFrame, threshold: float) -> DataFrame:
    """Find stored flags and predictions inconsistent with the stored ranks and probabilities."""
    with_row_count = attach_summary(
        predictions, predictions.agg(F.count("*").alias("rows"))
    )
    expected_flag = F.col("risk_rank") <= outreach_capacity("rows")
    expected_prediction = thresholded_prediction(threshold)
    return _unpivot_violations(
        with_row_count,
        wrong_flags=~is_true(F.col("top_risk_flag") == expected_flag),
        wrong_predictions=~is_true(
            F.col("thresholded_prediction") == expected_prediction
        ),
    )


def rank_report(ranked: DataFrame, rank_col: str = "risk_rank") -> DataFrame:
    """Report how many ranks from 1 to n are missing, where n is the row count."""
    with_row_count = attach_summary(ranked, ranked.agg(F.count("*").alias("rows")))
    in_range = F.when(F.col(rank_col).between(1, F.col("rows")), F.col(rank_col))
    missing = with_row_count.agg(
        (F.count("*") - F.count_distinct(in_range)).alias("missing_ranks")
    )
    return _to_report(missing, F.col("observed") == 0)


def compute_release_metrics(predictions: DataFrame, alert: Column) -> DataFrame:
    """Compute alert recall, alert precision and the stored flags' capture rate as one row."""
    dropout = is_dropout()
    true_positives = F.count_if(alert & dropout)
    dropouts = F.count_if(dropout)
    return predictions.agg(
        safe_divide(true_positives, dropouts).alias("dropout_recall"),
        safe_divide(true_positives, F.count_if(alert)).alias("dropout_precision"),
        safe_divide(F.count_if(F.col("top_risk_flag") & dropout), dropouts).alias(
            "capture_rate"
        ),
    )


def target_report(predictions: DataFrame, threshold: float) -> DataFrame:
    """Check the recall, precision and capture rate of stored predictions against their targets."""
    metrics = compute_release_metrics(predictions, is_alert(threshold))
    name = F.col("check_name")
    target = (
        F.when(name == "dropout_recall", policy.MIN_RECALL)
        .when(name == "dropout_precision", policy.MIN_PRECISION)
        .otherwise(policy.MIN_CAPTURE)
    )
    return _to_report(metrics, F.col("observed") >= target)


def check_additivity(
    shap_values: DataFrame, recomputed: DataFrame, features: int
) -> DataFrame:
    """Check that each record's SHAP values are complete and reconstruct its recomputed score.

    A non-finite value propagates to the sum, so it also fails the check.
    """
    shap_sums = shap_values.groupBy("record_id").agg(
        (F.sum("shap_value") + F.avg("expected_value")).alias("rebuilt"),
        F.count("shap_value").alias("values"),
    )
    is_additive = (
        F.abs(F.col("rebuilt") - F.col("dropout_score")) < ADDITIVITY_TOLERANCE
    )
    joined = recomputed.join(shap_sums, "record_id", "full")
    return _evaluate_check(joined, is_additive & (F.col("values") == features))


def curve_points(
    average: DataFrame, individual: DataFrame, num_curves: int
) -> DataFrame:
    """Check that each expected curve point occurs once and is in [0, 1]. Curve 0 is the average."""
    key_cols = ["feature", "grid_index", "curve_no"]
    stored = individual.select(*key_cols, "p_dropout").unionByName(
        average.selectExpr(
            *key_cols[:2], "0 AS curve_no", "mean_probability AS p_dropout"
        )
    )
    point_validity = stored.groupBy(*key_cols).agg(
        ((F.count("*") == 1) & is_probability(F.max("p_dropout"))).alias("valid")
    )
    expected_rows = [
        (feature, index, curve)
        for feature in VARIED_FEATURES
        for index in range(1, GRID_POINTS + 1)
        for curve in range(num_curves + 1)
    ]
    schema = "feature string, grid_index int, curve_no int"
    expected = create_literal_df(stored.sparkSession, expected_rows, schema)
    return _evaluate_check(
        expected.join(point_validity, key_cols, "left"), F.col("valid")
    )


def reconcile_rows(
    stored: DataFrame,
    recomputed: DataFrame,
    key: Sequence[str],
    tolerance: float = 1e-12,
) -> DataFrame:
    """Check that each key in either DataFrame is stored once and matches its recomputed values."""
    fields = [(name, dtype) for name, dtype in recomputed.dtypes if name not in key]
    row = F.struct(*[name for name, _ in fields])
    deduped = stored.groupBy(*key).agg(
        F.count("*").alias("copies"), F.max(row).alias("stored")
    )
    joined = deduped.join(
        recomputed.select(*key, row.alias("fresh")), list(key), "full"
    )

    def matches(name: str, dtype: str) -> Column:
        actual = F.col(f"stored.{name}")
        expected = F.col(f"fresh.{name}")
        if dtype == "double":
            return actual.eqNullSafe(expected) | (F.abs(actual - expected) <= tolerance)
        return actual.eqNullSafe(expected)

    in_both = (F.col("copies") == 1) & F.isnotnull("fresh")
    return _evaluate_check(
        joined, reduce(operator.and_, [matches(*field) for field in fields], in_both)
    )


def group_totals(metrics: DataFrame, expected_count: int) -> DataFrame:
    """Check that the group sizes in each dimension sum to the audited record count."""
    totals = metrics.groupBy("dimension").agg(F.sum("n").alias("n"))
    reindexed = reindex_report(totals, "dimension", DIMENSIONS).fillna(0)
    return _evaluate_check(reindexed, F.col("n") == expected_count)


def group_rates(metrics: DataFrame) -> DataFrame:
    """Check that each group's alert rate and recall are null or in [0, 1]."""
    alert_rate_valid, recall_valid = (
        F.isnull(name) | is_probability(name)
        for name in ("alert_rate", "dropout_recall")
    )
    return _evaluate_check(metrics, alert_rate_valid & recall_valid)


def check_gaps(gaps: DataFrame, metrics: DataFrame) -> DataFrame:
    """Check each comparison's gaps and flags against values recomputed from the group metrics."""
    # For a single-partition table, the reference group lookup and the comparison share this sort.
    sorted_metrics = metrics.sortWithinPartitions(*fairness.GROUP)
    return reconcile_rows(
        gaps, fairness.compute_group_gaps(sorted_metrics), fairness.GROUP
    )


def flag_counts(gaps: DataFrame, summary: Mapping) -> DataFrame:
    """Check that each review flag's count in the summary matches the gap table."""
    matches = [F.count_if(name) == summary[f"{name}s"] for name in fairness.GAP_FLAGS]
    results = gaps.agg(F.array(*matches).alias("kinds")).select(
        F.explode("kinds").alias("agrees")
    )
    return _evaluate_check(results, F.col("agrees"))


def count_check_results(
    verdicts: DataFrame | Iterable[bool] | CheckCounts,
) -> CheckCounts:
    """Count the checked and failed items in a check's results."""
    if isinstance(verdicts, CheckCounts):
        return verdicts
    if isinstance(verdicts, DataFrame):
        return CheckCounts(
            *verdicts.agg(F.count("*"), F.count_if(~F.col("ok"))).first()
        )
    failures = [not ok for ok in verdicts]
    return CheckCounts(len(failures), sum(failures))


def _union_datasets(datasets: Mapping[str, DataFrame], column: str) -> DataFrame:
    return union_all(
        df.select(column, F.lit(name).alias("home")) for name, df in datasets.items()
    )


def _evaluate_check(df: DataFrame, condition: Column) -> DataFrame:
    return df.select(is_true(condition).alias("ok"))


def _unpivot_violations(df: DataFrame, **counts: Column) -> DataFrame:
    wide = df.select(
        "record_id", *[col.cast("long").alias(name) for name, col in counts.items()]
    )
    return wide.unpivot("record_id", None, "check_name", "offences").filter(
        F.col("offences") > 0
    )


def _to_report(metrics: DataFrame, passed: Column) -> DataFrame:
    wide = metrics.select(*[F.col(name).cast("double") for name in metrics.columns])
    return wide.unpivot([], None, "check_name", "observed").withColumn(
        "passed", is_true(passed)
    )
