"""Jobs that validate stored datasets, features, predictions and attributions.

Failed checks are reported rather than raised. With ``validate_only``, a job validates the outputs
of a previous run in ``output_dir`` and writes only its report.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.cluster import materialize
from staycourse.operators import attribution, checks, outreach
from staycourse.operators.frames import create_literal_df, union_all
from staycourse.operators.records import first_semester_view, get_valid_scores
from staycourse.plans.feature_study import select_top_features
from staycourse.plans.inputs import (
    read_all_students,
    holdout_students,
    read_training_students,
)
from staycourse.schema import STUDENT_ROLES
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import read_table

# Base value (expected dropout probability) of the logged SHAP values.
LOGGED_BASE_VALUE = 0.33

_OFFENCE_SCHEMA = "record_id bigint, check_name string, offences bigint"

# Maps each group of check names to a function that computes their shared result.
CheckGroups = Mapping[Sequence[str], Callable[[], DataFrame]]


def validate_prepared_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validate_only: bool = False,
) -> DataFrame:
    """Write the development set as ``train`` and the holdout set as ``test``, and validate both.

    Checks for duplicate, overlapping and missing ids, schema violations and class distribution
    drift. Writes ``check_report`` and ``offending_ids``.
    """
    output = OutputFolder.for_job(spark, "validate_prepared_data", output_dir)
    splits = {
        "train": first_semester_view(read_all_students(spark, data_dir)),
        "test": first_semester_view(holdout_students(spark, data_dir)),
    }
    if not validate_only:
        output.write_tables(splits)

    @cache
    def read_splits() -> dict[str, DataFrame]:
        return {name: output.read_table(name) for name in splits}

    def find_id_violations() -> DataFrame:
        missing = union_all(
            checks.lost_records(splits[name], read_splits()[name]) for name in splits
        )
        return checks.find_split_violations(read_splits(), missing)

    table_checks = {
        ("future_columns", "missing_audit_columns"): lambda: checks.column_report(
            spark, read_splits()
        ),
        ("train_share_drift", "test_share_drift"): lambda: checks.drift_report(
            read_splits()
        ),
    }
    report = _report_violations(
        {checks.ID_CHECKS: find_id_violations}, table_checks, output
    )
    return output.write_table("check_report", report)


def validate_selected_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validate_only: bool = False,
) -> DataFrame:
    """Select the most informative features and validate the stored ranking, names and tables.

    Writes ``check_report`` alongside the outputs of ``select_top_features``.
    """
    output = OutputFolder.for_job(spark, "validate_selected_features", output_dir)
    if not validate_only:
        select_top_features(spark, data_dir, output.root)
    train = read_training_students(spark, data_dir)
    holdout = holdout_students(spark, data_dir)
    report = check_selection({"train": train, "holdout": holdout}, output)
    return output.write_table("check_report", report)


def check_selection(
    datasets: Mapping[str, DataFrame], output: OutputFolder
) -> DataFrame:
    """Run six checks on a stored feature selection and the datasets projected to those features."""
    read_output = cache(output.read_table)
    read_names = partial(output.read_json, "selected_features.json")
    read_ranking = partial(read_output, "information_ranking")

    def get_matching_tables() -> list[DataFrame]:
        selected_tables = (read_output(f"{name}_selected") for name in datasets)
        return [
            df
            for df in selected_tables
            if checks.selected_columns_match(df, read_names())
        ]

    def count_name_mismatches() -> int:
        top_features = (
            read_ranking().orderBy("feature_rank").head(policy.NUM_SELECTED_FEATURES)
        )
        pairs = zip_longest(
            read_names(), (row["encoded_feature"] for row in top_features)
        )
        return sum(actual != expected for actual, expected in pairs)

    def count_missing_records(name: str) -> int:
        return checks.lost_records(
            datasets[name], read_output(f"{name}_selected")
        ).count()

    def run_check(name: str) -> DataFrame:
        return checks.report_from_counts(output.spark, **{name: counters[name]()})

    is_forbidden = ~F.col("source_column").isin(*STUDENT_ROLES.model_inputs)
    counters = {
        "wrong_names": count_name_mismatches,
        "wrong_tables": lambda: len(datasets) - len(get_matching_tables()),
        "forbidden_features": lambda: read_ranking().filter(is_forbidden).count(),
        "lost_records": lambda: sum(map(count_missing_records, datasets)),
        "unfilled_records": lambda: sum(
            checks.find_non_finite_rows(df, read_names()).count()
            for df in get_matching_tables()
        ),
    }
    check_groups = {(name,): partial(run_check, name) for name in counters}
    check_groups["missing_ranks",] = lambda: checks.rank_report(
        read_ranking(), "feature_rank"
    )
    return checks.combine_reports(output.spark, check_groups)


def validate_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validate_only: bool = False,
) -> DataFrame:
    """Write the ranked ``predictions``, reconcile them with the students, and recompute them.

    Writes ``check_report`` and ``offending_ids``.
    """
    output = OutputFolder.for_job(spark, "validate_predictions", output_dir)
    scores, students = (
        read_table(spark, data_dir, name) for name in ("risk_scores", "students")
    )
    if not validate_only:
        output.write_table(
            "predictions", outreach.build_prediction_table(get_valid_scores(scores))
        )
    read_predictions = partial(output.read_table, "predictions")
    return output.write_table(
        "check_report", check_predictions(read_predictions, scores, students, output)
    )


def check_predictions(
    predictions: Callable[[], DataFrame],
    scores: DataFrame,
    students: DataFrame,
    output: OutputFolder,
    threshold: float = policy.ALERT_THRESHOLD,
) -> DataFrame:
    """Run eleven checks on the table returned by ``predictions`` and its source scores."""
    reconcile = partial(checks.reconciliation_offences, scores, students)
    row_checks = {
        ("bad_probabilities", "bad_sums"): partial(checks.probability_offences, scores),
        ("unknown_records", "unscored_students", "outcome_mismatches"): reconcile,
        ("wrong_flags", "wrong_predictions"): lambda: checks.find_decision_violations(
            predictions(), threshold
        ),
    }
    table_checks = {
        ("missing_ranks",): lambda: checks.rank_report(predictions()),
        (
            "dropout_recall",
            "dropout_precision",
            "capture_rate",
        ): lambda: checks.target_report(predictions(), threshold),
    }
    return _report_violations(row_checks, table_checks, output)


def validate_attributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each explained record's logged SHAP values are complete and reconstruct its score.

    Writes the records that fail to ``failing_records``.
    """
    output = OutputFolder.for_job(spark, "validate_attributions", output_dir)
    shap_values, scores = (
        read_table(spark, data_dir, name) for name in ("attributions", "risk_scores")
    )
    report = attribution.check_logged_additivity(shap_values, scores, LOGGED_BASE_VALUE)
    stored_report = output.write_table("review", report)
    output.write_table("failing_records", stored_report.filter(~F.col("passed")))
    return stored_report


def _report_violations(
    row_checks: CheckGroups, table_checks: CheckGroups, output: OutputFolder
) -> DataFrame:
    """Combine row-level and table-level checks into a report, and write any offending ids found."""
    violation_dfs = [create_literal_df(output.spark, [], _OFFENCE_SCHEMA)]

    def count_violations(names: Sequence[str]) -> DataFrame:
        violation_dfs.append(violations := materialize(row_checks[names]()))
        return checks.violation_report(violations, names)

    counters = {names: partial(count_violations, names) for names in row_checks}
    report = checks.combine_reports(output.spark, counters | table_checks)
    output.write_table("offending_ids", union_all(violation_dfs))
    return report
