"""Jobs that audit logged holdout scores for fairness across student groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycourse.models import mitigation
from staycourse.operators import calibration, comparison, fairness
from staycourse.plans.inputs import (
    holdout_students,
    read_training_students,
    read_tuning_scores,
)
from staycourse.plans.tuning import cv_model_comparison
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import read_table


def audit_frame(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each scored student's alert flag, actual outcome and group in six dimensions.

    Writes ``audit_frame``, and unauditable scores to ``quarantine`` with a rejection reason.
    """
    output = OutputFolder.for_job(spark, "audit_frame", output_dir)
    scores, students = _read_scores_and_students(spark, data_dir)
    tables = {
        "audit_frame": fairness.build_audit_table(
            fairness.get_auditable_scores(scores, students)
        ),
        "quarantine": fairness.get_unauditable_scores(scores, students),
    }
    return output.write_tables(tables)["audit_frame"]


def fairness_group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-group alert rates, error rates, probability metrics and confidence intervals."""
    return fairness.group_metrics(_read_auditable_scores(spark, data_dir))


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group to its reference group on parity and equalised odds, with review flags."""
    return fairness.compute_group_gaps(fairness_group_metrics(spark, data_dir))


def fairness_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the audit in one row: review flags, small groups and the largest gap."""
    return fairness.summarize_audit(fairness_group_metrics(spark, data_dir))


def fairness_rollup_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each institution separately and return one summary row per institution."""
    group_cols = ["institution_id"]
    return fairness.summarize_audit(
        fairness.group_metrics(
            _read_auditable_scores(spark, data_dir, *group_cols), group_cols
        ),
        group_cols,
    )


def fairness_rates_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each group's dropout, alert and error rates to long format for dashboards."""
    return fairness.unpivot_rates(fairness_group_metrics(spark, data_dir))


def fairness_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group metrics per cohort, with the change since the group's previous cohort."""
    return fairness.compute_group_trend(
        _read_auditable_scores(spark, data_dir, "cohort_year"), "cohort_year"
    )


def group_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a calibration curve for each group that meets the minimum sample size."""
    return fairness.compute_group_calibration(_read_auditable_scores(spark, data_dir))


def group_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hypothetical per-group alert thresholds and their effects, for ethical review."""
    return fairness.compute_group_thresholds(_read_auditable_scores(spark, data_dir))


def out_of_fold_recalibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a calibrator on training scores and report its per-group effect on holdout scores.

    The calibrator is fitted only on the selected candidate's out-of-fold scores, so the holdout
    Brier scores are free of data leakage. Saves it as the MLlib model ``isotonic_map``.
    """
    output = OutputFolder.for_job(spark, "out_of_fold_recalibration", output_dir)
    model_comparison = output.write_table(
        "model_comparison", cv_model_comparison(spark, data_dir)
    )
    if model_comparison.filter("selected").isEmpty():
        raise ValueError("recalibration needs a candidate besides the baseline")
    oof_scores = comparison.selected_scores(
        read_tuning_scores(spark, data_dir), model_comparison
    )
    calibrator = calibration.fit_recalibration(calibration.score_counts(oof_scores))
    calibrator.write().overwrite().save(output.path("isotonic_map"))
    return fairness.compute_recalibration_effects(
        _read_auditable_scores(spark, data_dir), calibrator
    )


def reweighting_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds: int = 3
) -> DataFrame:
    """Measure how group-aware weighting and resampling affect error-rate gaps and performance.

    Returns one row per strategy, evaluation ('nested_cv' or 'new_cohort') and audit dimension.
    Writes the underlying ``scores`` and the ``report``. Nested cross-validation fits a model for
    every pair of ``folds``.
    """
    output = OutputFolder.for_job(spark, "reweighting_experiment", output_dir)
    train = read_training_students(spark, data_dir)
    holdout = holdout_students(spark, data_dir)
    scores = output.write_table(
        "scores", mitigation.mitigation_scores(train, holdout, folds=folds)
    )
    return output.write_table("report", mitigation.mitigation_report(scores))


def _read_scores_and_students(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "risk_scores"), read_table(
        spark, data_dir, "students"
    )


def _read_auditable_scores(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return fairness.get_auditable_scores(
        *_read_scores_and_students(spark, data_dir), keep
    )
