"""Jobs that evaluate logged holdout scores and build outreach lists from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.cluster import run_concurrently
from staycourse.functions.decisions import is_probability, release_target_checks
from staycourse.functions.groups import is_small_sample
from staycourse.operators import calibration, classification, curves, outreach
from staycourse.operators.bootstrap import confidence_intervals
from staycourse.operators.comparison import CANDIDATE
from staycourse.operators.ordering import with_row_number
from staycourse.operators.records import get_invalid_scores, get_valid_scores
from staycourse.plans.inputs import read_heldout_scores, read_tuning_scores
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import read_table


def ranked_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all students by dropout risk and flag the top 30% for outreach.

    Each row includes the default and thresholded predictions. Writes ``predictions`` in rank
    order, and invalid rows to ``quarantine``.
    """
    output = OutputFolder.for_job(spark, "ranked_predictions", output_dir)
    raw_scores = read_table(spark, data_dir, "risk_scores")
    tables = {
        "predictions": outreach.build_prediction_table(get_valid_scores(raw_scores)),
        "quarantine": get_invalid_scores(raw_scores),
    }
    return output.write_tables(tables)["predictions"]


def capacity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outreach metrics at 30% capacity for the holdout set and each tuning candidate."""
    empty_candidate_cols = {name: F.lit("") for name in CANDIDATE}
    heldout = read_heldout_scores(spark, data_dir).withColumns(
        {"scope": F.lit("holdout"), **empty_candidate_cols}
    )
    tuning = (
        read_tuning_scores(spark, data_dir)
        .withColumn("scope", F.lit("out_of_fold"))
        .drop("fold")
    )
    return outreach.compute_capacity_metrics(
        heldout.unionByName(tuning), ["scope", *CANDIDATE]
    )


def approx_capacity_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the risk cutoff and its yield at capacities of 5% to 95%, without a global sort."""
    return outreach.compute_approx_cutoffs(read_heldout_scores(spark, data_dir))


def capture_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of dropouts captured at each risk rank."""
    return outreach.compute_capture_curve(read_heldout_scores(spark, data_dir))


def institution_outreach_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each institution's top 30% in risk order. Writes ``lists``, partitioned by institution."""
    output = OutputFolder.for_job(spark, "institution_outreach_lists", output_dir)
    scores = read_table(spark, data_dir, "risk_scores").filter(
        is_probability("p_dropout")
    )
    lists = outreach.build_outreach_lists(
        _with_institution(scores, data_dir), ["institution_id"]
    )
    sorted_lists = lists.sortWithinPartitions("institution_id", "risk_rank")
    return output.write_table("lists", sorted_lists, partition_by=["institution_id"])


def institution_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the holdout metrics of each institution against the release targets."""
    group_cols = ["institution_id"]
    scores = _with_institution(read_heldout_scores(spark, data_dir), data_dir)
    alert_metrics, capture_rates = run_concurrently(
        spark,
        lambda: classification.compute_alert_metrics(scores, group_cols),
        lambda: outreach.compute_capacity_metrics(scores, group_cols).select(
            *group_cols, "capture_rate"
        ),
    )
    recall_ok, precision_ok, capture_ok = release_target_checks().values()
    verdict = (
        F.when(is_small_sample("n", "dropouts"), "too_small")
        .when(recall_ok & precision_ok & capture_ok, "meets_targets")
        .otherwise("review")
    )
    return alert_metrics.join(capture_rates, group_cols).select(
        *group_cols,
        "n",
        "dropouts",
        "alert_rate",
        "dropout_recall",
        "dropout_precision",
        "capture_rate",
        "dropout_auc",
        "brier_score",
        verdict.alias("verdict"),
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices for the default and thresholded prediction rules."""
    return classification.confusion_counts(read_heldout_scores(spark, data_dir))


def heldout_metric_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 13 classification and probability metrics for both prediction rules."""
    return classification.metric_panel(read_heldout_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and average precision, recall, F1 and support for the thresholded rule."""
    return classification.classification_report_by_outcome(
        confusion_matrices(spark, data_dir)
    )


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for dropout precision, recall, F2 and macro F1."""
    return confidence_intervals(confusion_matrices(spark, data_dir))


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC curve and AUC for each outcome."""
    return curves.roc_points(read_heldout_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropout precision and recall at each distinct score and flag the operating point."""
    return curves.precision_recall_points(read_heldout_scores(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed dropout rates in ten equal-frequency bins."""
    return calibration.reliability_bins(read_heldout_scores(spark, data_dir))


def recalibrate_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recalibrate dropout probabilities with isotonic regression to minimise the Brier score.

    Saves the MLlib model ``isotonic_map``, which maps any ``score`` column to ``calibrated``,
    and writes the Brier score before and after calibration to ``brier_scores``.
    """
    output = OutputFolder.for_job(spark, "recalibrate_probabilities", output_dir)
    counts = calibration.score_counts(read_heldout_scores(spark, data_dir))
    points = with_row_number(counts, ["score"], name="point_no").select(
        "point_no", *counts.columns
    )
    calibrator = calibration.fit_recalibration(points)
    calibrated = calibrator.transform(points)
    brier_scores = calibrated.agg(*calibration.brier_change())
    run_concurrently(
        spark,
        lambda: calibrator.write().overwrite().save(output.path("isotonic_map")),
        lambda: output.write_table("brier_scores", brier_scores),
    )
    return calibrated


def _with_institution(scores: DataFrame, data_dir: str) -> DataFrame:
    students = read_table(scores.sparkSession, data_dir, "students")
    return scores.join(students.select("record_id", "institution_id"), "record_id")
