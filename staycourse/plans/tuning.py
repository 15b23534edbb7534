"""Jobs that compare tuning candidates and select thresholds from logged out-of-fold scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycourse.cluster import materialize
from staycourse.operators import comparison, curves, thresholds
from staycourse.operators.comparison import CANDIDATE
from staycourse.plans.inputs import read_tuning_scores
from staycourse.sources.outputs import OutputFolder


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven model-selection metrics for each candidate and fold."""
    return comparison.fold_measures(read_tuning_scores(spark, data_dir))


def cv_grid_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each candidate's metrics across folds and rank it within its family by dropout F2.

    Writes ``grid_results`` partitioned by model family.
    """
    output = OutputFolder.for_job(spark, "cv_grid_results", output_dir)
    grid = comparison.grid_summary(cv_fold_metrics(spark, data_dir)).drop("scored_rows")
    # Materialize instead of reading back: partition paths conflate empty and null model names.
    grid = materialize(grid)
    output.write_table("grid_results", grid, partition_by=["model_name"])
    return grid


def cv_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model families at their best hyperparameters and flag the selected one."""
    return comparison.family_comparison(
        comparison.grid_summary(cv_fold_metrics(spark, data_dir))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and alert volume for each candidate at 91 alert thresholds."""
    return thresholds.sweep(read_tuning_scores(spark, data_dir), CANDIDATE)


def threshold_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each candidate's best alert threshold given the precision and recall targets."""
    best_thresholds = thresholds.choose_threshold(
        threshold_sweep(spark, data_dir), CANDIDATE
    )
    metric_names = [
        "dropout_precision",
        "dropout_recall",
        "dropout_f2",
        "macro_f1",
        "alert_share",
    ]
    return best_thresholds.select(
        *CANDIDATE, "alert_threshold", "reason", *metric_names
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each candidate's one-vs-rest ROC AUCs, using sketches to avoid a sort."""
    ovr_scores = curves.one_vs_rest(read_tuning_scores(spark, data_dir), CANDIDATE)
    return curves.sketched_roc_areas(ovr_scores, [*CANDIDATE, "outcome"])
