"""Jobs that select a model and its alert threshold before evaluating on the holdout set."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.cluster import map_concurrently, materialize, run_concurrently
from staycourse.functions.decisions import release_target_checks
from staycourse.models.risk_model import ModelBundle, RiskModel
from staycourse.models.search import Candidate, CrossValidation, candidate_grid
from staycourse.operators import classification, comparison, outreach, thresholds
from staycourse.operators.bootstrap import confidence_intervals
from staycourse.operators.frames import attach_summary, create_literal_df, union_all
from staycourse.operators.records import filter_labelled, get_invalid_scores
from staycourse.plans.inputs import (
    read_heldout_scores,
    holdout_students,
    read_training_students,
    read_tuning_scores,
)
from staycourse.schema import STUDENT_ROLES
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import read_table

_TARGETS = {
    "selection_measure": "dropout_f2",
    "min_recall": policy.MIN_RECALL,
    "min_precision": policy.MIN_PRECISION,
    "capacity_share": policy.CAPACITY_PCT / 100,
    "min_capture": policy.MIN_CAPTURE,
}
_RELEASE_SCHEMA = (
    "model_name string, params string, alert_threshold double, reason string, holdout_rows bigint,"
    " alerts bigint, dropout_precision double, dropout_recall double, dropout_f2 double,"
    " capture_rate double, meets_recall boolean, meets_precision boolean, meets_capture boolean"
)
_GAP_SCHEMA = "metric string, training_value double, holdout_value double, gap double, within_limits boolean"


class ModelChoice(NamedTuple):
    """The selected candidate and its alert threshold."""

    model_name: str
    params: str
    alert_threshold: float
    reason: str


def grid_search_cv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Candidate] | None = None,
) -> DataFrame:
    """Cross-validate all candidates on five stratified folds and summarise seven metrics.

    Writes ``fold_scores``, and ``grid_results`` partitioned by model family. Rerunning with the
    same ``output_dir`` reuses completed fits.
    """
    output = OutputFolder.for_job(spark, "grid_search_cv", output_dir)
    cv = CrossValidation(
        read_training_students(spark, data_dir), candidates or candidate_grid()
    )
    return _write_grid_results(cv.out_of_fold_scores(output.child("fits")), output)


def run_model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[Candidate] | None = None,
) -> DataFrame:
    """Compare the model families, lock the best model and its threshold, and evaluate it once.

    Writes the search results, each family's refitted model, the ``bundle`` and all holdout reports.
    Returns one row per family.
    """
    output = OutputFolder.for_job(spark, "run_model_selection", output_dir)
    train = read_training_students(spark, data_dir)
    holdout = holdout_students(spark, data_dir)
    return select_model(train, holdout, output, candidates or candidate_grid())


def select_model(
    train: DataFrame,
    holdout: DataFrame,
    output: OutputFolder,
    candidates: Sequence[Candidate],
) -> DataFrame:
    """Run model selection on any train and holdout sets that include the derived columns."""
    cv = CrossValidation(train, candidates)
    cv_scores = cv.out_of_fold_scores(output.child("fits"))
    families, choice = _choose_model(
        cv_scores, _write_grid_results(cv_scores, output), output
    )
    if choice is None:
        raise ValueError("model selection needs a candidate besides the baseline")

    best_keys = {(row.model_name, row.best_params) for row in families.collect()}
    best_candidates = [c for c in candidates if (c.model_name, c.params) in best_keys]

    def refit(candidate: Candidate) -> tuple[str, dict | None]:
        """Refit and save a model. If selected, release it without waiting for the other refits."""
        name = candidate.model_name
        model = cv.refit(candidate).save(get_family_folder(output, name))
        return name, bundle_and_evaluate(model) if name == choice.model_name else None

    def bundle_and_evaluate(model: RiskModel) -> dict:
        bundle = ModelBundle(model, choice.model_name, choice.alert_threshold)
        saved_model = bundle.save(output.child("bundle")).model
        # Materialize the scores because ranking reads them twice.
        scores = materialize(
            saved_model.score(filter_labelled(holdout), ["record_id", "outcome"])
        )
        return _evaluate_holdout(
            scores, comparison.selected_scores(cv_scores, families), choice, output
        )

    summary = dict(map_concurrently(output.spark, refit, best_candidates))[
        choice.model_name
    ]
    configuration = _TARGETS | {
        "seed": policy.SEED,
        "folds": policy.NUM_FOLDS,
        "candidates": [{"model_name": c.model_name, **c.settings} for c in candidates],
        "model_inputs": STUDENT_ROLES.model_inputs,
        "audit_only_columns": STUDENT_ROLES.audit_only,
    }
    output.write_json("configuration.json", configuration | choice._asdict())

    summary_keys = {
        "alert_threshold": "alert_threshold",
        "holdout_recall": "dropout_recall",
        "holdout_precision": "dropout_precision",
        "holdout_capture": "capture_rate",
    }
    return families.select(
        "model_name",
        "best_params",
        "model_rank",
        "selected",
        "cv_dropout_f2",
        "cv_dropout_precision",
        "cv_macro_f1",
        F.lit(cv.size).cast("bigint").alias("train_rows"),
        F.lit(summary["holdout_rows"]).cast("bigint").alias("holdout_rows"),
        *[
            F.when(F.col("selected"), summary[key]).alias(name)
            for name, key in summary_keys.items()
        ],
    )


def get_family_folder(output: OutputFolder, model_name: str) -> OutputFolder:
    """Return the output folder for a family's refitted model."""
    return output.child("models/" + re.sub(r"\W+", "_", model_name.lower()))


def run_release_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select a model and threshold from logged tuning scores, then evaluate the holdout scores.

    Writes all reports and quarantines invalid rows from both logs. Returns one row, or none if
    there is no candidate besides the baseline. Missed targets are reported rather than raised.
    """
    output = OutputFolder.for_job(spark, "run_release_evaluation", output_dir)
    logs = {
        name: read_table(spark, data_dir, name) for name in ("cv_scores", "risk_scores")
    }
    quarantined = {
        f"quarantine_{name}": get_invalid_scores(log) for name, log in logs.items()
    }
    cv_scores = materialize(read_tuning_scores(spark, data_dir))
    _, (families, choice) = run_concurrently(
        spark,
        lambda: output.write_tables(quarantined),
        lambda: _choose_model_from_log(cv_scores, output),
    )
    output.write_json(
        "configuration.json", _TARGETS | (choice._asdict() if choice else {})
    )
    if choice is None:
        output.write_json("summary.json", {})
        return create_literal_df(spark, [], _RELEASE_SCHEMA)
    out_of_fold = comparison.selected_scores(cv_scores, families)
    summary = _evaluate_holdout(
        read_heldout_scores(spark, data_dir), out_of_fold, choice, output
    )
    return create_literal_df(spark, [summary.values()], _RELEASE_SCHEMA)


def generalization_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the selected model's holdout and cross-validation metrics to detect overfitting.

    Writes ``training_metrics`` and ``holdout_metrics`` and compares the stored tables.
    """
    output = OutputFolder.for_job(spark, "generalization_gaps", output_dir)
    _, choice = _choose_model_from_log(
        materialize(read_tuning_scores(spark, data_dir)), output
    )
    if choice is None:
        return create_literal_df(spark, [], _GAP_SCHEMA)
    metrics = classification.metric_panel(
        read_heldout_scores(spark, data_dir), choice.alert_threshold
    )
    return compare_with_training(metrics, output, output)


def compare_with_training(
    holdout_metrics: DataFrame, selection_folder: OutputFolder, output: OutputFolder
) -> DataFrame:
    """Compare holdout metrics with the training results stored in ``selection_folder``."""
    best_threshold = thresholds.choose_threshold(
        selection_folder.read_table("threshold_search")
    )
    metric_tables = {
        "training_metrics": comparison.training_figures(
            selection_folder.read_table("model_comparison"), best_threshold
        ),
        "holdout_metrics": comparison.holdout_figures(holdout_metrics),
    }
    return comparison.generalization_review(
        *output.write_tables(metric_tables).values()
    )


def _write_grid_results(cv_scores: DataFrame, output: OutputFolder) -> DataFrame:
    fold_metrics = output.write_table(
        "fold_scores", comparison.stored_fold_measures(cv_scores)
    )
    grid = comparison.grid_summary(fold_metrics).drop("folds")
    candidate_no = F.row_number().over(
        Window.partitionBy("model_name").orderBy("params")
    )
    numbered = grid.select(
        "model_name", candidate_no.alias("candidate_no"), *grid.columns[1:]
    )
    return output.write_table("grid_results", numbered, partition_by=["model_name"])


def _choose_model_from_log(
    cv_scores: DataFrame, output: OutputFolder
) -> tuple[DataFrame, ModelChoice | None]:
    return _choose_model(
        cv_scores, comparison.grid_summary(comparison.fold_measures(cv_scores)), output
    )


def _choose_model(
    cv_scores: DataFrame, grid: DataFrame, output: OutputFolder
) -> tuple[DataFrame, ModelChoice | None]:
    """Write the family comparison and threshold search; return the comparison and model choice."""
    families = output.write_table(
        "model_comparison", comparison.family_comparison(grid)
    )
    sweep = thresholds.sweep(
        comparison.selected_scores(cv_scores, families), comparison.CANDIDATE
    )
    flagged_sweep = thresholds.with_selected_flag(sweep, comparison.CANDIDATE)
    search = output.write_table("threshold_search", flagged_sweep)
    best_row = (
        thresholds.choose_threshold(search, comparison.CANDIDATE)
        .select(*ModelChoice._fields)
        .first()
    )
    return families, best_row and ModelChoice(*best_row)


def _evaluate_holdout(
    scores: DataFrame, out_of_fold: DataFrame, choice: ModelChoice, output: OutputFolder
) -> dict:
    """Write all holdout reports for an already selected model and return the evaluation summary."""
    threshold = choice.alert_threshold
    ranked = output.write_table(
        "predictions", outreach.build_prediction_table(scores, threshold)
    )
    confusion = output.write_table(
        "confusion", classification.confusion_counts(ranked, threshold)
    )

    def build_capacity_report() -> DataFrame:
        scopes = {
            "out_of_fold": outreach.compute_capacity_metrics(out_of_fold),
            "holdout": outreach.compute_flagged_metrics(ranked),
        }
        return union_all(
            df.select(F.lit(name).alias("scope"), "*") for name, df in scopes.items()
        )

    run_concurrently(
        output.spark,
        lambda: output.write_table("capacity", build_capacity_report()),
        lambda: output.write_table(
            "metrics", classification.metric_panel(ranked, threshold)
        ),
        lambda: output.write_table(
            "report", classification.classification_report_by_outcome(confusion)
        ),
        lambda: output.write_table(
            "bootstrap_intervals", confidence_intervals(confusion)
        ),
    )

    metric_names = ["n", "alerts", "dropout_precision", "dropout_recall", "dropout_f2"]
    thresholded = confusion.filter(F.col("prediction_rule") == "thresholded")
    capture_rate = (
        outreach.compute_flagged_metrics(ranked).select("capture_rate").fillna(0.0)
    )
    metrics = (
        attach_summary(
            classification.metrics_by_rule(thresholded, metric_names).select(
                *metric_names
            ),
            capture_rate,
        )
        .withColumnRenamed("n", "holdout_rows")
        .withColumns(release_target_checks())
    )
    summary = choice._asdict() | metrics.first().asDict()
    output.write_json("summary.json", summary)
    return summary
