"""Classification metrics for valid scores under the default and thresholded prediction rules."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.functions import measures
from staycourse.functions.arithmetic import sum_columns, clip, squared_error
from staycourse.functions.decisions import (
    default_prediction,
    is_alert,
    is_dropout,
    thresholded_prediction,
)
from staycourse.functions.features import outcome_index
from staycourse.operators.curves import (
    dropout_vs_rest,
    compute_mean_roc_auc,
    compute_roc_auc,
)
from staycourse.operators.frames import attach_summary, create_literal_df
from staycourse.schema import OUTCOMES, PROBABILITY_COLUMNS

PANEL_METRICS = (
    "accuracy",
    "balanced_accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "weighted_f1",
    "dropout_precision",
    "dropout_recall",
    "dropout_f1",
    "dropout_f2",
)

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
_LOG_LOSS_EPSILON = 2.0**-52


def confusion_counts(
    scores: DataFrame, threshold: float = policy.ALERT_THRESHOLD
) -> DataFrame:
    """Count students by prediction rule, actual and predicted outcome, including zero counts."""
    return _sum_confusion_cells(scores, threshold, students=F.lit(1))


def metrics_by_rule(
    confusion: DataFrame, metric_names: Sequence[str] = PANEL_METRICS
) -> DataFrame:
    """Compute the requested metrics for each prediction rule from confusion matrix counts."""
    cell_counts = confusion.groupBy("prediction_rule").agg(*_cell_count_aggregates())
    return cell_counts.select(
        "prediction_rule", *measures.metric_columns(*metric_names)
    )


def metric_panel(
    scores: DataFrame, threshold: float = policy.ALERT_THRESHOLD
) -> DataFrame:
    """Compute ``PANEL_METRICS``, log loss, and macro and weighted ROC AUC per prediction rule."""
    true_class_prob = F.get(F.array(*PROBABILITY_COLUMNS), outcome_index())
    loss = -F.log(clip(true_class_prob, _LOG_LOSS_EPSILON, 1 - _LOG_LOSS_EPSILON))
    metrics = (
        _sum_confusion_cells(scores, threshold, students=F.lit(1), loss=loss)
        .groupBy("prediction_rule")
        .agg(
            *_cell_count_aggregates(),
            F.expr("try_divide(sum(loss), sum(students)) AS log_loss"),
        )
        .select("prediction_rule", *measures.metric_columns(*PANEL_METRICS), "log_loss")
    )
    return attach_summary(metrics, compute_mean_roc_auc(scores))


def classification_report_by_outcome(
    confusion: DataFrame, rule: str = "thresholded"
) -> DataFrame:
    """Report precision, recall, F1 and support per outcome, plus accuracy and average rows.

    Averages are macro and weighted. Following the conventional classification report layout, the
    accuracy row repeats the same value in all four columns.
    """
    metrics = (measures.precision, measures.recall, measures.f_score)
    report = {
        name: [*(fn(name) for fn in metrics), measures.support(name)]
        for name in OUTCOMES
    }
    macro_averages = [sum_columns(map(fn, OUTCOMES)) / len(OUTCOMES) for fn in metrics]
    report["accuracy"] = [measures.accuracy()] * 4
    report["macro avg"] = [*macro_averages, measures.records()]
    report["weighted avg"] = [*map(measures.weighted_mean, metrics), measures.records()]

    column_names = ("precision_score", "recall_score", "f1_score", "support")
    rows = [
        F.struct(
            F.lit(name).alias("class_or_average"),
            *[
                value.cast("double").alias(column)
                for column, value in zip(column_names, values)
            ],
        )
        for name, values in report.items()
    ]
    cell_counts = confusion.filter(F.col("prediction_rule") == rule).agg(
        *_cell_count_aggregates()
    )
    return cell_counts.select(F.inline(F.array(*rows)))


def compute_alert_metrics(
    scores: DataFrame,
    by: Sequence[str],
    threshold: float | Column = policy.ALERT_THRESHOLD,
) -> DataFrame:
    """Compute dropout alert metrics, Brier score and AUC per group; undefined metrics are null."""
    alert, dropout = is_alert(threshold), is_dropout()
    tp = F.count_if(alert & dropout)
    alerts = F.count_if(alert)
    dropouts = F.count_if(dropout)
    rates = scores.groupBy(*by).agg(
        F.count("*").alias("n"),
        dropouts.alias("dropouts"),
        F.try_divide(alerts, F.count("*")).alias("alert_rate"),
        F.try_divide(tp, dropouts).alias("dropout_recall"),
        F.try_divide(tp, alerts).alias("dropout_precision"),
        F.avg(squared_error(F.col("p_dropout"), dropout)).alias("brier_score"),
    )
    auc_df = compute_roc_auc(dropout_vs_rest(scores, by), by)
    return rates.join(auc_df.selectExpr(*by, "auc AS dropout_auc"), list(by), "left")


def _sum_confusion_cells(
    scores: DataFrame, threshold: float, **value_cols: Column
) -> DataFrame:
    """Sum ``value_cols`` for every cell of both rules' confusion matrices in a single scan."""
    rules = {
        "default": default_prediction(),
        "thresholded": thresholded_prediction(threshold),
    }
    cell_keys = ["prediction_rule", "actual", "predicted"]
    sums = [F.sum(name).alias(name) for name in value_cols]
    observed_cells = (
        scores.withColumns(rules | value_cols)
        .groupBy(F.col("outcome").alias("actual"), *rules)
        .agg(*sums)
        .unpivot(["actual", *value_cols], list(rules), "prediction_rule", "predicted")
        .groupBy(*cell_keys)
        .agg(*sums)
    )
    all_cells = create_literal_df(
        scores.sparkSession,
        product(rules, OUTCOMES, OUTCOMES),
        "prediction_rule string, actual string, predicted string",
    )
    return all_cells.join(F.broadcast(observed_cells), cell_keys, "left").fillna(
        0, list(value_cols)
    )


def _cell_count_aggregates() -> list[Column]:
    return measures.confusion_aggregates("actual", "predicted", "students")
