"""Classification metrics as column expressions over nine confusion matrix counts.

``confusion_aggregates`` computes the support, predicted count and true positives for each class.
All metrics derive from these counts, so any grouping needs only one aggregation pass.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycourse.functions.arithmetic import sum_columns, indicator, safe_divide
from staycourse.schema import DROPOUT, OUTCOMES


def confusion_aggregates(
    label_col: str, prediction_col: str, weight_col: str
) -> list[Column]:
    """Build the nine count aggregates. ``weight_col`` holds the number of records per row."""
    counts = []
    for outcome in OUTCOMES:
        is_true = f"{label_col} = '{outcome}'"
        is_pred = f"{prediction_col} = '{outcome}'"
        conditions = {
            "true": is_true,
            "called": is_pred,
            "hits": f"{is_true} AND {is_pred}",
        }
        counts += [
            F.expr(
                f"coalesce(sum(IF({condition}, {weight_col}, 0)), 0) AS {prefix}_{outcome}"
            )
            for prefix, condition in conditions.items()
        ]
    return counts


@cache
def support(outcome: str) -> Column:
    """Return the number of records whose true class is ``outcome``."""
    return F.col(f"true_{outcome}")


@cache
def called(outcome: str) -> Column:
    """Return the number of records predicted as ``outcome``."""
    return F.col(f"called_{outcome}")


@cache
def hits(outcome: str) -> Column:
    """Return the true positive count for ``outcome``."""
    return F.col(f"hits_{outcome}")


@cache
def records() -> Column:
    """Return the total record count across all classes."""
    return sum_columns(map(support, OUTCOMES))


@cache
def precision(outcome: str) -> Column:
    """Return the precision for a class: TP / (TP + FP)."""
    return safe_divide(hits(outcome), called(outcome))


@cache
def recall(outcome: str) -> Column:
    """Return the recall for a class: TP / (TP + FN)."""
    return safe_divide(hits(outcome), support(outcome))


@cache
def f_score(outcome: str, beta: int = 1) -> Column:
    """Return the F-beta score, which weights recall ``beta`` times as much as precision."""
    beta_sq = beta * beta
    return safe_divide(
        (1 + beta_sq) * hits(outcome), beta_sq * support(outcome) + called(outcome)
    )


@cache
def weighted_mean(measure: Callable[[str], Column]) -> Column:
    """Return the support-weighted average of a per-class metric."""
    return safe_divide(
        sum_columns(measure(name) * support(name) for name in OUTCOMES), records()
    )


@cache
def macro_mean(measure: Callable[[str], Column]) -> Column:
    """Macro-average a per-class metric over the classes present in the labels or predictions."""
    n_classes = sum_columns(
        indicator(support(name) + called(name) > 0) for name in OUTCOMES
    )
    return safe_divide(sum_columns(map(measure, OUTCOMES)), n_classes)


@cache
def accuracy() -> Column:
    """Return the fraction of correctly classified records."""
    return safe_divide(sum_columns(map(hits, OUTCOMES)), records())


@cache
def balanced_accuracy() -> Column:
    """Return the mean recall over the classes present in the true labels."""
    n_classes = sum_columns(indicator(support(name) > 0) for name in OUTCOMES)
    return safe_divide(sum_columns(map(recall, OUTCOMES)), n_classes)


_METRICS: dict[str, Callable[[], Column]] = {
    "n": records,
    "alerts": lambda: called(DROPOUT),
    "dropouts": lambda: support(DROPOUT),
    "alert_share": lambda: safe_divide(called(DROPOUT), records()),
    "accuracy": accuracy,
    "balanced_accuracy": balanced_accuracy,
    "macro_precision": lambda: macro_mean(precision),
    "macro_recall": lambda: macro_mean(recall),
    "macro_f1": lambda: macro_mean(f_score),
    "weighted_f1": lambda: weighted_mean(f_score),
    "dropout_precision": lambda: precision(DROPOUT),
    "dropout_recall": lambda: recall(DROPOUT),
    "dropout_f1": lambda: f_score(DROPOUT),
    "dropout_f2": lambda: f_score(DROPOUT, beta=2),
}


def metric_columns(*names: str) -> list[Column]:
    """Return the named metrics as aliased columns to select from aggregated confusion counts."""
    return [_METRICS[name]().alias(name) for name in names]
