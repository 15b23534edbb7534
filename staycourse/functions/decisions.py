"""Decision rules for the three class probabilities: predictions, alerts and outreach capacity."""

from __future__ import annotations

import operator
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.functions.arithmetic import as_column, integer_divide
from staycourse.functions.features import is_labelled
from staycourse.schema import DROPOUT, OUTCOMES, PROBABILITY_COLUMNS


def is_probability(value: Column | str) -> Column:
    """Check whether a value is in [0, 1], returning false for NaN and null for null."""
    return as_column(value).between(0.0, 1.0)


@cache
def has_probabilities() -> Column:
    """Check whether all three probabilities are in [0, 1]. Their sum is not validated."""
    return reduce(operator.and_, map(is_probability, PROBABILITY_COLUMNS))


@cache
def is_usable() -> Column:
    """Check whether a scored row has the label and valid probabilities needed for evaluation."""
    return is_labelled() & has_probabilities()


@cache
def is_dropout() -> Column:
    """Check whether the true outcome is dropout, the positive class."""
    return F.col("outcome") == DROPOUT


def is_alert(threshold: float | Column = policy.ALERT_THRESHOLD) -> Column:
    """Check whether the dropout probability is at or above the alert threshold."""
    return F.col("p_dropout") >= threshold


@cache
def likelier_other_outcome() -> Column:
    """Return the more probable non-dropout class, breaking ties by ``OUTCOMES`` order."""
    _, enrolled, graduate = OUTCOMES
    return F.when(F.col("p_enrolled") >= F.col("p_graduate"), enrolled).otherwise(
        graduate
    )


def thresholded_prediction(
    threshold: float | Column = policy.ALERT_THRESHOLD,
) -> Column:
    """Predict dropout if the threshold is met, otherwise the more probable non-dropout class."""
    return F.when(is_alert(threshold), DROPOUT).otherwise(likelier_other_outcome())


@cache
def default_prediction() -> Column:
    """Return the argmax class, breaking ties by ``OUTCOMES`` order."""
    return thresholded_prediction(F.greatest("p_enrolled", "p_graduate"))


def outreach_capacity(
    n_students: Column | str, capacity_pct: int = policy.CAPACITY_PCT
) -> Column:
    """Return ``capacity_pct`` percent of the student count, rounded up.

    Integer arithmetic avoids floating-point error, so 30% of 10 is exactly 3.
    """
    return integer_divide(as_column(n_students) * capacity_pct + 99, 100)


def release_target_checks() -> dict[str, Column]:
    """Return release threshold checks for dropout recall, dropout precision and capture rate."""
    return {
        "meets_recall": F.col("dropout_recall") >= policy.MIN_RECALL,
        "meets_precision": F.col("dropout_precision") >= policy.MIN_PRECISION,
        "meets_capture": F.col("capture_rate") >= policy.MIN_CAPTURE,
    }
