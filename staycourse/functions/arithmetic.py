"""Ratios, counts and intervals with explicit handling of empty and null input."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def sum_columns(columns: Iterable[Column | str]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, map(as_column, columns))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 for a zero denominator regardless of the numerator."""
    denominator = as_column(denominator)
    return F.when(denominator == 0, 0.0).otherwise(as_column(numerator) / denominator)


def clip(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip a value to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return is_true(condition).cast("int")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_where(condition: Column, column: Column | str) -> Column:
    """Sum a column over the rows matching a condition, returning 0 if none match."""
    return total(F.when(condition, as_column(column)))


def integer_divide(numerator: Column, denominator: int) -> Column:
    """Perform integer division that is exact for any bigint."""
    return F.call_function("div", numerator, F.lit(denominator))


def squared_error(probability: Column, label: Column) -> Column:
    """Return the per-record squared error used in the Brier score."""
    error = probability - label.cast("double")
    return error * error


def wilson_interval(
    successes: str, trials: str, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds for a proportion, or nulls for zero trials."""
    k = f"double(`{successes}`)"
    n = f"nullif(`{trials}`, 0)"
    centre = f"{k} + {z * z / 2}D"
    margin = f"{z}D * sqrt({k} * ({n} - {k}) / {n} + {z * z / 4}D)"
    lower, upper = (
        F.expr(f"({centre} {sign} {margin}) / ({n} + {z * z}D)") for sign in "-+"
    )
    return clip(lower), clip(upper)


def softmax(scores: list[Column]) -> list[Column]:
    """Convert per-class scores to probabilities with a numerically stable softmax."""
    max_score = F.greatest(*scores)
    exp_scores = [F.exp(score - max_score) for score in scores]
    exp_sum = sum_columns(exp_scores)
    return [exp_score / exp_sum for exp_score in exp_scores]


def random_key(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash the key columns to a pseudo-random bigint, independent of partitioning and row order."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)


def random_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Map ``random_key`` to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(random_key(seed, salt, *key_cols), 11) / float(2**53)
