"""Derived first-semester features, display labels for codes, and encoded feature names."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycourse.functions.arithmetic import as_column, clip, indicator, safe_divide
from staycourse.schema import (
    OCCUPATION_COLUMNS,
    OUTCOMES,
    STUDENT_ROLES,
    UNKNOWN_OCCUPATION_CODE,
    UNKNOWN_OCCUPATION_LABEL,
)

MAX_GRADE = 20
NONTRADITIONAL_AGE = 25

# Encoded features are named numeric__<column> and categorical__<column>_<value>.
NUMERIC_PREFIX = "numeric__"
CATEGORICAL_PREFIX = "categorical__"
INFREQUENT_CATEGORY = "infrequent"


@cache
def is_labelled() -> Column:
    """Check whether ``outcome`` exactly matches a known class, returning null for null."""
    return F.col("outcome").isin(*OUTCOMES)


@cache
def known_outcome() -> Column:
    """Return ``outcome`` with unknown values replaced by null."""
    return F.when(is_labelled(), F.col("outcome"))


@cache
def outcome_index() -> Column:
    """Return the zero-based index of ``outcome`` in ``OUTCOMES``, or null if unlabelled."""
    return lookup_value("outcome", {name: index for index, name in enumerate(OUTCOMES)})


def lookup_value(key: Column | str, mapping: Mapping) -> Column:
    """Look up a key in a small mapping, returning null if it is missing."""
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), as_column(key))


def financial_risk() -> Column:
    """Check whether the student is in debt or behind on tuition."""
    return (F.col("debtor") == 1) | (F.col("tuition_paid") == 0)


@cache
def derived_columns() -> Mapping[str, Column]:
    """Return the five numeric features and four flags available after the first semester."""
    approval_rate = clip(safe_divide("sem1_approved", "sem1_enrolled"))
    return {
        "approval_rate": approval_rate,
        "evaluation_intensity": safe_divide("sem1_evaluations", "sem1_enrolled"),
        "no_evaluation_rate": clip(
            safe_divide("sem1_without_evaluations", "sem1_enrolled")
        ),
        "progress_index": clip(approval_rate * (F.col("sem1_grade") / MAX_GRADE)),
        "preparation_gap": F.col("admission_grade") - F.col("previous_grade"),
        "no_enrollment_flag": indicator(F.col("sem1_enrolled") == 0),
        "first_choice_flag": indicator(F.col("application_order") == 0),
        "financial_risk_flag": indicator(financial_risk()),
        "nontraditional_age_flag": indicator(
            F.col("age_at_enrollment") >= NONTRADITIONAL_AGE
        ),
    }


def format_code_label(
    column_name: Column, code: Column, label: Column | None = None
) -> Column:
    """Return a code's display label, falling back to the code as a string.

    In occupation columns, the unknown-occupation code always maps to ``UNKNOWN_OCCUPATION_LABEL``.
    """
    is_unknown = column_name.isin(*OCCUPATION_COLUMNS) & (
        code == UNKNOWN_OCCUPATION_CODE
    )
    code_str = code.cast("string")
    default_label = code_str if label is None else F.coalesce(label, code_str)
    return F.when(is_unknown, UNKNOWN_OCCUPATION_LABEL).otherwise(default_label)


def one_hot_feature_name(column_name: Column, value: Column) -> Column:
    """Build the one-hot feature name for a column value."""
    return F.concat(F.lit(CATEGORICAL_PREFIX), column_name, F.lit("_"), value)


def original_feature(
    feature: Column | str, categorical_cols: Sequence[str] = STUDENT_ROLES.categorical
) -> Column:
    """Map an encoded feature name back to its source column.

    Column names can contain underscores, so the longest match is used. A name that matches no
    column is returned with only its encoding prefix removed.
    """
    feature = as_column(feature)
    column_pattern = "|".join(
        map(re.escape, sorted(categorical_cols, key=len, reverse=True))
    )
    unprefixed = F.regexp_replace(
        feature, f"^({NUMERIC_PREFIX}|{CATEGORICAL_PREFIX})", ""
    )
    column = F.regexp_extract(unprefixed, rf"^({column_pattern})(_|\z)", 1)
    return F.when(
        feature.startswith(NUMERIC_PREFIX) | (column == ""), unprefixed
    ).otherwise(column)
