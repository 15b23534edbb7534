"""Row-level transformations and filters for student records and logged scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.functions.arithmetic import is_true
from staycourse.functions.decisions import has_probabilities, is_usable
from staycourse.functions.features import (
    format_code_label,
    derived_columns,
    is_labelled,
    known_outcome,
)
from staycourse.schema import (
    BINARY_COLUMNS,
    CODED_COLUMNS,
    DERIVED_FLAGS,
    OCCUPATION_COLUMNS,
    STUDENT_ROLES,
    require_columns,
)


def with_derived_columns(students: DataFrame) -> DataFrame:
    """Add the derived metrics and flags to raw student records."""
    return students.withColumns(derived_columns())


def with_derived_inputs(students: DataFrame) -> DataFrame:
    """Add only the derived model inputs, so scoring does not require any sensitive columns."""
    input_cols = STUDENT_ROLES.model_inputs
    derived_exprs = {
        name: expr for name, expr in derived_columns().items() if name in input_cols
    }
    require_columns([*students.columns, *derived_exprs], input_cols, "records to score")
    return students.withColumns(derived_exprs)


def filter_labelled(records: DataFrame) -> DataFrame:
    """Return the records with a known outcome."""
    return records.filter(is_labelled())


def first_semester_view(records: DataFrame) -> DataFrame:
    """Return labelled records without the second-semester columns, unknown at prediction time."""
    return filter_labelled(records).drop(*STUDENT_ROLES.future)


def decode_records(
    records: DataFrame,
    coded_cols: Sequence[str] = CODED_COLUMNS + BINARY_COLUMNS + DERIVED_FLAGS,
) -> DataFrame:
    """Convert codes and flags to strings for analysts, keeping only known ``outcome`` values."""
    string_exprs = {name: F.expr(f"string(`{name}`)") for name in coded_cols}
    for name in set(coded_cols) & set(OCCUPATION_COLUMNS):
        string_exprs[name] = format_code_label(F.lit(name), F.col(name))
    return records.withColumns(string_exprs | {"outcome": known_outcome()})


def get_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the score rows that can be evaluated."""
    return scores.filter(is_usable())


def invalid_score_reason() -> Column:
    """Return the reason a score row cannot be evaluated, or null if the row is valid."""
    return F.when(~is_true(is_labelled()), "unlabelled").when(
        ~is_true(has_probabilities()), "bad_probabilities"
    )


def get_invalid_scores(scores: DataFrame) -> DataFrame:
    """Return the score rows that cannot be evaluated, with a ``reason`` column."""
    return scores.withColumn("reason", invalid_score_reason()).filter(
        F.col("reason").isNotNull()
    )
