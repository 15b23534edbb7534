"""Documented data quality rules for student records."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycourse.schema import BINARY_COLUMNS, VALUE_RANGES


class ValidationRule(NamedTuple):
    """A column constraint: ``binary`` allows only the two bounds, ``range`` the closed interval."""

    column_name: str
    rule_kind: str
    low: float
    high: float

    def broken_sql(self) -> str:
        """Return a SQL predicate matching violations. Nulls violate binary but not range rules."""
        if self.rule_kind == "binary":
            return f"(`{self.column_name}` IN ({self.low}, {self.high})) IS NOT TRUE"
        return f"(`{self.column_name}` BETWEEN {self.low} AND {self.high}) IS FALSE"


BINARY_RULES = tuple(ValidationRule(name, "binary", 0, 1) for name in BINARY_COLUMNS)
RANGE_RULES = tuple(
    ValidationRule(name, "range", *bounds) for name, bounds in VALUE_RANGES.items()
)


def count_rule_violations(rules: Iterable[ValidationRule]) -> Column:
    """Count the rule violations in each row."""
    return F.expr(" + ".join(f"int({rule.broken_sql()})" for rule in rules))


def missing_cells(columns: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return F.expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns))


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or whitespace-only, returning null for null."""
    return ~text.rlike(r"(?U)\S")
