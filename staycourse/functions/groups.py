"""Student group definitions for the fairness audit."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.functions.arithmetic import as_column
from staycourse.functions.features import (
    NONTRADITIONAL_AGE,
    financial_risk,
    lookup_value,
)

SINGLE_DIMENSIONS = (
    "gender_group",
    "age_group",
    "international_group",
    "financial_group",
    "scholarship_group",
)
DIMENSIONS = (*SINGLE_DIMENSIONS, "gender_financial_group")

# Reference group for each dimension. Unlisted dimensions default to their largest group.
REFERENCE_GROUPS = {
    "gender_group": "Female",
    "age_group": "Under 25",
    "international_group": "Domestic",
    "financial_group": "No immediate financial risk",
    "scholarship_group": "No scholarship",
}

# Code-to-label mappings for the columns in the descriptive subgroup report.
SUBGROUP_LABELS = {
    "gender": {0: "Female", 1: "Male"},
    "tuition_paid": {0: "Not up to date", 1: "Up to date"},
    "debtor": {0: "No", 1: "Yes"},
    "scholarship_holder": {0: "No", 1: "Yes"},
}


@cache
def is_groupable() -> Column:
    """Check whether a student has a group in every dimension. A missing code may yield null."""
    return (
        F.col("gender").isin(0, 1)
        & F.col("international").isin(0, 1)
        & F.col("scholarship_holder").isin(0, 1)
    )


@cache
def group_labels() -> Mapping[str, Column]:
    """Return the group label expression for each dimension. Unknown codes map to null."""
    gender = lookup_value("gender", SUBGROUP_LABELS["gender"])
    is_traditional_age = F.col("age_at_enrollment") < NONTRADITIONAL_AGE
    financial_group = F.when(financial_risk(), "Financial risk indicated").otherwise(
        "No immediate financial risk"
    )
    return {
        "gender_group": gender,
        "age_group": F.when(is_traditional_age, "Under 25").otherwise("25 or older"),
        "international_group": lookup_value(
            "international", {0: "Domestic", 1: "International"}
        ),
        "financial_group": financial_group,
        "scholarship_group": lookup_value(
            "scholarship_holder", {0: "No scholarship", 1: "Scholarship holder"}
        ),
        "gender_financial_group": F.concat(gender, F.lit(" | "), financial_group),
    }


def is_small_sample(group_size: Column | str, n_dropouts: Column | str) -> Column:
    """Check whether a group has too few students or dropouts for reliable rate estimates."""
    below_min_size = as_column(group_size) < policy.MIN_GROUP_SIZE
    return below_min_size | (as_column(n_dropouts) < policy.MIN_GROUP_DROPOUTS)
