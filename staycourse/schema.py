"""Student record schema: outcome classes, column definitions and column roles."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import asdict, dataclass

# Outcome classes in a fixed order, also used to break ties. The first is the positive class.
OUTCOMES = ("Dropout", "Enrolled", "Graduate")
DROPOUT = OUTCOMES[0]
PROBABILITY_COLUMNS = ("p_dropout", "p_enrolled", "p_graduate")

# Name, type and role of each column supplied by institutions, in source order.
SOURCE_FIELDS = (
    ("marital_status", "int", "audit_only"),
    ("application_mode", "int", "categorical"),
    ("application_order", "int", "numeric"),
    ("course", "int", "categorical"),
    ("daytime_attendance", "int", "categorical"),
    ("previous_qualification", "int", "categorical"),
    ("previous_grade", "double", "numeric"),
    ("nationality", "int", "audit_only"),
    ("mother_qualification", "int", "categorical"),
    ("father_qualification", "int", "categorical"),
    ("mother_occupation", "int", "categorical"),
    ("father_occupation", "int", "categorical"),
    ("admission_grade", "double", "numeric"),
    ("displaced", "int", "audit_only"),
    ("special_needs", "int", "audit_only"),
    ("debtor", "int", "categorical"),
    ("tuition_paid", "int", "categorical"),
    ("gender", "int", "audit_only"),
    ("scholarship_holder", "int", "categorical"),
    ("age_at_enrollment", "int", "audit_only"),
    ("international", "int", "audit_only"),
    ("sem1_credited", "int", "numeric"),
    ("sem1_enrolled", "int", "numeric"),
    ("sem1_evaluations", "int", "numeric"),
    ("sem1_approved", "int", "numeric"),
    ("sem1_grade", "double", "numeric"),
    ("sem1_without_evaluations", "int", "numeric"),
    ("sem2_credited", "int", "future"),
    ("sem2_enrolled", "int", "future"),
    ("sem2_evaluations", "int", "future"),
    ("sem2_approved", "int", "future"),
    ("sem2_grade", "double", "future"),
    ("sem2_without_evaluations", "int", "future"),
    ("unemployment_rate", "double", "numeric"),
    ("inflation_rate", "double", "numeric"),
    ("gdp", "double", "numeric"),
    ("outcome", "string", "target"),
)

# Name, type and role of each column derived by ``functions.features``.
DERIVED_FIELDS = (
    ("approval_rate", "double", "numeric"),
    ("evaluation_intensity", "double", "numeric"),
    ("no_evaluation_rate", "double", "numeric"),
    ("progress_index", "double", "numeric"),
    ("preparation_gap", "double", "numeric"),
    ("no_enrollment_flag", "int", "categorical"),
    ("first_choice_flag", "int", "categorical"),
    ("financial_risk_flag", "int", "categorical"),
    ("nontraditional_age_flag", "int", "audit_only"),
)

SOURCE_COLUMNS = tuple(name for name, _, _ in SOURCE_FIELDS)
SOURCE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype, _ in SOURCE_FIELDS)
PREDICTORS = tuple(name for name, _, role in SOURCE_FIELDS if role != "target")
DERIVED_COLUMNS = tuple(name for name, _, _ in DERIVED_FIELDS)
DERIVED_MEASURES = tuple(name for name, _, role in DERIVED_FIELDS if role == "numeric")
DERIVED_FLAGS = tuple(name for name, _, role in DERIVED_FIELDS if role != "numeric")
RECORD_COLUMNS = ("record_id", "institution_id", "cohort_year", *SOURCE_COLUMNS)
RECORD_SCHEMA = (
    f"record_id bigint, institution_id bigint, cohort_year int, {SOURCE_SCHEMA}"
)

# Columns that hold integer category codes.
CODED_COLUMNS = (
    "marital_status",
    "application_mode",
    "course",
    "previous_qualification",
    "nationality",
    "mother_qualification",
    "father_qualification",
    "mother_occupation",
    "father_occupation",
)

# Columns that may only hold 0 or 1.
BINARY_COLUMNS = (
    "daytime_attendance",
    "displaced",
    "special_needs",
    "debtor",
    "tuition_paid",
    "gender",
    "scholarship_holder",
    "international",
)

# Documented value ranges (inclusive).
VALUE_RANGES = {
    "application_order": (0, 9),
    "previous_grade": (0, 200),
    "admission_grade": (0, 200),
    "sem1_grade": (0, 20),
    "sem2_grade": (0, 20),
}

# Sentinel code for an unknown occupation, and its label in reports.
OCCUPATION_COLUMNS = ("mother_occupation", "father_occupation")
UNKNOWN_OCCUPATION_CODE = 99
UNKNOWN_OCCUPATION_LABEL = "Unknown/not stated"

# Alternative column spellings found in the source data.
COLUMN_ALIASES = {"nationality": "nacionality"}


class SchemaError(ValueError):
    """Raised when the columns of a table or model do not match the expected schema."""


class LeakageError(ValueError):
    """Raised when a model would read a column that is not an allowed input."""


@dataclass(frozen=True)
class ColumnRoles:
    """Model input columns and excluded columns, grouped by role.

    ``audit_only`` columns are sensitive and kept for fairness reviews; ``future`` columns are not
    available at prediction time.
    """

    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    audit_only: tuple[str, ...] = ()
    future: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        role_counts = Counter(
            self.categorical + self.numeric + self.audit_only + self.future
        )
        duplicates = sorted(name for name, count in role_counts.items() if count > 1)
        if duplicates:
            raise SchemaError(f"columns with more than one role: {duplicates}")

    @property
    def model_inputs(self) -> tuple[str, ...]:
        """The categorical input columns followed by the numeric ones."""
        return self.categorical + self.numeric

    def role_of(self, column: str) -> str:
        """The one role of a column; a column without a role is an error."""
        for role, columns in asdict(self).items():
            if column in columns:
                return role
        raise SchemaError(f"column without a role: {column}")

    def require_model_inputs(self, columns: Iterable[str]) -> None:
        """Raise ``LeakageError`` if any column is not an allowed model input."""
        forbidden = sorted(set(columns) - set(self.model_inputs))
        if forbidden:
            raise LeakageError(f"not allowed as model inputs: {forbidden}")


def _get_columns_by_role(role_name: str) -> tuple[str, ...]:
    return tuple(
        name for name, _, role in SOURCE_FIELDS + DERIVED_FIELDS if role == role_name
    )


STUDENT_ROLES = ColumnRoles(
    categorical=_get_columns_by_role("categorical"),
    numeric=_get_columns_by_role("numeric"),
    audit_only=_get_columns_by_role("audit_only"),
    future=_get_columns_by_role("future"),
)


def require_columns(
    available: Iterable[str], required: Iterable[str], context: str
) -> None:
    """Raise ``SchemaError`` listing any required columns that are missing."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise SchemaError(f"{context}: missing columns {missing}")
