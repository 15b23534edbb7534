"""Model training settings, read from the Spark configuration so that they apply to every job."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from staycourse import policy

CONF_PREFIX = "spark.staycourse."


@dataclass(frozen=True)
class FitSettings:
    """Training settings, each overridable through the session's ``spark.staycourse.<field>``.

    ``min_category_rows``: minimum training records for a category to be encoded as its own
    feature. Increase it with the dataset size, or mistyped codes become features.

    ``max_fitting_rows``: maximum labelled records used to train trees, forests and boosting,
    sampled by a seeded hash and stratified by outcome. This bounds model size, so scoring and
    explanation time scale linearly with the row count. Preprocessing, class weights, logistic
    regression, scoring, explanations and audits always use all records.

    ``logistic_solver``: "newton" needs about eight passes but a features-by-features Hessian;
    "lbfgs" needs about 200 and scales to thousands of features. Both converge to the same minimum.
    """

    min_category_rows: int = policy.MIN_CATEGORY_ROWS
    max_fitting_rows: int = 200_000
    logistic_solver: str = "newton"

    def __post_init__(self) -> None:
        if self.logistic_solver not in ("newton", "lbfgs"):
            raise ValueError(
                f"the solver is newton or lbfgs, not {self.logistic_solver}"
            )
        if min(self.min_category_rows, self.max_fitting_rows) < 1:
            raise ValueError("numbers of rows must be positive")

    @classmethod
    def of(cls, spark: SparkSession) -> FitSettings:
        """Read the settings from the session configuration, using defaults for unset fields."""
        overrides = (
            (field, spark.conf.get(CONF_PREFIX + field.name, None))
            for field in fields(cls)
        )
        return cls(
            **{
                field.name: type(field.default)(value)
                for field, value in overrides
                if value
            }
        )
