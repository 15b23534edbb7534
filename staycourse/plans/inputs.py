"""Input readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycourse.cluster import spread
from staycourse.models.locked import load_locked_forest
from staycourse.models.risk_model import RiskModel
from staycourse.operators.comparison import distinct_usable_scores
from staycourse.operators.records import (
    filter_labelled,
    get_valid_scores,
    with_derived_columns,
)
from staycourse.sources.tables import read_table


def read_all_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all development records, including unlabelled ones, and add derived columns."""
    return with_derived_columns(spread(read_table(spark, data_dir, "students")))


def read_training_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled development records and add derived columns."""
    return filter_labelled(read_all_students(spark, data_dir))


def holdout_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the later holdout cohorts, including unlabelled records, and add derived columns."""
    return with_derived_columns(spread(read_table(spark, data_dir, "holdout_students")))


def read_heldout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged holdout probabilities, dropping invalid rows."""
    return get_valid_scores(read_table(spark, data_dir, "risk_scores"))


def read_tuning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged out-of-fold probabilities, dropping invalid and duplicate rows."""
    return distinct_usable_scores(read_table(spark, data_dir, "cv_scores"))


def locked_forest(spark: SparkSession, data_dir: str) -> RiskModel:
    """Load the saved production forest model."""
    return load_locked_forest(read_table(spark, data_dir, "forest_trees"))
