"""Jobs that profile the student records: data quality, outcomes and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.functions.decisions import is_dropout
from staycourse.functions.groups import SUBGROUP_LABELS
from staycourse.operators import distributions, profiling
from staycourse.operators.correlation import spearman
from staycourse.operators.frames import create_literal_df, unpivot_columns, union_all
from staycourse.operators.records import filter_labelled
from staycourse.plans.inputs import (
    read_all_students,
    holdout_students,
    read_training_students,
)
from staycourse.schema import (
    CODED_COLUMNS,
    DERIVED_COLUMNS,
    DERIVED_MEASURES,
    OUTCOMES,
    PREDICTORS,
    STUDENT_ROLES,
)
from staycourse.sources.outputs import OutputFolder, flatten_json
from staycourse.sources.tables import read_table

REVIEWED_FOR_OUTLIERS = (*STUDENT_ROLES.numeric, "age_at_enrollment")
BOX_PLOTTED = ("approval_rate", "sem1_grade", "progress_index")
CORRELATED = (
    "admission_grade",
    "previous_grade",
    "age_at_enrollment",
    "sem1_enrolled",
    "sem1_evaluations",
    "sem1_approved",
    "sem1_grade",
    *DERIVED_MEASURES,
    "dropout_flag",
)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw data size, missing and blank cells, duplicates and placeholders in one row."""
    return profiling.quality_counts(read_table(spark, data_dir, "students"))


def quality_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that violate each documented binary-flag or range rule."""
    return profiling.count_rule_violations(read_table(spark, data_dir, "students"))


def column_role_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's role and values to detect constant columns and target leakage."""
    records = read_training_students(spark, data_dir)
    return profiling.profile_columns(records, PREDICTORS + DERIVED_COLUMNS)


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of labelled students across the three outcomes."""
    return profiling.outcome_shares(read_table(spark, data_dir, "students"))


def subgroup_dropout_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed dropout rates by gender, tuition, debt and scholarship."""
    return profiling.subgroup_rates(read_table(spark, data_dir, "students"))


def coded_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed dropout rates by decoded course, admission route and family background."""
    students, code_labels = (
        read_table(spark, data_dir, name) for name in ("students", "code_labels")
    )
    return profiling.dropout_rates_by_code(students, CODED_COLUMNS, code_labels)


def outlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts for the numeric columns.

    Outliers are reported but not removed.
    """
    return distributions.outlier_fences(
        read_training_students(spark, data_dir), REVIEWED_FOR_OUTLIERS
    )


def approx_outlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each institution for outliers, using approximate quartiles to reduce cost."""
    records = read_training_students(spark, data_dir)
    return distributions.approx_outlier_fences(
        records, REVIEWED_FOR_OUTLIERS, ["institution_id"]
    )


def engineered_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, std, range and quartiles of the five derived academic measures."""
    return distributions.describe(
        read_training_students(spark, data_dir), DERIVED_MEASURES
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations among grades, age, first-semester measures and dropout."""
    return compute_rank_correlations(read_training_students(spark, data_dir))


def compute_rank_correlations(records: DataFrame) -> DataFrame:
    """Compute the ``spearman_matrix`` correlations for the given labelled records."""
    return spearman(
        records.withColumn("dropout_flag", is_dropout().cast("int")), CORRELATED
    )


def box_stats_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of first-semester approval, grade and progress by outcome."""
    records = read_training_students(spark, data_dir)
    return distributions.box_statistics(records, BOX_PLOTTED, ["outcome"])


def age_density_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of age at enrollment for each outcome."""
    records = filter_labelled(read_table(spark, data_dir, "students"))
    density = distributions.kernel_density(records, "age_at_enrollment", ["outcome"])
    return density.withColumnRenamed("grid_value", "grid_age")


def cohort_data_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each model input between the development and holdout cohorts."""
    development = read_all_students(spark, data_dir)
    holdout = holdout_students(spark, data_dir)
    return distributions.compute_feature_drift(development, holdout)


def publish_data_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the headline figures as the nested document ``summary.json``.

    Also writes them as the tables ``quality_figures`` and ``outcome_figures``. Returns the
    document as read back, one row per figure.
    """
    output = OutputFolder.for_job(spark, "publish_data_summary", output_dir)
    students = read_all_students(spark, data_dir)
    quality_cols = ("raw_rows", "missing_cells", "exact_duplicates")
    quality_df = profiling.quality_counts(students).selectExpr(
        *[f"{name} AS `quality.{name}`" for name in quality_cols]
    )
    wide_dfs = {
        "quality_figures": quality_df,
        "outcome_figures": _compute_outcome_stats(filter_labelled(students)),
    }
    long_dfs = (
        unpivot_columns(df, df.columns).toDF("json_path", "figure")
        for df in wide_dfs.values()
    )
    tables = output.write_tables(dict(zip(wide_dfs, long_dfs)))
    output.write_json(
        "summary.json", _to_nested_dict(dict(union_all(tables.values()).collect()))
    )
    metrics = flatten_json(output.read_json("summary.json"))
    return create_literal_df(spark, metrics, "json_path string, figure double")


def _compute_outcome_stats(records: DataFrame) -> DataFrame:
    """Aggregate labelled records into one row of metrics, with columns named by JSON path."""
    metrics = {"scope.labelled_rows": F.count("*")}
    for outcome in OUTCOMES:
        metrics[f"outcome_share.{outcome}"] = F.avg(
            (F.col("outcome") == outcome).cast("int")
        )
    for column, codes in SUBGROUP_LABELS.items():
        for code in codes:
            dropout_flag = F.when(F.col(column) == code, is_dropout().cast("int"))
            metrics[f"dropout_rate.{column}.{code}"] = F.avg(dropout_flag)
    for measure in DERIVED_MEASURES:
        metrics[f"derived_mean.{measure}"] = F.avg(measure)
    return records.agg(*[metric.alias(path) for path, metric in metrics.items()])


def _to_nested_dict(metrics: dict[str, float | None]) -> dict:
    root: dict = {}
    for path, value in metrics.items():
        *parents, key = path.split(".")
        node = root
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = value
    return root
