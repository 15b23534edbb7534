"""Jobs that turn student records into study datasets and model features.

All preprocessing is fitted on the labelled development records only. The holdout cohort is
transformed but never used for fitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycourse.cluster import map_concurrently, run_concurrently
from staycourse.functions.features import known_outcome
from staycourse.functions.quality import missing_cells
from staycourse.operators import checks, profiling, sampling
from staycourse.operators.components import Moments
from staycourse.operators.encoding import (
    Encoder,
    TrainingCounts,
    feature_array,
    one_hot_encode_long,
)
from staycourse.operators.frames import create_literal_df, union_all
from staycourse.operators.records import (
    first_semester_view,
    filter_labelled,
    decode_records,
    with_derived_columns,
)
from staycourse.plans.inputs import (
    read_all_students,
    holdout_students,
    read_training_students,
)
from staycourse.schema import (
    DERIVED_COLUMNS,
    OCCUPATION_COLUMNS,
    STUDENT_ROLES,
    ColumnRoles,
)
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import read_table

SPLITS = ("train", "test")


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute derived ratios and flags for each student and decode the occupation codes."""
    records = with_derived_columns(read_table(spark, data_dir, "students"))
    decoded_df = decode_records(records, OCCUPATION_COLUMNS)
    return decoded_df.select(
        "record_id", *DERIVED_COLUMNS, *OCCUPATION_COLUMNS, "outcome"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 80/20 train/test split, exactly stratified by outcome."""
    records = sampling.with_split(read_table(spark, data_dir, "students"))
    return records.select("record_id", "outcome", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five reproducible random cross-validation folds, stratified by outcome."""
    records = sampling.with_folds(read_table(spark, data_dir, "students"))
    return records.select("record_id", "outcome", "fold")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balanced class weight for each labelled student."""
    records = sampling.with_class_weights(read_table(spark, data_dir, "students"))
    return records.select("record_id", "outcome", "class_rows", "class_weight")


def prepare_study_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the datasets ``cleaned``, ``primary``, ``train`` and ``test``, and a quality report.

    ``primary`` is the labelled subset of ``cleaned`` without the second-semester columns, which
    would cause target leakage. Fails unless the stored train and test sets are disjoint and cover
    ``primary`` exactly. Returns the outcome counts of all four stored datasets.
    """
    output = OutputFolder.for_job(spark, "prepare_study_datasets", output_dir)
    students = read_all_students(spark, data_dir)
    base_tables = {
        "cleaned": decode_records(students),
        "quality_summary": profiling.quality_counts(students),
        "quality_rules": profiling.count_rule_violations(students),
    }
    cleaned = output.write_tables(base_tables)["cleaned"]
    primary = first_semester_view(cleaned)
    stored = output.write_tables({"primary": primary, **split_datasets(primary)})

    splits = {name: stored[name] for name in SPLITS}
    missing = checks.lost_records(stored["primary"], union_all(splits.values()))
    checks.require_intact(
        checks.split_report(splits, checks.find_split_violations(splits, missing))
    )
    return union_all(
        _summarize_outcomes(*item) for item in {"cleaned": cleaned, **stored}.items()
    )


def split_datasets(records: DataFrame) -> dict[str, DataFrame]:
    """Split the labelled records into 'train' and 'test' DataFrames."""
    split_df = sampling.with_split(records)
    return {
        name: split_df.filter(F.col("split") == name).drop("split") for name in SPLITS
    }


def impute_missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing holdout model inputs with the training modes and medians.

    Saves the fill values as ``fill_values.json``.
    """
    output = OutputFolder.for_job(spark, "impute_missing_values", output_dir)
    encoder = Encoder.fit(read_training_students(spark, data_dir))
    modes = {encoding.column: encoding.fill for encoding in encoder.categories}
    medians = {scaler.column: scaler.median for scaler in encoder.numbers}
    output.write_json("fill_values.json", {"modes": modes, "medians": medians})
    return holdout_students(spark, data_dir).select(
        "record_id",
        *[
            F.expr(encoding.filled_sql()).alias(encoding.column)
            for encoding in encoder.codings
        ],
        missing_cells(encoder.input_columns).alias("imputed_cells"),
    )


def onehot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the active one-hot feature for each holdout student and categorical input.

    Rare and unseen values share an infrequent category. Saves the ``vocabulary`` with its
    training counts.
    """
    output = OutputFolder.for_job(spark, "onehot_encode", output_dir)
    roles = ColumnRoles(categorical=STUDENT_ROLES.categorical)
    counts = TrainingCounts(read_training_students(spark, data_dir), roles)
    vocabulary, encoders = run_concurrently(
        spark,
        lambda: output.write_table("vocabulary", counts.vocabulary().drop("set_no")),
        lambda: counts.encoders,
    )
    return one_hot_encode_long(
        holdout_students(spark, data_dir), encoders[0], vocabulary
    )


def robust_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the holdout numeric inputs using the training median and interquartile range.

    Saves the medians and scales as ``scaling.json``.
    """
    output = OutputFolder.for_job(spark, "robust_scale", output_dir)
    roles = ColumnRoles(numeric=STUDENT_ROLES.numeric)
    encoder = Encoder.fit(read_training_students(spark, data_dir), roles)
    output.write_json("scaling.json", encoder.to_document())
    scaled_cols = [
        F.expr(scaler.encoded_sql()).alias(scaler.column) for scaler in encoder.numbers
    ]
    return holdout_students(spark, data_dir).select("record_id", *scaled_cols)


def assemble_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full numeric feature matrix for the training and holdout students.

    Saves the fitted steps and the ordered feature names as ``preprocessing.json``.
    """
    output = OutputFolder.for_job(spark, "assemble_feature_matrix", output_dir)
    train = read_training_students(spark, data_dir)
    encoder = Encoder.fit(train)
    STUDENT_ROLES.require_model_inputs(encoder.input_columns)
    output.write_json("preprocessing.json", encoder.to_document())
    encoded = encode_train_and_holdout(
        encoder, train, holdout_students(spark, data_dir)
    )
    return encoded.select(
        "dataset", "record_id", feature_array(encoder.features).alias("features")
    )


def encode_train_and_holdout(
    encoder: Encoder, train: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Union and encode the training and holdout records, tagged by a ``dataset`` column."""
    combined_df = union_all(
        records.withColumns({"dataset": F.lit(name), "outcome": known_outcome()})
        for name, records in {
            "train": filter_labelled(train),
            "holdout": holdout,
        }.items()
    )
    return encoder.encode(combined_df, ["dataset", "record_id", "outcome"])


def standardize_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize features by the training mean and std, and report each one's holdout shift.

    Writes the matrices ``train`` and ``holdout``, and the moments as ``standardization.json``.
    """
    output = OutputFolder.for_job(spark, "standardize_feature_matrix", output_dir)
    train = read_training_students(spark, data_dir)
    encoder = Encoder.fit(train)
    encoded = {
        "train": encoder.encode(train),
        "holdout": encoder.encode(holdout_students(spark, data_dir)),
    }
    train_stats, holdout_stats = map_concurrently(
        spark, lambda df: Moments.measure(df, encoder.features), encoded.values()
    )
    if train_stats is None:
        raise ValueError("standardising needs labelled training records")
    output.write_json("standardization.json", train_stats.to_document())
    matrix_cols = ["record_id", train_stats.standardized().alias("features")]
    output.write_tables({name: df.select(matrix_cols) for name, df in encoded.items()})

    mean_shift: Sequence = [None] * len(encoder.features)
    std_ratio: Sequence = mean_shift
    if holdout_stats is not None:
        mean_shift = (holdout_stats.mean - train_stats.mean) / train_stats.divisor
        std_ratio = holdout_stats.std / train_stats.divisor
    return create_literal_df(
        spark,
        zip(
            [feature.name for feature in encoder.features],
            train_stats.mean,
            train_stats.std,
            mean_shift,
            std_ratio,
        ),
        "encoded_feature string, train_mean double, train_std double, holdout_mean double,"
        " holdout_std double",
    )


def _summarize_outcomes(dataset: str, records: DataFrame) -> DataFrame:
    counts = records.groupBy(
        F.lit(dataset).alias("dataset"),
        F.coalesce("outcome", F.lit("Unlabelled")).alias("outcome"),
    ).agg(F.count("*").alias("students"))
    return counts.select(
        "*",
        (
            F.col("students") / F.sum("students").over(Window.partitionBy("dataset"))
        ).alias("share"),
        F.lit(len(set(STUDENT_ROLES.future) & set(records.columns))).alias(
            "future_columns"
        ),
    )
