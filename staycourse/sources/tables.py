"""Schemas and readers for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, FractionalType, IntegralType, StructType

from staycourse.schema import RECORD_SCHEMA, SchemaError, require_columns

_SCORE_FIELDS = "outcome string, p_dropout double, p_enrolled double, p_graduate double"

SCHEMAS = {
    "students": RECORD_SCHEMA,
    "holdout_students": RECORD_SCHEMA,
    "student_updates": (
        "update_id bigint, updated_at timestamp, arrived_at timestamp, is_deleted boolean, "
        + RECORD_SCHEMA
    ),
    "extract_files": (
        "file_id bigint, institution_id bigint, arrived_at timestamp, csv_text string, "
        "metadata_json string"
    ),
    "cv_scores": f"record_id bigint, model_name string, params string, fold int, {_SCORE_FIELDS}",
    "risk_scores": f"record_id bigint, {_SCORE_FIELDS}",
    "attributions": (
        "record_id bigint, encoded_feature string, feature_value double, shap_value double"
    ),
    "score_events": (
        "event_id bigint, record_id bigint, institution_id bigint, scored_at timestamp, "
        "arrived_at timestamp, p_dropout double"
    ),
    "forest_trees": (
        "tree_id bigint, nodes array<struct<feature string, code int, threshold double, "
        "null_left boolean, left_child int, right_child int, cover double, p_dropout double, "
        "p_enrolled double, p_graduate double>>"
    ),
    "code_labels": "column_name string, code int, code_label string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate it against its declared schema.

    The stored schema is validated rather than overridden, because Spark would silently fill a
    declared but missing column with nulls.
    """
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], name
    )


def conform_to_schema(df: DataFrame, schema: str, source_name: str) -> DataFrame:
    """Select the declared columns, casting numeric widths and rejecting other type mismatches."""
    expected_schema = StructType.fromDDL(schema)
    actual_types = {field.name: field.dataType for field in df.schema}
    require_columns(actual_types, expected_schema.names, source_name)
    select_exprs = []
    for field in expected_schema:
        actual = actual_types[field.name].simpleString()
        expected = field.dataType.simpleString()
        if actual == expected:
            select_exprs.append(field.name)
        elif _same_numeric_family(actual_types[field.name], field.dataType):
            select_exprs.append(f"CAST({field.name} AS {expected}) AS {field.name}")
        else:
            raise SchemaError(
                f"{source_name}: {field.name} is {actual}, not {expected}"
            )
    return df if select_exprs == list(actual_types) else df.selectExpr(*select_exprs)


def _same_numeric_family(left: DataType, right: DataType) -> bool:
    families = (IntegralType, FractionalType)
    return any(
        isinstance(left, family) and isinstance(right, family) for family in families
    )
