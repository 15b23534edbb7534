"""Parse the JSON data dictionaries that accompany the deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.arithmetic import is_true
from staycourse.functions.features import lookup_value
from staycourse.schema import COLUMN_ALIASES, SOURCE_FIELDS

DICTIONARY_SCHEMA = """struct<
    data struct<
        name string,
        variables array<struct<
            name string, role string, type string, demographic string, units string,
            missing_values string
        >>
    >
>"""


def parse_dictionaries(deliveries: DataFrame) -> DataFrame:
    """Parse each file's dictionary into ``data``, setting ``reason`` if it yields no variables."""
    # Spark ignores trailing text after a JSON value. To detect it, wrap the document in an
    # envelope whose final sentinel field, ``sealed``, then fails to parse.
    envelope = F.from_json(
        F.concat(F.lit('{"document": '), "metadata_json", F.lit(', "sealed": true}')),
        f"document {DICTIONARY_SCHEMA}, sealed boolean, unparsed string",
        {"columnNameOfCorruptRecord": "unparsed", "allowSingleQuotes": "false"},
    )
    data = F.col("envelope.document.data")
    reason = (
        F.when(F.isnull("metadata_json"), "missing")
        .when(
            F.isnull("envelope.sealed") | F.isnotnull("envelope.unparsed"), "malformed"
        )
        .when(~is_true(F.array_size(data["variables"]) > 0), "no_variables")
    )
    parsed_df = deliveries.withColumn("envelope", envelope).withColumn("reason", reason)
    rejected_text = F.when(F.isnotnull("reason"), F.col("metadata_json"))
    return parsed_df.select(
        "file_id", data, "reason", rejected_text.alias("rejected_text")
    )


def get_rejected_dictionaries(dictionaries: DataFrame) -> DataFrame:
    """Return the dictionaries that are missing, are malformed or list no variables."""
    return dictionaries.filter(F.col("reason").isNotNull()).drop("data")


def build_variable_catalogue(dictionaries: DataFrame) -> DataFrame:
    """Return one row per file and variable, with its normalized name and modelling role."""
    valid_variables = F.when(F.col("reason").isNull(), F.col("data.variables"))
    variables_df = dictionaries.select(
        "file_id",
        F.col("data.name").alias("dataset_name"),
        F.posexplode(valid_variables).alias("position", "variable"),
    )
    trimmed = F.btrim("variable.name", F.lit(" \t"))
    canonical = lookup_value(
        trimmed, {alias: name for name, alias in COLUMN_ALIASES.items()}
    )
    model_use = lookup_value(
        "column_name", {name: role for name, _, role in SOURCE_FIELDS}
    )
    return variables_df.withColumn(
        "column_name", F.coalesce(canonical, trimmed)
    ).select(
        "file_id",
        (F.col("position") + 1).alias("variable_no"),
        "dataset_name",
        "column_name",
        F.col("variable.role").alias("declared_role"),
        F.col("variable.type").alias("declared_type"),
        "variable.demographic",
        "variable.units",
        lookup_value("variable.missing_values", {"yes": True, "no": False}).alias(
            "has_missing"
        ),
        F.coalesce(model_use, F.lit("unknown")).alias("model_use"),
    )
