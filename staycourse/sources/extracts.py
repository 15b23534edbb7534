"""Read and validate student records delivered as CSV files.

A delivery is a row with the whole file in ``csv_text``. Files are split into lines and
repartitioned before parsing, so one very large file does not cause a straggler task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.cluster import materialize
from staycourse.functions.features import is_labelled
from staycourse.functions.quality import is_blank
from staycourse.operators.ordering import with_row_number
from staycourse.schema import (
    COLUMN_ALIASES,
    PREDICTORS,
    RECORD_SCHEMA,
    SOURCE_COLUMNS,
    SOURCE_FIELDS,
    SOURCE_SCHEMA,
)
from staycourse.sources.tables import conform_to_schema

_LINE_END_PATTERN = r"\r?\n"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_NUMBER_PATTERNS = {"int": r"-?[0-9]++", "double": r"-?[0-9]++(?:\.[0-9]++)?"}
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "unparsed"}


class ParsedDeliveries(NamedTuple):
    """Validation results per file (``status``) and per data line (``reason``, null if valid)."""

    files: DataFrame
    lines: DataFrame

    def records(self) -> DataFrame:
        """Return the accepted lines as typed records."""
        accepted_df = self.lines.filter(F.col("reason").isNull())
        return accepted_df.select("file_id", "line_no", *SOURCE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return rejected lines, plus rejected files (with their header and a null line number)."""
        rejected_lines = self.lines.filter(F.col("reason").isNotNull())
        rejected_files = self.files.filter(F.col("status") != "loaded")
        return rejected_lines.select(
            "file_id", "line_no", "reason", "rejected_text"
        ).unionByName(
            rejected_files.select(
                "file_id", F.col("status").alias("reason"), "rejected_text"
            ),
            allowMissingColumns=True,
        )

    def ledger(self) -> DataFrame:
        """Return each file's status and its accepted, rejected and labelled line counts."""
        is_accepted = F.col("reason").isNull()
        line_counts = self.lines.groupBy("file_id").agg(
            F.count_if(is_accepted).alias("accepted_lines"),
            F.count_if(~is_accepted).alias("rejected_lines"),
            F.count_if(is_accepted & is_labelled()).alias("labelled_lines"),
        )
        ledger = self.files.drop("rejected_text").join(line_counts, "file_id", "left")
        return ledger.fillna(0, line_counts.columns[1:])


def parse_deliveries(deliveries: DataFrame) -> ParsedDeliveries:
    """Validate each file's header and parse the lines of valid files against the source schema.

    Lines are shuffled once to spread large files across partitions, and are materialized in order.
    """
    text = F.col("csv_text")
    status_df = deliveries.withColumn(
        "status",
        F.when(text.isNull() | (text == ""), "empty")
        .when(F.substring_index(text, "\n", 1).rlike(_header_pattern()), "loaded")
        .otherwise("bad_header"),
    )
    header = F.when(F.col("status") == "bad_header", F.substring_index(text, "\n", 1))
    files = status_df.select(
        "file_id", "institution_id", "status", header.alias("rejected_text")
    )
    lines = (
        status_df.filter(F.col("status") == "loaded")
        .select(
            "file_id",
            F.posexplode(F.split(text, _LINE_END_PATTERN)).alias("position", "line"),
        )
        .filter((F.col("position") > 0) & ~is_blank(F.col("line")))
        .select("file_id", (F.col("position") + 1).alias("line_no"), "line")
        .repartitionByRange("file_id", "line_no")
        .sortWithinPartitions("file_id", "line_no")
    )
    return ParsedDeliveries(files, materialize(_parse_lines(lines)))


def read_csv_deliveries(
    spark: SparkSession, path: str, institution_id: int
) -> DataFrame:
    """Read one institution's CSV files as deliveries, using a hash of the path as ``file_id``."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(institution_id).cast("bigint").alias("institution_id"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("csv_text"),
    )


def read_record_csv(spark: SparkSession, path: str, institution_id: int) -> DataFrame:
    """Read trusted CSV files of any size as a student table, numbering records in file order.

    Files are split across tasks. Columns are mapped to the source schema by position, ignoring
    header names, and a line that does not match the schema fails the job.
    """
    reader = spark.read.schema(SOURCE_SCHEMA).options(
        header=True, escape='"', mode="FAILFAST"
    )
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    # Materialize first: the generated ids would change if a recomputation split files differently.
    lines = materialize(reader.csv(path).withColumn("place", sort_key))
    numbered_df = with_row_number(lines, ["place"], name="record_id")
    metadata = {
        "institution_id": F.lit(institution_id),
        "cohort_year": F.lit(None).cast("int"),
    }
    return conform_to_schema(numbered_df.withColumns(metadata), RECORD_SCHEMA, path)


def _parse_lines(lines: DataFrame) -> DataFrame:
    parsed_df = lines.withColumn(
        "fields", F.from_csv("line", _line_schema(), _CSV_OPTIONS)
    )
    line = F.col("line")
    reason = (
        F.when(~line.rlike(_field_count_pattern()), "wrong_field_count")
        .when(~line.rlike(_numbers_pattern()), "not_a_number")
        .when(F.col("fields.unparsed").isNotNull(), "number_too_large")
    )
    return parsed_df.withColumn("reason", reason).selectExpr(
        "file_id",
        "line_no",
        "reason",
        "CASE WHEN reason IS NOT NULL THEN line END AS rejected_text",
        *[f"fields.{name}" for name in PREDICTORS],
        "nullif(fields.outcome, '') AS outcome",
    )


def _line_schema() -> Column:
    return F.lit(f"{SOURCE_SCHEMA}, unparsed string")


def _header_pattern() -> str:
    """Build a regex for the source column names in order, allowing a BOM, padding and quotes."""
    pad = r"[ \t]*+"
    name_patterns = (
        f"(?:{name}|{COLUMN_ALIASES.get(name, name)})" for name in SOURCE_COLUMNS
    )
    field_patterns = (
        f'{pad}(?>{name}|"{pad}{name}{pad}"){pad}' for name in name_patterns
    )
    return r"^\x{FEFF}?" + ",".join(field_patterns) + r"\r?\z"


def _field_count_pattern() -> str:
    return rf"^(?>{_CSV_FIELD_PATTERN},){{{len(PREDICTORS)}}}{_CSV_FIELD_PATTERN}\z"


def _numbers_pattern() -> str:
    """Build a regex requiring every predictor to be empty or a plain number.

    Spark's parser alone would also accept 1e3, +1 or NaN.
    """
    patterns = (
        _NUMBER_PATTERNS[dtype]
        for name, dtype, _ in SOURCE_FIELDS
        if name in PREDICTORS
    )
    return "^" + "".join(f'(?>{pattern}|"(?:{pattern})?"|),' for pattern in patterns)
