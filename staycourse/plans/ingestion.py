"""Jobs that ingest delivered files and record updates into stored tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.cluster import materialize
from staycourse.functions.arithmetic import is_true
from staycourse.operators.ordering import with_presorted_row_number
from staycourse.schema import RECORD_COLUMNS, RECORD_SCHEMA, SOURCE_COLUMNS
from staycourse.sources import dictionaries
from staycourse.sources.extracts import parse_deliveries
from staycourse.sources.incremental import UpsertTable
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import read_table

# Keep each record's latest update, breaking ties by the highest update ID. Arrival time is ignored.
UPDATE_PRECEDENCE = ("updated_at", "update_id")


def ingest_student_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV extracts into one typed table, assigning record IDs in file and line order.

    Writes ``records``, and unparseable files and lines to ``quarantine`` with a rejection reason.
    """
    output = OutputFolder.for_job(spark, "ingest_student_extracts", output_dir)
    parsed = parse_deliveries(read_table(spark, data_dir, "extract_files"))
    numbered = with_presorted_row_number(parsed.records(), name="record_id")
    records = numbered.select("file_id", "line_no", "record_id", *SOURCE_COLUMNS)
    return output.write_tables({"records": records, "quarantine": parsed.quarantine()})[
        "records"
    ]


def read_variable_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Catalogue the variables that each delivery's data dictionary declares.

    Writes ``catalogue``, and dictionaries that yield no variables to ``quarantine``.
    """
    output = OutputFolder.for_job(spark, "read_variable_metadata", output_dir)
    deliveries = read_table(spark, data_dir, "extract_files")
    parsed = materialize(dictionaries.parse_dictionaries(deliveries))
    tables = {
        "catalogue": dictionaries.build_variable_catalogue(parsed),
        "quarantine": dictionaries.get_rejected_dictionaries(parsed),
    }
    return output.write_tables(tables)["catalogue"]


def merge_student_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored ``students`` table.

    Deletes are stored as tombstones and filtered out on read, so an older, late-arriving update
    cannot restore a deleted record. The merge is idempotent and independent of batch order.
    """
    output = OutputFolder.for_job(spark, "merge_student_updates", output_dir)
    updates = read_table(spark, data_dir, "student_updates")
    schema = (
        f"{RECORD_SCHEMA}, updated_at timestamp, update_id bigint, is_deleted boolean"
    )
    table = UpsertTable(
        output.child("students"), schema, ["record_id"], UPDATE_PRECEDENCE
    )
    table.start_from(as_initial_versions(read_table(spark, data_dir, "students")))
    for batch in _batch_by_arrival_time(updates, batches):
        table.upsert(batch.drop("arrived_at"))
    return table.read().filter(~is_tombstone()).select(*RECORD_COLUMNS, "update_id")


def is_tombstone() -> Column:
    """Return a non-null boolean column that is true when an update deletes its record."""
    return is_true(F.col("is_deleted"))


def as_initial_versions(df: DataFrame) -> DataFrame:
    """Add null version columns so that any update takes precedence over these rows."""
    column_types = {
        "updated_at": "timestamp",
        "update_id": "bigint",
        "is_deleted": "boolean",
    }
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
    )


def _batch_by_arrival_time(updates: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split the updates into batches covering equal intervals of arrival time."""
    arrived_at = F.col("arrived_at")
    min_micros, max_micros = updates.agg(
        F.unix_micros(F.min(arrived_at)), F.unix_micros(F.max(arrived_at))
    ).first()
    if min_micros is None:
        return
    interval = (max_micros - min_micros) // batches + 1
    for start in range(min_micros, max_micros + 1, interval):
        bounds = (
            F.timestamp_micros(F.lit(micros))
            for micros in (start, start + interval - 1)
        )
        yield updates.filter(arrived_at.between(*bounds))
