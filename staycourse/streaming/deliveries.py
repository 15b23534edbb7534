"""Streaming ingestion of CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staycourse.cluster import run_concurrently
from staycourse.schema import SOURCE_SCHEMA
from staycourse.sources.extracts import parse_deliveries
from staycourse.sources.incremental import AppendTable
from staycourse.sources.outputs import OutputFolder
from staycourse.streaming import runner


class ExtractIngestion:
    """Parses deliveries and appends to the ``records``, ``quarantine`` and ``ledger`` tables."""

    def __init__(self, output: OutputFolder) -> None:
        self._output = output
        self.records = AppendTable(
            output.child("records"), f"file_id bigint, line_no int, {SOURCE_SCHEMA}"
        )
        self.quarantine = AppendTable(
            output.child("quarantine"),
            "file_id bigint, line_no int, reason string, rejected_text string",
        )
        self.ledger = AppendTable(
            output.child("ledger"),
            "file_id bigint, institution_id bigint, status string, accepted_lines bigint,"
            " rejected_lines bigint, labelled_lines bigint",
        )

    def start(
        self,
        deliveries: DataFrame,
        trigger: runner.Trigger = runner.AVAILABLE_NOW_TRIGGER,
    ) -> list[StreamingQuery]:
        """Start the query, resuming from its checkpoint if one exists."""
        return [
            runner.start(
                deliveries, self._store, self._output.path("checkpoint"), trigger
            )
        ]

    def _store(self, deliveries: DataFrame, batch_no: int) -> None:
        parsed = parse_deliveries(deliveries)
        run_concurrently(
            deliveries.sparkSession,
            lambda: self.records.append(parsed.records(), batch_no),
            lambda: self.quarantine.append(parsed.quarantine(), batch_no),
        )
        # Write the ledger last, so it never lists a file whose records are not committed.
        self.ledger.append(parsed.ledger(), batch_no)


def stream_ingest_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV deliveries as a stream and return each file's status and line counts."""
    output = OutputFolder.for_job(spark, "stream_ingest_extracts", output_dir)
    job = ExtractIngestion(output)
    runner.await_queries(
        job.start(runner.replay_table(data_dir, "extract_files", output))
    )
    return job.ledger.read()
