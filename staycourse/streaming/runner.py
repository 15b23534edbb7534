"""Helpers to start and await streaming queries and to replay stored logs through them."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import SCHEMAS, read_table, table_path

# Process all available data, then stop. Long-running services pass ``processingTime`` instead.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# Maximum total file size per micro-batch. Even a small log is replayed in several batches.
BATCH_BYTES = 2**36
REPLAY_BATCHES = 3

_LANDED_FILE_BYTES = 2**27

Trigger = Mapping[str, object]
BatchHandler = Callable[[DataFrame, int], None]


def read_landing_stream(
    spark: SparkSession, table: str, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a landing directory using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark skips new files with timestamps over a week older than the latest file's.
    return reader.option("maxFileAge", "36500d").parquet(path)


def replay_table(
    data_dir: str, table: str, output: OutputFolder, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replay a stored log in bounded micro-batches to backfill a streaming job or catch it up.

    A micro-batch cannot be smaller than one file, so a staging stream first copies unprocessed
    files to ``landing``, splitting them by size without changing any rows. The job reads from there.
    """
    spark = output.spark
    source = table_path(data_dir, table)
    landing = output.child("landing")
    n_rows = read_table(spark, data_dir, table).count()
    size = OutputFolder(spark, source).size()
    rows_per_file = math.ceil(
        n_rows / max(REPLAY_BATCHES, size / min(batch_bytes, _LANDED_FILE_BYTES))
    )
    # Convert the path to a glob so it can refer to either a single file or a directory.
    writer = read_landing_stream(
        spark, table, re.sub(".$", r"[\g<0>]", source)
    ).writeStream.options(
        checkpointLocation=output.path("intake"), maxRecordsPerFile=rows_per_file
    )
    await_queries(
        [writer.trigger(**AVAILABLE_NOW_TRIGGER).start(landing.root, "parquet")]
    )
    target_bytes = math.ceil(landing.size() / REPLAY_BATCHES)
    return read_landing_stream(
        spark, table, landing.root, max(1, min(batch_bytes, target_bytes))
    )


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. Duplicates must be identical.

    Streaming deduplication has no map-side combine, so duplicates are first dropped within each
    Arrow batch before the shuffle. This stops a hot key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def start(
    stream: DataFrame,
    batch_handler: BatchHandler,
    checkpoint: str,
    trigger: Trigger,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. The handler must be idempotent, as batches can be retried."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(batch_handler).trigger(**trigger).start()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
