"""Spark utilities for sessions, checkpointing, size checks and concurrent jobs."""

from __future__ import annotations

import math
import tempfile
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = 200_000
CONCURRENT_JOBS = 8

# Task launch overhead is roughly the cost of training on this many rows.
BUSY_ROWS = 4096
_SMALL_TASKS_PER_CORE = 32

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23

# Streaming queries retain every ID they have seen, so their state must be stored off-heap.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_checkpoint_setup = threading.Lock()


class SizeLimitExceededError(RuntimeError):
    """Raised when data that must fit on a single node exceeds its size limit."""


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the library's default config. Any other session also works."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("staycourse").config(
        map=defaults | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_conf(spark: SparkSession, name: str, value: int | str) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    If it is unset, only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_setup:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by the cluster"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="staycourse-")
            )
    return configured_dir or sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_parallelism(df: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame, unique_key: str = "record_id") -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row processing.

    Above a few megabytes per core, Spark already creates enough input partitions. Such scans are
    returned unchanged, so large tables are never shuffled here.
    """
    cores = get_parallelism(df)
    return (
        df.repartition(cores, unique_key) if df.rdd.getNumPartitions() < cores else df
    )


def repartition_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition a small DataFrame based on its row count; return a large one unchanged."""
    num_tasks = math.ceil(row_count / BUSY_ROWS)
    cores = get_parallelism(df)
    if num_tasks > _SMALL_TASKS_PER_CORE * cores:
        return df
    return df.repartition(max(1, min(num_tasks, cores)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    shuffle_partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return max(get_parallelism(df), int(shuffle_partitions))


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Check whether a materialized DataFrame has at most ``max_rows`` rows, without a full scan."""
    return not df.select().offset(max_rows).head(1)


def can_broadcast(df_or_row_count: DataFrame | int) -> bool:
    """Check whether a narrow materialized table, or a row count, is within the broadcast limit."""
    if isinstance(df_or_row_count, DataFrame):
        return has_at_most_rows(df_or_row_count, BROADCAST_ROWS)
    return df_or_row_count <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a lookup table if it is small enough.

    The table must be materialized unless ``max_rows`` gives an upper bound on its row count.
    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return (
        F.broadcast(df) if can_broadcast(df if max_rows is None else max_rows) else df
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising an error instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitExceededError(f"more than {limit} {description}")
    return rows


def map_concurrently[Item, Result](
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool. Any failure fails the whole call."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def once[Result](work: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize a function under a lock so that only one thread computes it. Errors aren't cached."""
    lock, cached_func = threading.Lock(), cache(work)

    def wrapper(*args: object) -> Result:
        with lock:
            return cached_func(*args)

    return wrapper
