"""Helpers for processing text columns and size-bounded tiles of rows in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.cluster import (
    BATCH_BYTES,
    BATCH_SETTING,
    set_default_conf,
    get_shuffle_partitions,
)
from staycourse.llm.arrays import CHUNK_BYTES, apply_in_chunks
from staycourse.shipping import ship_package

TileFunction = Callable[[pa.RecordBatch, list[slice]], pa.RecordBatch]


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the package to executors and limit the Arrow batch size if no limit is configured.

    Text columns fill Spark's default 64 MB batches. The executor and its Python workers each keep
    several off-heap copies of a batch, and retain that memory across stages.
    """
    ship_package(spark)
    set_default_conf(spark, BATCH_SETTING, BATCH_BYTES)


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a kernel that maps a chunk of texts to one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(kernel, texts, chunk_bytes)

    prepare_text_tasks(spark)
    # Mark as nondeterministic so the optimiser does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def replicate_to_tiles(
    df: DataFrame, group: Column, block: Column, num_blocks: Column
) -> DataFrame:
    """Replicate each row to tiles pairing its block with its group's first ``num_blocks`` blocks.

    Adds the ``tile`` key and the ``left`` and ``right`` flags for the row's side of the tile. Both
    flags are true when a block is paired with itself.
    """
    exploded = df.select(
        "*", block.alias("block"), F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    row_block = F.col("block")
    other_block = F.col("col")
    return exploded.select(
        *df.columns,
        F.struct(
            group, F.least(row_block, other_block), F.greatest(row_block, other_block)
        ).alias("tile"),
        (row_block <= other_block).alias("left"),
        (row_block >= other_block).alias("right"),
    )


def map_tiles(df: DataFrame, func: TileFunction, schema: str) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, passing each tile's slice of the batch.

    The caller must bound the tile size. Unlike a grouped map, many small tiles share one call.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            keys = np.column_stack(
                [field.to_numpy() for field in batch["tile"].flatten()]
            )
            starts = [
                0,
                *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
            ]
            if starts[-1]:
                yield func(
                    batch[: starts[-1]], [slice(*pair) for pair in pairwise(starts)]
                )
            pending = [batch[starts[-1] :]]
        for batch in pending:
            yield func(batch, [slice(0, batch.num_rows)])

    ship_package(df.sparkSession)
    partitioned = df.repartition(
        get_shuffle_partitions(df), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(process_batches, schema)


def numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named flat columns of a batch as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
