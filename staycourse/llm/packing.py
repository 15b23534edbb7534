"""Bin packing of documents into training sequences, splitting only those that exceed capacity.

The search shuffles only piece lengths, which are hash-partitioned into shards of a few thousand.
Each shard is optimised by an island-model evolutionary algorithm, with one Spark group per island.
Between epochs, a shuffle migrates each island's best packing to the next island in the ring.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycourse.cluster import materialize, get_shuffle_partitions
from staycourse.llm.arrays import (
    offsets_from_sizes,
    to_binary_array,
    lists,
    concat_ranges,
)
from staycourse.llm.bin_evolution import Island
from staycourse.llm.tasks import make_text_udf, unique_column_name
from staycourse.llm.token_ids import encoder_for
from staycourse.shipping import ship_package

# Each distinct word is encoded once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 2**22
_POPULATION_SCHEMA = (
    "shard bigint, island int, lengths array<int>, bins array<int>, cost array<bigint>"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Evolutionary search settings. No setting packs a shard worse than best-fit decreasing."""

    shard_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children_per_epoch: int = 60
    seed: int = 42


def split_documents(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``token_ids`` for each piece.
    ``eos_id`` is appended to every document, so a null or empty text yields only that token.
    Documents over ``capacity`` are split into full pieces and a remainder. ``token_ids`` holds
    little-endian unsigned 32-bit integers. Document ids are passed through even if null or
    duplicated, and other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        ids, sizes = encoder_for(tokenizer_definition.value).encode(texts)
        ids = np.insert(ids, np.cumsum(sizes), eos_id).astype("<u4", copy=False)
        counts = sizes // capacity + 1
        starts = np.repeat(
            offsets_from_sizes(sizes + 1)[:-1], counts
        ) + capacity * concat_ranges(0, counts)
        return lists(
            to_binary_array(ids, 4 * np.append(starts, len(ids))),
            offsets_from_sizes(counts),
        )

    split_udf = make_text_udf(spark, tokenize_and_split, "array<binary>", _CHUNK_BYTES)
    return (
        docs.select("doc_id", split_udf("text").alias("pieces"))
        .selectExpr("doc_id", "posexplode(pieces) AS (piece, token_ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"bigint(piece) * {capacity} AS start",
            "octet_length(token_ids) DIV 4 AS length",
            "token_ids",
        )
    )


def pack(
    pieces: DataFrame, capacity: int = 2048, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Pack pieces contiguously into sequences, adding or replacing ``sequence_id`` and ``offset``.

    Each row is a separate piece, regardless of its other columns. Rows whose ``length`` is null or
    outside 1 to ``capacity`` cannot be packed and get nulls in both columns.
    """
    row_id_col = unique_column_name(pieces, "row")
    unassigned = pieces.drop("sequence_id", "offset")
    indexed = materialize(
        unassigned.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    lengths = indexed.selectExpr(f"{row_id_col} AS row", "length")
    partial_pieces = lengths.filter(F.col("length").between(1, capacity - 1))
    shards = materialize(_build_shards(partial_pieces, config))
    best_packings = _optimise_shards(shards, capacity, config)

    # Use the first row id as the sequence id, so shards do not need to coordinate ids.
    bin_window = Window.partitionBy("shard", "bins").orderBy("rows")
    assignments = (
        shards.join(best_packings, "shard")
        .select("shard", F.inline(F.arrays_zip("rows", "lengths", "bins")))
        .select(
            F.col("rows").alias(row_id_col),
            F.first("rows").over(bin_window).alias("sequence_id"),
            (F.sum("lengths").over(bin_window) - F.col("lengths")).alias("offset"),
        )
    )
    full_pieces = lengths.filter(F.col("length") == capacity).selectExpr(
        "row", "row", "0"
    )
    return indexed.join(assignments.union(full_pieces), row_id_col, "left").drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, token_ids))) AS parts"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _build_shards(pieces: DataFrame, config: EvolutionConfig) -> DataFrame:
    num_shards = max(1, math.ceil(pieces.count() / config.shard_pieces))
    shard = F.pmod(F.xxhash64("row", F.lit(config.seed)), num_shards).alias("shard")
    members = F.expr(
        "array_sort(collect_list(struct(int(length) AS length, row))) AS members"
    )
    shards = pieces.groupBy(shard).agg(members)
    return shards.selectExpr(
        "shard", "members.row AS rows", "members.length AS lengths"
    )


def _optimise_shards(
    shards: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the ``bins`` of each shard's lowest-cost packing across all islands."""

    def make_epoch_fn(epoch: int):
        def evolve_island(members: pa.Table) -> pa.Table:
            shard = members["shard"][0].as_py()
            island_id = members["island"][0].as_py()
            # Seed by shard, island and epoch so that task retries are deterministic.
            rng = np.random.default_rng([config.seed, shard, island_id, epoch])
            island = Island(members["lengths"][0].values.to_numpy(), capacity, rng)
            if epoch:
                parents = [
                    island.packing(bins.values.to_numpy()) for bins in members["bins"]
                ]
            else:
                parents = island.founders(config.population)
            best = island.evolve(parents, config.population, config.children_per_epoch)
            routed = [
                *((island_id, packing) for packing in best),
                ((island_id + 1) % config.islands, best[0]),
            ]
            rows = [
                (shard, target, island.lengths, packing.bins, packing.cost)
                for target, packing in routed
            ]
            return pa.table(list(map(list, zip(*rows))), members.schema)

        return evolve_island

    ship_package(shards.sparkSession)
    population = shards.selectExpr(
        "shard",
        f"explode(sequence(0, {config.islands - 1})) AS island",
        "lengths",
        "CAST(NULL AS array<int>) AS bins",
        "CAST(NULL AS array<bigint>) AS cost",
    )
    for epoch in range(config.epochs):
        islands = population.repartition(
            get_shuffle_partitions(shards), "shard", "island"
        )
        population = islands.groupBy("shard", "island").applyInArrow(
            make_epoch_fn(epoch), _POPULATION_SCHEMA
        )
    return population.groupBy("shard").agg(
        F.expr("min(struct(cost, bins)).bins AS bins")
    )
