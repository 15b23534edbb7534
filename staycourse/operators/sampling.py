"""Reproducible random splits, folds, samples and class weights.

Records are ordered by a hash of their id, so each split or fold is a hash range. Only the boundary
hashes need to be found; the records themselves are never sorted or shuffled. The hash is
collision-free on bigint ids, which makes the sizes exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.cluster import materialize
from staycourse.functions.arithmetic import sum_columns, indicator, random_key
from staycourse.operators.frames import create_literal_df, union_all
from staycourse.operators.records import filter_labelled
from staycourse.schema import OUTCOMES

# Hashes are counted in 2 ** 16 equal-width ranges; only ranges containing a boundary are sorted.
_RANGE_BITS = 16

SplitSizesFn = Callable[[dict[str, int]], dict[str, list[int]]]


def held_back(records: int, test_share: float = policy.TEST_FRACTION) -> int:
    """Return the test set size for an outcome with the given record count."""
    return math.floor(records * test_share + 0.5)


def with_split(
    records: DataFrame,
    test_share: float = policy.TEST_FRACTION,
    seed: int = policy.SEED,
) -> DataFrame:
    """Return labelled records with a train/test ``split``, stratified exactly by outcome."""

    def get_sizes(counts: dict[str, int]) -> dict[str, list[int]]:
        num_test = {outcome: held_back(n, test_share) for outcome, n in counts.items()}
        return {
            outcome: [num_test[outcome], n - num_test[outcome]]
            for outcome, n in counts.items()
        }

    records = filter_labelled(records)
    split_index = _assign_splits(
        records, random_key(seed, "split", "record_id"), get_sizes
    )
    return records.withColumn(
        "split", F.when(split_index == 0, "test").otherwise("train")
    )


def with_folds(
    records: DataFrame, folds: int = policy.NUM_FOLDS, seed: int = policy.SEED
) -> DataFrame:
    """Return labelled records with a stratified ``fold`` column.

    Fold sizes differ by at most 1, both per outcome and overall.
    """

    def get_sizes(counts: dict[str, int]) -> dict[str, list[int]]:
        # Allocate round-robin: each outcome continues from where the previous one stopped.
        offset, sizes = 0, {}
        for outcome, n in counts.items():
            sizes[outcome] = [
                len(range((f - offset) % folds, n, folds)) for f in range(folds)
            ]
            offset += n
        return sizes

    records = filter_labelled(records)
    return records.withColumn(
        "fold",
        _assign_splits(records, random_key(seed, "folds", "record_id"), get_sizes),
    )


def sample_records(
    records: DataFrame, sample_size: int, seed: int = policy.SEED
) -> DataFrame:
    """Return a uniform random sample of ``sample_size`` records, or all if there are fewer."""
    return records.orderBy(random_key(seed, "sample", "record_id")).limit(sample_size)


def stratified_sample(
    records: DataFrame, counts: Sequence[int], max_rows: int, seed: int = policy.SEED
) -> DataFrame:
    """Sample up to ``max_rows`` records proportionally by outcome, taking the lowest id hashes.

    ``counts`` holds the record count per outcome. Every outcome present keeps at least one record.
    """
    total = int(sum(counts))
    if total <= max_rows:
        return records
    key = random_key(seed, "fitting", "record_id")
    budget = max(0, max_rows - len(OUTCOMES))

    def sample_outcome(outcome: str, count: int) -> DataFrame:
        quota = 1 + count * budget // total
        # Pre-filter to the lowest hashes so tasks send fewer rows. The cutoff covers the quota
        # with a margin of eight standard deviations.
        fraction = (quota + 8 * math.sqrt(quota) + 64) / max(1, count)
        is_candidate = key <= min(2**63 - 1, int(fraction * 2**64) - 2**63)
        return (
            records.filter((F.col("outcome") == outcome) & is_candidate)
            .orderBy(key)
            .limit(quota)
        )

    return union_all(map(sample_outcome, OUTCOMES, map(int, counts)))


def class_weights(records: DataFrame) -> DataFrame:
    """Compute ``class_rows`` and a balanced ``class_weight`` for each outcome present."""
    counts = (
        filter_labelled(records)
        .groupBy("outcome")
        .agg(F.count("*").alias("class_rows"))
    )
    totals_df = counts.agg(
        F.sum("class_rows").alias("n"),
        F.count("*").alias("classes"),
        F.collect_list(F.struct("outcome", "class_rows")).alias("outcomes"),
    )
    weight = F.col("n") / (F.col("classes") * F.col("class_rows"))
    exploded_df = totals_df.select("n", "classes", F.inline("outcomes"))
    return exploded_df.select("outcome", "class_rows", weight.alias("class_weight"))


def with_class_weights(records: DataFrame) -> DataFrame:
    """Return labelled records with ``class_rows`` and ``class_weight`` columns.

    The weights table has at most three rows, so it is broadcast.
    """
    return records.join(F.broadcast(class_weights(records)), "outcome")


def count_outcomes(records: DataFrame) -> list[int]:
    """Return the record count for each outcome, in ``OUTCOMES`` order."""
    count_exprs = [F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES]
    return list(records.agg(*count_exprs).first())


def _assign_splits(records: DataFrame, key: Column, sizes_fn: SplitSizesFn) -> Column:
    """Return an expression for each record's 0-based split index, assigned in ``key`` order."""
    keys_df = records.select("outcome", key.alias("key")).withColumn(
        "range", F.shiftright("key", 64 - _RANGE_BITS)
    )
    cum_count = F.sum("count").over(Window.partitionBy("outcome").orderBy("range"))
    ranges_df = materialize(
        keys_df.groupBy("outcome", "range").count().withColumn("upto", cum_count)
    )
    counts = dict(sorted(ranges_df.groupBy("outcome").agg(F.max("upto")).collect()))

    boundaries = [
        (outcome, start)
        for outcome, sizes in sizes_fn(counts).items()
        for start in accumulate(sizes[:-1])
    ]
    boundary_keys = _get_keys_at_positions(keys_df, ranges_df, set(boundaries))
    boundary_indicators = [
        indicator(
            (F.col("outcome") == outcome) & (key >= boundary_keys[outcome, start])
        )
        for outcome, start in boundaries
        if start < counts[outcome]
    ]
    return sum_columns([F.lit(0), *boundary_indicators])


def _get_keys_at_positions(
    keys_df: DataFrame, ranges_df: DataFrame, positions: set[tuple[str, int]]
) -> dict:
    """Look up the key at each requested 0-based position in an outcome's sorted keys."""
    positions_df = create_literal_df(
        keys_df.sparkSession, positions, "outcome string, position bigint"
    )
    range_start = F.col("upto") - F.col("count")
    target_ranges = ranges_df.join(F.broadcast(positions_df), "outcome").filter(
        F.col("position").between(range_start, F.col("upto") - 1)
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy("outcome", "position").orderBy("key")
    )
    matched_df = (
        keys_df.join(F.broadcast(target_ranges), ["outcome", "range"])
        .withColumn("own_position", range_start + rank_in_range - 1)
        .filter(F.col("own_position") == F.col("position"))
    )
    return {(row.outcome, row.position): row.key for row in matched_df.collect()}
