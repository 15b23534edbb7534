"""Risk-based outreach prioritization and capture metrics under limited counsellor capacity."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.cluster import broadcast_if_small, materialize
from staycourse.functions.arithmetic import sum_where
from staycourse.functions.decisions import (
    default_prediction,
    is_alert,
    is_dropout,
    outreach_capacity,
    thresholded_prediction,
)
from staycourse.operators.ordering import (
    fits_window,
    with_row_number,
    with_running_totals,
)
from staycourse.schema import PROBABILITY_COLUMNS

_NUM_RISK_BINS = 4096


def with_risk_rank(
    scores_df: DataFrame,
    by: Sequence[str] = (),
    capacity_pct: int = policy.CAPACITY_PCT,
) -> DataFrame:
    """Add ``risk_rank`` (ties broken by lowest record ID), ``group_size`` and ``top_risk_flag``."""
    ranked_df = with_row_number(scores_df, _risk_sort_order(), by, name="risk_rank")
    capacity = outreach_capacity("group_size", capacity_pct)
    return ranked_df.withColumn("top_risk_flag", F.col("risk_rank") <= capacity)


def build_prediction_table(
    scores_df: DataFrame, threshold: float = policy.ALERT_THRESHOLD
) -> DataFrame:
    """Return scores with both predictions, the risk rank and the outreach flag, sorted by rank."""
    input_cols = ["record_id", "outcome", *PROBABILITY_COLUMNS]
    return with_risk_rank(scores_df.select(*input_cols)).select(
        *input_cols,
        default_prediction().alias("default_prediction"),
        thresholded_prediction(threshold).alias("thresholded_prediction"),
        F.lit(threshold).alias("alert_threshold"),
        "risk_rank",
        "top_risk_flag",
    )


def build_outreach_lists(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's highest-risk records, up to its outreach capacity, with their ranks."""
    ranked_df = with_risk_rank(scores_df.select("record_id", *by, "p_dropout"), by)
    return ranked_df.filter("top_risk_flag").select(
        "record_id",
        *by,
        "risk_rank",
        F.col("group_size").alias("scored_students"),
        "p_dropout",
        is_alert().alias("dropout_alert"),
    )


def compute_capacity_metrics(
    scores_df: DataFrame,
    by: Sequence[str] = (),
    capacity_pct: int = policy.CAPACITY_PCT,
) -> DataFrame:
    """Compute the dropouts captured, precision and lift at each group's outreach capacity.

    Records are counted in narrow risk bins. Only the bin containing the capacity cutoff is ranked.
    """
    binned_df = scores_df.select(
        # Wrap the grouping keys in a struct to make joins on them null-safe.
        F.struct(*by, F.lit(0).alias("everyone")).alias("group"),
        F.floor(F.col("p_dropout") * _NUM_RISK_BINS).alias("band"),
        *["record_id", "p_dropout", is_dropout().alias("dropout")],
    )
    group_window = Window.partitionBy("group")
    size_sum = F.sum("size")
    bins_df = materialize(
        binned_df.groupBy("group", "band")
        .agg(F.expr("count(*) AS size"), F.expr("count_if(dropout) AS dropouts"))
        .withColumn(
            "above", size_sum.over(group_window.orderBy(F.desc("band"))) - F.col("size")
        )
        .withColumn("n", size_sum.over(group_window))
        .withColumn("places", outreach_capacity("n", capacity_pct) - F.col("above"))
    )
    cutoff_bins_df = bins_df.filter("places > 0 AND places < size")
    num_groups, num_candidates = cutoff_bins_df.selectExpr(
        "count(*)", "nvl(sum(size), 0)"
    ).first()
    capacity_df = broadcast_if_small(
        cutoff_bins_df.select("group", "band", "places"), num_groups
    )
    candidates_df = binned_df.join(capacity_df, ["group", "band"])
    is_small = fits_window(num_candidates)
    selected_df = with_row_number(
        candidates_df if is_small else materialize(candidates_df),
        _risk_sort_order(),
        ["group"],
        small=is_small,
    ).filter("position <= places")
    partial_counts_df = bins_df.selectExpr(
        "group",
        "size",
        "dropouts",
        "IF(places >= size, struct(size, dropouts), NULL) AS flagged",
    ).union(selected_df.selectExpr("group", "0", "0", "struct(1L, bigint(dropout))"))
    counts_df = partial_counts_df.groupBy(
        *[F.col("group")[name].alias(name) for name in by]
    ).agg(
        F.expr("nvl(sum(size), 0) AS n"),
        F.expr("nvl(sum(flagged.size), 0) AS students_flagged"),
        F.expr("nvl(sum(flagged.dropouts), 0) AS dropouts_captured"),
        F.expr("nvl(sum(dropouts), 0) AS total_dropouts"),
    )
    return _with_capacity_rates(counts_df)


def compute_flagged_metrics(ranked_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the metrics of ``compute_capacity_metrics`` from an existing ``top_risk_flag``."""
    is_flagged = F.col("top_risk_flag")
    counts_df = ranked_df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.count_if(is_flagged).alias("students_flagged"),
        F.count_if(is_flagged & is_dropout()).alias("dropouts_captured"),
        F.count_if(is_dropout()).alias("total_dropouts"),
    )
    return _with_capacity_rates(counts_df)


def _with_capacity_rates(counts_df: DataFrame) -> DataFrame:
    rates = {
        "capture_rate": F.try_divide("dropouts_captured", "total_dropouts"),
        "precision_at_capacity": F.try_divide("dropouts_captured", "students_flagged"),
        "prevalence": F.try_divide("total_dropouts", "n"),
    }
    lift = F.try_divide("precision_at_capacity", "prevalence")
    return counts_df.withColumns(rates).withColumn("lift", lift)


def compute_capture_curve(scores_df: DataFrame) -> DataFrame:
    """Compute the cumulative share of dropouts captured at each risk rank."""
    counts_df = scores_df.select(
        "record_id",
        "p_dropout",
        F.lit(1).alias("students"),
        is_dropout().cast("int").alias("dropouts"),
    )
    rank = F.col("students_upto")
    return with_running_totals(
        counts_df, ["students", "dropouts"], _risk_sort_order()
    ).select(
        rank.alias("risk_rank"),
        "record_id",
        (rank / F.col("students_total")).alias("share_reviewed"),
        F.col("dropouts_upto").alias("dropouts_captured"),
        F.try_divide("dropouts_upto", "dropouts_total").alias("share_captured"),
        (rank == outreach_capacity("students_total")).alias("at_capacity"),
    )


def compute_approx_cutoffs(
    scores_df: DataFrame,
    capacities: Sequence[int] = range(5, 100, 5),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute an approximate risk cutoff per capacity percentage, with exact metrics at each.

    One scan estimates the cutoffs and a second counts the records between them, avoiding a sort.
    """
    risk = F.col("p_dropout")
    quantiles = [1 - capacity / 100 for capacity in capacities]
    percentile_expr = F.percentile_approx(risk, quantiles, math.ceil(1 / rank_error))
    cutoff_values = scores_df.agg(percentile_expr).first()[0] or [None] * len(quantiles)
    cutoffs = [F.lit(cutoff).cast("double") for cutoff in cutoff_values]

    highest_cutoff_met = F.array_max(
        F.array(*[F.when(risk >= cutoff, cutoff) for cutoff in cutoffs])
    )
    bins_df = scores_df.groupBy(highest_cutoff_met.alias("reached")).agg(
        F.count("*").alias("students"), F.count_if(is_dropout()).alias("dropouts")
    )
    capacity_cutoffs = [
        F.struct(F.lit(capacity).alias("capacity_pct"), cutoff.alias("cutoff"))
        for capacity, cutoff in zip(capacities, cutoffs)
    ]
    is_flagged = F.col("reached") >= F.col("cutoff")
    return (
        bins_df.select("*", F.inline(F.array(*capacity_cutoffs)))
        .groupBy("capacity_pct")
        .agg(
            F.sum("students").alias("n"),
            F.sum("dropouts").alias("total_dropouts"),
            F.max("cutoff").alias("cutoff"),
            sum_where(is_flagged, "students").alias("students_flagged"),
            sum_where(is_flagged, "dropouts").alias("dropouts_captured"),
        )
        .withColumn("capture_rate", F.try_divide("dropouts_captured", "total_dropouts"))
        .withColumn(
            "precision_at_capacity",
            F.try_divide("dropouts_captured", "students_flagged"),
        )
    )


def _risk_sort_order() -> list:
    return [F.desc("p_dropout"), "record_id"]
