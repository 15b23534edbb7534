"""Alert threshold sweeps and threshold selection against the release targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.functions import measures
from staycourse.functions.decisions import likelier_other_outcome
from staycourse.schema import DROPOUT

# Inclusive bounds of the threshold sweep, which runs in steps of one percentage point.
LOWEST_PCT, HIGHEST_PCT = 5, 95

SWEEP_METRICS = (
    "alerts",
    "alert_share",
    "dropout_precision",
    "dropout_recall",
    "dropout_f1",
    "dropout_f2",
    "macro_f1",
)


def sweep(
    scores: DataFrame, by: Sequence[str] = (), metrics: Sequence[str] = SWEEP_METRICS
) -> DataFrame:
    """Compute ``metrics`` at every ``threshold_pct`` for each group in a single pass."""
    return sweep_binned_counts(count_by_risk_bin(scores, by), by, metrics)


def count_by_risk_bin(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count records by outcome, risk bin and fallback prediction (at most 606 rows per group)."""
    risk = F.col("p_dropout")
    # Multiplying by 100 can round across a bin edge, so pick the final bin with the same
    # comparison the threshold rule uses.
    nearest_pct = F.rint(risk * 100).cast("int")
    risk_bin = F.when(risk >= nearest_pct / 100, nearest_pct).otherwise(nearest_pct - 1)
    return scores.groupBy(
        *by,
        "outcome",
        risk_bin.alias("reached_pct"),
        likelier_other_outcome().alias("fallback"),
    ).agg(F.count("*").alias("students"))


def sweep_binned_counts(
    bin_counts: DataFrame, by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Run the threshold sweep on counts already aggregated by risk bin."""
    thresholds = F.explode(F.sequence(F.lit(LOWEST_PCT), F.lit(HIGHEST_PCT)))
    is_alert = F.col("reached_pct") >= F.col("threshold_pct")
    predicted = F.when(is_alert, DROPOUT).otherwise(F.col("fallback"))
    return (
        bin_counts.withColumn("threshold_pct", thresholds)
        .withColumn("predicted", predicted)
        .groupBy(*by, "threshold_pct")
        .agg(*measures.confusion_aggregates("outcome", "predicted", "students"))
        .select(*by, "threshold_pct", *measures.metric_columns(*metrics))
    )


def choose_threshold(
    sweep_df: DataFrame,
    by: Sequence[str] = (),
    min_precision: float = policy.MIN_PRECISION,
    min_recall: float = policy.MIN_RECALL,
) -> DataFrame:
    """Return the best sweep row for each group, with its ``alert_threshold`` and ``reason``.

    Thresholds that meet both targets rank first, then those that meet the minimum precision, then
    the rest. Within a tier, rank by dropout F2, then macro F1, recall, and the lower threshold.
    """
    sort_key = _threshold_sort_key(min_precision, min_recall)
    reason = (
        F.when(sort_key["on_target"], "both_targets")
        .when(sort_key["precise"], "precision_only")
        .otherwise("unconstrained")
    )
    row_struct = F.struct(
        (F.col("threshold_pct") / 100).alias("alert_threshold"),
        reason.alias("reason"),
        *[name for name in sweep_df.columns if name not in by],
    )
    best_df = sweep_df.groupBy(*by).agg(F.max_by(row_struct, sort_key).alias("best"))
    return best_df.filter(F.col("best").isNotNull()).select(*by, "best.*")


def with_selected_flag(sweep_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a ``selected`` flag marking the row that ``choose_threshold`` picks in each group."""
    sort_key = _threshold_sort_key(policy.MIN_PRECISION, policy.MIN_RECALL)
    return sweep_df.withColumn(
        "selected", sort_key == F.max(sort_key).over(Window.partitionBy(*by))
    )


def _threshold_sort_key(min_precision: float, min_recall: float) -> Column:
    meets_precision = F.col("dropout_precision") >= min_precision
    return F.struct(
        meets_precision.alias("precise"),
        (meets_precision & (F.col("dropout_recall") >= min_recall)).alias("on_target"),
        *[F.round(name, 12) for name in ("dropout_f2", "macro_f1", "dropout_recall")],
        -F.col("threshold_pct"),
    )
