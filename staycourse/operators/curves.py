"""ROC curves, precision-recall curves and ROC AUC.

Records are aggregated by distinct score before sorting, so tied scores form a single curve point
and even a heavily repeated score takes only one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.cluster import broadcast_if_small, materialize
from staycourse.functions.decisions import is_dropout
from staycourse.operators.ordering import (
    count_ordered_pairs,
    with_bucket_index,
    with_running_totals,
)
from staycourse.operators.pair_counts import outscored_pairs
from staycourse.schema import OUTCOMES, PROBABILITY_COLUMNS

# Approximate AUC uses 2 ** 9 quantile bins of the positive-class scores, with a rank error of 1e-4.
_BIN_BITS = 9
_SKETCH_ACCURACY = 10_000


def one_vs_rest(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per record and ``outcome``, with its ``score`` and a ``positive`` flag."""
    rows = (
        f"'{name}', {p}, outcome = '{name}'"
        for name, p in zip(OUTCOMES, PROBABILITY_COLUMNS)
    )
    # Avoid ``unpivot``: it prevents Spark from reusing a downstream shuffle that is read twice.
    stack_sql = (
        f"stack({len(OUTCOMES)}, {', '.join(rows)}) AS (outcome, score, positive)"
    )
    return scores.selectExpr(*by, stack_sql)


def dropout_vs_rest(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each record's dropout ``score`` and a ``positive`` flag for actual dropouts."""
    return scores.select(
        *by, F.col("p_dropout").alias("score"), is_dropout().alias("positive")
    )


def cumulative_score_counts(binary_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Accumulate ``positives``, ``negatives`` and ``points`` by descending distinct score."""
    counts = binary_df.groupBy(*by, "score").agg(
        *_class_counts(), F.lit(1).alias("points")
    )
    counts = counts.withColumn("falling", -F.col("score"))
    cumulative = with_running_totals(
        counts, ["positives", "negatives", "points"], ["falling"], by
    )
    return cumulative.drop("falling")


def compute_roc_auc(
    binary_df: DataFrame, by: Sequence[str] = (), max_group_size: int | None = None
) -> DataFrame:
    """Compute the exact ROC AUC per group, counting each tied positive-negative pair as 0.5.

    For a small number of materialized groups, passing ``max_group_size`` is much faster.
    """
    if max_group_size is not None:
        return _auc_from_sums(outscored_pairs(binary_df, by, max_group_size), by)
    counts = binary_df.groupBy(*by, "score").agg(*_class_counts())
    return _auc_from_sums(
        count_ordered_pairs(counts, "negatives", "positives", ["score"], by), by
    )


def compute_mean_roc_auc(
    scores: DataFrame, by: Sequence[str] = (), max_group_size: int | None = None
) -> DataFrame:
    """Compute macro and support-weighted one-vs-rest ROC AUC per group, ignoring undefined AUCs."""
    auc_df = compute_roc_auc(one_vs_rest(scores, by), [*by, "outcome"], max_group_size)
    return auc_df.groupBy(*by).agg(
        F.expr("avg(auc) AS roc_auc_macro"),
        F.expr(
            "sum(auc * positives) / sum(nvl2(auc, positives, NULL)) AS roc_auc_weighted"
        ),
    )


def sketched_roc_areas(binary_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate the ROC AUC per group to within 0.0011, without sorting the scores.

    Bin edges are approximate quantiles of the positive-class scores, and a score equal to an edge
    gets its own bin. Only pairs strictly inside the same bin are miscounted, each by 0.5. Such a
    bin holds at most 1/512 + 2e-4 of the positives, regardless of ties or skew in the scores.
    """
    num_bins = 2**_BIN_BITS
    quantiles = ", ".join(f"{edge / num_bins}D" for edge in range(1, num_bins))
    sketch = f"percentile_approx(IF(positive, score, NULL), array({quantiles}), {_SKETCH_ACCURACY})"
    edges = materialize(binary_df.groupBy(*by).agg(F.expr(sketch).alias("edges")))
    edges = broadcast_if_small(edges, edges.count() * num_bins)

    binned = with_bucket_index(
        binary_df.join(edges, list(by)), "edges", "score", num_bins - 1, "below"
    )
    bin_index = F.expr("2 * below + int(get(edges, below) <=> score)")

    counts = binned.groupBy(*by, bin_index.alias("band")).agg(*_class_counts())
    window = Window.partitionBy(*by).orderBy(F.desc("band"))
    return _auc_from_counts(
        counts.withColumn("positives_upto", F.sum("positives").over(window)), by
    )


def roc_points(scores: DataFrame) -> DataFrame:
    """Return every point of each outcome's one-vs-rest ROC curve, along with its AUC."""
    by = ["outcome"]
    cumulative = cumulative_score_counts(one_vs_rest(scores), by)
    auc_df = _auc_from_counts(cumulative, by).select(*by, "auc")
    return cumulative.join(F.broadcast(auc_df), by).select(
        "outcome",
        F.col("points_upto").alias("point_no"),
        "score",
        F.col("positives_upto").alias("true_positives"),
        F.col("negatives_upto").alias("false_positives"),
        F.try_divide("positives_upto", "positives_total").alias("true_positive_rate"),
        F.try_divide("negatives_upto", "negatives_total").alias("false_positive_rate"),
        "auc",
    )


def precision_recall_points(
    scores: DataFrame, threshold: float = policy.ALERT_THRESHOLD
) -> DataFrame:
    """Return the dropout precision-recall curve, flagging the score nearest to ``threshold``."""
    binary_df = dropout_vs_rest(scores)
    score = F.col("score")
    nearest = binary_df.agg(
        F.min_by(score, F.struct(F.abs(score - threshold), score))
    ).scalar()
    tp = F.col("positives_upto")
    dropouts = F.col("positives_total")
    alerts = tp + F.col("negatives_upto")
    return cumulative_score_counts(binary_df).select(
        F.col("points_upto").alias("point_no"),
        "score",
        alerts.alias("alerts"),
        tp.alias("true_positives"),
        (tp / alerts).alias("dropout_precision"),
        F.try_divide(tp, dropouts).alias("dropout_recall"),
        (dropouts / (dropouts + F.col("negatives_total"))).alias("prevalence"),
        (score == nearest).alias("operating_point"),
    )


def _class_counts() -> list[Column]:
    return [
        F.expr("count_if(positive) AS positives"),
        F.expr("count_if(!positive) AS negatives"),
    ]


def _auc_from_counts(cumulative: DataFrame, by: Sequence[str]) -> DataFrame:
    sums = cumulative.groupBy(*by).agg(
        F.expr("sum(positives) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.expr("sum(negatives * (positives_upto - positives / 2)) AS pairs"),
    )
    return _auc_from_sums(sums, by)


def _auc_from_sums(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    auc_sql = "try_divide(pairs, double(positives) * negatives) AS auc"
    return sums.selectExpr(*by, "positives", "negatives", auc_sql)
