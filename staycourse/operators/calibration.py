"""Calibration metrics and isotonic recalibration for dropout probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.cluster import materialize
from staycourse.functions.decisions import is_dropout
from staycourse.operators.frames import attach_summary, skew_join
from staycourse.operators.quantiles import compute_quantiles

# A score within this tolerance of a bin edge is treated as equal to it and goes in the lower bin.
_EDGE_TOLERANCE = 1e-12


def score_counts(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``students`` and ``dropouts`` for each distinct dropout ``score``."""
    return scores.groupBy(*by, F.col("p_dropout").alias("score")).agg(
        F.count("*").alias("students"), F.count_if(is_dropout()).alias("dropouts")
    )


def brier_score(probability_col: str) -> Column:
    """Aggregate score counts into the Brier score (mean squared error) of a probability column."""
    p = F.col(probability_col)
    students = F.col("students")
    dropouts = F.col("dropouts")
    return F.sum(dropouts * (1 - p) * (1 - p) + (students - dropouts) * p * p) / F.sum(
        students
    )


def brier_change() -> list[Column]:
    """Aggregate calibrated score counts into Brier scores before and after calibration."""
    before = brier_score("score")
    after = brier_score("calibrated")
    return [before.alias("brier_before"), after.alias("brier_after")]


def reliability_bins(
    scores: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed dropout rates in equal-frequency bins for each group.

    Bin edges are exact quantiles of each group's scores. Tied scores share a bin, and bins left
    empty by ties are omitted.
    """
    counts = materialize(score_counts(scores, by))
    quantiles = {f"edge_{i}": i / num_bins for i in range(1, num_bins)}
    edges = compute_quantiles(
        counts.selectExpr(*by, "score AS value", "students AS rows"), quantiles, by
    )
    joined = (
        skew_join(counts, materialize(edges), by, "n")
        if by
        else attach_summary(counts, edges)
    )
    bin_idx = F.expr(
        " + ".join(f"int(score - {name} > {_EDGE_TOLERANCE})" for name in quantiles)
    )
    students = F.sum("students")
    dropouts = F.sum("dropouts")
    return (
        joined.withColumn("bin_no", bin_idx)
        .groupBy(*by, "bin_no")
        .agg(
            students.alias("students"),
            dropouts.alias("dropouts"),
            (F.sum(F.col("score") * F.col("students")) / students).alias(
                "mean_predicted"
            ),
            (dropouts / students).alias("observed_rate"),
            brier_score("score").alias("brier_score"),
        )
    )


def fit_recalibration(counts: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from ``score`` to ``calibrated``, minimizing the Brier score.

    MLlib runs pool adjacent violators (PAVA) within each score range, then merges only the pooled
    results.
    """
    observed_rates = counts.select(
        "score",
        (F.col("dropouts") / F.col("students")).alias("observed_rate"),
        F.col("students").cast("double"),
    )
    estimator = IsotonicRegression(
        featuresCol="score",
        labelCol="observed_rate",
        weightCol="students",
        predictionCol="calibrated",
    )
    return estimator.fit(observed_rates)
