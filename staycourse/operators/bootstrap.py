"""Bootstrap confidence intervals for confusion matrix metrics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.functions import measures

BOOTSTRAP_METRICS = ("dropout_precision", "dropout_recall", "dropout_f2", "macro_f1")


def confidence_intervals(
    confusion_matrix: DataFrame,
    prediction_rule: str = "thresholded",
    metric_names: Sequence[str] = BOOTSTRAP_METRICS,
    iterations: int = 1000,
    seed: int = policy.SEED,
) -> DataFrame:
    """Compute each metric's point estimate, bootstrap mean and 95% confidence interval.

    These metrics depend only on the confusion matrix, and sampling n records with replacement gives
    multinomial cell counts. Resampling the nine counts directly therefore yields the same
    distribution, at a cost that does not grow with the data.
    """

    def resample(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["actual", "predicted"])
        observed = cells["students"].to_numpy()
        n = observed.sum()
        samples = np.random.default_rng(seed).multinomial(
            n, observed / max(n, 1), iterations
        )
        # Resample 0 holds the observed counts.
        return pd.DataFrame(
            {
                "resample": np.repeat(np.arange(iterations + 1), len(cells)),
                "actual": np.tile(cells["actual"], iterations + 1),
                "predicted": np.tile(cells["predicted"], iterations + 1),
                "students": np.concatenate([observed, samples.ravel()]),
            }
        )

    metric_values = (
        confusion_matrix.where(F.col("prediction_rule") == prediction_rule)
        .groupBy("prediction_rule")
        .applyInPandas(
            resample, "resample long, actual string, predicted string, students long"
        )
        .groupBy("resample")
        .agg(*measures.confusion_aggregates("actual", "predicted", "students"))
        .select("resample", *measures.metric_columns(*metric_names))
        .unpivot("resample", list(metric_names), "metric", "value")
    )
    resampled = F.when(F.col("resample") > 0, F.col("value"))
    return metric_values.groupBy("metric").agg(
        F.min_by("value", "resample").alias("estimate"),
        F.avg(resampled).alias("bootstrap_mean"),
        F.percentile(resampled, 0.025).alias("ci_lower"),
        F.percentile(resampled, 0.975).alias("ci_upper"),
        F.lit(iterations).alias("iterations"),
    )
