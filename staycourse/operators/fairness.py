"""Group fairness metrics for dropout alerts.

Records are pre-aggregated by group combination (at most 32), and only those counts are unpivoted
by dimension. An audit therefore takes one aggregation pass, with or without extra grouping keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.functions.arithmetic import is_true, wilson_interval
from staycourse.functions.decisions import is_alert, is_dropout
from staycourse.functions.features import lookup_value
from staycourse.functions.groups import (
    DIMENSIONS,
    REFERENCE_GROUPS,
    SINGLE_DIMENSIONS,
    group_labels,
    is_groupable,
    is_small_sample,
)
from staycourse.operators import thresholds
from staycourse.operators.calibration import (
    brier_change,
    reliability_bins,
    score_counts,
)
from staycourse.operators.records import invalid_score_reason, get_valid_scores

GROUP = ("dimension", "group_name")

# Display labels for the rates shown on the fairness dashboard.
RATE_LABELS = {
    "dropout_rate": "Observed dropout rate",
    "alert_rate": "Model alert rate",
    "dropout_recall": "True-positive rate",
    "false_positive_rate": "False-positive rate",
}

_COMPARED_RATES = {
    "parity_difference": "alert_rate",
    "tpr_difference": "dropout_recall",
    "fpr_difference": "false_positive_rate",
    "precision_difference": "dropout_precision",
    "dropout_rate_difference": "dropout_rate",
}

GAP_METRICS = (
    "parity_difference",
    "impact_ratio",
    "parity_ratio",
    "tpr_difference",
    "fpr_difference",
    "average_odds_difference",
    "equalized_odds_gap",
    "precision_difference",
    "dropout_rate_difference",
)
GAP_FLAGS = ("four_fifths_flag", "equalized_odds_flag")


def assign_student_groups(
    students_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each student's group labels, with ``groupable`` set if none is missing."""
    labels = [label.alias(name) for name, label in group_labels().items()]
    return students_df.select(
        "record_id", *keep, is_true(is_groupable()).alias("groupable"), *labels
    )


def get_auditable_scores(
    scores_df: DataFrame, students_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid scores of groupable students, with group labels and the ``keep`` columns."""
    attributes_df = students_df.drop("outcome").filter(is_groupable())
    # Derive the labels after the join so that only compact codes are shuffled.
    joined_df = (
        get_valid_scores(scores_df)
        .join(attributes_df, "record_id")
        .withColumns(group_labels())
    )
    return joined_df.select(*scores_df.columns, *keep, *DIMENSIONS)


def get_unauditable_scores(scores_df: DataFrame, students_df: DataFrame) -> DataFrame:
    """Return the scores excluded by ``get_auditable_scores``, each with a ``reason``."""
    joined_df = scores_df.join(assign_student_groups(students_df), "record_id", "left")
    groupable = F.col("groupable")
    reason = (
        invalid_score_reason()
        .when(groupable.isNull(), "unmatched")
        .when(~groupable, "ungroupable")
    )
    return joined_df.select(*scores_df.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def build_audit_table(
    audited_df: DataFrame, threshold: float = policy.ALERT_THRESHOLD
) -> DataFrame:
    """Return the ground truth, alert and group labels of each audited record.

    A null group label raises an error when the result is evaluated.
    """
    labels = [
        F.coalesce(name, F.raise_error(f"an audited record has no {name}")).alias(name)
        for name in DIMENSIONS
    ]
    return audited_df.select(
        "record_id",
        is_dropout().alias("actual_dropout"),
        is_alert(threshold).alias("dropout_alert"),
        "p_dropout",
        *labels,
    )


def explode_dimensions(
    df: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Unpivot the dimension columns into ``dimension`` and ``group_name``."""
    id_cols = [name for name in df.columns if name not in dimensions]
    return df.unpivot(id_cols, list(dimensions), *GROUP)


def group_metrics(
    audited_df: DataFrame,
    by: Sequence[str] = (),
    threshold: float | Column = policy.ALERT_THRESHOLD,
    dimensions: Sequence[str] = DIMENSIONS,
    truth: str | None = None,
) -> DataFrame:
    """Compute alert rates, error rates and calibration metrics per group, null where undefined.

    For records without an ``outcome``, ``truth`` names the boolean ground-truth dropout column.
    """
    dropout = F.col(truth) if truth else is_dropout()
    labeled_df = audited_df.withColumns(
        {"alert": is_alert(threshold), "dropout": dropout}
    )
    agg_exprs = {
        "n": "count(*)",
        "dropouts": "count_if(dropout)",
        "alerts": "count_if(alert)",
        "found": "count_if(alert AND dropout)",
        "rightly_quiet": "count_if(NOT alert AND NOT dropout)",
        "risk": "sum(p_dropout)",
        "error": "sum(power(p_dropout - int(dropout), 2))",
    }
    subtotals_df = labeled_df.groupBy(*by, *dimensions).agg(
        *map(F.expr, agg_exprs.values())
    )
    grouped = explode_dimensions(
        subtotals_df.toDF(*by, *dimensions, *agg_exprs), dimensions
    ).groupBy(*by, *GROUP)

    alert_rate_lower, alert_rate_upper = wilson_interval("alerts", "n")
    recall_lower, recall_upper = wilson_interval("found", "dropouts")
    return grouped.agg(
        *[F.expr(f"sum({name}) AS {name}") for name in agg_exprs]
    ).select(
        *by,
        *GROUP,
        "n",
        "dropouts",
        "alerts",
        F.expr("dropouts / n AS dropout_rate"),
        F.expr("alerts / n AS alert_rate"),
        alert_rate_lower.alias("alert_rate_lower"),
        alert_rate_upper.alias("alert_rate_upper"),
        F.expr("try_divide(found, alerts) AS dropout_precision"),
        F.expr("try_divide(found, dropouts) AS dropout_recall"),
        recall_lower.alias("recall_lower"),
        recall_upper.alias("recall_upper"),
        F.expr("try_divide(alerts - found, n - dropouts) AS false_positive_rate"),
        F.expr("try_divide(dropouts - found, dropouts) AS false_negative_rate"),
        F.expr("try_divide(rightly_quiet, n - dropouts) AS specificity"),
        F.expr("(found + rightly_quiet) / n AS accuracy"),
        F.expr("risk / n AS mean_probability"),
        F.expr("error / n AS brier_score"),
        is_small_sample("n", "dropouts").alias("small_sample"),
    )


def compute_group_gaps(
    metrics_df: DataFrame,
    by: Sequence[str] = (),
    references: Mapping[str, str] = REFERENCE_GROUPS,
) -> DataFrame:
    """Compare each group with its dimension's reference group and add the two review flags."""
    gaps_df = _with_gaps(metrics_df, by, references).filter(
        F.col("reference").isNotNull()
    )
    return gaps_df.select(
        *by,
        *GROUP,
        F.col("reference.group_name").alias("reference_group"),
        F.col("n").alias("group_n"),
        F.col("reference.n").alias("reference_n"),
        *GAP_METRICS,
        *GAP_FLAGS,
        (F.col("small_sample") | F.col("reference.small_sample")).alias("small_sample"),
    )


def reference_groups(metrics_df: DataFrame) -> dict[str, str | None]:
    """Return each dimension's configured reference group, falling back to its largest group."""
    largest_group = F.min_by("group_name", F.struct(-F.col("n"), "group_name"))
    largest_by_dimension = dict(
        metrics_df.groupBy("dimension").agg(largest_group).collect()
    )
    return {
        name: REFERENCE_GROUPS.get(name, largest_by_dimension.get(name))
        for name in DIMENSIONS
    }


def summarize_audit(
    metrics_df: DataFrame,
    by: Sequence[str] = (),
    references: Mapping[str, str] = REFERENCE_GROUPS,
) -> DataFrame:
    """Return one row per key with the audit size, flag counts and largest equalized odds gap."""
    gap = F.col("equalized_odds_gap")
    largest_gap = F.min_by(
        F.struct(
            gap.alias("largest_gap"),
            F.col("dimension").alias("largest_gap_dimension"),
            F.col("group_name").alias("largest_gap_group"),
        ),
        F.when(gap.isNotNull(), F.struct(-F.round(gap, 12), *GROUP)),
    )
    dimension_total = F.sum("n").over(Window.partitionBy(*by, "dimension"))
    return (
        _with_gaps(metrics_df.withColumn("records", dimension_total), by, references)
        .groupBy(*by)
        .agg(
            F.coalesce(F.max("records"), F.lit(0)).alias("records"),
            F.count("*").alias("audit_groups"),
            F.count_if("small_sample").alias("small_groups"),
            F.count("reference").alias("comparisons"),
            *[F.count_if(name).alias(f"{name}s") for name in GAP_FLAGS],
            largest_gap.alias("largest"),
        )
        .select("*", "largest.*")
        .drop("largest")
    )


def unpivot_rates(
    metrics_df: DataFrame, dimensions: Sequence[str] = SINGLE_DIMENSIONS
) -> DataFrame:
    """Return one row per group and dashboard rate, marking small groups with an asterisk."""
    label_suffix = F.when(F.col("small_sample"), "*").otherwise("")
    return (
        metrics_df.filter(F.col("dimension").isin(*dimensions))
        .withColumn("group_label", F.concat("group_name", label_suffix))
        .unpivot([*GROUP, "group_label"], list(RATE_LABELS), "measure", "rate")
        .select(
            *GROUP,
            lookup_value("measure", RATE_LABELS).alias("rate_type"),
            "group_label",
            "rate",
        )
    )


def compute_group_trend(audited_df: DataFrame, period_col: str) -> DataFrame:
    """Compute group metrics per period, with the change since the group's previous period."""
    period_window = Window.partitionBy(*GROUP).orderBy(period_col)

    def period_change(rate_col: str) -> Column:
        return F.col(rate_col) - F.lag(rate_col).over(period_window)

    return group_metrics(audited_df.dropna(subset=period_col), [period_col]).select(
        period_col,
        *GROUP,
        "n",
        "dropouts",
        "alert_rate",
        "dropout_recall",
        "false_positive_rate",
        "dropout_precision",
        "brier_score",
        "small_sample",
        period_change("alert_rate").alias("alert_rate_change"),
        period_change("dropout_recall").alias("recall_change"),
    )


def compute_group_calibration(audited_df: DataFrame) -> DataFrame:
    """Compute a reliability curve per group, excluding groups too small for a meaningful one."""
    bins_df = reliability_bins(explode_dimensions(audited_df), GROUP)
    group_window = Window.partitionBy(*GROUP)
    is_small = is_small_sample(
        F.sum("students").over(group_window), F.sum("dropouts").over(group_window)
    )
    return (
        bins_df.withColumn("small", is_small)
        .filter(~F.col("small"))
        .drop("small", "brier_score")
    )


def compute_recalibration_effects(
    audited_df: DataFrame, calibrator: IsotonicRegressionModel
) -> DataFrame:
    """Compute each group's mean probability and Brier score before and after recalibration."""
    counts_df = calibrator.transform(score_counts(audited_df, DIMENSIONS))
    grouped = explode_dimensions(counts_df).groupBy(*GROUP)
    return grouped.agg(
        F.expr("sum(students) AS n"),
        F.expr("sum(dropouts) AS dropouts"),
        F.expr("sum(dropouts) / sum(students) AS dropout_rate"),
        F.expr("sum(score * students) / sum(students) AS mean_before"),
        F.expr("sum(calibrated * students) / sum(students) AS mean_after"),
        *brier_change(),
    ).withColumn("small_sample", is_small_sample("n", "dropouts"))


def compute_group_thresholds(
    audited_df: DataFrame, common_threshold: float = policy.ALERT_THRESHOLD
) -> DataFrame:
    """Select a threshold per group and compare its metrics with those at the common threshold.

    Like every selected threshold, ``common_threshold`` must be a value in the threshold sweep.
    """
    bins_df = explode_dimensions(thresholds.count_by_risk_bin(audited_df, DIMENSIONS))
    sweep_df = thresholds.sweep_binned_counts(
        bins_df, GROUP, ("n", "dropouts", *thresholds.SWEEP_METRICS)
    )
    metric_cols = {
        "recall": "dropout_recall",
        "precision": "dropout_precision",
        "alert_share": "alert_share",
    }
    is_common = F.col("threshold_pct") / 100 == common_threshold
    group_window = Window.partitionBy(*GROUP)
    common_metrics = {
        f"common_{name}": F.max(F.when(is_common, F.col(metric))).over(group_window)
        for name, metric in metric_cols.items()
    }
    return thresholds.choose_threshold(
        sweep_df.withColumns(common_metrics), GROUP
    ).select(
        *GROUP,
        "n",
        F.col("alert_threshold").alias("group_threshold"),
        "reason",
        *[F.col(metric).alias(f"group_{name}") for name, metric in metric_cols.items()],
        *common_metrics,
        is_small_sample("n", "dropouts").alias("small_sample"),
    )


def _with_gaps(
    metrics_df: DataFrame, by: Sequence[str], references: Mapping[str, str]
) -> DataFrame:
    """Add ``reference``, gap metrics and flags. Groups with no comparison get null gaps."""
    group_name = F.col("group_name")
    is_eligible = F.coalesce(
        lookup_value("dimension", references) == group_name, F.lit(True)
    )
    reference = F.min_by(
        F.struct(group_name, "n", "small_sample", *_COMPARED_RATES.values()),
        F.when(is_eligible, F.struct(-F.col("n"), group_name)),
    ).over(Window.partitionBy(*by, "dimension"))
    paired_df = metrics_df.withColumn("reference", reference).withColumn(
        "reference",
        F.when(F.col("reference.group_name") != group_name, F.col("reference")),
    )

    tpr, fpr = "tpr_difference", "fpr_difference"
    return (
        paired_df.selectExpr(
            "*",
            *[
                f"{rate} - reference.{rate} AS {gap}"
                for gap, rate in _COMPARED_RATES.items()
            ],
            "try_divide(alert_rate, reference.alert_rate) AS impact_ratio",
        )
        .selectExpr(
            "*",
            "IF(impact_ratio > 0, least(impact_ratio, 1 / impact_ratio), NULL) AS parity_ratio",
            f"({tpr} + {fpr}) / 2 AS average_odds_difference",
            f"nvl2({tpr} + {fpr}, greatest(abs({tpr}), abs({fpr})), NULL) AS equalized_odds_gap",
        )
        .selectExpr(
            "*",
            f"(parity_ratio < {policy.PARITY_FLOOR}D) IS TRUE AS four_fifths_flag",
            f"(equalized_odds_gap > {policy.ODDS_GAP_LIMIT}D) IS TRUE AS equalized_odds_flag",
        )
    )
