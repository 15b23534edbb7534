"""Evaluate whether reweighting or resampling training data narrows error-rate gaps between groups.

Three strategies train the same logistic model. ``class_balanced`` is the baseline. ``reweighted``
balances the outcomes within each group, which makes group and outcome independent (Kamiran and
Calders, 2012). ``resampled`` does the same by random over- and undersampling. The group only
determines the sample weight; it is never a model input.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.cluster import map_concurrently, materialize
from staycourse.functions.arithmetic import is_true, random_uniform
from staycourse.functions.features import lookup_value
from staycourse.functions.groups import DIMENSIONS, group_labels, is_groupable
from staycourse.models.linear import Logistic
from staycourse.models.risk_model import RiskModel
from staycourse.models.training_set import TrainingSet, build_training_sets
from staycourse.operators import fairness, thresholds
from staycourse.operators.calibration import reliability_bins
from staycourse.operators.classification import compute_alert_metrics
from staycourse.operators.frames import union_all
from staycourse.operators.records import filter_labelled
from staycourse.operators.sampling import with_folds
from staycourse.schema import STUDENT_ROLES

STRATEGIES = ("class_balanced", "reweighted", "resampled")

_TRIAL = ["strategy", "evaluation"]
_NEW_COHORT = -1


def mitigation_scores(
    records: DataFrame,
    new_cohort: DataFrame,
    dimension: str = "gender_financial_group",
    folds: int = 3,
) -> DataFrame:
    """Return each strategy's scores with the ``alert_threshold`` that applies to each row.

    In the 'nested_cv' evaluation, each outer fold is scored by a model trained on the other folds,
    with a threshold tuned by inner cross-validation on those folds. In 'new_cohort', the model is
    trained on all folds and the threshold is tuned on the outer-fold scores. No record influences
    its own threshold. A model that holds out two folds is an inner model for both, so it is fitted
    only once.
    """
    if folds < 3:
        raise ValueError("nested cross-validation needs at least three folds")
    keep_cols = ["record_id", "outcome", "fold", "groupable", *DIMENSIONS]

    def prepare_records(df: DataFrame) -> DataFrame:
        with_groups_df = df.withColumns(
            {**group_labels(), "groupable": is_true(is_groupable())}
        )
        return materialize(
            with_groups_df.select(*keep_cols, *STUDENT_ROLES.model_inputs)
        )

    cv_df = prepare_records(with_folds(records, folds))
    cohort_df = prepare_records(
        filter_labelled(new_cohort).withColumn("fold", F.lit(_NEW_COHORT))
    )
    group = F.coalesce(dimension, F.lit("Ungrouped"))
    fold_counts = (
        cv_df.groupBy("fold", group.alias("group"), "outcome").count().collect()
    )

    holdouts = [
        set(holdout)
        for size in range(3)
        for holdout in combinations(range(folds), size)
    ]
    training_sets, _ = build_training_sets(
        cv_df, "fold", [set(range(folds)) - holdout for holdout in holdouts]
    )
    tuning_keys = ["strategy", "tunes"]

    def fit_and_score(job: tuple[set[int], TrainingSet]) -> DataFrame:
        holdout, training_set = job
        counts = [row for row in fold_counts if row.fold not in holdout]
        fit_specs = [
            (Logistic(weight=_strategy_weight(strategy, group, counts)), None)
            for strategy in STRATEGIES
        ]
        holdout_df = (
            cv_df.filter(F.col("fold").isin(*holdout)) if holdout else cohort_df
        )
        scored_df = union_all(
            model.score(holdout_df, keep_cols).withColumn("strategy", F.lit(strategy))
            for strategy, model in zip(
                STRATEGIES, RiskModel.fit_all(training_set, fit_specs)
            )
        )
        if len(holdout) < 2:
            return materialize(scored_df.drop("dropout_score"))
        # Inner scores only tune the other held-out fold's threshold, so binned counts are enough.
        inner_df = scored_df.withColumn("tunes", sum(holdout) - F.col("fold"))
        return materialize(thresholds.count_by_risk_bin(inner_df, tuning_keys))

    results = map_concurrently(
        records.sparkSession, fit_and_score, zip(holdouts, training_sets)
    )
    scores_df = union_all(
        df for holdout, df in zip(holdouts, results) if len(holdout) < 2
    )
    bin_count_dfs = [df for holdout, df in zip(holdouts, results) if len(holdout) == 2]
    outer_df = scores_df.filter(F.col("fold") != _NEW_COHORT).withColumn(
        "tunes", F.lit(_NEW_COHORT)
    )
    bin_count_dfs.append(thresholds.count_by_risk_bin(outer_df, tuning_keys))

    sweep_df = thresholds.sweep_binned_counts(
        union_all(bin_count_dfs), tuning_keys, thresholds.SWEEP_METRICS
    )
    chosen_df = thresholds.choose_threshold(sweep_df, tuning_keys)
    fold_thresholds_df = chosen_df.select(
        "strategy", F.col("tunes").alias("fold"), "alert_threshold"
    )
    evaluation = F.when(F.col("fold") == _NEW_COHORT, "new_cohort").otherwise(
        "nested_cv"
    )
    with_threshold_df = scores_df.join(
        F.broadcast(fold_thresholds_df), ["strategy", "fold"]
    )
    return with_threshold_df.withColumn("evaluation", evaluation)


def mitigation_report(scores_df: DataFrame) -> DataFrame:
    """Report the largest fairness gaps per strategy, evaluation and dimension.

    Includes the change from the baseline and overall performance metrics to show the trade-off.
    """
    threshold = F.col("alert_threshold")
    group_metrics_df = fairness.group_metrics(
        scores_df.filter("groupable"), _TRIAL, threshold
    )
    gaps_df = (
        fairness.compute_group_gaps(group_metrics_df, _TRIAL)
        .groupBy(*_TRIAL, "dimension")
        .agg(
            F.max(F.abs("tpr_difference")).alias("recall_gap"),
            F.max(F.abs("fpr_difference")).alias("false_positive_gap"),
            F.max("equalized_odds_gap").alias("equalized_odds_gap"),
        )
    )
    weighted_error = F.abs(F.col("mean_predicted") - F.col("observed_rate")) * F.col(
        "students"
    )
    calibration_df = (
        reliability_bins(scores_df, _TRIAL)
        .groupBy(*_TRIAL)
        .agg((F.sum(weighted_error) / F.sum("students")).alias("calibration_error"))
    )
    mean_threshold_df = scores_df.groupBy(*_TRIAL).agg(
        F.avg(threshold).alias("mean_alert_threshold")
    )
    overall_df = mean_threshold_df.join(
        compute_alert_metrics(scores_df, _TRIAL, threshold), _TRIAL
    ).join(calibration_df, _TRIAL)

    baseline_gap = F.max(
        F.when(F.col("strategy") == STRATEGIES[0], F.col("equalized_odds_gap"))
    )
    window = Window.partitionBy("evaluation", "dimension")
    return (
        gaps_df.withColumn(
            "gap_change", F.col("equalized_odds_gap") - baseline_gap.over(window)
        )
        .withColumn("narrows_gap", F.col("gap_change") < 0)
        .join(overall_df, _TRIAL)
    )


def _strategy_weight(
    strategy: str, group: Column, counts: Collection[Row]
) -> Column | None:
    """Build the sample weight column from the training set's counts per group and outcome."""
    if strategy == "class_balanced":
        return None
    group_outcome_counts = Counter()
    group_counts = Counter()
    for row in counts:
        group_outcome_counts[row.group, row.outcome] += row["count"]
        group_counts[row.group] += row["count"]
    outcomes_per_group = Counter(name for name, _ in group_outcome_counts)
    weights = {
        f"{name}/{outcome}": group_counts[name] / (outcomes_per_group[name] * count)
        for (name, outcome), count in group_outcome_counts.items()
    }
    weight = lookup_value(F.concat_ws("/", group, "outcome"), weights)
    if strategy == "reweighted":
        return weight
    return F.floor(
        weight + random_uniform(policy.SEED, "resampling", "record_id")
    ).cast("double")
