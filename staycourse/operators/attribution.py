"""Reports on SHAP values, given as one row per ``record_id`` and ``encoded_feature``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.functions.arithmetic import is_true
from staycourse.functions.decisions import is_alert, is_dropout, is_probability
from staycourse.functions.features import original_feature
from staycourse.operators.frames import create_literal_df
from staycourse.operators.ordering import report_rank
from staycourse.operators.records import get_valid_scores

MAX_REASONS = 12
ADDITIVITY_TOLERANCE = 1e-8

_CASE_COLUMNS = ("record_id", "outcome", "p_dropout")


def encoded_importance(attributions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarize SHAP magnitude and direction per encoded feature, ranked by mean absolute SHAP.

    Any ``extra_aggs`` are computed per feature in the same pass.
    """
    value = F.col("feature_value")
    paired_shap = F.when(value.isNotNull(), F.col("shap_value"))
    both_vary = (F.min(value) < F.max(value)) & (
        F.min(paired_shap) < F.max(paired_shap)
    )
    # Compute the correlation manually, because ``corr`` fails on a constant column in ANSI mode.
    stddev_product = F.stddev_pop(value) * F.stddev_pop(paired_shap)
    correlation = F.when(
        both_vary, F.try_divide(F.covar_pop(value, paired_shap), stddev_product)
    )
    features = (
        _drop_null_attributions(attributions)
        .groupBy("encoded_feature")
        .agg(
            original_feature("encoded_feature").alias("original_feature"),
            F.count("*").alias("records"),
            F.avg(F.abs("shap_value")).alias("mean_absolute_shap"),
            F.avg("shap_value").alias("mean_signed_shap"),
            correlation.alias("value_correlation"),
            *extra_aggs,
        )
    )
    return features.withColumn(
        "feature_rank", report_rank("mean_absolute_shap", "encoded_feature")
    )


def grouped_importance(importances: DataFrame) -> DataFrame:
    """Sum mean absolute SHAP values per original feature, so opposite signs do not cancel."""
    grouped = importances.groupBy("original_feature").agg(
        F.sum("mean_absolute_shap").alias("mean_absolute_shap"),
        F.count("*").alias("encoded_components"),
    )
    return grouped.withColumn(
        "feature_rank", report_rank("mean_absolute_shap", "original_feature")
    )


def explain_riskiest_cases(
    attributions: DataFrame,
    scores: DataFrame,
    threshold: float = policy.ALERT_THRESHOLD,
    all_explained: bool = False,
) -> DataFrame:
    """Return top attributions for the riskiest true positive, false positive and false negative.

    Only records with a non-null id and SHAP values are eligible. Set ``all_explained`` when every
    scored record has SHAP values to skip scanning the attributions for eligible ids.
    """
    if all_explained:
        candidates = scores.filter(F.col("record_id").isNotNull())
    else:
        explained_ids = (
            _drop_null_attributions(attributions).select("record_id").distinct()
        )
        candidates = scores.join(explained_ids, "record_id", "left_semi")
    return explain_cases(attributions, riskiest_cases(candidates, threshold))


def riskiest_cases(scores: DataFrame, threshold: float) -> DataFrame:
    """Return the riskiest true positive, false positive and false negative, where present."""
    alert, dropout = is_alert(threshold), is_dropout()
    case_type = (
        F.when(alert & dropout, "true_positive")
        .when(alert, "false_positive")
        .when(dropout, "false_negative")
    )
    riskiest = F.min_by(
        F.struct(*_CASE_COLUMNS), F.struct(-F.col("p_dropout"), "record_id")
    )
    return (
        get_valid_scores(scores)
        .filter(alert | dropout)
        .groupBy(case_type.alias("case_type"))
        .agg(riskiest.alias("record"))
        .select("case_type", "record.*")
    )


def explain_cases(attributions: DataFrame, selected_cases: DataFrame) -> DataFrame:
    """Return the top attributions for each case selected by ``riskiest_cases``."""
    rows = selected_cases.collect()
    cases = create_literal_df(
        selected_cases.sparkSession, rows, selected_cases.schema.toDDL()
    )
    # Unlike a join, an ``isin`` filter is pushed down, so the scan can skip non-matching pages.
    case_attributions = attributions.filter(
        F.col("record_id").isin([row.record_id for row in rows])
    )
    joined = _drop_null_attributions(case_attributions).join(
        F.broadcast(cases), "record_id"
    )
    return _top_attributions(joined, "rank_in_case").select(
        "case_type",
        "rank_in_case",
        *_CASE_COLUMNS,
        "encoded_feature",
        "feature_value",
        "shap_value",
        _effect_direction(),
    )


def explain_alerts(
    attributions: DataFrame,
    scores: DataFrame,
    threshold: float = policy.ALERT_THRESHOLD,
) -> DataFrame:
    """Return the top attributions for every student whose score triggers an alert."""
    alerts = scores.filter(is_alert(threshold) & is_probability("p_dropout"))
    joined = _drop_null_attributions(attributions).join(
        alerts.select("record_id", "p_dropout"), "record_id"
    )
    return _top_attributions(joined, "reason_rank").select(
        "record_id",
        "reason_rank",
        "p_dropout",
        "encoded_feature",
        original_feature("encoded_feature").alias("original_feature"),
        "feature_value",
        "shap_value",
        _effect_direction(),
    )


def check_logged_additivity(
    attributions: DataFrame, scores: DataFrame, base_value: float
) -> DataFrame:
    """Check that each record's SHAP values are complete and reconstruct its logged score."""
    num_features = attributions.agg(F.count_distinct("encoded_feature")).scalar()
    shap_sums = attributions.groupBy("record_id").agg(
        F.count("shap_value").alias("features"),
        (base_value + F.coalesce(F.sum("shap_value"), F.lit(0.0))).alias(
            "reconstructed"
        ),
    )
    logged_scores = scores.filter(is_probability("p_dropout")).select(
        "record_id", "p_dropout"
    )
    is_additive = is_true(
        F.abs(F.col("reconstructed") - F.col("p_dropout")) < ADDITIVITY_TOLERANCE
    )
    results = shap_sums.join(logged_scores, "record_id", "left").select(
        "record_id",
        "features",
        (num_features - F.col("features")).alias("missing_features"),
        "reconstructed",
        "p_dropout",
        is_additive.alias("additive"),
    )
    return results.withColumn(
        "passed", F.col("additive") & (F.col("missing_features") == 0)
    )


def _drop_null_attributions(attributions: DataFrame) -> DataFrame:
    return attributions.filter(F.col("shap_value").isNotNull())


def _top_attributions(attributions: DataFrame, rank_col: str) -> DataFrame:
    """Keep each record's top attributions by magnitude. Assumes one row per record and feature."""
    window = Window.partitionBy("record_id").orderBy(
        F.abs("shap_value").desc(), "encoded_feature"
    )
    ranked = attributions.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) <= MAX_REASONS)


def _effect_direction() -> Column:
    return F.when(F.col("shap_value") > 0, "raises").otherwise("lowers").alias("effect")
