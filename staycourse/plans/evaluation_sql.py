"""DuckDB reference queries for the evaluation jobs."""

from staycourse.operators.classification import PANEL_METRICS
from staycourse.plans.common_sql import (
    IS_ALERT,
    IS_DROPOUT,
    HELDOUT_SCORES,
    ARGMAX_PREDICTION,
    OUTCOME_VALUES,
    SQUARED_ERROR,
    THRESHOLDED_PREDICTION,
    TUNING_SCORES,
    count_where,
    format_each,
    mean_roc_auc_sql,
    one_vs_rest_sql,
    per_class_metrics_sql,
    safe_divide,
    calibration_bins_sql,
    risk_rank_sql,
    roc_auc_sql,
    rule_metrics_sql,
)

_SCOPED_SCORES = f"(SELECT 'holdout' AS scope, * FROM {HELDOUT_SCORES})"
_PREDICTIONS_BY_RULE = f"""(
    SELECT *, unnest(['default', 'thresholded']) AS prediction_rule,
        unnest([{ARGMAX_PREDICTION}, {THRESHOLDED_PREDICTION}]) AS predicted
    FROM {HELDOUT_SCORES}
)"""
_INSTITUTION_JOIN = (
    "JOIN (SELECT record_id, institution_id FROM students) USING (record_id)"
)
_INSTITUTION_SCORES = f"(SELECT * FROM {HELDOUT_SCORES} {_INSTITUTION_JOIN})"
_ALL_SCORE_SETS = f"""(
    SELECT *, '' AS model_name, '' AS params FROM {_SCOPED_SCORES}
    UNION ALL BY NAME
    SELECT *, 'out_of_fold' AS scope FROM {TUNING_SCORES}
)"""

RANKED_PREDICTIONS = f"""
SELECT record_id, outcome, p_dropout, p_enrolled, p_graduate, {ARGMAX_PREDICTION} AS default_prediction,
    {THRESHOLDED_PREDICTION} AS thresholded_prediction, 0.23::DOUBLE AS alert_threshold, risk_rank,
    top_risk_flag
FROM {risk_rank_sql(HELDOUT_SCORES)}
"""

CAPACITY_METRICS = f"""
SELECT scope, model_name, params, n, {count_where("top_risk_flag")} AS students_flagged,
    {count_where(f"top_risk_flag AND {IS_DROPOUT}")} AS dropouts_captured,
    {count_where(IS_DROPOUT)} AS total_dropouts,
    {safe_divide("dropouts_captured", "total_dropouts")} AS capture_rate,
    dropouts_captured / students_flagged AS precision_at_capacity,
    total_dropouts / n AS prevalence, {safe_divide("precision_at_capacity", "prevalence")} AS lift
FROM {risk_rank_sql(_ALL_SCORE_SETS, "scope, model_name, params")}
GROUP BY scope, model_name, params, n
"""

CAPTURE_CURVE = f"""
SELECT risk_rank, record_id, risk_rank / n AS share_reviewed,
    {count_where(IS_DROPOUT)} OVER (ORDER BY risk_rank) AS dropouts_captured,
    {safe_divide("dropouts_captured", f"{count_where(IS_DROPOUT)} OVER ()")} AS share_captured,
    risk_rank = {count_where("top_risk_flag")} OVER () AS at_capacity
FROM {risk_rank_sql(HELDOUT_SCORES)}
"""

INSTITUTION_OUTREACH_LISTS = f"""
SELECT record_id, institution_id, risk_rank, n AS scored_students, p_dropout,
    {IS_ALERT} AS dropout_alert
FROM {risk_rank_sql(
    f"risk_scores {_INSTITUTION_JOIN} WHERE p_dropout BETWEEN 0 AND 1", "institution_id"
)}
WHERE top_risk_flag
"""

INSTITUTION_SCORECARD = f"""
SELECT institution_id, n, {count_where(IS_DROPOUT)} AS dropouts,
    {count_where(IS_ALERT)} / n AS alert_rate,
    avg(({IS_ALERT})::INT) FILTER ({IS_DROPOUT}) AS dropout_recall,
    avg(({IS_DROPOUT})::INT) FILTER ({IS_ALERT}) AS dropout_precision,
    avg(top_risk_flag::INT) FILTER ({IS_DROPOUT}) AS capture_rate,
    auc AS dropout_auc, avg({SQUARED_ERROR}) AS brier_score,
    CASE WHEN n < 50 OR dropouts < 25 THEN 'too_small'
        WHEN dropout_recall >= 0.75 AND dropout_precision >= 0.5 AND capture_rate >= 0.6
            THEN 'meets_targets'
        ELSE 'review' END AS verdict
FROM {risk_rank_sql(_INSTITUTION_SCORES, "institution_id")}
JOIN {roc_auc_sql(_INSTITUTION_SCORES, "institution_id")} USING (institution_id)
WHERE class = 'Dropout'
GROUP BY institution_id, n, auc
"""

CONFUSION_MATRICES = f"""
SELECT prediction_rule, outcome AS actual, predicted, count(record_id) AS students
FROM (
    SELECT * FROM (VALUES ('default'), ('thresholded')) rules(prediction_rule),
        (SELECT class AS outcome FROM {OUTCOME_VALUES}),
        (SELECT class AS predicted FROM {OUTCOME_VALUES})
)
LEFT JOIN {_PREDICTIONS_BY_RULE} USING (prediction_rule, outcome, predicted)
GROUP BY ALL
"""

HELDOUT_METRIC_PANEL = f"""
SELECT prediction_rule, {format_each("@", PANEL_METRICS)},
    (
        SELECT avg(-ln(least(greatest(score, pow(2, -52)), 1 - pow(2, -52))))
        FROM {one_vs_rest_sql(HELDOUT_SCORES)} WHERE positive
    ) AS log_loss,
    roc_auc_macro, roc_auc_weighted
FROM {rule_metrics_sql(_PREDICTIONS_BY_RULE, "prediction_rule")}, {mean_roc_auc_sql(_SCOPED_SCORES, "scope")}
"""

CLASSIFICATION_REPORT = f"""
WITH line AS (
    SELECT * FROM {per_class_metrics_sql(_PREDICTIONS_BY_RULE, "prediction_rule")} WHERE prediction_rule = 'thresholded'
)
SELECT class AS class_or_average, precision_score, recall_score, f1_score,
    support::DOUBLE AS support
FROM line
UNION ALL
SELECT 'accuracy', {format_each("sum(tp) / sum(support)", "1234")} FROM line
UNION ALL
SELECT 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support) FROM line
UNION ALL
SELECT 'weighted avg',
    {format_each("sum(@_score * support) / sum(support)", ["precision", "recall", "f1"])}, sum(support)
FROM line
"""

ROC_CURVES = f"""
SELECT class AS outcome, row_number() OVER falling AS point_no, score,
    (sum({count_where("positive")}) OVER falling)::BIGINT AS true_positives,
    (sum({count_where("NOT positive")}) OVER falling)::BIGINT AS false_positives,
    {safe_divide("true_positives", "positives")} AS true_positive_rate,
    {safe_divide("false_positives", "negatives")} AS false_positive_rate, auc
FROM {one_vs_rest_sql(HELDOUT_SCORES)} JOIN {roc_auc_sql(_SCOPED_SCORES, "scope")} USING (class)
GROUP BY class, score, positives, negatives, auc
WINDOW falling AS (PARTITION BY class ORDER BY score DESC)
"""

PRECISION_RECALL_CURVE = f"""
SELECT row_number() OVER falling AS point_no, score, (sum(n) OVER falling)::BIGINT AS alerts,
    (sum(dropouts) OVER falling)::BIGINT AS true_positives,
    true_positives / alerts AS dropout_precision,
    {safe_divide("true_positives", "sum(dropouts) OVER ()")} AS dropout_recall,
    sum(dropouts) OVER () / sum(n) OVER () AS prevalence,
    row_number() OVER (ORDER BY abs(score - 0.23::DOUBLE), score) = 1 AS operating_point
FROM (
    SELECT p_dropout AS score, count(*) AS n, {count_where(IS_DROPOUT)} AS dropouts
    FROM {HELDOUT_SCORES} GROUP BY p_dropout
)
WINDOW falling AS (ORDER BY score DESC)
"""

CALIBRATION_CURVE = (
    f"SELECT * EXCLUDE (scope) FROM {calibration_bins_sql(_SCOPED_SCORES, 'scope')}"
)
