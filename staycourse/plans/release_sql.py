"""DuckDB SQL equivalents of the release jobs that select a model from logged tuning scores."""

from staycourse.plans.common_sql import (
    FALLBACK_PREDICTION,
    HELDOUT_SCORES,
    rule_metrics_sql,
)
from staycourse.plans.evaluation_sql import CAPACITY_METRICS, HELDOUT_METRIC_PANEL
from staycourse.plans.tuning_sql import CV_MODEL_COMPARISON, THRESHOLD_SELECTION

_AT_CHOSEN_THRESHOLD = f"""(
    SELECT *, IF(p_dropout >= alert_threshold, 'Dropout', {FALLBACK_PREDICTION}) AS predicted
    FROM {HELDOUT_SCORES}, (SELECT alert_threshold FROM choice)
)"""

_MODEL_CHOICE_CTE = f"""
WITH choice AS (
    SELECT * FROM ({CV_MODEL_COMPARISON}) JOIN ({THRESHOLD_SELECTION}) USING (model_name)
    WHERE selected AND params = best_params
),
alerted AS {rule_metrics_sql(_AT_CHOSEN_THRESHOLD, "alert_threshold")}
"""

RUN_RELEASE_EVALUATION = f"""
{_MODEL_CHOICE_CTE}
SELECT model_name, params, choice.alert_threshold, reason, n AS holdout_rows, alerts,
    alerted.dropout_precision, alerted.dropout_recall, alerted.dropout_f2, capture_rate,
    alerted.dropout_recall >= 0.75 AS meets_recall,
    alerted.dropout_precision >= 0.5 AS meets_precision, capture_rate >= 0.6 AS meets_capture
FROM choice, alerted, (
    SELECT coalesce(capture_rate, 0) AS capture_rate
    FROM ({CAPACITY_METRICS}) WHERE scope = 'holdout'
)
"""

GENERALIZATION_GAPS = f"""
{_MODEL_CHOICE_CTE}
SELECT *, holdout_value - training_value AS gap,
    coalesce(gap BETWEEN -0.03 AND 0.01, false) AS within_limits
FROM (
    SELECT unnest([
        ('default_dropout_f2', cv_dropout_f2, panel.dropout_f2),
        ('default_macro_f1', cv_macro_f1, panel.macro_f1),
        ('default_weighted_auc', cv_weighted_auc, panel.roc_auc_weighted),
        ('thresholded_dropout_f2', choice.dropout_f2, alerted.dropout_f2),
        ('thresholded_dropout_recall', choice.dropout_recall, alerted.dropout_recall),
        ('thresholded_dropout_precision', choice.dropout_precision, alerted.dropout_precision)
    ], recursive := true)
    FROM choice, alerted, ({HELDOUT_METRIC_PANEL}) panel
    WHERE prediction_rule = 'default'
) pairs(metric, training_value, holdout_value)
"""
