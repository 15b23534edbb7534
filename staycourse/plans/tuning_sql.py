"""DuckDB SQL equivalents of the tuning jobs."""

from staycourse.operators.comparison import SELECTION_MEASURES
from staycourse.plans.common_sql import (
    ARGMAX_PREDICTION,
    TUNING_SCORES,
    selected_thresholds_sql,
    format_each,
    mean_roc_auc_sql,
    rule_metrics_sql,
    threshold_sweep_sql,
)

_CANDIDATE_KEY = "model_name, params"
_FOLD_KEY = "model_name, params, fold"

CV_FOLD_METRICS = f"""
SELECT {_FOLD_KEY}, n, {format_each("@", SELECTION_MEASURES[:-1])}, roc_auc_weighted AS weighted_auc
FROM {rule_metrics_sql(f"(SELECT *, {ARGMAX_PREDICTION} AS predicted FROM {TUNING_SCORES})", _FOLD_KEY)}
JOIN {mean_roc_auc_sql(TUNING_SCORES, _FOLD_KEY)} USING ({_FOLD_KEY})
"""

CV_GRID_RESULTS = f"""
SELECT {_CANDIDATE_KEY}, count(*) AS folds, {format_each("avg(@) AS mean_@", SELECTION_MEASURES)},
    {format_each("stddev_pop(@) AS std_@", SELECTION_MEASURES)},
    (rank() OVER (PARTITION BY model_name ORDER BY round(mean_dropout_f2, 9) DESC))::INT AS f2_rank
FROM ({CV_FOLD_METRICS}) GROUP BY {_CANDIDATE_KEY}
"""

CV_MODEL_COMPARISON = f"""
WITH best AS (
    SELECT * FROM ({CV_GRID_RESULTS})
    WHERE f2_rank = 1 QUALIFY params = min(params) OVER (PARTITION BY model_name)
),
family AS (
    SELECT model_name, params AS best_params,
        (row_number() OVER (
            ORDER BY round(mean_dropout_f2, 9) DESC, round(mean_macro_f1, 9) DESC, model_name
        ))::INT AS model_rank,
        {format_each("mean_@ AS cv_@", SELECTION_MEASURES)}
    FROM best
)
SELECT *, model_rank = (
    SELECT coalesce(
        min(model_rank) FILTER (round(cv_dropout_precision, 9) >= 0.5), min(model_rank), 0
    )
    FROM family WHERE model_name <> 'Dummy Baseline'
) AS selected
FROM family
"""

THRESHOLD_SWEEP = f"""
SELECT {_CANDIDATE_KEY}, threshold_pct::INT AS threshold_pct, alerts, alert_share, dropout_precision,
    dropout_recall, dropout_f1, dropout_f2, macro_f1
FROM {threshold_sweep_sql(TUNING_SCORES, _CANDIDATE_KEY)}
"""

THRESHOLD_SELECTION = f"""
SELECT {_CANDIDATE_KEY}, alert_threshold, reason, dropout_precision, dropout_recall, dropout_f2,
    macro_f1, alert_share
FROM {selected_thresholds_sql(f"({THRESHOLD_SWEEP})", _CANDIDATE_KEY)}
"""
