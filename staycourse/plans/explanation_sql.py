"""DuckDB reference queries for the attribution reports and partial dependence curves."""

from staycourse.operators.response import VARIED_FEATURES
from staycourse.plans.common_sql import (
    IS_ALERT,
    IS_DROPOUT,
    HELDOUT_SCORES,
    HOLDOUT,
    cells,
    format_each,
    forest_scores_sql,
)
from staycourse.schema import STUDENT_ROLES

_MAPPED_ATTRIBUTIONS = f"""(
    SELECT *, regexp_replace(encoded_feature, '^categorical__', '') AS rest,
        IF(starts_with(encoded_feature, 'numeric__'), encoded_feature[10:], coalesce(list_max([
            name FOR name IN [{format_each("'@'", STUDENT_ROLES.categorical)}]
            IF starts_with(rest || '_', name || '_')
        ]), rest)) AS original_feature,
        (row_number() OVER (
            PARTITION BY record_id ORDER BY abs(shap_value) DESC, encoded_feature
        ))::INT AS strength,
        IF(shap_value > 0, 'raises', 'lowers') AS effect
    FROM attributions WHERE shap_value IS NOT NULL
)"""

SHAP_ENCODED_IMPORTANCE = f"""
SELECT encoded_feature, original_feature, count(*) AS records,
    avg(abs(shap_value)) AS mean_absolute_shap, avg(shap_value) AS mean_signed_shap,
    nullif(corr(feature_value, shap_value), 'NaN') AS value_correlation,
    (row_number() OVER (ORDER BY round(mean_absolute_shap, 12) DESC, encoded_feature))::INT
        AS feature_rank
FROM {_MAPPED_ATTRIBUTIONS} GROUP BY encoded_feature, original_feature
"""

SHAP_GROUPED_IMPORTANCE = f"""
SELECT original_feature, sum(mean_absolute_shap) AS mean_absolute_shap,
    count(*) AS encoded_components,
    (row_number() OVER (ORDER BY round(sum(mean_absolute_shap), 12) DESC, original_feature))::INT
        AS feature_rank
FROM ({SHAP_ENCODED_IMPORTANCE}) GROUP BY original_feature
"""

SHAP_LOCAL_CASES = f"""
WITH explained AS {_MAPPED_ATTRIBUTIONS},
chosen AS (
    SELECT *, IF({IS_ALERT}, IF({IS_DROPOUT}, 'true_positive', 'false_positive'), 'false_negative')
        AS case_type
    FROM {HELDOUT_SCORES}
    WHERE ({IS_ALERT} OR {IS_DROPOUT}) AND record_id IN (SELECT record_id FROM explained)
    QUALIFY row_number() OVER (PARTITION BY case_type ORDER BY p_dropout DESC, record_id) = 1
)
SELECT case_type, strength AS rank_in_case, record_id, outcome, p_dropout, encoded_feature,
    feature_value, shap_value, effect
FROM chosen JOIN explained USING (record_id) WHERE strength <= 12
"""

ALERT_REASONS = f"""
SELECT record_id, strength AS reason_rank, p_dropout, encoded_feature, original_feature,
    feature_value, shap_value, effect
FROM risk_scores JOIN {_MAPPED_ATTRIBUTIONS} USING (record_id)
WHERE {IS_ALERT} AND p_dropout <= 1 AND strength <= 12
"""

_GRID_VARIANTS = f"""(
    SELECT * REPLACE ({format_each("IF(varied = '@', feature_value, @) AS @", VARIED_FEATURES)})
    FROM {HOLDOUT}, (
        SELECT varied, step::INT + 1 AS grid_index,
            IF(step = 24, high, low + step * ((high - low) / 24)) AS feature_value
        FROM range(25) steps(step), (
            SELECT column_name AS varied, quantile_cont(value, 0.05) AS low,
                quantile_cont(value, 0.95) AS high
            FROM {cells(HOLDOUT, VARIED_FEATURES)} WHERE value IS NOT NULL GROUP BY column_name
        )
    )
)"""

PARTIAL_DEPENDENCE = f"""
SELECT varied AS feature, grid_index, feature_value, count(*) AS records,
    avg(p_dropout) AS mean_probability,
    min(mean_probability) OVER (PARTITION BY varied) AS curve_minimum,
    max(mean_probability) OVER (PARTITION BY varied) AS curve_maximum
FROM {forest_scores_sql(_GRID_VARIANTS, "record_id, varied, grid_index, feature_value")}
GROUP BY varied, grid_index, feature_value
"""
