"""DuckDB SQL equivalents of the scoring jobs."""

from staycourse.plans.common_sql import (
    HOLDOUT,
    ARGMAX_PREDICTION,
    THRESHOLDED_PREDICTION,
    LATEST_UPDATES,
    derived_columns_sql,
    forest_scores_sql,
)

SCORE_LOCKED_MODEL = f"""
SELECT *, {ARGMAX_PREDICTION} AS default_prediction, {THRESHOLDED_PREDICTION} AS thresholded_prediction
FROM {forest_scores_sql(HOLDOUT, "record_id")}
"""

_RECORDS_BEFORE_UPDATE = derived_columns_sql(
    "students WHERE record_id IN (SELECT record_id FROM student_updates)"
)
_RECORDS_AFTER_UPDATE = derived_columns_sql(
    f"{LATEST_UPDATES} WHERE is_deleted IS NOT TRUE"
)

RESCORE_CHANGED_STUDENTS = f"""
SELECT record_id, update_id, earlier.p_dropout AS p_before, later.p_dropout AS p_after,
    CASE WHEN is_deleted THEN 'withdrawn'
        WHEN p_after >= 0.23 THEN IF(p_before >= 0.23, 'kept', 'raised')
        ELSE IF(p_before >= 0.23, 'cleared', 'none') END AS alert_change
FROM {LATEST_UPDATES}
LEFT JOIN {forest_scores_sql(_RECORDS_BEFORE_UPDATE, "record_id")} earlier USING (record_id)
LEFT JOIN {forest_scores_sql(_RECORDS_AFTER_UPDATE, "record_id")} later USING (record_id)
"""
