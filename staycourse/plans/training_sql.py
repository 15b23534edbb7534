"""DuckDB SQL equivalent of the class-prior baseline."""

from staycourse.plans.common_sql import IS_LABELLED, ARGMAX_PREDICTION, TRAIN

PRIOR_BASELINE = f"""
WITH shares AS (
    SELECT avg((outcome = 'Dropout')::INT) AS p_dropout,
        avg((outcome = 'Enrolled')::INT) AS p_enrolled,
        avg((outcome = 'Graduate')::INT) AS p_graduate
    FROM {TRAIN} HAVING count(*) > 0
)
SELECT record_id, shares.*, {ARGMAX_PREDICTION} AS prediction,
    IF({IS_LABELLED}, outcome = prediction, NULL) AS correct
FROM holdout_students, shares
"""
