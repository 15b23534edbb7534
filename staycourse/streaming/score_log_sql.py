"""DuckDB SQL for the final results of the streaming queries over the scoring log."""

from staycourse.plans.common_sql import IS_ALERT, IS_DROPOUT, IS_LABELLED, count_where
from staycourse.plans.fairness_sql import student_groups_sql, group_memberships_sql

_VALID_EVENTS = """(
    SELECT DISTINCT *, make_timestamp(epoch_us(scored_at))::DATE AS scored_on
    FROM score_events WHERE scored_at IS NOT NULL AND p_dropout BETWEEN 0 AND 1
)"""

STREAM_LATEST_RISK = f"""
SELECT record_id, event_id, institution_id, p_dropout, {IS_ALERT} AS dropout_alert,
    count(*) OVER student AS valid_events, {count_where(IS_ALERT)} OVER student AS alert_events,
    max(p_dropout) OVER student AS peak_probability
FROM {_VALID_EVENTS}
WINDOW student AS (PARTITION BY record_id)
QUALIFY row_number() OVER (student ORDER BY scored_at DESC, event_id DESC) = 1
"""

STREAM_WEEKLY_ALERT_RATES = f"""
SELECT institution_id, date_trunc('week', scored_on)::DATE AS week_start, count(*) AS valid_events,
    {count_where(IS_ALERT)} AS alerts, alerts / valid_events AS alert_rate,
    avg(p_dropout) AS mean_probability,
    count(DISTINCT record_id) FILTER ({IS_ALERT}) AS students_alerted
FROM {_VALID_EVENTS} GROUP BY institution_id, week_start
"""

STREAM_FAIRNESS_MONITOR = f"""
SELECT date_trunc('month', scored_on)::DATE AS month_start, dimension, group_name,
    count(*) AS valid_events, {count_where(IS_ALERT)} AS alerts, alerts / valid_events AS alert_rate,
    {count_where(IS_DROPOUT)} AS dropout_events,
    avg(({IS_ALERT})::INT) FILTER ({IS_DROPOUT}) AS dropout_recall,
    avg(({IS_ALERT})::INT) FILTER ({IS_LABELLED} AND NOT {IS_DROPOUT}) AS false_positive_rate,
    avg(({IS_DROPOUT})::INT) FILTER ({IS_LABELLED} AND {IS_ALERT}) AS dropout_precision,
    valid_events < 50 OR dropout_events < 25 AS small_sample
FROM {_VALID_EVENTS} JOIN {group_memberships_sql(student_groups_sql("holdout_students"))} USING (record_id)
GROUP BY month_start, dimension, group_name
"""
