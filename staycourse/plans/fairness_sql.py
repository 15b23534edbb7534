"""DuckDB reference queries for the fairness jobs."""

from staycourse.functions.groups import DIMENSIONS
from staycourse.plans.common_sql import (
    IS_ALERT,
    IS_DROPOUT,
    HELDOUT_SCORES,
    SQUARED_ERROR,
    selected_thresholds_sql,
    count_where,
    format_each,
    safe_divide,
    calibration_bins_sql,
    threshold_sweep_sql,
)


def student_groups_sql(students: str) -> str:
    """Build a subquery of students with valid group attributes, adding their six group labels."""
    return f"""(
        SELECT *, IF(gender = 1, 'Male', 'Female') AS gender_group,
            IF(age_at_enrollment < 25, 'Under 25', '25 or older') AS age_group,
            IF(international = 1, 'International', 'Domestic') AS international_group,
            IF(debtor = 1 OR tuition_paid = 0, 'Financial risk indicated',
                'No immediate financial risk') AS financial_group,
            IF(scholarship_holder = 1, 'Scholarship holder', 'No scholarship') AS scholarship_group,
            gender_group || ' | ' || financial_group AS gender_financial_group
        FROM {students}
        WHERE gender IN (0, 1) AND international IN (0, 1) AND scholarship_holder IN (0, 1)
    )"""


def group_memberships_sql(relation: str) -> str:
    """Build a subquery that explodes each row into one per ``dimension``, with its ``group_name``."""
    structs = format_each("{'dimension': '@', 'group_name': @}", DIMENSIONS)
    return f"(SELECT *, unnest([{structs}], recursive := true) FROM {relation})"


_GROUP_KEY = "dimension, group_name"
_AUDITABLE_SCORES = f"""(
    SELECT scores.*, attributes.* EXCLUDE (record_id, outcome), 'all' AS scope
    FROM {HELDOUT_SCORES} scores JOIN {student_groups_sql("students")} attributes USING (record_id)
)"""
_GROUP_MEMBERSHIPS = group_memberships_sql(_AUDITABLE_SCORES)


def _wilson_interval_sql(rate: str, trials: str, prefix: str) -> str:
    z2 = "pow(1.96::DOUBLE, 2)"
    centre = f"{rate} + {z2} / (2 * {trials})"
    margin = (
        f"1.96 * sqrt({rate} * (1 - {rate}) / {trials} + {z2} / (4 * pow({trials}, 2)))"
    )
    return f"""
        IF({trials} > 0, greatest(({centre} - {margin}) / (1 + {z2} / {trials}), 0), NULL)
            AS {prefix}_lower,
        IF({trials} > 0, least(({centre} + {margin}) / (1 + {z2} / {trials}), 1), NULL)
            AS {prefix}_upper"""


def _group_metrics_sql(key: str) -> str:
    return f"""(
        SELECT {key}, {_GROUP_KEY}, n, tp + fn AS dropouts, tp + fp AS alerts,
            dropouts / n AS dropout_rate, alerts / n AS alert_rate,
            {_wilson_interval_sql("alert_rate", "n", "alert_rate")},
            {safe_divide("tp", "alerts")} AS dropout_precision,
            {safe_divide("tp", "dropouts")} AS dropout_recall,
            {_wilson_interval_sql("dropout_recall", "dropouts", "recall")},
            {safe_divide("fp", "fp + tn")} AS false_positive_rate,
            {safe_divide("fn", "dropouts")} AS false_negative_rate,
            {safe_divide("tn", "fp + tn")} AS specificity,
            (tp + tn) / n AS accuracy, mean_probability, brier_score,
            n < 50 OR dropouts < 25 AS small_sample
        FROM (
            SELECT {key}, {_GROUP_KEY}, count(*) AS n,
                {count_where(f"{IS_ALERT} AND {IS_DROPOUT}")} AS tp,
                {count_where(f"{IS_ALERT} AND NOT {IS_DROPOUT}")} AS fp,
                {count_where(f"NOT {IS_ALERT} AND {IS_DROPOUT}")} AS fn,
                {count_where(f"NOT {IS_ALERT} AND NOT {IS_DROPOUT}")} AS tn,
                avg(p_dropout) AS mean_probability, avg({SQUARED_ERROR}) AS brier_score
            FROM {_GROUP_MEMBERSHIPS} GROUP BY ALL
        )
    )"""


def _group_gaps_sql(key: str) -> str:
    return f"""(
        WITH metric AS {_group_metrics_sql(key)},
        yardstick AS (
            SELECT * FROM metric
            WHERE dimension = 'gender_financial_group' OR group_name IN (
                'Female', 'Under 25', 'Domestic', 'No immediate financial risk', 'No scholarship'
            )
            QUALIFY
                row_number() OVER (PARTITION BY {key}, dimension ORDER BY n DESC, group_name) = 1
        )
        SELECT {key}, dimension, own.group_name, other.group_name AS reference_group,
            own.n AS group_n, other.n AS reference_n,
            own.alert_rate - other.alert_rate AS parity_difference,
            {safe_divide("own.alert_rate", "other.alert_rate")} AS impact_ratio,
            IF(impact_ratio > 0, least(impact_ratio, 1 / impact_ratio), NULL) AS parity_ratio,
            own.dropout_recall - other.dropout_recall AS tpr_difference,
            own.false_positive_rate - other.false_positive_rate AS fpr_difference,
            (tpr_difference + fpr_difference) / 2 AS average_odds_difference,
            IF(average_odds_difference IS NULL, NULL,
                greatest(abs(tpr_difference), abs(fpr_difference))) AS equalized_odds_gap,
            own.dropout_precision - other.dropout_precision AS precision_difference,
            own.dropout_rate - other.dropout_rate AS dropout_rate_difference,
            (parity_ratio < 0.8::DOUBLE) IS TRUE AS four_fifths_flag,
            (equalized_odds_gap > 0.1::DOUBLE) IS TRUE AS equalized_odds_flag,
            own.small_sample OR other.small_sample AS small_sample
        FROM metric own JOIN yardstick other USING ({key}, dimension)
        WHERE own.group_name <> other.group_name
    )"""


def _audit_rollup_sql(key: str) -> str:
    largest_gap_clause = (
        f"ORDER BY round(equalized_odds_gap, 12) DESC, {_GROUP_KEY})"
        " FILTER (equalized_odds_gap IS NOT NULL"
    )
    return f"""
        SELECT {key}, (sum(n) // 6)::BIGINT AS records, count(*) AS audit_groups,
            {count_where("metric.small_sample")} AS small_groups,
            count(reference_group) AS comparisons,
            {count_where("four_fifths_flag")} AS four_fifths_flags,
            {count_where("equalized_odds_flag")} AS equalized_odds_flags,
            first(equalized_odds_gap {largest_gap_clause}) AS largest_gap,
            first(dimension {largest_gap_clause}) AS largest_gap_dimension,
            first(group_name {largest_gap_clause}) AS largest_gap_group
        FROM {_group_metrics_sql(key)} metric LEFT JOIN {_group_gaps_sql(key)} USING ({key}, {_GROUP_KEY})
        GROUP BY {key}
    """


AUDIT_FRAME = f"""
SELECT record_id, {IS_DROPOUT} AS actual_dropout, {IS_ALERT} AS dropout_alert, p_dropout,
    {format_each("@", DIMENSIONS)}
FROM {_AUDITABLE_SCORES}
"""

FAIRNESS_GROUP_METRICS = f"SELECT * EXCLUDE (scope) FROM {_group_metrics_sql('scope')}"

FAIRNESS_GAPS = f"SELECT * EXCLUDE (scope) FROM {_group_gaps_sql('scope')}"

FAIRNESS_ROLLUP = f"SELECT * EXCLUDE (scope) FROM ({_audit_rollup_sql('scope')})"

FAIRNESS_ROLLUP_BY_INSTITUTION = _audit_rollup_sql("institution_id")

FAIRNESS_RATES_LONG = f"""
SELECT {_GROUP_KEY},
    unnest([
        'Observed dropout rate', 'Model alert rate', 'True-positive rate', 'False-positive rate'
    ]) AS rate_type,
    group_name || IF(small_sample, '*', '') AS group_label,
    unnest([dropout_rate, alert_rate, dropout_recall, false_positive_rate]) AS rate
FROM {_group_metrics_sql("scope")} WHERE dimension <> 'gender_financial_group'
"""

FAIRNESS_BY_COHORT = f"""
SELECT cohort_year, {_GROUP_KEY}, n, dropouts, alert_rate, dropout_recall, false_positive_rate,
    dropout_precision, brier_score, small_sample,
    alert_rate - lag(alert_rate) OVER history AS alert_rate_change,
    dropout_recall - lag(dropout_recall) OVER history AS recall_change
FROM {_group_metrics_sql("cohort_year")} WHERE cohort_year IS NOT NULL
WINDOW history AS (PARTITION BY {_GROUP_KEY} ORDER BY cohort_year)
"""

GROUP_CALIBRATION = f"""
SELECT * EXCLUDE (brier_score)
FROM {calibration_bins_sql(_GROUP_MEMBERSHIPS, _GROUP_KEY)}
SEMI JOIN (SELECT * FROM {_group_metrics_sql("scope")} WHERE NOT small_sample) USING ({_GROUP_KEY})
"""

GROUP_THRESHOLDS = f"""
WITH sweep AS {threshold_sweep_sql(_GROUP_MEMBERSHIPS, _GROUP_KEY)}
SELECT {_GROUP_KEY}, own.n, alert_threshold AS group_threshold, reason,
    own.dropout_recall AS group_recall, own.dropout_precision AS group_precision,
    own.alert_share AS group_alert_share, sweep.dropout_recall AS common_recall,
    sweep.dropout_precision AS common_precision, sweep.alert_share AS common_alert_share,
    own.n < 50 OR own.dropouts < 25 AS small_sample
FROM {selected_thresholds_sql("sweep", _GROUP_KEY)} own JOIN sweep USING ({_GROUP_KEY})
WHERE sweep.threshold_pct = 23
"""
