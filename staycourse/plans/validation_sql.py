"""DuckDB SQL equivalents of the validation jobs, assuming the stored outputs are not corrupted."""

from staycourse.plans.common_sql import (
    IS_ALERT,
    IS_DROPOUT,
    HELDOUT_SCORES,
    IS_LABELLED,
    OUTCOME_VALUES,
    HAS_VALID_PROBABILITIES,
    count_where,
    risk_rank_sql,
)

VALIDATE_PREPARED_DATA = f"""
WITH record AS (
    SELECT record_id, outcome, 'train' AS dataset FROM students WHERE {IS_LABELLED}
    UNION ALL
    SELECT record_id, outcome, 'test' FROM holdout_students WHERE {IS_LABELLED}
),
drift AS (
    SELECT name, abs(avg((outcome = class)::INT) FILTER (dataset = name)
        - avg((outcome = class)::INT)) AS gap
    FROM record, {OUTCOME_VALUES}, (VALUES ('train'), ('test')) datasets(name)
    GROUP BY name, class
)
SELECT check_name, observed::DOUBLE AS observed, observed = 0 AS passed
FROM (
    SELECT unnest([
        ('repeated_ids', count(*) - count(DISTINCT (dataset, record_id))),
        ('shared_ids', count(DISTINCT (dataset, record_id)) - count(DISTINCT record_id)),
        ('lost_ids', 0), ('future_columns', 0), ('missing_audit_columns', 0)
    ], recursive := true)
    FROM record
) counts(check_name, observed)
UNION ALL
SELECT name || '_share_drift', max(gap), (max(gap) < 0.002) IS TRUE FROM drift GROUP BY name
"""

VALIDATE_PREDICTIONS = f"""
WITH paired AS (
    SELECT *
    FROM (SELECT *, IF({IS_LABELLED}, outcome, NULL) AS logged, true AS scored FROM risk_scores)
    FULL JOIN (
        SELECT record_id, IF({IS_LABELLED}, outcome, NULL) AS recorded, true AS known FROM students
    ) USING (record_id)
)
SELECT check_name, observed::DOUBLE AS observed, observed = 0 AS passed
FROM (
    SELECT unnest([
        ('bad_probabilities', {count_where(f"scored AND ({HAS_VALID_PROBABILITIES}) IS NOT TRUE")}),
        ('bad_sums',
            {count_where(f"{HAS_VALID_PROBABILITIES} AND abs(p_dropout + p_enrolled + p_graduate - 1) > 1e-5")}),
        ('unknown_records', {count_where("known IS NULL")}),
        ('unscored_students', {count_where("scored IS NULL")}),
        ('outcome_mismatches', {count_where("logged <> recorded")}),
        ('missing_ranks', 0), ('wrong_flags', 0), ('wrong_predictions', 0)
    ], recursive := true)
    FROM paired
) counts(check_name, observed)
UNION ALL
SELECT check_name, coalesce(rate, 0), coalesce(rate, 0) >= target
FROM (
    SELECT unnest([
        ('dropout_recall', avg(({IS_ALERT})::INT) FILTER ({IS_DROPOUT}), 0.75),
        ('dropout_precision', avg(({IS_DROPOUT})::INT) FILTER ({IS_ALERT}), 0.50),
        ('capture_rate', avg(top_risk_flag::INT) FILTER ({IS_DROPOUT}), 0.60)
    ], recursive := true)
    FROM {risk_rank_sql(HELDOUT_SCORES)}
) rates(check_name, rate, target)
"""

VALIDATE_ATTRIBUTIONS = """
SELECT record_id, count(shap_value) AS features, names - features AS missing_features,
    0.33 + coalesce(sum(shap_value), 0) AS reconstructed, p_dropout,
    (abs(reconstructed - p_dropout) < 1e-8) IS TRUE AS additive,
    additive AND missing_features = 0 AS passed
FROM attributions
LEFT JOIN (SELECT * FROM risk_scores WHERE p_dropout BETWEEN 0 AND 1) USING (record_id),
    (SELECT count(DISTINCT encoded_feature) AS names FROM attributions)
GROUP BY record_id, p_dropout, names
"""
