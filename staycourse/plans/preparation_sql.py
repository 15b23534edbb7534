"""DuckDB SQL reference queries for the preparation jobs."""

from staycourse.plans.common_sql import (
    HOLDOUT,
    IS_LABELLED,
    TRAIN,
    cells,
    derived_columns_sql,
    format_each,
)
from staycourse.schema import DERIVED_COLUMNS, OCCUPATION_COLUMNS, STUDENT_ROLES

_CATEGORICAL = STUDENT_ROLES.categorical
_NUMERIC = STUDENT_ROLES.numeric

# Defines the fitted ``fill``, ``vocabulary`` and ``scaling`` CTEs and the long-format ``matrix``.
ENCODING_CTES = f"""
WITH cell AS (
    SELECT *, column_name IN ({format_each("'@'", _CATEGORICAL)}) AS coded
    FROM (
        SELECT 'train' AS dataset, * FROM {cells(TRAIN, STUDENT_ROLES.model_inputs)}
        UNION ALL
        SELECT 'holdout', * FROM {cells(HOLDOUT, STUDENT_ROLES.model_inputs)}
    )
),
fill AS (
    SELECT column_name,
        coalesce(IF(coded, first(value ORDER BY n DESC, value), median(value)), 0) AS fill_value
    FROM (
        SELECT *, count(value) OVER (PARTITION BY column_name, value) AS n
        FROM cell WHERE dataset = 'train'
    )
    GROUP BY column_name, coded
),
filled AS (SELECT *, coalesce(value, fill_value) AS x FROM cell JOIN fill USING (column_name)),
vocabulary AS (
    SELECT column_name, x, count(*) < 10 AS rare,
        'categorical__' || column_name || '_' || CASE
            WHEN rare THEN 'infrequent'
            WHEN column_name LIKE '%occupation' AND x = 99 THEN 'Unknown/not stated'
            ELSE x::INT::TEXT END AS feature
    FROM filled WHERE dataset = 'train' AND coded GROUP BY column_name, x
),
one_hot AS (
    SELECT dataset, record_id, outcome, column_name, coalesce(feature, pool) AS active,
        feature IS NULL AS unseen
    FROM filled
    LEFT JOIN vocabulary USING (column_name, x)
    LEFT JOIN (SELECT DISTINCT column_name, feature AS pool FROM vocabulary WHERE rare)
        USING (column_name)
    WHERE coded
),
scaling AS (
    SELECT column_name,
        coalesce(nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0), 1) AS scale
    FROM filled WHERE dataset = 'train' AND NOT coded GROUP BY column_name
),
scaled AS (SELECT *, (x - fill_value) / scale AS z FROM filled JOIN scaling USING (column_name)),
matrix AS (
    SELECT dataset, record_id, outcome, 'numeric__' || column_name AS encoded_feature, z FROM scaled
    UNION ALL
    SELECT dataset, record_id, outcome, feature, IF(feature = active, 1, 0)
    FROM one_hot JOIN (SELECT DISTINCT column_name, feature FROM vocabulary) USING (column_name)
)
"""

ENGINEER_FEATURES = f"""
SELECT record_id, {format_each("@", DERIVED_COLUMNS)},
    {format_each("IF(@ = 99, 'Unknown/not stated', @::TEXT) AS @", OCCUPATION_COLUMNS)},
    IF({IS_LABELLED}, outcome, NULL) AS outcome
FROM {derived_columns_sql("students")}
"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT record_id, outcome, count(*) OVER (PARTITION BY outcome) AS class_rows,
    count(*) OVER () / (count(DISTINCT outcome) OVER () * class_rows) AS class_weight
FROM {TRAIN}
"""

PREPARE_STUDY_DATASETS = f"""
WITH counted AS (
    SELECT IF({IS_LABELLED}, outcome, 'Unlabelled') AS outcome, count(*) AS n FROM students GROUP BY 1
),
sized AS (
    SELECT 'cleaned' AS dataset, outcome, n FROM counted
    UNION ALL
    SELECT unnest(['primary', 'test', 'train']), outcome,
        unnest([n, round(n / 5), n - round(n / 5)])::BIGINT
    FROM counted WHERE {IS_LABELLED}
)
SELECT dataset, outcome, n AS students, n / sum(n) OVER (PARTITION BY dataset) AS share,
    IF(dataset = 'cleaned', 6, 0) AS future_columns
FROM sized WHERE n > 0
"""

IMPUTE_MISSING_VALUES = f"""
{ENCODING_CTES}
SELECT record_id,
    {format_each("(max(x) FILTER (column_name = '@'))::INT AS @", _CATEGORICAL)},
    {format_each("max(x) FILTER (column_name = '@') AS @", _NUMERIC)},
    (count(*) - count(value))::INT AS imputed_cells
FROM filled WHERE dataset = 'holdout' GROUP BY record_id
"""

ONEHOT_ENCODE = f"""
{ENCODING_CTES}
SELECT record_id, column_name, active AS encoded_feature, unseen
FROM one_hot WHERE dataset = 'holdout'
"""

ROBUST_SCALE = f"""
{ENCODING_CTES}
SELECT record_id, {format_each("max(z) FILTER (column_name = '@') AS @", _NUMERIC)}
FROM scaled WHERE dataset = 'holdout' GROUP BY record_id
"""

ASSEMBLE_FEATURE_MATRIX = f"""
{ENCODING_CTES}
SELECT dataset, record_id, list(z ORDER BY encoded_feature) AS features FROM matrix GROUP BY ALL
"""

STANDARDIZE_FEATURE_MATRIX = f"""
{ENCODING_CTES},
moments AS (
    SELECT encoded_feature, avg(z) AS train_mean, stddev_pop(z) AS train_std,
        IF(min(z) = max(z), 1, stddev_pop(z)) AS divisor
    FROM matrix WHERE dataset = 'train' GROUP BY encoded_feature
)
SELECT encoded_feature, train_mean, train_std,
    avg((z - train_mean) / divisor) FILTER (dataset = 'holdout') AS holdout_mean,
    stddev_pop((z - train_mean) / divisor) FILTER (dataset = 'holdout') AS holdout_std
FROM moments JOIN matrix USING (encoded_feature)
GROUP BY ALL
"""
