"""DuckDB SQL reference queries for the profiling jobs."""

from staycourse.plans.common_sql import (
    IS_DROPOUT,
    HOLDOUT,
    IS_LABELLED,
    OUTCOME_VALUES,
    TRAIN,
    cells,
    count_where,
    derived_columns_sql,
    format_each,
    safe_divide,
)
from staycourse.plans.profiling import BOX_PLOTTED, CORRELATED, REVIEWED_FOR_OUTLIERS
from staycourse.schema import (
    BINARY_COLUMNS,
    CODED_COLUMNS,
    DERIVED_COLUMNS,
    DERIVED_MEASURES,
    OUTCOMES,
    PREDICTORS,
    SOURCE_COLUMNS,
    STUDENT_ROLES,
    VALUE_RANGES,
)

_QUARTILES = """quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3"""
_FENCES = "q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence"
_IS_OUTLIER = "(value < lower_fence - 1e-9 OR value > upper_fence + 1e-9)"
_DROPOUT_AGGREGATES = f"count(*) AS students, {count_where(IS_DROPOUT)} AS dropouts, dropouts / count(*) AS dropout_rate"
_SUBGROUP_COLUMNS = ("gender", "tuition_paid", "debtor", "scholarship_holder")
_ROLE_CASES = " ".join(
    f"WHEN '{name}' THEN '{STUDENT_ROLES.role_of(name)}'"
    for name in PREDICTORS + DERIVED_COLUMNS
)
_RANGE_RULES = ", ".join(
    f"('{name}', 'range', {low}, {high})" for name, (low, high) in VALUE_RANGES.items()
)

QUALITY_SUMMARY = rf"""
SELECT count(*) AS raw_rows, 37 AS raw_columns,
    {format_each("count(*) - count(@)", SOURCE_COLUMNS, " + ")} AS missing_cells,
    count(*) FILTER (regexp_full_match(outcome, '\s*')) AS blank_cells,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT {format_each("@", SOURCE_COLUMNS)} FROM students))
        AS exact_duplicates,
    {count_where("mother_occupation = 99")} AS mother_occupation_99,
    {count_where("father_occupation = 99")} AS father_occupation_99,
    count(*) - {count_where(IS_LABELLED)} AS unlabelled_rows,
    {format_each("count(*) - count(@)", DERIVED_COLUMNS, " + ")} AS derived_missing
FROM {derived_columns_sql("students")}
"""

QUALITY_RULE_VIOLATIONS = f"""
SELECT column_name, rule_kind, low::DOUBLE AS low, high::DOUBLE AS high,
    count(record_id) AS checked, count(record_id) - count(value) AS null_values,
    count(record_id) FILTER (
        IF(rule_kind = 'binary', value IS NULL OR value NOT IN (0, 1), value < low OR value > high)
    ) AS violations
FROM (VALUES {format_each("('@', 'binary', 0, 1)", BINARY_COLUMNS)}, {_RANGE_RULES})
    rules(column_name, rule_kind, low, high)
LEFT JOIN {cells("students", [*BINARY_COLUMNS, *VALUE_RANGES])} USING (column_name)
GROUP BY ALL
"""

COLUMN_ROLE_PROFILE = f"""
SELECT column_name, CASE column_name {_ROLE_CASES} END AS column_role,
    column_role IN ('categorical', 'numeric') AS is_model_input,
    coalesce(max(n) FILTER (value IS NULL), 0) AS null_values,
    count(value) AS distinct_values,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    count(value) <= 1 AS is_constant
FROM (
    SELECT column_name, value, count(*) AS n
    FROM {cells(TRAIN, PREDICTORS + DERIVED_COLUMNS)} GROUP BY ALL
)
GROUP BY column_name
"""

OUTCOME_DISTRIBUTION = f"""
SELECT class AS outcome, class_no AS outcome_order, count(record_id) AS students,
    {safe_divide("count(record_id)", "sum(count(record_id)) OVER ()")} AS share,
    0.3::DOUBLE AS random_recall_at_30pct
FROM {OUTCOME_VALUES} LEFT JOIN students ON students.outcome = class
GROUP BY class, class_no
"""

SUBGROUP_DROPOUT_RATES = f"""
SELECT column_name AS feature,
    CASE WHEN value NOT IN (0, 1) THEN value::TEXT
        WHEN column_name = 'gender' THEN IF(value = 1, 'Male', 'Female')
        WHEN column_name = 'tuition_paid' THEN IF(value = 1, 'Up to date', 'Not up to date')
        ELSE IF(value = 1, 'Yes', 'No') END AS group_name,
    {_DROPOUT_AGGREGATES}
FROM {cells(TRAIN, _SUBGROUP_COLUMNS, "INT")}
WHERE value IS NOT NULL
GROUP BY 1, 2
"""

CODED_CATEGORY_RATES = f"""
SELECT cell.column_name AS feature,
    IF(cell.column_name LIKE '%occupation' AND value = 99, 'Unknown/not stated',
        coalesce(code_label, value::TEXT)) AS group_name,
    count(DISTINCT value) AS codes, {_DROPOUT_AGGREGATES}
FROM {cells(TRAIN, CODED_COLUMNS, "INT")} cell
LEFT JOIN code_labels ON code_labels.column_name = cell.column_name AND code = value
WHERE value IS NOT NULL
GROUP BY 1, 2
"""

OUTLIER_REVIEW = f"""
WITH cell AS {cells(TRAIN, REVIEWED_FOR_OUTLIERS)},
fence AS (
    SELECT column_name, min(value) AS minimum, {_QUARTILES}, max(value) AS maximum, {_FENCES}
    FROM cell GROUP BY column_name
)
SELECT fence.*, {count_where(_IS_OUTLIER)} AS flag_count,
    {count_where(_IS_OUTLIER)} / count(*) AS flag_share
FROM fence JOIN cell USING (column_name)
GROUP BY ALL
"""

ENGINEERED_FEATURE_SUMMARY = f"""
SELECT column_name AS feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS minimum, {_QUARTILES}, max(value) AS maximum
FROM {cells(TRAIN, DERIVED_MEASURES)}
GROUP BY column_name
"""

SPEARMAN_MATRIX = f"""
WITH cell AS {cells(f"(SELECT *, {IS_DROPOUT} AS dropout_flag FROM {TRAIN})", CORRELATED)},
pair AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y,
        x IS NOT NULL AND y IS NOT NULL AS whole
    FROM cell a JOIN cell b USING (record_id)
),
ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM pair
    WINDOW by_x AS (PARTITION BY column_a, column_b, whole ORDER BY x),
        by_y AS (PARTITION BY column_a, column_b, whole ORDER BY y)
)
SELECT column_a, column_b, {count_where("whole")} AS pair_rows,
    nullif(corr(rank_x, rank_y) FILTER (whole), 'NaN') AS rho
FROM ranked GROUP BY ALL
"""

BOX_STATS_BY_OUTCOME = f"""
WITH cell AS (SELECT * FROM {cells(TRAIN, BOX_PLOTTED)} WHERE value IS NOT NULL),
box AS (SELECT column_name, outcome, {_QUARTILES}, {_FENCES} FROM cell GROUP BY 1, 2)
SELECT column_name AS feature, outcome, count(*) AS n,
    least(min(value) FILTER (NOT {_IS_OUTLIER}), q1) AS whisker_low, q1, median, q3,
    greatest(max(value) FILTER (NOT {_IS_OUTLIER}), q3) AS whisker_high,
    {count_where(_IS_OUTLIER)} AS outliers
FROM cell JOIN box USING (column_name, outcome)
GROUP BY column_name, outcome, q1, median, q3
"""

AGE_DENSITY_BY_OUTCOME = f"""
WITH aged AS (
    SELECT outcome, age_at_enrollment::DOUBLE AS years FROM {TRAIN} WHERE years IS NOT NULL
),
span AS (
    SELECT outcome, stddev_samp(years) * pow(count(*), -0.2) AS bandwidth,
        min(years) - 3 * bandwidth AS low, max(years) + 3 * bandwidth AS high
    FROM aged GROUP BY outcome HAVING count(DISTINCT years) > 1
),
estimate AS (
    SELECT outcome, grid_index::INT AS grid_index, bandwidth,
        low + (high - low) * (grid_index - 1) / 199 AS grid_age,
        exp(-0.5 * pow((grid_age - years) / bandwidth, 2)) / bandwidth / sqrt(2 * pi()) AS kernel
    FROM span JOIN aged USING (outcome), range(1, 201) grid(grid_index)
)
SELECT outcome, grid_index, grid_age, IF(avg(kernel) < 1e-12, 0, avg(kernel)) AS density, bandwidth
FROM estimate GROUP BY ALL
"""

COHORT_DATA_DRIFT = f"""
WITH cell AS (
    SELECT *, true AS early FROM {cells(derived_columns_sql("students"), STUDENT_ROLES.model_inputs)}
    UNION ALL
    SELECT *, false FROM {cells(HOLDOUT, STUDENT_ROLES.model_inputs)}
),
share AS (
    SELECT column_name, value,
        {safe_divide(count_where("early"), f"sum({count_where('early')}) OVER input")} AS was,
        {safe_divide(count_where("NOT early"), f"sum({count_where('NOT early')}) OVER input")} AS now
    FROM cell WHERE value IS NOT NULL
    GROUP BY column_name, value
    WINDOW input AS (PARTITION BY column_name)
),
distance AS (
    SELECT column_name, max(abs(was - now)) AS by_value, max(abs(so_far)) AS cumulative,
        sum(now * (was = 0)::INT) AS unseen
    FROM (
        SELECT *, sum(was - now) OVER (PARTITION BY column_name ORDER BY value) AS so_far FROM share
    )
    GROUP BY column_name
)
SELECT column_name,
    IF(column_name IN ({format_each("'@'", STUDENT_ROLES.categorical)}), 'categorical', 'numeric')
        AS feature_kind,
    avg((value IS NULL)::INT) FILTER (early) AS train_null_share,
    avg((value IS NULL)::INT) FILTER (NOT early) AS holdout_null_share,
    IF(feature_kind = 'numeric', max(cumulative), max(by_value)) AS drift,
    IF(feature_kind = 'numeric', NULL, max(unseen)) AS unseen_share
FROM cell LEFT JOIN distance USING (column_name)
GROUP BY column_name
"""

PUBLISH_DATA_SUMMARY = f"""
SELECT unnest([{format_each(
    "{'json_path': 'quality.@', 'figure': @::DOUBLE}",
    ["raw_rows", "missing_cells", "exact_duplicates"],
)}], recursive := true)
FROM ({QUALITY_SUMMARY})
UNION ALL
SELECT unnest([
    ('scope.labelled_rows', count(*)::DOUBLE),
    {format_each("('outcome_share.@', avg((outcome = '@')::INT))", OUTCOMES)},
    {format_each(f"('dropout_rate.@.0', avg(({IS_DROPOUT})::INT) FILTER (@ = 0))", _SUBGROUP_COLUMNS)},
    {format_each(f"('dropout_rate.@.1', avg(({IS_DROPOUT})::INT) FILTER (@ = 1))", _SUBGROUP_COLUMNS)},
    {format_each("('derived_mean.@', avg(@))", DERIVED_MEASURES)}
], recursive := true)
FROM {TRAIN}
"""
