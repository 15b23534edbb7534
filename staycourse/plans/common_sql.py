"""Shared fragments of the DuckDB reference queries that the tests compare the jobs against.

The queries define each job's expected result. They run on a single node and favour clarity over
performance. The jobs never run them.
"""

from __future__ import annotations

from collections.abc import Iterable

from staycourse.schema import STUDENT_ROLES


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def safe_divide(numerator: str, denominator: str, default: str = "NULL") -> str:
    """Build SQL for double-precision division that yields ``default`` for a zero denominator."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), {default})"


def count_where(condition: str) -> str:
    """Build a SQL aggregate that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


IS_LABELLED = "outcome IN ('Dropout', 'Enrolled', 'Graduate')"
HAS_VALID_PROBABILITIES = format_each(
    "@ BETWEEN 0 AND 1", ["p_dropout", "p_enrolled", "p_graduate"], " AND "
)
IS_DROPOUT = "outcome = 'Dropout'"
IS_ALERT = "p_dropout >= 0.23::DOUBLE"
SQUARED_ERROR = f"(p_dropout - ({IS_DROPOUT})::INT) ** 2"
OUTCOME_VALUES = "(VALUES ('Dropout', 1), ('Enrolled', 2), ('Graduate', 3)) outcomes(class, class_no)"

FALLBACK_PREDICTION = "IF(p_enrolled >= p_graduate, 'Enrolled', 'Graduate')"
ARGMAX_PREDICTION = f"IF(p_dropout >= p_enrolled AND p_dropout >= p_graduate, 'Dropout', {FALLBACK_PREDICTION})"
THRESHOLDED_PREDICTION = f"IF({IS_ALERT}, 'Dropout', {FALLBACK_PREDICTION})"

HELDOUT_SCORES = (
    f"(SELECT * FROM risk_scores WHERE {IS_LABELLED} AND {HAS_VALID_PROBABILITIES})"
)
TUNING_SCORES = f"(SELECT DISTINCT * FROM cv_scores WHERE {IS_LABELLED} AND {HAS_VALID_PROBABILITIES})"
LATEST_UPDATES = """(
    SELECT * FROM student_updates
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY updated_at DESC NULLS LAST, update_id DESC
    ) = 1
)"""


def derived_columns_sql(records: str) -> str:
    """Build a subquery that adds the nine derived columns to student records."""

    def divide_by_enrolled(column: str) -> str:
        return f"IF(sem1_enrolled = 0, 0, {column}::DOUBLE / sem1_enrolled)"

    def clip(expr: str) -> str:
        return f"(CASE WHEN {expr} < 0 THEN 0 WHEN {expr} > 1 THEN 1 ELSE {expr} END)"

    return f"""(
        SELECT *,
            {clip(divide_by_enrolled("sem1_approved"))} AS approval_rate,
            {divide_by_enrolled("sem1_evaluations")} AS evaluation_intensity,
            {clip(divide_by_enrolled("sem1_without_evaluations"))} AS no_evaluation_rate,
            {clip("approval_rate * (sem1_grade / 20)")} AS progress_index,
            admission_grade - previous_grade AS preparation_gap,
            IF(sem1_enrolled = 0, 1, 0) AS no_enrollment_flag,
            IF(application_order = 0, 1, 0) AS first_choice_flag,
            IF(debtor = 1 OR tuition_paid = 0, 1, 0) AS financial_risk_flag,
            IF(age_at_enrollment >= 25, 1, 0) AS nontraditional_age_flag
        FROM {records}
    )"""


TRAIN = derived_columns_sql(f"students WHERE {IS_LABELLED}")
HOLDOUT = derived_columns_sql("holdout_students")


def cells(records: str, columns: Iterable[str], data_type: str = "DOUBLE") -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``value``."""
    structs = format_each(f"{{'column_name': '@', 'value': @::{data_type}}}", columns)
    return f"(SELECT record_id, outcome, unnest([{structs}], recursive := true) FROM {records})"


def forest_scores_sql(records: str, key: str) -> str:
    """Build a subquery that scores records by traversing each tree of the locked forest.

    ``records`` must include the derived columns.
    """
    input_cols = STUDENT_ROLES.model_inputs
    return f"""(
        WITH RECURSIVE
        node AS (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place,
                unnest(nodes, recursive := true)
            FROM forest_trees
        ),
        record AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {records}),
        walk(row_no, tree_id, place) AS (
            SELECT row_no, tree_id, 0 FROM record, forest_trees
            UNION ALL
            SELECT row_no, tree_id,
                IF(coalesce(value <= threshold, value <> code, null_left), left_child, right_child)
            FROM (
                SELECT *, CASE feature {format_each("WHEN '@' THEN @::DOUBLE", input_cols, " ")} END AS value
                FROM walk JOIN node USING (tree_id, place) JOIN record USING (row_no)
                WHERE feature IS NOT NULL
            )
        )
        SELECT {key}, {format_each("avg(@) AS @", ["p_dropout", "p_enrolled", "p_graduate"])}
        FROM walk JOIN node USING (tree_id, place) JOIN record USING (row_no)
        WHERE feature IS NULL
        GROUP BY {key}
    )"""


def per_class_metrics_sql(predictions: str, key: str) -> str:
    """Build a subquery for per-class counts and metrics from ``outcome`` and ``predicted``."""
    return f"""(
        SELECT {key}, class,
            {count_where("outcome = class")} AS support,
            {count_where("outcome = class AND predicted = class")} AS tp,
            {count_where("outcome <> class AND predicted = class")} AS fp,
            support - tp AS fn,
            {safe_divide("tp", "tp + fp", "0")} AS precision_score,
            {safe_divide("tp", "tp + fn", "0")} AS recall_score,
            {safe_divide("2 * tp", "2 * tp + fp + fn", "0")} AS f1_score,
            {safe_divide("5 * tp", "5 * tp + 4 * fn + fp", "0")} AS f2_score
        FROM {predictions}, {OUTCOME_VALUES}
        GROUP BY {key}, class
    )"""


def rule_metrics_sql(predictions: str, key: str) -> str:
    """Build a subquery for all classification metrics of a prediction rule, per key."""
    return f"""(
        SELECT {key},
            sum(support)::BIGINT AS n,
            max(support) FILTER (class = 'Dropout') AS dropouts,
            max(tp + fp) FILTER (class = 'Dropout') AS alerts,
            alerts / n AS alert_share,
            sum(tp) / n AS accuracy,
            avg(recall_score) FILTER (support > 0) AS balanced_accuracy,
            {format_each(
                "avg(@_score) FILTER (support + fp > 0) AS macro_@", ["precision", "recall", "f1"]
            )},
            sum(f1_score * support) / n AS weighted_f1,
            {format_each(
                "max(@_score) FILTER (class = 'Dropout') AS dropout_@",
                ["precision", "recall", "f1", "f2"],
            )}
        FROM {per_class_metrics_sql(predictions, key)}
        GROUP BY {key}
    )"""


def one_vs_rest_sql(scores: str) -> str:
    """Build a subquery repeating each row per ``class``, with its ``score`` and ``positive`` flag."""
    return f"""(
        SELECT *, [p_dropout, p_enrolled, p_graduate][class_no] AS score,
            outcome = class AS positive
        FROM {scores}, {OUTCOME_VALUES}
    )"""


def roc_auc_sql(scores: str, key: str) -> str:
    """Build a subquery for ROC AUC per key and class, using the rank sum of the positives."""
    return f"""(
        SELECT {key}, class,
            {count_where("positive")} AS positives,
            {count_where("NOT positive")} AS negatives,
            (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
            FROM {one_vs_rest_sql(scores)}
            WINDOW rising AS (PARTITION BY {key}, class ORDER BY score)
        )
        GROUP BY {key}, class
    )"""


def mean_roc_auc_sql(scores: str, key: str) -> str:
    """Build a subquery for macro and weighted ROC AUC per key, ignoring undefined AUCs."""
    return f"""(
        SELECT {key}, avg(auc) AS roc_auc_macro,
            sum(auc * positives) / sum(positives) FILTER (auc IS NOT NULL) AS roc_auc_weighted
        FROM {roc_auc_sql(scores, key)}
        GROUP BY {key}
    )"""


def risk_rank_sql(scores: str, key: str = "true") -> str:
    """Build a subquery adding ``risk_rank``, the row count ``n`` and the outreach flag per key."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY {key}) AS n,
            row_number() OVER (PARTITION BY {key} ORDER BY p_dropout DESC, record_id) AS risk_rank,
            10 * (risk_rank - 1) < 3 * n AS top_risk_flag
        FROM {scores}
    )"""


def threshold_sweep_sql(scores: str, key: str) -> str:
    """Build a subquery for all metrics at each of the 91 thresholds, per key."""
    predictions = f"""(
        SELECT *, IF(p_dropout >= threshold_pct / 100, 'Dropout', {FALLBACK_PREDICTION}) AS predicted
        FROM {scores}, range(5, 96) steps(threshold_pct)
    )"""
    return rule_metrics_sql(predictions, f"{key}, threshold_pct")


def selected_thresholds_sql(sweep: str, key: str) -> str:
    """Build a subquery that selects the best sweep row for each key."""
    return f"""(
        SELECT *, threshold_pct / 100 AS alert_threshold,
            CASE WHEN dropout_precision < 0.5 THEN 3 WHEN dropout_recall < 0.75 THEN 2 ELSE 1 END
                AS pool,
            ['both_targets', 'precision_only', 'unconstrained'][pool] AS reason
        FROM {sweep}
        QUALIFY row_number() OVER (
            PARTITION BY {key}
            ORDER BY pool,
                {format_each("round(@, 12) DESC", ["dropout_f2", "macro_f1", "dropout_recall"])},
                threshold_pct
        ) = 1
    )"""


def calibration_bins_sql(scores: str, key: str) -> str:
    """Build a subquery for calibration metrics over ten equal-frequency risk bins, per key."""
    return f"""(
        WITH scored AS {scores},
        banding AS (
            SELECT {key}, quantile_cont(p_dropout, [{format_each("0.@::DOUBLE", "123456789")}]) AS edges
            FROM scored GROUP BY {key}
        )
        SELECT {key}, len([edge FOR edge IN edges IF p_dropout - edge > 1e-12])::INT AS bin_no,
            count(*) AS students, {count_where(IS_DROPOUT)} AS dropouts,
            avg(p_dropout) AS mean_predicted, dropouts / count(*) AS observed_rate,
            avg({SQUARED_ERROR}) AS brier_score
        FROM scored JOIN banding USING ({key})
        GROUP BY {key}, bin_no
    )"""
