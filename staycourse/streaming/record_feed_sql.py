"""DuckDB SQL that computes the final results of the record feed streams."""

from staycourse.plans.common_sql import (
    THRESHOLDED_PREDICTION,
    count_where,
    derived_columns_sql,
    format_each,
    forest_scores_sql,
)
from staycourse.schema import BINARY_COLUMNS, PREDICTORS, VALUE_RANGES

_UPDATES = "(SELECT DISTINCT *, is_deleted IS NOT TRUE AS kept FROM student_updates)"
_OUT_OF_RANGE = [
    f"{name} NOT BETWEEN {low} AND {high}" for name, (low, high) in VALUE_RANGES.items()
]

STREAM_SCORE_UPDATES = f"""
SELECT *, {THRESHOLDED_PREDICTION} AS thresholded_prediction
FROM {forest_scores_sql(derived_columns_sql(f"{_UPDATES} WHERE kept"), "update_id, record_id")}
"""

STREAM_QUALITY_MONITOR = f"""
SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, count(*) AS updates,
    {count_where("is_deleted")} AS withdrawals, {count_where("updated_at IS NULL")} AS undated,
    {count_where("epoch_us(arrived_at) - epoch_us(updated_at) > 24 * 3600e6")} AS late_updates,
    {format_each(count_where("kept AND @ IS NULL"), PREDICTORS, " + ")} AS missing_cells,
    {format_each(count_where("kept AND (@ IN (0, 1)) IS NOT TRUE"), BINARY_COLUMNS, " + ")}
        AS binary_violations,
    {format_each(count_where("kept AND @"), _OUT_OF_RANGE, " + ")} AS range_violations
FROM {_UPDATES} GROUP BY arrival_day
"""
