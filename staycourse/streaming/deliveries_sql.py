"""DuckDB SQL that computes the final ledger of the delivery stream."""

from staycourse.plans.common_sql import IS_LABELLED, count_where
from staycourse.plans.ingestion_sql import DELIVERED_LINES

STREAM_INGEST_EXTRACTS = f"""
{DELIVERED_LINES},
delivery AS (
    SELECT file_id, institution_id,
        CASE WHEN coalesce(csv_text, '') = '' THEN 'empty'
            WHEN file_id IN (SELECT file_id FROM good_file) THEN 'loaded'
            ELSE 'bad_header' END AS status
    FROM extract_files
)
SELECT delivery.*, {count_where("accepted")} AS accepted_lines,
    {count_where("NOT accepted")} AS rejected_lines,
    {count_where(f"accepted AND {IS_LABELLED}")} AS labelled_lines
FROM delivery LEFT JOIN data_line USING (file_id)
GROUP BY ALL
"""
