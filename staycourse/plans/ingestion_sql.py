"""DuckDB SQL reference queries for the ingestion jobs."""

from staycourse.plans.common_sql import LATEST_UPDATES, format_each
from staycourse.schema import RECORD_COLUMNS, SOURCE_COLUMNS, SOURCE_FIELDS

_NUMERIC_FIELDS = list(enumerate(SOURCE_FIELDS[:-1], start=1))
_NUMBER_PATTERNS = {"int": "-?[0-9]+", "double": r"-?[0-9]+(\.[0-9]+)?"}
_ALL_NUMBERS_VALID = " AND ".join(
    f"(fields[{idx}] = '' OR regexp_full_match(fields[{idx}], '{_NUMBER_PATTERNS[dtype]}')"
    f" AND try_cast(fields[{idx}] AS {dtype}) IS NOT NULL)"
    for idx, (_, dtype, _) in _NUMERIC_FIELDS
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast(fields[{idx}] AS {dtype}) AS {name}"
    for idx, (name, dtype, _) in _NUMERIC_FIELDS
)
_ROLE_CASES = " ".join(
    f"WHEN '{name}' THEN '{role}'" for name, _, role in SOURCE_FIELDS
)

# Defines the ``good_file`` and ``data_line`` CTEs.
DELIVERED_LINES = rf"""
WITH split AS (
    SELECT file_id,
        regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM extract_files
),
numbered AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM split
),
line AS (
    SELECT *, [
        IF(field LIKE '"%",', replace(field[2:-3], '""', '"'), field[:-2])
        FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),')
    ] AS fields
    FROM numbered
),
good_file AS (
    SELECT file_id FROM line
    WHERE line_no = 1 AND [{format_each("'@'", SOURCE_COLUMNS)}]
        = [replace(trim(name, ' ' || chr(9)), 'nacionality', 'nationality') FOR name IN fields]
),
data_line AS (
    SELECT *, len(fields) = 37 AND {_ALL_NUMBERS_VALID} AS accepted, nullif(fields[37], '') AS outcome
    FROM line JOIN good_file USING (file_id)
    WHERE line_no > 1 AND regexp_matches(line, '\S')
)
"""

INGEST_STUDENT_EXTRACTS = f"""
{DELIVERED_LINES}
SELECT file_id, line_no, row_number() OVER (ORDER BY file_id, line_no) AS record_id,
    {_TYPED_COLUMNS}, outcome
FROM data_line WHERE accepted
"""

READ_VARIABLE_METADATA = f"""
WITH document AS (
    SELECT file_id, try_cast(metadata_json AS JSON) AS body, body -> '$.data.variables[*]' AS listed
    FROM extract_files
),
variable AS (
    SELECT file_id, generate_subscripts(listed, 1)::INT AS variable_no,
        body ->> '$.data.name' AS dataset_name, unnest(listed) AS entry
    FROM document
)
SELECT file_id, variable_no, dataset_name,
    regexp_replace(trim(entry ->> 'name', ' ' || chr(9)), '^nacionality$', 'nationality')
        AS column_name,
    entry ->> 'role' AS declared_role, entry ->> 'type' AS declared_type,
    entry ->> 'demographic' AS demographic, entry ->> 'units' AS units,
    CASE entry ->> 'missing_values' WHEN 'yes' THEN true WHEN 'no' THEN false END AS has_missing,
    CASE column_name {_ROLE_CASES} ELSE 'unknown' END AS model_use
FROM variable
"""

MERGE_STUDENT_UPDATES = f"""
SELECT {format_each("@", RECORD_COLUMNS)}, update_id FROM {LATEST_UPDATES} WHERE is_deleted IS NOT TRUE
UNION ALL
SELECT *, NULL FROM students WHERE record_id NOT IN (SELECT record_id FROM student_updates)
"""
