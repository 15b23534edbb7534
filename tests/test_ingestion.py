"""Ingestion tests. All input files are synthetic and deliberately malformed."""

import json

import pytest

from staycourse.plans.ingestion import ingest_student_extracts, read_variable_metadata
from staycourse.schema import (
    RECORD_COLUMNS,
    SOURCE_COLUMNS,
    STUDENT_ROLES,
    ColumnRoles,
    SchemaError,
)
from staycourse.sources.extracts import (
    parse_deliveries,
    read_csv_deliveries,
    read_record_csv,
)
from staycourse.sources.tables import read_table
from tests.helpers import load, make_data_dir

HEADER = ",".join(SOURCE_COLUMNS)
BYTE_ORDER_MARK = chr(0xFEFF)


def line(**overrides):
    fields = dict.fromkeys(SOURCE_COLUMNS, "1") | {"outcome": "Dropout"} | overrides
    return ",".join(fields.values())


def make_delivery_data(tmp_path, column, payloads):
    rows = [
        {"file_id": file_id, "institution_id": 1, "arrived_at": 0, column: payload}
        for file_id, payload in enumerate(payloads, start=1)
    ]
    return make_data_dir(tmp_path / "data", extract_files=rows)


def test_lines_are_accepted_or_quarantined_with_a_reason(spark, tmp_path, output):
    reason_by_line = {
        line(course='"12"', gdp="-1.50"): None,
        line(course="", gdp='""'): None,
        line(course="1.0"): "not_a_number",
        line(course=" 1"): "not_a_number",
        line(course="+1"): "not_a_number",
        line(gdp="1e3"): "not_a_number",
        line(gdp="NaN"): "not_a_number",
        line(gdp='"1,5"'): "not_a_number",
        line(course="99999999999"): "number_too_large",
        line() + ",": "wrong_field_count",
        line()[2:]: "wrong_field_count",
        line(outcome='"never closed'): "wrong_field_count",
    }
    data_dir = make_delivery_data(
        tmp_path, "csv_text", ["\r\n".join([HEADER, *reason_by_line, " \t", ""])]
    )
    records_df = ingest_student_extracts(spark, data_dir, output.root).orderBy(
        "line_no"
    )
    assert records_df.select("line_no", "course", "gdp").collect() == [
        (2, 12, -1.5),
        (3, None, None),
    ]
    rejected = (
        output.read_table("quarantine").select("rejected_text", "reason").collect()
    )
    assert dict(rejected) == {
        text: reason for text, reason in reason_by_line.items() if reason
    }


def test_outcomes_are_preserved_regardless_of_length(spark, tmp_path):
    long_value = 'a "b", ' * 40_000
    outcomes = {
        " Enrolled ": " Enrolled ",
        "  ": "  ",
        '""': None,
        '"Enrolled, on ""leave"""': 'Enrolled, on "leave"',
        'five "10" back\\slash': 'five "10" back\\slash',
        '"{}"'.format(long_value.replace('"', '""')): long_value,
    }
    csv_text = "\n".join([HEADER, *[line(outcome=raw_value) for raw_value in outcomes]])
    records_df = ingest_student_extracts(
        spark, make_delivery_data(tmp_path, "csv_text", [csv_text])
    )
    assert [row.outcome for row in records_df.orderBy("record_id").collect()] == [
        *outcomes.values()
    ]


def test_headers_are_normalized_then_validated(spark, tmp_path, output):
    valid_headers = [
        BYTE_ORDER_MARK + HEADER.replace("nationality", "\tnacionality "),
        HEADER.replace("course", '"course"'),
    ]
    invalid_headers = [
        HEADER.upper(),
        HEADER + ",extra",
        "\n" + HEADER,
        HEADER.replace(",", ";"),
    ]
    payloads = [
        None,
        "",
        *[f"{header}\n{line()}" for header in invalid_headers + valid_headers],
    ]
    data_dir = make_delivery_data(tmp_path, "csv_text", payloads)
    ingest_student_extracts(spark, data_dir, output.root)
    records_df = ingest_student_extracts(spark, data_dir, output.root)
    assert sorted(records_df.select("file_id", "record_id").collect()) == [
        (7, 1),
        (8, 2),
    ]
    reasons = output.read_table("quarantine").orderBy("file_id").toPandas()["reason"]
    assert list(reasons) == ["empty"] * 2 + ["bad_header"] * 4


def test_reads_deliveries_from_csv_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{HEADER}\n{line()}\n{line(gdp='x')}\n", "utf-8-sig"
    )
    ledger_df = parse_deliveries(read_csv_deliveries(spark, str(tmp_path), 4)).ledger()
    assert ledger_df.drop("file_id").collect() == [(4, "loaded", 1, 1, 1)]


def test_record_ids_follow_file_order_across_partitions(spark, tmp_path):
    lines = [line(course=str(number)) for number in range(1, 601)]
    for filename, file_lines in {"b.csv": lines[500:], "a.csv": lines[:500]}.items():
        (tmp_path / filename).write_text(
            "\n".join([HEADER.title(), *file_lines]), "utf-8-sig"
        )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "5k")
    students_df = read_record_csv(
        small_partition_session, str(tmp_path), institution_id=4
    )
    assert tuple(students_df.columns) == RECORD_COLUMNS
    assert students_df.where("record_id = course AND institution_id = 4").count() == 600


def test_reads_variables_only_from_valid_metadata_json(spark, tmp_path, output):
    variables = [
        {"name": " nacionality\t", "missing_values": "yes"},
        {},
        None,
        {"name": "Gender"},
    ]
    valid_json = json.dumps(
        {"data": {"name": "ñ", "variables": variables}, "status": 200}, indent=1
    )
    malformed_payloads = [
        valid_json[:-5],
        valid_json.replace('"', "'"),
        valid_json + " and more",
        "",
        "[]",
    ]
    payloads = [valid_json, None, '{"data": {}}', *malformed_payloads]
    data_dir = make_delivery_data(tmp_path, "metadata_json", payloads)
    metadata_df = read_variable_metadata(spark, data_dir, output.root)
    actual_df = metadata_df.orderBy("variable_no").select(
        "column_name", "has_missing", "model_use"
    )
    assert actual_df.collect() == [
        ("nationality", True, "audit_only"),
        (None, None, "unknown"),
        (None, None, "unknown"),
        ("Gender", None, "unknown"),
    ]
    reasons = output.read_table("quarantine").orderBy("file_id").toPandas()["reason"]
    assert list(reasons) == ["missing", "no_variables"] + ["malformed"] * len(
        malformed_payloads
    )


def test_read_table_rejects_missing_or_mistyped_columns(spark, tmp_path):
    students = load("students")
    missing_gdp = students.drop_columns("gdp")
    string_gdp = missing_gdp.append_column("gdp", students["gdp"].cast("string"))
    for name, table in {"missing": missing_gdp, "mistyped": string_gdp}.items():
        with pytest.raises(SchemaError, match="gdp"):
            read_table(
                spark, make_data_dir(tmp_path / name, students=table), "students"
            )


def test_each_column_has_exactly_one_role():
    assert len(STUDENT_ROLES.model_inputs) == 31
    with pytest.raises(SchemaError, match="more than one role"):
        ColumnRoles(numeric=("age",), audit_only=("age",))
    with pytest.raises(SchemaError, match="without a role"):
        STUDENT_ROLES.role_of("shoe_size")
