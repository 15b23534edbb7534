from pathlib import Path

import pyarrow as pa

from staycourse.operators.frames import create_literal_df
from staycourse.operators.records import with_derived_columns
from staycourse.plans.ingestion import merge_student_updates
from staycourse.plans.ingestion_sql import MERGE_STUDENT_UPDATES
from staycourse.plans.inputs import locked_forest
from staycourse.plans.scoring import rescore_changed_students, read_stored_scores
from staycourse.sources.incremental import UpsertTable
from tests.helpers import (
    SMALL_DATA_DIR,
    query_duckdb,
    assert_same_rows,
    load,
    make_data_dir,
)

SCHEMA = "key int, value string"


def test_upsert_keeps_latest_value_before_and_after_compaction(spark, output):
    table = UpsertTable(output, SCHEMA, ["key"], compact_after=2)
    assert table.read().isEmpty()
    table.start_from(create_literal_df(spark, [(1, "start"), (2, "start")], SCHEMA))
    expected = {1: "start", 2: "start"}
    for batch_no, key in enumerate([1, 3, 1, 3, 4]):
        table.upsert(create_literal_df(spark, [(key, f"batch {batch_no}")], SCHEMA))
        assert sorted(table.read(before=batch_no).collect()) == sorted(expected.items())
        expected[key] = f"batch {batch_no}"
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_writer_expires_only_its_own_old_snapshots(spark, output):
    for batches in (range(1), range(1, 5)):
        table = UpsertTable(output, SCHEMA, ["key"], compact_after=1)
        for batch_no in batches:
            table.upsert(create_literal_df(spark, [(batch_no, "value")], SCHEMA))
    assert output.child("snapshots").finished_tables() == [
        "batch=0",
        "batch=3",
        "batch=4",
    ]
    assert (table.read().count(), table.read(before=3).count()) == (5, 3)


def test_partially_written_batch_is_ignored_and_overwritten_on_retry(spark, output):
    table = UpsertTable(output, SCHEMA, ["key"])
    table.upsert(create_literal_df(spark, [(1, "first")], SCHEMA), 0)
    partial_file = Path(output.path("changes/batch=1/part-0.parquet"))
    partial_file.parent.mkdir()
    partial_file.write_text("made-up remains of a writer that stopped")
    assert table.read().collect() == [(1, "first")]
    for _ in range(2):
        table.upsert(create_literal_df(spark, [(1, "second")], SCHEMA), 1)
        assert table.read().collect() == [(1, "second")]


def test_merge_is_order_independent_and_idempotent(spark, tmp_path, output):
    updates_desc = load("student_updates").sort_by([("updated_at", "descending")])
    for batch_no, batch in enumerate(
        [updates_desc[:60], updates_desc[60:], updates_desc[30:90]]
    ):
        data_dir = make_data_dir(tmp_path / f"feed{batch_no}", student_updates=batch)
        merged_df = merge_student_updates(spark, data_dir, output.root)
    assert_same_rows(merged_df, query_duckdb(MERGE_STUDENT_UPDATES, SMALL_DATA_DIR))


def test_stale_update_does_not_restore_deleted_record(spark, tmp_path, output):
    record = {"record_id": 1, "institution_id": 1, "arrived_at": 0}
    updates = [
        record | {"update_id": 1, "updated_at": 20, "is_deleted": True},
        record | {"update_id": 2, "updated_at": 10},
    ]
    for batch_no, update in enumerate(updates):
        data_dir = make_data_dir(tmp_path / f"feed{batch_no}", student_updates=[update])
        assert (
            merge_student_updates(spark, data_dir, output.root)
            .filter("record_id = 1")
            .isEmpty()
        )


def test_stored_scores_match_full_rescore_of_merged_table(spark, tmp_path, output):
    updates = load("student_updates")
    initial_data_dir = make_data_dir(tmp_path / "early", student_updates=updates[:70])
    rescore_changed_students(spark, initial_data_dir, output.root)
    reports = [
        rescore_changed_students(spark, SMALL_DATA_DIR, output.root).toArrow()
        for _ in range(2)
    ]
    assert_same_rows(*reports)
    assert_same_rows(reports[0], rescore_changed_students(spark, SMALL_DATA_DIR))

    merged_df = with_derived_columns(merge_student_updates(spark, SMALL_DATA_DIR))
    expected_df = (
        locked_forest(spark, SMALL_DATA_DIR).score(merged_df).drop("dropout_score")
    )
    assert_same_rows(read_stored_scores(spark, output.root), expected_df)
    assert output.read_table("scores/changes/batch=2").isEmpty()


def test_empty_feed_is_noop(spark, tmp_path):
    data_dir = make_data_dir(tmp_path, student_updates=[])
    students = load("students")
    expected = students.append_column("update_id", pa.nulls(len(students), pa.int64()))
    assert_same_rows(merge_student_updates(spark, data_dir), expected)
    assert rescore_changed_students(spark, data_dir).isEmpty()
