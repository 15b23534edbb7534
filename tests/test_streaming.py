from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from staycourse.plans.ingestion_sql import INGEST_STUDENT_EXTRACTS
from staycourse.sources.incremental import AppendTable
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import SCHEMAS, read_table
from staycourse.streaming import deliveries, record_feed, runner, score_log
from staycourse.streaming.score_log_sql import STREAM_WEEKLY_ALERT_RATES
from tests.helpers import (
    SMALL_DATA_DIR,
    query_duckdb,
    assert_same_rows,
    load,
    make_data_dir,
)
from tests.test_against_sql import get_reference_sql

JOBS = [
    deliveries.stream_ingest_extracts,
    record_feed.stream_score_updates,
    record_feed.stream_quality_monitor,
    score_log.stream_latest_risk,
    score_log.stream_weekly_alert_rates,
    score_log.stream_fairness_monitor,
]


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("written", [False, True], ids=["before_write", "after_write"])
def test_restart_after_second_batch_failure_is_exactly_once(
    spark, awkward, output, monkeypatch, job, written
):
    original_append = AppendTable.append

    def failing_append(table, df, batch_no):
        if batch_no != 1 or written:
            original_append(table, df, batch_no)
        if batch_no == 1:
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", failing_append)
        job(spark, awkward, output.root)
    assert_same_rows(
        job(spark, awkward, output.root), query_duckdb(get_reference_sql(job), awkward)
    )


@pytest.mark.parametrize("job", JOBS)
def test_resumed_job_ingests_all_new_log_files(spark, tmp_path, output, job):
    logs = {
        name: load(name)
        for name in ("extract_files", "student_updates", "score_events")
    }
    for name in SCHEMAS:
        if name in logs:
            (tmp_path / f"{name}.parquet").mkdir()
        else:
            pq.write_table(load(name), tmp_path / f"{name}.parquet")
    for new_file_ids in ([0], [1], [2, 3]):
        for (name, log), file_id in product(logs.items(), new_file_ids):
            shard = log.take(list(range(file_id, log.num_rows, 4)))
            pq.write_table(shard, tmp_path / f"{name}.parquet" / f"{file_id}.parquet")
        expected = query_duckdb(get_reference_sql(job), str(tmp_path))
        assert_same_rows(job(spark, str(tmp_path), output.root), expected)


def test_fairness_monitor_shuffles_and_writes_only_rows_affected_by_batch(
    spark, output, capsys
):
    score_log.stream_fairness_monitor(spark, SMALL_DATA_DIR, output.root)
    changes_df = spark.read.parquet(output.path("monthly_groups/changes"))
    months_per_batch = dict(
        changes_df.groupBy("batch").agg(F.count_distinct("month_start")).collect()
    )
    assert (
        max(months_per_batch.values())
        < changes_df.select("month_start").distinct().count()
    )

    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monitor = score_log.FairnessMonitor(
        output, read_table(no_broadcast_spark, SMALL_DATA_DIR, "holdout_students")
    )
    monitor.with_groups(
        read_table(no_broadcast_spark, SMALL_DATA_DIR, "score_events")
    ).explain()
    semi_join_subplan = capsys.readouterr().out.split("LeftSemi, BuildRight")[1]
    assert (
        "holdout_students" in semi_join_subplan
        and "hashpartitioning" not in semi_join_subplan
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_log_returns_no_rows(spark, tmp_path, job):
    data_dir = make_data_dir(
        tmp_path, extract_files=[], student_updates=[], score_events=[]
    )
    assert job(spark, data_dir).isEmpty()


def test_late_arriving_files_update_affected_weeks(spark, tmp_path, output):
    events = load("score_events")
    landing_dir = str(tmp_path / "landing")
    job = score_log.WeeklyAlertRates(output)
    for delivery in (events[300:], events[:400]):
        spark.createDataFrame(delivery).write.parquet(landing_dir, "append")
        runner.await_queries(
            job.start(runner.read_landing_stream(spark, "score_events", landing_dir))
        )
    assert_same_rows(
        job.weekly_rates.read(), query_duckdb(STREAM_WEEKLY_ALERT_RATES, SMALL_DATA_DIR)
    )


def test_hot_key_is_deduplicated_before_state_store(spark, tmp_path):
    events = load("score_events")
    data_dir = make_data_dir(
        tmp_path / "data", score_events=events.take([0] * 30_000 + [1, 2])
    )
    output = OutputFolder(spark, str(tmp_path / "output"))
    sink = AppendTable(output.child("kept"), SCHEMAS["score_events"])
    deduplicated_df = runner.deduplicate_stream(
        runner.replay_table(data_dir, "score_events", output), ["event_id"]
    )
    query = runner.start(
        deduplicated_df,
        sink.append,
        output.path("checkpoint"),
        runner.AVAILABLE_NOW_TRIGGER,
    )
    runner.await_queries([query])
    assert sink.read().count() == 3
    state_metrics = [
        progress.stateOperators[0].customMetrics for progress in query.recentProgress
    ]
    assert sum(metrics["numDroppedDuplicateRows"] for metrics in state_metrics) < 10


def test_streamed_records_match_batch_job(spark, output):
    deliveries.stream_ingest_extracts(spark, SMALL_DATA_DIR, output.root)
    records_table = deliveries.ExtractIngestion(output).records
    assert len(records_table.batches()) > 1
    expected = query_duckdb(INGEST_STUDENT_EXTRACTS, SMALL_DATA_DIR).drop_columns(
        "record_id"
    )
    assert_same_rows(records_table.read(), expected)


def test_every_event_is_counted_or_quarantined_once(spark, awkward, output):
    event_count = len(load("score_events", awkward)["event_id"].unique())
    latest_output = output.child("latest")
    monitor_output = output.child("monitor")
    latest_df = score_log.stream_latest_risk(spark, awkward, latest_output.root)
    monthly_df = score_log.stream_fairness_monitor(spark, awkward, monitor_output.root)
    for counts_df, folder in [
        (latest_df, latest_output),
        (monthly_df.where("dimension = 'age_group'"), monitor_output),
    ]:
        quarantined_count = spark.read.parquet(folder.path("quarantine")).count()
        assert quarantined_count > 0
        assert (
            counts_df.toPandas()["valid_events"].sum() + quarantined_count
            == event_count
        )
