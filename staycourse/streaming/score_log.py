"""Streaming jobs on the event log of the live scoring service.

Events may arrive weeks late or be redelivered, and must be counted exactly once in their event-time
period, so there is no watermark. All seen ids remain in the state store, evenly distributed by hash
partitioning. Events are partially aggregated before the shuffle by student or institution, so a
frequently scored one does not become a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycourse.cluster import broadcast_if_small, materialize, run_concurrently
from staycourse.functions.arithmetic import indicator, is_true
from staycourse.functions.dates import utc_date
from staycourse.functions.decisions import is_alert, is_dropout, is_probability
from staycourse.functions.features import is_labelled
from staycourse.functions.groups import DIMENSIONS, is_small_sample
from staycourse.operators import fairness
from staycourse.sources.incremental import AppendTable, UpsertTable
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import SCHEMAS, read_table
from staycourse.streaming import runner

_QUARANTINE = f"{SCHEMAS['score_events']}, reason string"


class LatestRisk:
    """Maintains one row per student in ``latest_risk``; invalid events go to ``quarantine``."""

    def __init__(self, output: OutputFolder) -> None:
        self._checkpoints = output.child("checkpoint")
        self.quarantine = AppendTable(output.child("quarantine"), _QUARANTINE)
        self.latest_risk = UpsertTable(
            output.child("latest_risk"),
            "record_id bigint, event_id bigint, institution_id bigint, p_dropout double,"
            " dropout_alert boolean, valid_events bigint, alert_events bigint,"
            " peak_probability double",
            key=["record_id"],
        )

    def start(
        self, events: DataFrame, trigger: runner.Trigger = runner.AVAILABLE_NOW_TRIGGER
    ) -> list[StreamingQuery]:
        """Start the queries, resuming from their checkpoints if they exist."""
        event_cols = [
            "event_id",
            "institution_id",
            "p_dropout",
            is_alert().alias("dropout_alert"),
        ]
        history_aggs = [
            F.count("*").alias("valid_events"),
            F.count_if(is_alert()).alias("alert_events"),
            F.max("p_dropout").alias("peak_probability"),
        ]
        latest_event = F.max(F.struct("scored_at", *event_cols))
        risk_df = (
            _deduplicate_valid_events(events)
            .groupBy("record_id")
            .agg(latest_event.alias("now"), F.struct(*history_aggs).alias("ever"))
            .select("record_id", "now.*", "ever.*")
            .drop("scored_at")
        )
        checked_df = events.withColumn("reason", _invalid_reason())
        invalid_df = runner.deduplicate_stream(
            checked_df.dropna(subset="reason"), ["event_id"]
        )
        checkpoint_path = self._checkpoints.path
        return [
            runner.start(
                risk_df,
                self.latest_risk.upsert,
                checkpoint_path("latest_risk"),
                trigger,
                "update",
            ),
            runner.start(
                invalid_df,
                self.quarantine.append,
                checkpoint_path("quarantine"),
                trigger,
            ),
        ]


class WeeklyAlertRates:
    """Maintains alert metrics per institution and scoring week in ``weekly_rates``."""

    def __init__(self, output: OutputFolder) -> None:
        self._output = output
        self.weekly_rates = UpsertTable(
            output.child("weekly_rates"),
            "institution_id bigint, week_start date, valid_events bigint, alerts bigint,"
            " alert_rate double, mean_probability double, students_alerted bigint",
            key=["institution_id", "week_start"],
        )

    def start(
        self, events: DataFrame, trigger: runner.Trigger = runner.AVAILABLE_NOW_TRIGGER
    ) -> list[StreamingQuery]:
        """Start the query, resuming from its checkpoint if one exists."""
        keys = ["institution_id", "week_start"]
        with_week_df = events.withColumn(
            "week_start", F.trunc(utc_date("scored_at"), "week")
        )
        valid_df = _deduplicate_valid_events(with_week_df).select(*keys, "p_dropout")
        # Streaming has no exact distinct count, so deduplicate to one alert per student per group.
        alerts = with_week_df.filter(_invalid_reason().isNull() & is_alert())
        first_alerts = runner.deduplicate_stream(
            alerts.select(*keys, "record_id"), [*keys, "record_id"]
        )
        weekly_df = (
            valid_df.unionByName(first_alerts, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                F.count("p_dropout").alias("valid_events"),
                F.count_if(is_alert()).alias("alerts"),
                F.avg(is_alert().cast("int")).alias("alert_rate"),
                F.avg("p_dropout").alias("mean_probability"),
                F.count("record_id").alias("students_alerted"),
            )
        )
        checkpoint = self._output.path("checkpoint")
        return [
            runner.start(
                weekly_df, self.weekly_rates.upsert, checkpoint, trigger, "update"
            )
        ]


class FairnessMonitor:
    """Maintains fairness metrics per month and audit group in ``monthly_groups``.

    Invalid events, and those of unknown or ungroupable students, go to ``quarantine``. Each batch
    is written to ``events`` and read back before the join to students, because stateful streams run
    without adaptive query execution, which is needed to handle skew from frequently scored
    students. Only students in the batch are joined, and only the affected rows are upserted.
    """

    _KEY = ("month_start", *fairness.GROUP)

    def __init__(self, output: OutputFolder, students: DataFrame) -> None:
        self._output = output
        self._groups = fairness.assign_student_groups(students, keep=["outcome"])
        self.events = AppendTable(output.child("events"), SCHEMAS["score_events"])
        self.quarantine = AppendTable(output.child("quarantine"), _QUARANTINE)
        self.monthly_groups = UpsertTable(
            output.child("monthly_groups"),
            "month_start date, dimension string, group_name string, valid_events bigint,"
            " alerts bigint, alert_rate double, dropout_events bigint, dropout_recall double,"
            " false_positive_rate double, dropout_precision double, small_sample boolean,"
            " other_events bigint, true_alerts bigint, false_alerts bigint",
            key=self._KEY,
        )

    def start(
        self, events: DataFrame, trigger: runner.Trigger = runner.AVAILABLE_NOW_TRIGGER
    ) -> list[StreamingQuery]:
        """Start the query, resuming from its checkpoint if one exists."""
        deduped_df = runner.deduplicate_stream(events, ["event_id"])
        return [
            runner.start(
                deduped_df, self._store, self._output.path("checkpoint"), trigger
            )
        ]

    def figures(self) -> DataFrame:
        """Return the monthly metrics without the helper counts used for incremental updates."""
        return self.monthly_groups.read().drop(
            "other_events", "true_alerts", "false_alerts"
        )

    def with_groups(self, events: DataFrame) -> DataFrame:
        """Join stored events to student groups, filtering the students before the shuffle."""
        ids = broadcast_if_small(materialize(events.select("record_id").distinct()))
        return events.join(
            self._groups.join(ids, "record_id", "left_semi"), "record_id", "left"
        )

    def _store(self, events: DataFrame, batch_no: int) -> None:
        self.events.append(events, batch_no)
        is_unknown = F.isnull("groupable")
        is_ungroupable = ~F.col("groupable")
        reason = (
            _invalid_reason()
            .when(is_unknown, "unknown")
            .when(is_ungroupable, "ungroupable")
        )
        joined_df = self.with_groups(self.events.read([batch_no]))
        checked_df = materialize(joined_df.withColumn("reason", reason))
        rejected_df = checked_df.dropna(subset="reason").select(
            *events.columns, "reason"
        )
        previous_df = self.monthly_groups.read(before=batch_no)
        monthly_df = self._added_to(previous_df, checked_df.filter(F.isnull("reason")))
        run_concurrently(
            self._output.spark,
            lambda: self.quarantine.append(rejected_df, batch_no),
            lambda: self.monthly_groups.upsert(monthly_df, batch_no),
        )

    def _added_to(self, previous_df: DataFrame, events: DataFrame) -> DataFrame:
        alert = is_alert()
        dropout = is_dropout()
        non_dropout = is_labelled() & ~is_dropout()
        counters = {
            "valid_events": F.lit(True),
            "alerts": alert,
            "dropout_events": dropout,
            "other_events": non_dropout,
            "true_alerts": alert & dropout,
            "false_alerts": alert & non_dropout,
        }
        month = F.trunc(utc_date("scored_at"), "month").alias("month_start")
        batch_counts = events.groupBy(month, *DIMENSIONS).agg(
            *[
                F.sum(indicator(condition)).alias(name)
                for name, condition in counters.items()
            ]
        )
        true_positives = F.col("true_alerts")
        false_positives = F.col("false_alerts")
        rates = {
            "alert_rate": F.col("alerts") / F.col("valid_events"),
            "dropout_recall": F.try_divide(true_positives, "dropout_events"),
            "false_positive_rate": F.try_divide(false_positives, "other_events"),
            "dropout_precision": F.try_divide(
                true_positives, true_positives + false_positives
            ),
            "small_sample": is_small_sample("valid_events", "dropout_events"),
        }
        return (
            fairness.explode_dimensions(batch_counts)
            .withColumn("touched", F.lit(True))
            .unionByName(
                previous_df.select(*self._KEY, *counters), allowMissingColumns=True
            )
            .groupBy(*self._KEY)
            .agg(
                *[F.sum(name).alias(name) for name in counters],
                F.max("touched").alias("touched"),
            )
            .filter("touched")
            .drop("touched")
            .withColumns(rates)
        )


def stream_latest_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each student's latest risk from the score log, handling late and duplicate events."""
    output = OutputFolder.for_job(spark, "stream_latest_risk", output_dir)
    job = LatestRisk(output)
    runner.await_queries(
        job.start(runner.replay_table(data_dir, "score_events", output))
    )
    return job.latest_risk.read()


def stream_weekly_alert_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each institution's weekly alert rate and workload.

    Late events update the week in which they were scored.
    """
    output = OutputFolder.for_job(spark, "stream_weekly_alert_rates", output_dir)
    job = WeeklyAlertRates(output)
    runner.await_queries(
        job.start(runner.replay_table(data_dir, "score_events", output))
    )
    return job.weekly_rates.read()


def stream_fairness_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly alert and error rates per audit group from the live score log."""
    output = OutputFolder.for_job(spark, "stream_fairness_monitor", output_dir)
    job = FairnessMonitor(output, read_table(spark, data_dir, "holdout_students"))
    runner.await_queries(
        job.start(runner.replay_table(data_dir, "score_events", output))
    )
    return job.figures()


def _invalid_reason() -> Column:
    return F.when(F.isnull("scored_at"), "undated").when(
        ~is_true(is_probability("p_dropout")), "bad_probability"
    )


def _deduplicate_valid_events(events: DataFrame) -> DataFrame:
    return runner.deduplicate_stream(
        events.filter(_invalid_reason().isNull()), ["event_id"]
    )
