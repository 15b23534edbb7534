"""Streaming jobs on the change feed of inserted, updated and deleted student records.

An update may be redelivered at any time and must still be counted once, so deduplication uses no
watermark. All seen ids remain in the state store, evenly distributed by hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staycourse.functions.arithmetic import indicator
from staycourse.functions.dates import utc_date
from staycourse.functions.decisions import thresholded_prediction
from staycourse.functions.quality import (
    BINARY_RULES,
    RANGE_RULES,
    count_rule_violations,
    missing_cells,
)
from staycourse.models.risk_model import RiskModel
from staycourse.operators.records import with_derived_inputs
from staycourse.plans.ingestion import is_tombstone
from staycourse.plans.inputs import locked_forest
from staycourse.schema import PREDICTORS
from staycourse.sources.incremental import AppendTable, UpsertTable
from staycourse.sources.outputs import OutputFolder
from staycourse.streaming import runner

LATE_AFTER_HOURS = 24


class UpdateScoring:
    """Scores every update except tombstones and appends the predictions to ``scores``."""

    def __init__(self, output: OutputFolder, model: RiskModel) -> None:
        self._output, self._model = output, model
        self.scores = AppendTable(
            output.child("scores"),
            "update_id bigint, record_id bigint, p_dropout double, p_enrolled double,"
            " p_graduate double, thresholded_prediction string",
        )

    def start(
        self, updates: DataFrame, trigger: runner.Trigger = runner.AVAILABLE_NOW_TRIGGER
    ) -> list[StreamingQuery]:
        """Start the query, resuming from its checkpoint if one exists."""
        deduped_df = runner.deduplicate_stream(
            updates.filter(~is_tombstone()), ["update_id"]
        )
        return [
            runner.start(
                deduped_df, self._store, self._output.path("checkpoint"), trigger
            )
        ]

    def _store(self, updates: DataFrame, batch_no: int) -> None:
        scores = self._model.score(
            with_derived_inputs(updates), ["update_id", "record_id"]
        )
        predictions = scores.withColumn(
            "thresholded_prediction", thresholded_prediction()
        )
        self.scores.append(predictions.drop("dropout_score"), batch_no)


class QualityMonitor:
    """Maintains volume and data quality metrics per arrival day in ``daily_quality``."""

    def __init__(self, output: OutputFolder) -> None:
        self._output = output
        self.daily_quality = UpsertTable(
            output.child("daily_quality"),
            "arrival_day date, updates bigint, withdrawals bigint, undated bigint,"
            " late_updates bigint, missing_cells bigint, binary_violations bigint,"
            " range_violations bigint",
            key=["arrival_day"],
        )

    def start(
        self, updates: DataFrame, trigger: runner.Trigger = runner.AVAILABLE_NOW_TRIGGER
    ) -> list[StreamingQuery]:
        """Start the query, resuming from its checkpoint if one exists."""
        delay_micros = F.unix_micros("arrived_at") - F.unix_micros("updated_at")
        has_content = indicator(~is_tombstone())
        metrics = {
            "updates": F.lit(1),
            "withdrawals": indicator(is_tombstone()),
            "undated": indicator(F.isnull("updated_at")),
            "late_updates": indicator(delay_micros > LATE_AFTER_HOURS * 3600 * 10**6),
            "missing_cells": has_content * missing_cells(PREDICTORS),
            "binary_violations": has_content * count_rule_violations(BINARY_RULES),
            "range_violations": has_content * count_rule_violations(RANGE_RULES),
        }
        metrics_df = updates.withColumns(
            metrics | {"arrival_day": utc_date("arrived_at")}
        )
        daily_df = (
            runner.deduplicate_stream(
                metrics_df.select("update_id", "arrival_day", *metrics), ["update_id"]
            )
            .groupBy("arrival_day")
            .agg(*[F.sum(name).alias(name) for name in metrics])
        )
        checkpoint = self._output.path("checkpoint")
        return [
            runner.start(
                daily_df, self.daily_quality.upsert, checkpoint, trigger, "update"
            )
        ]


def stream_score_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each new or corrected record with the locked forest as it arrives."""
    output = OutputFolder.for_job(spark, "stream_score_updates", output_dir)
    job = UpdateScoring(output, locked_forest(spark, data_dir))
    runner.await_queries(
        job.start(runner.replay_table(data_dir, "student_updates", output))
    )
    return job.scores.read()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the record feed's missing values, rule violations and late updates per day."""
    output = OutputFolder.for_job(spark, "stream_quality_monitor", output_dir)
    job = QualityMonitor(output)
    runner.await_queries(
        job.start(runner.replay_table(data_dir, "student_updates", output))
    )
    return job.daily_quality.read()
