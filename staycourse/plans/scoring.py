"""Jobs that score students with the locked forest model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.cluster import materialize
from staycourse.functions.arithmetic import is_true
from staycourse.functions.decisions import default_prediction, thresholded_prediction
from staycourse.operators.ordering import get_latest_per_key
from staycourse.operators.records import with_derived_inputs
from staycourse.plans.ingestion import (
    UPDATE_PRECEDENCE,
    as_initial_versions,
    is_tombstone,
)
from staycourse.plans.inputs import read_all_students, holdout_students, locked_forest
from staycourse.schema import PROBABILITY_COLUMNS
from staycourse.sources.incremental import UpsertTable
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import read_table

_SCORE_VERSIONS = (
    "record_id bigint, updated_at timestamp, update_id bigint, is_deleted boolean,"
    " p_dropout double, p_enrolled double, p_graduate double"
)


def score_locked_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write class probabilities and both predictions for each holdout student to ``scores``."""
    output = OutputFolder.for_job(spark, "score_locked_model", output_dir)
    scored = locked_forest(spark, data_dir).score(holdout_students(spark, data_dir))
    scores = scored.select(
        "record_id",
        *PROBABILITY_COLUMNS,
        default_prediction().alias("default_prediction"),
        thresholded_prediction().alias("thresholded_prediction"),
    )
    return output.write_table("scores", scores)


def rescore_changed_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally rescore updated records and report how each alert status changed.

    The first run scores all students into the ``scores`` table; later runs only upsert records
    whose latest update is not stored yet. Read the table with ``read_stored_scores``.
    """
    output = OutputFolder.for_job(spark, "rescore_changed_students", output_dir)
    forest = locked_forest(spark, data_dir)
    table = _get_score_table(output)
    initial_scores = forest.score(read_all_students(spark, data_dir)).drop(
        "dropout_score"
    )
    table.start_from(as_initial_versions(initial_scores))

    updates = read_table(spark, data_dir, "student_updates")
    latest_updates = materialize(
        get_latest_per_key(updates, ["record_id"], UPDATE_PRECEDENCE)
    )
    version_columns = ["record_id", *UPDATE_PRECEDENCE, "is_deleted"]
    pending = latest_updates.join(table.read(), ["record_id", "update_id"], "left_anti")
    rescored = forest.score(
        with_derived_inputs(pending.filter(~is_tombstone())), version_columns
    )
    tombstones = pending.filter(is_tombstone()).select(*version_columns)
    table.upsert(
        rescored.drop("dropout_score").unionByName(tombstones, allowMissingColumns=True)
    )

    before = table.read(before=0).selectExpr("record_id", "p_dropout AS p_before")
    after = table.read().selectExpr("record_id", "p_dropout AS p_after")
    had_alert, has_alert = (
        is_true(F.col(name) >= policy.ALERT_THRESHOLD)
        for name in ("p_before", "p_after")
    )
    alert_change = (
        F.when(is_tombstone(), "withdrawn")
        .when(had_alert & has_alert, "kept")
        .when(has_alert, "raised")
        .when(had_alert, "cleared")
        .otherwise("none")
    )
    joined = latest_updates.join(before, "record_id", "left").join(
        after, "record_id", "left"
    )
    return joined.select(
        "record_id",
        "update_id",
        "p_before",
        "p_after",
        alert_change.alias("alert_change"),
    )


def read_stored_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current scores that ``rescore_changed_students`` maintains in ``output_dir``."""
    versions = _get_score_table(OutputFolder(spark, output_dir)).read()
    return versions.filter(~is_tombstone()).select("record_id", *PROBABILITY_COLUMNS)


def _get_score_table(output: OutputFolder) -> UpsertTable:
    return UpsertTable(
        output.child("scores"), _SCORE_VERSIONS, ["record_id"], UPDATE_PRECEDENCE
    )
