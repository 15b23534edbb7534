"""Check physical plans for performance problems that would only surface on large tables."""

import re

import pytest
from staycourse.plans import (
    evaluation,
    explanation,
    fairness,
    ingestion,
    preparation,
    profiling,
    tuning,
)
from tests.helpers import SMALL_DATA_DIR

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Capture DataFrames before checkpointing truncates their lineage and hides their plans."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def spy_checkpoint(df):
        captured_dfs.append(df.select("*"))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return captured_dfs


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "job",
    [
        profiling.spearman_matrix,
        profiling.age_density_by_outcome,
        preparation.balanced_class_weights,
        tuning.threshold_selection,
        evaluation.heldout_metric_panel,
        evaluation.capture_curve,
        explanation.alert_reasons,
        fairness.fairness_rollup_by_institution,
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, plan_of, job):
    plan = plan_of(job(spark, SMALL_DATA_DIR))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InArrow|InPandas", plan)


def test_fairness_audit_prunes_columns_and_pushes_down_filters(spark, plan_of):
    plan = plan_of(fairness.fairness_gaps(spark, SMALL_DATA_DIR))
    score_columns = {"record_id", "outcome", "p_dropout", "p_enrolled", "p_graduate"}
    financial_columns = {"debtor", "tuition_paid", "scholarship_holder"}
    demographic_columns = {"gender", "international", "age_at_enrollment"}
    assert (
        get_scanned_columns(plan)
        == score_columns | financial_columns | demographic_columns
    )
    assert "In(gender, [0,1])" in plan and "LessThanOrEqual(p_dropout,1.0)" in plan


@pytest.mark.parametrize(
    "job", [preparation.stratified_split, preparation.engineer_features]
)
def test_split_and_feature_engineering_avoid_shuffle(spark, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, SMALL_DATA_DIR))


def test_global_rank_avoids_single_partition(spark, plan_of):
    assert "SinglePartition" not in plan_of(
        evaluation.capture_curve(spark, SMALL_DATA_DIR)
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [(tuning.cv_fold_metrics, 1), (evaluation.heldout_metric_panel, 2)],
)
def test_roc_auc_aggregates_scores_once_without_range_partitioning(
    spark, plan_of, job, scans
):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    plan = plan_of(job(no_aqe_session, SMALL_DATA_DIR))
    assert "rangepartitioning" not in plan
    assert len(re.findall(r"Arguments: hashpartitioning\(.*score#", plan)) == 1
    assert plan.count("ReadSchema") == scans


def test_roc_curves_avoid_range_partitioning(spark, plan_of, checkpointed):
    roc_df = evaluation.roc_curves(spark, SMALL_DATA_DIR)
    assert not any("rangepartitioning" in plan_of(df) for df in [*checkpointed, roc_df])


def test_capacity_metrics_checkpoint_only_aggregates(spark, checkpointed):
    evaluation.capacity_metrics(spark, SMALL_DATA_DIR)
    assert checkpointed and not any("record_id" in df.columns for df in checkpointed)


def test_ingested_lines_are_shuffled_and_checkpointed_once(
    spark, plan_of, checkpointed
):
    ingestion.ingest_student_extracts(spark, SMALL_DATA_DIR)
    assert [plan_of(df, "simple").count("Exchange") for df in checkpointed] == [1]


def test_missing_record_anti_join_does_not_broadcast_stored_ids(
    spark, plan_of, monkeypatch
):
    reports = []
    monkeypatch.setattr(preparation.checks, "require_intact", reports.append)
    preparation.prepare_study_datasets(spark, SMALL_DATA_DIR)
    (report_df,) = reports
    report_df.collect()
    assert set(re.findall(r"(\w+Join) .*LeftAnti", plan_of(report_df, "simple"))) == {
        "SortMergeJoin"
    }
