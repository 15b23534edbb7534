"""Test that audits and their checks avoid redundant computation and handle edge-case records."""

import re
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from staycourse.cluster import materialize
from staycourse.models.locked import load_locked_forest
from staycourse.operators import attribution, fairness
from staycourse.operators.frames import create_literal_df
from staycourse.plans import audit
from staycourse.plans.inputs import holdout_students
from staycourse.plans.reconciliation import check_explanations
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import SCHEMAS, read_table
from tests.helpers import (
    SMALL_DATA_DIR,
    assert_same_rows,
    damaged,
    get_failed_checks,
    load,
    make_data_dir,
)

SHAP_VALUE_SCHEMA = (
    "record_id long, encoded_feature string, feature_value double, shap_value double"
)
ID_PUSHDOWN_PATTERN = r"PushedFilters: .*In\(record_id"


@contextmanager
def recorded_plans(spark):
    """Capture the physical plan for each DataFrame collect, count, checkpoint or Parquet write."""
    plans, df_class = [], type(spark.range(0))

    def wrap_action(action):
        def wrapper(target, *args):
            df = target._df if isinstance(target, DataFrameWriter) else target
            plans.append(df.select("*")._jdf.queryExecution().executedPlan().toString())
            return action(target, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "count", "checkpoint"):
            patch.setattr(df_class, name, wrap_action(getattr(df_class, name)))
        patch.setattr(DataFrameWriter, "parquet", wrap_action(DataFrameWriter.parquet))
        yield plans


def scans(plans):
    return Counter(
        re.findall(r"FileScan .*/(\w+)(?:\.parquet)?\], Partition", "\n".join(plans))
    )


@pytest.fixture(scope="module")
def forest(spark):
    return load_locked_forest(
        read_table(spark, SMALL_DATA_DIR, "forest_trees").orderBy("tree_id").limit(5)
    )


@pytest.fixture(scope="module")
def audit_of(spark, forest, tmp_path_factory):
    def run_audit(students):
        audit_dir = tmp_path_factory.mktemp("audit")
        records_df = holdout_students(
            spark, make_data_dir(audit_dir, holdout_students=students)
        )
        output = OutputFolder(spark, str(audit_dir / "output"))
        audit.audit_model(forest, records_df, output)
        return records_df, output

    return run_audit


@pytest.fixture(scope="module")
def usual(audit_of):
    return audit_of(load("holdout_students"))


@pytest.fixture(scope="module")
def empty(audit_of):
    return audit_of([])


@pytest.fixture(scope="module")
def odd(audit_of):
    # Synthetic cases: a duplicate ID, a null ID, a null outcome, a null group and a valid record.
    overrides = [
        {"record_id": 1},
        {"record_id": 1},
        {"record_id": None, "outcome": None},
        {"record_id": 2, "outcome": None},
        {"record_id": 3, "gender": None},
        {"record_id": 4},
    ]
    group_defaults = {"gender": 0, "international": 0, "scholarship_holder": 0}
    base_student = (
        load("holdout_students").to_pylist()[0]
        | group_defaults
        | {"outcome": "Dropout"}
    )
    return audit_of([base_student | override for override in overrides])


def test_explanation_checks_scan_each_report_and_aggregate_shap_values_once(
    spark, forest, usual
):
    with recorded_plans(spark) as plans:
        report_df = check_explanations(forest, *usual)
    assert not get_failed_checks(report_df)
    lookup_plans = [plan for plan in plans if re.search(ID_PUSHDOWN_PATTERN, plan)]
    assert scans(lookup_plans) == {"shap_values": 1}
    output_tables = (
        "shap_values",
        "encoded_importance",
        "grouped_importance",
        "local_cases",
    )
    assert scans(plans) - scans(lookup_plans) == Counter(
        ["holdout_students", *output_tables]
    )


def test_corrupt_shap_values_fail_all_dependent_checks(forest, usual):
    records_df, output = usual
    with damaged(output, "shap_values", "shap_value", "shap_value > 0", float("nan")):
        failed_checks = get_failed_checks(
            check_explanations(forest, records_df, output)
        )
    assert failed_checks == {"encoded_importance", "grouped_importance", "local_rows"}


def test_explanation_checks_pass_on_edge_case_and_empty_inputs(forest, odd, empty):
    assert not get_failed_checks(check_explanations(forest, *odd))
    passed_checks = check_explanations(forest, *empty).filter("passed").collect()
    assert sorted(row.checked for row in passed_checks) == [0] * 6 + [1]


def test_explain_cases_keeps_duplicates_and_excludes_null_ids(spark):
    rows = [(1, "a", 0.0, 0.5)] * 2 + [(1, "b", 0.0, None), (1, None, 0.0, -0.7)]
    shap_df = create_literal_df(
        spark, [*rows, (None, "a", 0.0, 0.9), (2, "a", 0.0, 0.9)], SHAP_VALUE_SCHEMA
    )
    cases_df = create_literal_df(
        spark,
        [
            ("true_positive", 1, "Dropout", 0.9),
            ("false_positive", None, "Graduate", 0.8),
        ],
        "case_type string, record_id long, outcome string, p_dropout double",
    )
    explanations_df = attribution.explain_cases(shap_df, cases_df).orderBy(
        "rank_in_case"
    )
    actual = explanations_df.select("record_id", "encoded_feature", "effect").collect()
    assert actual == [(1, None, "lowers"), (1, "a", "raises"), (1, "a", "raises")]
    assert attribution.explain_cases(shap_df, cases_df.limit(0)).isEmpty()


def test_audit_checks_join_recomputed_scores_to_students_once(spark, forest, usual):
    with recorded_plans(spark) as plans:
        report_df = audit.check_audit(forest, *usual)
    assert not get_failed_checks(report_df)
    scan_counts = scans(plans)
    assert scan_counts.pop("holdout_students") == 2
    assert list(scan_counts.values()) == [1] * 6
    (gaps_plan,) = (plan for plan in plans if "Window" in plan)
    assert gaps_plan.count("Sort [") == 2 and "Exchange" not in gaps_plan


def test_group_metrics_are_computed_without_extra_join(spark, forest, holdout, output):
    with recorded_plans(spark) as plans:
        audit.audit_model(forest, holdout, output)
    (metrics_plan,) = (plan for plan in plans if "rightly_quiet" in plan)
    assert scans([metrics_plan]) == {"audit_frame": 1} and "Join" not in metrics_plan


def test_stored_group_metrics_match_metrics_from_joined_scores(usual, odd, empty):
    for records_df, output in (usual, odd, empty):
        joined_df = fairness.get_auditable_scores(
            output.read_table("scores"), records_df
        )
        assert_same_rows(
            output.read_table("group_metrics"), fairness.group_metrics(joined_df)
        )


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.limit(5),
        lambda df: df.union(df.withColumn("record_id", -1 - df.record_id)),
        lambda df: df.drop("p_dropout"),
    ],
    ids=["missing_rows", "surplus_rows", "unreadable"],
)
def test_group_totals_check_is_unaffected_by_corrupt_audit_frame(forest, usual, damage):
    records_df, output = usual
    original_df = materialize(output.read_table("audit_frame"))
    output.write_table("audit_frame", damage(original_df))
    try:
        assert get_failed_checks(audit.check_audit(forest, records_df, output)) == {
            "audit_probabilities"
        }
    finally:
        output.write_table("audit_frame", original_df)


def test_duplicate_and_null_ids_fail_only_record_level_checks(forest, odd, empty):
    failed_df = audit.check_audit(forest, *odd).filter("NOT passed").drop("passed")
    assert sorted(failed_df.collect()) == [
        ("audit_probabilities", 5, 4),
        ("shap_additivity", 7, 4),
    ]
    assert get_failed_checks(audit.check_audit(forest, *empty)) == {"curve_points"}


def test_publishing_runs_one_full_scan_of_shap_values(spark, output):
    with recorded_plans(spark) as plans:
        audit.publish_audit_summary(spark, SMALL_DATA_DIR, output.root)
    scan_counts = scans(
        plan for plan in plans if not re.search(ID_PUSHDOWN_PATTERN, plan)
    )
    assert [
        scan_counts[name] for name in ("shap_values", "audit_frame", "group_metrics")
    ] == [1, 1, 1]
    assert not any("LeftSemi" in plan for plan in plans)


def test_summary_and_reports_reconcile_with_record_level_tables(usual, odd, empty):
    for _, output in (usual, odd, empty):
        shap_df, audit_df = map(output.read_table, ("shap_values", "audit_frame"))
        summary = output.read_json("summary.json")
        assert summary["alerts"] == audit_df.filter("dropout_alert").count()
        assert (
            summary["expected_value"] == shap_df.agg(F.max("expected_value")).first()[0]
        )
        importance_df = attribution.encoded_importance(shap_df)
        assert_same_rows(output.read_table("encoded_importance"), importance_df)
        cases_df = attribution.explain_riskiest_cases(
            shap_df, output.read_table("scores")
        )
        assert_same_rows(output.read_table("local_cases"), cases_df)


@pytest.mark.parametrize("all_explained", [False, True])
def test_riskiest_cases_exclude_null_ids(spark, all_explained):
    rows = [(None, "Dropout", 0.9, 0.1, 0.0), (1, "Dropout", 0.8, 0.1, 0.1)]
    scores_df = create_literal_df(spark, rows, SCHEMAS["risk_scores"])
    shap_df = create_literal_df(
        spark, [(None, "a", 0.0, 0.6), (1, "a", 0.0, 0.5)], SHAP_VALUE_SCHEMA
    )
    cases_df = attribution.explain_riskiest_cases(
        shap_df, scores_df, all_explained=all_explained
    )
    assert cases_df.select("case_type", "record_id").collect() == [("true_positive", 1)]
