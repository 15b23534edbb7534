"""Test that validation checks detect deliberately corrupted outputs."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staycourse.cluster import materialize
from staycourse.operators import checks, outreach
from staycourse.plans import (
    audit,
    explanation,
    fairness_sql,
    inputs,
    scoring_sql,
    validation,
)
from staycourse.plans.reconciliation import (
    check_explanations,
    validate_explanation_reports,
)
from staycourse.sources.tables import read_table
from tests.helpers import (
    SMALL_DATA_DIR,
    query_duckdb,
    replace_where,
    damaged,
    get_failed_checks,
    load,
    make_data_dir,
)


def corrupt_table(output, table):
    for part_file in Path(output.path(table)).glob("part-*"):
        part_file.write_text("no longer Parquet")


@pytest.mark.parametrize(
    ("job", "table", "column", "needing_column", "needing_table"),
    [
        (validation.validate_predictions, "predictions", "outcome", 3, 6),
        (validation.validate_prepared_data, "train", "outcome", 2, 7),
        (
            validation.validate_selected_features,
            "information_ranking",
            "feature_rank",
            2,
            3,
        ),
    ],
)
def test_unreadable_table_fails_only_dependent_checks(
    spark, output, job, table, column, needing_column, needing_table
):
    check_names = sorted(
        row.check_name for row in job(spark, SMALL_DATA_DIR, output.root).collect()
    )

    def count_unevaluated_checks(folder=output):
        job(spark, SMALL_DATA_DIR, folder.root, validate_only=True)
        report_rows = folder.read_table("check_report").collect()
        assert sorted(row.check_name for row in report_rows) == check_names
        return sum(row.observed is None and not row.passed for row in report_rows)

    output.write_table(table, materialize(output.read_table(table)).drop(column))
    assert count_unevaluated_checks() == needing_column
    corrupt_table(output, table)
    assert (
        count_unevaluated_checks()
        == needing_table
        <= count_unevaluated_checks(output.child("absent"))
    )


def test_split_checks_count_and_list_violations(spark):
    students_df = inputs.read_training_students(spark, SMALL_DATA_DIR)
    dup_df, shared_df, missing_df = (
        students_df.where(f"record_id = {row.record_id}") for row in students_df.head(3)
    )
    splits = {
        "train": dup_df.union(dup_df).union(dup_df).union(shared_df),
        "test": shared_df.drop("gender"),
    }
    violations_df = checks.find_split_violations(splits, lost=missing_df)
    assert violations_df.select("record_id").distinct().count() == 3
    report_df = checks.split_report(splits, violations_df)
    observed = dict(report_df.select("check_name", "observed").collect())
    expected = {
        "repeated_ids": 2,
        "shared_ids": 1,
        "lost_ids": 1,
        "future_columns": 6,
        "missing_audit_columns": 1,
    }
    assert {name: observed[name] for name in expected} == expected
    with pytest.raises(checks.IntegrityError, match="shared_ids"):
        checks.require_intact(report_df)


def test_empty_dataset_fails_drift_check(spark, tmp_path):
    report_df = validation.validate_prepared_data(
        spark, make_data_dir(tmp_path, holdout_students=[])
    )
    assert report_df.count() == 7
    assert report_df.where(~F.col("passed")).collect() == [
        ("test_share_drift", None, False)
    ]


@pytest.mark.parametrize(
    ("column", "value", "check"),
    [
        ("risk_rank", 2, "missing_ranks"),
        ("top_risk_flag", None, "wrong_flags"),
        ("thresholded_prediction", "Graduate", "wrong_predictions"),
    ],
)
def test_corrupt_prediction_fails_matching_check(spark, output, column, value, check):
    scores_df = inputs.read_heldout_scores(spark, SMALL_DATA_DIR)
    students_df = read_table(spark, SMALL_DATA_DIR, "students")
    predictions_df = outreach.build_prediction_table(scores_df)
    failed_before, failed_after = (
        get_failed_checks(
            validation.check_predictions(lambda: df, scores_df, students_df, output)
        )
        for df in (
            predictions_df,
            replace_where(predictions_df, column, "risk_rank = 1", value),
        )
    )
    assert failed_after - failed_before == {check}


def test_corrupt_feature_selection_fails_matching_checks(spark, output):
    report_df = validation.validate_selected_features(
        spark, SMALL_DATA_DIR, output.root
    )
    assert report_df.count() == 6 and not get_failed_checks(report_df)

    features = output.read_json("selected_features.json")
    train_df, ranking_df = (
        materialize(output.read_table(name))
        for name in ("train_selected", "information_ranking")
    )
    drop_filter, nan_filter = (
        f"record_id = {row.record_id}" for row in train_df.head(2)
    )
    ranking_df = replace_where(
        ranking_df, "source_column", "feature_rank = 40", "gender"
    )
    output.write_tables(
        {
            "train_selected": replace_where(
                train_df.where(f"NOT {drop_filter}"),
                features[3],
                nan_filter,
                float("nan"),
            ),
            "holdout_selected": materialize(output.read_table("holdout_selected")).drop(
                features[0]
            ),
            "information_ranking": replace_where(
                ranking_df, "feature_rank", "feature_rank = 30", 999
            ),
        }
    )
    report_df = validation.validate_selected_features(
        spark, SMALL_DATA_DIR, output.root, validate_only=True
    )
    assert [row.observed for row in report_df.collect()] == [1] * 6


def test_audit_summary_and_findings_match_component_results(
    spark, tmp_path, awkward, output
):
    summary = audit.run_locked_model_audit(spark, awkward, output.root).first().asDict()

    shap_pdf = explanation.tree_shap_values(spark, awkward).toPandas()
    record_count = shap_pdf["record_id"].nunique()
    importance = (
        shap_pdf["shap_value"].abs().groupby(shap_pdf["original_feature"]).sum()
        / record_count
    )
    scores_sql = f"""SELECT record_id, outcome, p_dropout, p_enrolled, p_graduate
        FROM ({scoring_sql.SCORE_LOCKED_MODEL}) JOIN holdout_students USING (record_id)"""
    students = load("holdout_students", awkward)
    reference_dir = make_data_dir(
        tmp_path, risk_scores=query_duckdb(scores_sql, awkward), students=students
    )
    audit_pdf = query_duckdb(fairness_sql.AUDIT_FRAME, reference_dir).to_pandas()
    expected = query_duckdb(fairness_sql.FAIRNESS_ROLLUP, reference_dir).to_pylist()[
        0
    ] | {
        "records_explained": record_count,
        "records_audited": len(audit_pdf),
        "alerts": audit_pdf["dropout_alert"].sum(),
        "expected_value": shap_pdf["expected_value"][0],
        "top_feature": importance.idxmax(),
        "top_importance": importance.max(),
    }
    assert summary == pytest.approx({name: expected[name] for name in summary})

    published_rows = audit.publish_audit_summary(spark, awkward, output.root).collect()
    findings = {
        path: label if number is None else number
        for path, number, label in published_rows
    }
    top_features = [findings[f"top_features.{rank}.name"] for rank in range(1, 11)]
    assert top_features == list(importance.nlargest(10).index)
    gaps = query_duckdb(fairness_sql.FAIRNESS_GAPS, reference_dir).to_pylist()
    assert all(
        findings[f"reference_groups.{gap['dimension']}"] == gap["reference_group"]
        for gap in gaps
    )
    assert findings["largest_gap.gap"] == pytest.approx(expected["largest_gap"])
    assert len(findings) == 4 + 3 * 10 + 6 + 2 + 4 + 4 * expected["small_groups"]


def test_corrupt_explanation_reports_fail_matching_checks(spark, holdout, output):
    report_df = validate_explanation_reports(spark, SMALL_DATA_DIR, output.root)
    forest = inputs.locked_forest(spark, SMALL_DATA_DIR)
    feature_count = len(forest.features)
    column_count = len(forest.columns_used)
    checked_counts = sorted(row.checked for row in report_df.where("passed").collect())
    assert checked_counts == sorted(
        [feature_count, column_count, feature_count, column_count, 1, 3, 36]
    )

    with (
        damaged(
            output, "encoded_importance", "mean_signed_shap", "feature_rank = 5", 0.5
        ),
        damaged(output, "grouped_importance", "feature_rank", "feature_rank = 1", 99),
        damaged(output, "local_cases", "effect", "rank_in_case = 12", "none"),
    ):
        report_df = check_explanations(forest, holdout, output).where("NOT passed")
        failure_counts = dict(report_df.select("check_name", "failed").collect())
    assert failure_counts == dict(
        encoded_importance=1, grouped_ranks=1, top_feature=1, local_rows=3
    )
    assert (
        len(
            get_failed_checks(
                check_explanations(forest, holdout, output.child("absent"))
            )
        )
        == 7
    )


def test_corrupt_audit_outputs_fail_matching_checks(spark, holdout, output):
    report_df = audit.validate_audit_outputs(spark, SMALL_DATA_DIR, output.root)
    checked_counts = dict(
        report_df.where("passed").select("check_name", "checked").collect()
    )
    assert checked_counts == {
        "model_inputs": 31,
        "shap_additivity": 250,
        "curve_points": 3050,
        "audit_probabilities": output.read_table("audit_frame").count(),
        "group_totals": 6,
        "group_rates": 14,
        "gaps": 8,
        "flag_counts": 2,
    }

    forest = inputs.locked_forest(spark, SMALL_DATA_DIR)
    record_filter = f"record_id = {output.read_table('audit_frame').first().record_id}"
    group_filter = "group_name = 'Male'"
    negated_flag = ~F.col("four_fifths_flag")
    corruption_cases = [
        ("shap_values", "shap_value", record_filter, float("nan"), {"shap_additivity"}),
        ("individual_curves", "p_dropout", "curve_no = 3", 1.5, {"curve_points"}),
        ("audit_frame", "p_dropout", record_filter, 0.123, {"audit_probabilities"}),
        ("group_metrics", "n", group_filter, 1, {"group_totals", "gaps"}),
        (
            "group_metrics",
            "dropout_recall",
            group_filter,
            -0.1,
            {"group_rates", "gaps"},
        ),
        (
            "gaps",
            "four_fifths_flag",
            group_filter,
            negated_flag,
            {"gaps", "flag_counts"},
        ),
    ]
    for *corruption_args, expected in corruption_cases:
        with damaged(output, *corruption_args):
            assert (
                get_failed_checks(audit.check_audit(forest, holdout, output))
                == expected
            )

    corrupt_table(output, "average_curves")
    revalidation_df = audit.validate_audit_outputs(
        spark, SMALL_DATA_DIR, output.root, validate_only=True
    )
    assert get_failed_checks(revalidation_df) == {"curve_points"}
    assert get_failed_checks(
        audit.check_audit(forest, holdout, output.child("absent"))
    ) == set(checked_counts)
