"""Jobs that run the full audit of a locked model and validate its outputs."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.cluster import materialize, once, run_concurrently
from staycourse.functions.groups import DIMENSIONS, REFERENCE_GROUPS
from staycourse.models.risk_model import RiskModel
from staycourse.operators import attribution, checks, fairness, response
from staycourse.operators.frames import (
    attach_summary,
    create_literal_df,
    materialize_report,
)
from staycourse.plans.inputs import holdout_students, locked_forest
from staycourse.schema import STUDENT_ROLES
from staycourse.sources.outputs import OutputFolder, flatten_json

LEADING_FEATURES = 10

_SUMMARY_COLUMNS = (
    "records_explained",
    "records_audited",
    "alerts",
    "expected_value",
    "top_feature",
    "top_importance",
    "four_fifths_flags",
    "equalized_odds_flags",
    "small_groups",
    "largest_gap_dimension",
    "largest_gap_group",
    "largest_gap",
)


def run_locked_model_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score, explain and audit the holdout set with the locked forest, without refitting.

    Writes all explanation, curve and fairness tables, and returns a one-row summary.
    """
    output = OutputFolder.for_job(spark, "run_locked_model_audit", output_dir)
    return audit_model(
        locked_forest(spark, data_dir), holdout_students(spark, data_dir), output
    )


def publish_audit_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the locked forest and publish the findings as a nested JSON document.

    ``findings.json`` contains the top ten features, reference groups, review flags, largest gap
    and small groups. Returns the file read back and flattened to one row per leaf value.
    """
    output = OutputFolder.for_job(spark, "publish_audit_summary", output_dir)
    audit_model(
        locked_forest(spark, data_dir), holdout_students(spark, data_dir), output
    )
    leaf_rows = (
        (
            (path, None, value)
            if value is None or isinstance(value, str)
            else (path, value, None)
        )
        for path, value in flatten_json(output.read_json("findings.json"))
    )
    return create_literal_df(
        spark, leaf_rows, "json_path string, figure double, label string"
    )


def validate_audit_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validate_only: bool = False,
) -> DataFrame:
    """Audit the locked forest, then validate the stored tables against recomputed scores.

    Writes the results to ``check_report``. With ``validate_only``, skips the audit and validates
    the outputs of an earlier run in ``output_dir``.
    """
    output = OutputFolder.for_job(spark, "validate_audit_outputs", output_dir)
    forest = locked_forest(spark, data_dir)
    records = holdout_students(spark, data_dir)
    if not validate_only:
        audit_model(forest, records, output)
    return output.write_table("check_report", check_audit(forest, records, output))


def audit_model(
    model: RiskModel,
    records: DataFrame,
    output: OutputFolder,
    threshold: float = policy.ALERT_THRESHOLD,
) -> DataFrame:
    """Audit any model on records with derived columns, and return the summary row."""
    scores = output.write_table("scores", _score_records(model, records))
    explanation_summary, fairness_summary, _ = run_concurrently(
        output.spark,
        lambda: _write_explanations(model, records, scores, threshold, output),
        lambda: _write_fairness(records, scores, threshold, output),
        lambda: _write_curves(model, records, output),
    )
    summary_df = attach_summary(fairness_summary, explanation_summary).select(
        *_SUMMARY_COLUMNS
    )
    stored_summary = output.write_table("summary", summary_df)
    output.write_json("summary.json", stored_summary.first().asDict())
    configuration = {
        "model_inputs": model.columns_used,
        "alert_threshold": threshold,
        "seed": policy.SEED,
        "min_group_size": policy.MIN_GROUP_SIZE,
        "min_group_dropouts": policy.MIN_GROUP_DROPOUTS,
        "parity_floor": policy.PARITY_FLOOR,
        "odds_gap_limit": policy.ODDS_GAP_LIMIT,
        "reference_groups": REFERENCE_GROUPS,
    }
    output.write_json("configuration.json", configuration)
    output.write_json("findings.json", read_audit_findings(output))
    return stored_summary


def check_audit(
    model: RiskModel,
    records: DataFrame,
    output: OutputFolder,
    threshold: float = policy.ALERT_THRESHOLD,
) -> DataFrame:
    """Run eight checks on an audit's stored outputs. A check fails if its tables are unreadable."""
    read_table = output.read_table
    rescored_df = materialize(_score_records(model, records))
    read_report = once(lambda name: materialize_report(read_table(name)))
    expected_df = fairness.build_audit_table(
        fairness.get_auditable_scores(rescored_df, records), threshold
    )

    def check_model_inputs() -> list[bool]:
        used_cols = {
            *model.columns_used,
            *output.read_json("configuration.json")["model_inputs"],
        }
        return [name in STUDENT_ROLES.model_inputs for name in used_cols]

    def check_curve_points() -> DataFrame:
        num_curves = len(rescored_df.head(response.NUM_ICE_CURVES))
        return checks.curve_points(
            read_table("average_curves"), read_table("individual_curves"), num_curves
        )

    @once
    def check_audit_probabilities() -> checks.CheckCounts:
        comparison_df = checks.reconcile_rows(
            read_table("audit_frame"), expected_df, ["record_id"]
        )
        return checks.count_check_results(comparison_df)

    def count_audited() -> int:
        # If reconciliation passes, the stored and expected rows are identical, so reuse its count.
        with suppress(*checks.UNREADABLE):
            num_checked, num_failed = check_audit_probabilities()
            if not num_failed:
                return num_checked
        return expected_df.count()

    num_features = len(model.features)
    check_fns = {
        "model_inputs": check_model_inputs,
        "shap_additivity": lambda: checks.check_additivity(
            read_table("shap_values"), rescored_df, num_features
        ),
        "curve_points": check_curve_points,
        "audit_probabilities": check_audit_probabilities,
        "group_totals": lambda: checks.group_totals(
            read_report("group_metrics"), count_audited()
        ),
        "group_rates": lambda: checks.group_rates(read_report("group_metrics")),
        "gaps": lambda: checks.check_gaps(
            read_report("gaps"), read_report("group_metrics")
        ),
        "flag_counts": lambda: checks.flag_counts(
            read_report("gaps"), output.read_json("summary.json")
        ),
    }
    return checks.check_results_report(output.spark, check_fns)


def read_audit_findings(output: OutputFolder) -> dict:
    """Read a stored audit's findings into a nested dict. Undefined metrics are None."""
    summary = output.read_json("summary.json")
    groups_df = materialize_report(output.read_table("group_metrics"))
    importance_df = (
        output.read_table("grouped_importance")
        .orderBy("feature_rank")
        .selectExpr(
            "original_feature AS name",
            "mean_absolute_shap importance",
            "encoded_components components",
        )
    )
    small_groups = groups_df.filter("small_sample").orderBy(*fairness.GROUP)
    small_groups = small_groups.selectExpr(
        "dimension", "group_name AS group", "n", "dropouts"
    )
    reference_groups = fairness.reference_groups(groups_df)
    return {
        "model": {
            "alert_threshold": output.read_json("configuration.json")[
                "alert_threshold"
            ],
            "records_audited": summary["records_audited"],
        },
        "explanation": {
            name: summary[name] for name in ("records_explained", "expected_value")
        },
        "top_features": [row.asDict() for row in importance_df.head(LEADING_FEATURES)],
        "reference_groups": reference_groups,
        "flags": {
            name: summary[f"{name}_flags"] for name in ("four_fifths", "equalized_odds")
        },
        "largest_gap": {
            "dimension": summary["largest_gap_dimension"],
            "group": summary["largest_gap_group"],
            "reference_group": reference_groups.get(summary["largest_gap_dimension"]),
            "gap": summary["largest_gap"],
        },
        "small_groups": [row.asDict() for row in small_groups.collect()],
    }


def _score_records(model: RiskModel, records: DataFrame) -> DataFrame:
    return model.score(records, ["record_id", "outcome"])


def _write_explanations(
    model: RiskModel,
    records: DataFrame,
    scores: DataFrame,
    threshold: float,
    output: OutputFolder,
) -> DataFrame:
    shap_df = output.write_table("shap_values", model.explain(records))
    expected_value = F.max("expected_value")
    encoded_df = materialize_report(
        attribution.encoded_importance(shap_df, expected_value.alias("expected_value"))
    )
    reports = {
        "encoded_importance": encoded_df.drop("expected_value"),
        "grouped_importance": attribution.grouped_importance(encoded_df),
        "local_cases": attribution.explain_riskiest_cases(
            shap_df, scores, threshold, all_explained=True
        ),
    }
    grouped_df = output.write_tables(reports)["grouped_importance"]
    top_feature_df = grouped_df.agg(
        F.min_by("original_feature", "feature_rank").alias("top_feature"),
        F.min_by("mean_absolute_shap", "feature_rank").alias("top_importance"),
    )
    return top_feature_df.select(
        "*",
        scores.agg(F.count("*")).scalar().alias("records_explained"),
        encoded_df.agg(expected_value).scalar().alias("expected_value"),
    )


def _write_fairness(
    records: DataFrame, scores: DataFrame, threshold: float, output: OutputFolder
) -> DataFrame:
    tables = {
        "audit_frame": fairness.build_audit_table(
            fairness.get_auditable_scores(scores, records), threshold
        ),
        "quarantine": fairness.get_unauditable_scores(scores, records),
    }
    audit_df = output.write_tables(tables)["audit_frame"]
    metrics_df = fairness.group_metrics(
        audit_df, threshold=threshold, truth="actual_dropout"
    )
    groups_df = materialize_report(metrics_df)
    output.write_tables(
        {"group_metrics": groups_df, "gaps": fairness.compute_group_gaps(groups_df)}
    )
    # Each dimension covers every audited record exactly once, so sum over a single dimension.
    first_dimension_df = groups_df.filter(F.col("dimension") == DIMENSIONS[0])
    alerts_df = first_dimension_df.agg(F.expr("coalesce(sum(alerts), 0) AS alerts"))
    summary_df = fairness.summarize_audit(groups_df)
    return attach_summary(
        summary_df.withColumnRenamed("records", "records_audited"), alerts_df
    )


def _write_curves(model: RiskModel, records: DataFrame, output: OutputFolder) -> None:
    grids = response.build_feature_grids(records)
    curves = {
        "average_curves": response.average_curves(records, model.responses, grids),
        "individual_curves": response.individual_curves(
            records, model.responses, grids
        ),
    }
    output.write_tables(curves)
