"""Jobs that validate consistency across a study's stored tables, JSON documents and models.

Each job returns one row per check, reporting the expected items and any that are missing,
unexpected or mismatched. A check fails if it cannot read its input. With ``validate_only``, a job
checks the artifacts of an earlier run in ``output_dir`` and writes only its ``check_report``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.cluster import map_concurrently, materialize, once
from staycourse.functions.decisions import release_target_checks
from staycourse.models.risk_model import ModelBundle, RiskModel
from staycourse.models.search import Candidate, candidate_grid
from staycourse.operators import attribution, checks, comparison, outreach, thresholds
from staycourse.operators.frames import materialize_report
from staycourse.operators.ordering import report_rank
from staycourse.operators.records import filter_labelled
from staycourse.plans.audit import audit_model
from staycourse.plans.inputs import (
    holdout_students,
    locked_forest,
    read_training_students,
)
from staycourse.plans.release import get_family_folder, select_model
from staycourse.schema import STUDENT_ROLES
from staycourse.sources.outputs import OutputFolder

_THRESHOLDS = range(thresholds.LOWEST_PCT, thresholds.HIGHEST_PCT + 1)
_CHOICE_DOCUMENTS = ("configuration.json", "summary.json", "bundle/bundle.json")
_CAPACITY = ("students_flagged", "dropouts_captured", "capture_rate")
_METRICS = ("dropout_recall", "dropout_precision")


def validate_model_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validate_only: bool = False,
    candidates: Sequence[Candidate] | None = None,
) -> DataFrame:
    """Select a model, then reconcile its stored artifacts with each other and recomputed scores."""
    output = OutputFolder.for_job(spark, "validate_model_selection", output_dir)
    holdout = holdout_students(spark, data_dir)
    candidates = candidates or candidate_grid()
    if not validate_only:
        select_model(
            read_training_students(spark, data_dir), holdout, output, candidates
        )
    return output.write_table(
        "check_report", check_model_selection(holdout, output, candidates)
    )


def validate_explanation_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validate_only: bool = False,
) -> DataFrame:
    """Audit the locked forest, then check its rankings and cases against its stored SHAP values."""
    output = OutputFolder.for_job(spark, "validate_explanation_reports", output_dir)
    forest = locked_forest(spark, data_dir)
    records = holdout_students(spark, data_dir)
    if not validate_only:
        audit_model(forest, records, output)
    return output.write_table(
        "check_report", check_explanations(forest, records, output)
    )


def check_model_selection(
    holdout: DataFrame, output: OutputFolder, candidates: Sequence[Candidate]
) -> DataFrame:
    """Run nine checks on the artifacts that ``select_model`` wrote for these holdout records."""
    families = sorted({candidate.model_name for candidate in candidates})
    validator = _SelectionValidator(output, filter_labelled(holdout), families)
    expected_counts = {
        "model_comparison": len(families),
        "family_models": len(set(families) - {policy.BASELINE_MODEL}),
        "threshold_search": len(_THRESHOLDS),
        "locked_choice": len(_CHOICE_DOCUMENTS),
        "model_inputs": len(STUDENT_ROLES.model_inputs),
        "predictions": validator.holdout.count(),
        "capacity": len(_CAPACITY),
        "metrics": len(_METRICS),
        "targets": len(release_target_checks()),
    }
    return checks.check_results_report(
        output.spark,
        {name: getattr(validator, name) for name in expected_counts},
        expected_counts,
    )


def check_explanations(
    model: RiskModel,
    records: DataFrame,
    output: OutputFolder,
    threshold: float = policy.ALERT_THRESHOLD,
) -> DataFrame:
    """Run seven checks on the feature rankings and local cases written by ``audit_model``."""
    scores = materialize(model.score(records, ["record_id", "outcome"]))
    cases = materialize_report(attribution.riskiest_cases(scores, threshold))
    validator = _ExplanationValidator(output, model, scores.count(), cases)
    num_features, num_columns = (
        len(validator.due(kind)) for kind in ("encoded", "original")
    )
    expected_counts = {
        "encoded_importance": num_features,
        "grouped_importance": num_columns,
        "encoded_ranks": num_features,
        "grouped_ranks": num_columns,
        "top_feature": 1,
        "local_cases": (num_cases := cases.count()),
        "local_rows": num_cases * min(attribution.MAX_REASONS, num_features),
    }
    return checks.check_results_report(
        output.spark,
        {name: getattr(validator, name) for name in expected_counts},
        expected_counts,
    )


def _reconcile_rows(
    stored_df: DataFrame, expected_df: DataFrame, key: str, expected_keys: Sequence
) -> list[bool]:
    """Compare two small reports on the driver, returning pass/fail per expected or stored key.

    A key passes if it is expected, is stored exactly once and has the expected values.
    """
    stored_rows = stored_df.select(*expected_df.columns).collect()
    expected_by_key = {row[key]: row.asDict() for row in expected_df.collect()}
    key_counts = Counter(row[key] for row in stored_rows)
    matched_rows = (row for row in stored_rows if row[key] in expected_by_key)
    valid_keys = {
        row[key]
        for row in matched_rows
        if all(_compare_values(row, expected_by_key[row[key]]))
    }
    return [
        k in expected_keys and k in valid_keys and key_counts[k] == 1
        for k in {*expected_keys, *key_counts}
    ]


def _compare_values(stored: Mapping, expected: Mapping) -> list[bool]:
    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return abs(left - right) <= checks.RECONCILED_WITHIN
        return left == right

    return [values_match(stored[name], value) for name, value in expected.items()]


def _collect_single_row(df: DataFrame) -> dict:
    (row,) = df.head(2)
    return row.asDict()


@dataclass(frozen=True)
class _SelectionValidator:
    """Validate stored model selection artifacts. Each check returns a result per item."""

    output: OutputFolder
    holdout: DataFrame
    families: Sequence[str]

    def model_comparison(self) -> list[bool]:
        stored_df, grid_df = map(
            self.output.read_table, ("model_comparison", "grid_results")
        )
        return _reconcile_rows(
            stored_df,
            comparison.family_comparison(grid_df),
            "model_name",
            self.families,
        )

    def family_models(self) -> list[bool]:
        def is_loadable(family: str) -> bool:
            try:
                model = RiskModel.load(get_family_folder(self.output, family))
                # Large forests load lazily, so score one row to force the read.
                model.score(self.holdout.limit(1)).collect()
            except checks.UNREADABLE:
                return False
            return True

        trained_families = [
            family for family in self.families if family != policy.BASELINE_MODEL
        ]
        return map_concurrently(self.output.spark, is_loadable, trained_families)

    def threshold_search(self) -> list[bool]:
        stored_df = self.output.read_table("threshold_search")
        expected_df = thresholds.with_selected_flag(stored_df, []).select(
            "threshold_pct", "selected"
        )
        return _reconcile_rows(stored_df, expected_df, "threshold_pct", _THRESHOLDS)

    def locked_choice(self) -> list[bool]:
        model_row, threshold_row = (
            _collect_single_row(self.output.read_table(name).filter("selected"))
            for name in ("model_comparison", "threshold_search")
        )
        selection = {
            "model_name": model_row["model_name"],
            "alert_threshold": threshold_row["threshold_pct"] / 100,
        }

        def matches_selection(path: str) -> bool:
            try:
                return all(_compare_values(self.output.read_json(path), selection))
            except checks.UNREADABLE:
                return False

        return list(map(matches_selection, _CHOICE_DOCUMENTS))

    def model_inputs(self) -> list[bool]:
        stored_counts = Counter(
            self.output.read_json("bundle/bundle.json")["input_columns"]
        )
        expected_counts = Counter(STUDENT_ROLES.model_inputs)
        return [
            stored_counts[name] == expected_counts[name]
            for name in stored_counts | expected_counts
        ]

    def predictions(self) -> DataFrame:
        bundle = ModelBundle.load(self.output.child("bundle"))
        scores = materialize(bundle.model.score(self.holdout, ["record_id", "outcome"]))
        expected_df = outreach.build_prediction_table(scores, bundle.alert_threshold)
        stored_df = self.output.read_table("predictions")
        return checks.reconcile_rows(
            stored_df, expected_df, ["record_id"], checks.RECONCILED_WITHIN
        )

    def capacity(self) -> list[bool]:
        stored_df = self.output.read_table("capacity").filter("scope = 'holdout'")
        expected_df = outreach.compute_flagged_metrics(self._judged()).select(
            *_CAPACITY
        )
        return _compare_values(
            _collect_single_row(stored_df), _collect_single_row(expected_df)
        )

    def metrics(self) -> list[bool]:
        stored_df = self.output.read_table("metrics").filter(
            "prediction_rule = 'thresholded'"
        )
        return _compare_values(
            _collect_single_row(stored_df),
            _collect_single_row(self._rates().select(*_METRICS)),
        )

    def targets(self) -> list[bool]:
        expected_df = (
            self._rates()
            .withColumns(release_target_checks())
            .select(*release_target_checks())
        )
        return _compare_values(
            self.output.read_json("summary.json"), _collect_single_row(expected_df)
        )

    def _judged(self) -> DataFrame:
        """Join the stored predictions to the true outcomes from the holdout records."""
        predictions_df = self.output.read_table("predictions").drop("outcome")
        return predictions_df.join(
            self.holdout.select("record_id", "outcome"), "record_id"
        )

    def _rates(self) -> DataFrame:
        return checks.compute_release_metrics(
            self._judged(), F.expr("thresholded_prediction = 'Dropout'")
        )


class _ExplanationValidator:
    """Validate an audit's stored explanation reports. Each check returns a result per item.

    Tables are loaded lazily and shared across checks, so an unreadable table fails only the
    checks that depend on it.
    """

    def __init__(
        self, output: OutputFolder, model: RiskModel, records: int, cases: DataFrame
    ) -> None:
        self.output = output
        self.model = model
        self.records = records
        self.cases = cases
        self._report = once(lambda name: materialize_report(output.read_table(name)))
        self._values = once(lambda: output.read_table("shap_values"))
        self._shared_means = once(lambda: materialize_report(self._means()))

    def due(self, kind: str) -> Sequence[str]:
        """Return the expected encoded or original feature names; empty if there are no records."""
        encoded_names = [feature.name for feature in self.model.features]
        return (
            (encoded_names if kind == "encoded" else self.model.columns_used)
            if self.records
            else []
        )

    def encoded_importance(self) -> list[bool]:
        stored_df = self._report("encoded_importance")
        return _reconcile_rows(
            stored_df, self._shared_means(), "encoded_feature", self.due("encoded")
        )

    def grouped_importance(self) -> list[bool]:
        stored_df = self._report("grouped_importance")
        expected_df = attribution.grouped_importance(self._shared_means()).drop(
            "feature_rank"
        )
        return _reconcile_rows(
            stored_df, expected_df, "original_feature", self.due("original")
        )

    def encoded_ranks(self) -> list[bool]:
        return self._ranks("encoded_importance", "encoded")

    def grouped_ranks(self) -> list[bool]:
        return self._ranks("grouped_importance", "original")

    def top_feature(self) -> list[bool]:
        top_feature_col = F.min_by("original_feature", "feature_rank").alias(
            "top_feature"
        )
        expected_df = self._report("grouped_importance").agg(top_feature_col)
        return _compare_values(
            self.output.read_json("summary.json"), _collect_single_row(expected_df)
        )

    def local_cases(self) -> DataFrame:
        stored_df = self._report("local_cases").select(*self.cases.columns).distinct()
        return checks.reconcile_rows(
            stored_df, self.cases, ["case_type"], checks.RECONCILED_WITHIN
        )

    def local_rows(self) -> DataFrame:
        stored_df = self._report("local_cases")
        shap_df = self._values()
        join_keys = ["record_id", "rank_in_case"]
        expected_df = attribution.explain_cases(shap_df, self.cases)
        expected_df = expected_df.select(
            *join_keys, "encoded_feature", "shap_value", "effect"
        )
        return checks.reconcile_rows(
            stored_df, expected_df, join_keys, checks.RECONCILED_WITHIN
        )

    def _means(self) -> DataFrame:
        shap_df = self._values()
        return shap_df.groupBy("encoded_feature", "original_feature").agg(
            F.expr(
                f"try_divide(sum(abs(shap_value)), {self.records}) AS mean_absolute_shap"
            ),
            F.expr(f"try_divide(sum(shap_value), {self.records}) AS mean_signed_shap"),
        )

    def _ranks(self, table_name: str, kind: str) -> list[bool]:
        stored_df = self._report(table_name)
        key = f"{kind}_feature"
        expected_df = stored_df.select(
            key, report_rank("mean_absolute_shap", key).alias("feature_rank")
        )
        return _reconcile_rows(stored_df, expected_df, key, self.due(kind))
