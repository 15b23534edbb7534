"""End-to-end study pipeline, from raw records to a validated and audited model."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycourse.models.risk_model import ModelBundle
from staycourse.models.search import Candidate, candidate_grid
from staycourse.operators import checks
from staycourse.operators.frames import (
    compute_fingerprint,
    create_literal_df,
    union_all,
)
from staycourse.operators.sampling import held_back, count_outcomes
from staycourse.plans.audit import audit_model, check_audit
from staycourse.plans.feature_study import study_features
from staycourse.plans.inputs import read_training_students
from staycourse.plans.preparation import SPLITS
from staycourse.plans.reconciliation import check_explanations, check_model_selection
from staycourse.plans.release import compare_with_training, select_model
from staycourse.plans.validation import check_predictions, check_selection
from staycourse.settings import FitSettings
from staycourse.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)


def run_full_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validate_only: bool = False,
    candidates: Sequence[Candidate] | None = None,
) -> DataFrame:
    """Run the feature study, model selection and audit, then validate each stage's output.

    Stages exchange data through ``output_dir``, and the pipeline stops at the first failure. A
    rerun on the same directory skips stages already completed for the same data, candidates and
    fit settings. With ``validate_only``, nothing is trained and an incomplete stage counts as
    failed. Returns one row per stage and writes the same rows, plus any failure reason, to
    ``validation_report.json``.
    """
    output = OutputFolder.for_job(spark, "run_full_study", output_dir)
    records = read_training_students(spark, data_dir)
    pipeline = _StudyPipeline(records, output, candidates or candidate_grid())
    input_signature = (
        f"{compute_fingerprint(records)} {pipeline.candidates} {FitSettings.of(spark)}"
    )
    input_hash = hashlib.sha256(input_signature.encode()).hexdigest()
    tracker = _StageTracker(
        output.child("progress"), input_hash, may_run=not validate_only
    )

    outcome_counts = count_outcomes(records)
    labelled_count = sum(outcome_counts)
    test_count = sum(map(held_back, outcome_counts))
    stages = [
        (
            "features",
            labelled_count,
            lambda: tracker.run_once("features", pipeline.features),
        ),
        ("models", test_count, lambda: tracker.run_once("models", pipeline.models)),
        ("audit", test_count, lambda: tracker.run_once("audit", pipeline.audit)),
        ("check_features", labelled_count, pipeline.check_features),
        ("check_models", test_count, pipeline.check_models),
        ("check_audit", test_count, pipeline.check_audit),
    ]

    rows, failure = [], None
    for stage_no, (name, record_count, stage_fn) in enumerate(stages, start=1):
        status = "not_run"
        if failure is None:
            try:
                stage_fn()
                status = "ok"
            except Exception as error:
                logger.exception("stage %s failed", name)
                status, failure = "failed", f"{name}: {error}"
        rows.append(
            {
                "stage_no": stage_no,
                "stage": name,
                "status": status,
                "records": record_count,
            }
        )
    output.write_json("validation_report.json", {"stages": rows, "failure": failure})
    schema = "stage_no int, stage string, status string, records bigint"
    return create_literal_df(spark, [row.values() for row in rows], schema)


class _StageTracker:
    """Track completed stages with marker files that record the upstream run ID or input hash."""

    def __init__(self, folder: OutputFolder, input_hash: str, may_run: bool) -> None:
        self._folder = folder
        self._upstream = input_hash
        self._may_run = may_run

    def run_once(self, stage: str, stage_fn: Callable[[], None]) -> None:
        name = f"{stage}.json"
        try:
            marker = self._folder.read_json(name)
        except checks.UNREADABLE:
            marker = {}
        if marker.get("built_on") != self._upstream:
            if not self._may_run:
                raise checks.IntegrityError(
                    f"stage {stage} has not been finished for this input"
                )
            # Clear the marker first so that an interrupted run cannot leave a stale one.
            self._folder.write_json(name, {})
            stage_fn()
            marker = {"built_on": self._upstream, "run": uuid.uuid4().hex}
            self._folder.write_json(name, marker)
        self._upstream = marker["run"]


@dataclass(frozen=True)
class _StudyPipeline:
    """Pipeline stages, which depend on upstream stages only through their persisted output."""

    records: DataFrame
    output: OutputFolder
    candidates: Sequence[Candidate]

    def features(self) -> None:
        study_features(self.records, self.output.child("features"))

    def models(self) -> None:
        train, test = map(self._dataset, SPLITS)
        select_model(train, test, self.output.child("models"), self.candidates)

    def audit(self) -> None:
        bundle, models_output, audit_output = self._bundle(), *map(
            self.output.child, ("models", "audit")
        )
        audit_model(
            bundle.model, self._dataset("test"), audit_output, bundle.alert_threshold
        )
        gaps = compare_with_training(
            models_output.read_table("metrics"), models_output, audit_output
        )
        audit_output.write_table("generalization_gaps", gaps)

    def check_features(self) -> None:
        splits = {name: self._dataset(name) for name in SPLITS}
        missing_records = checks.lost_records(self.records, union_all(splits.values()))
        split_report = checks.split_report(
            splits, checks.find_split_violations(splits, missing_records)
        )
        selection_report = check_selection(splits, self.output.child("features"))
        self._conclude("features", split_report, selection_report)

    def check_models(self) -> None:
        test = self._dataset("test")
        models_output = self.output.child("models")
        predictions = models_output.read_table("predictions")
        threshold = self._bundle().alert_threshold
        self._conclude(
            "models",
            check_predictions(
                lambda: predictions,
                predictions,
                test,
                self.output.child("checks"),
                threshold,
            ),
            _to_failure_counts(
                check_model_selection(test, models_output, self.candidates)
            ),
        )

    def check_audit(self) -> None:
        bundle = self._bundle()
        audit_output = self.output.child("audit")
        audit_args = (
            bundle.model,
            self._dataset("test"),
            audit_output,
            bundle.alert_threshold,
        )
        wide_gap_count = (
            audit_output.read_table("generalization_gaps")
            .filter(~F.col("within_limits"))
            .count()
        )
        self._conclude(
            "audit",
            _to_failure_counts(check_audit(*audit_args)),
            _to_failure_counts(check_explanations(*audit_args)),
            checks.report_from_counts(
                audit_output.spark, wide_generalization_gaps=wide_gap_count
            ),
        )

    def _conclude(self, stage: str, *reports: DataFrame) -> None:
        checks.require_intact(
            self.output.write_table(f"checks/{stage}", union_all(reports))
        )

    def _dataset(self, name: str) -> DataFrame:
        return self.output.read_table(f"features/{name}")

    def _bundle(self) -> ModelBundle:
        return ModelBundle.load(self.output.child("models/bundle"))


def _to_failure_counts(check_results: DataFrame) -> DataFrame:
    return check_results.selectExpr(
        "check_name", "double(failed) AS observed", "passed"
    )
