"""Tests for multi-stage jobs, using a reduced candidate list where the full grid adds no coverage."""

import json
from collections import Counter

import numpy as np
import pytest

from staycourse.cluster import materialize
from staycourse.models import mitigation
from staycourse.models.search import candidate_grid
from staycourse.plans import full_study, release
from staycourse.plans.fairness import reweighting_experiment
from staycourse.plans.reconciliation import validate_model_selection
from tests.helpers import (
    MEDIUM_DATA_DIR,
    SMALL_DATA_DIR,
    load,
    make_data_dir,
)


def raise_error(*_):
    raise RuntimeError("made-up failure")


def test_grid_has_29_distinct_candidates():
    grid = candidate_grid()
    assert sorted(Counter(candidate.model_name for candidate in grid).values()) == [
        1,
        6,
        6,
        8,
        8,
    ]
    assert (
        len({(candidate.learner, candidate.selects_features) for candidate in grid})
        == 29
    )
    assert len({(candidate.model_name, candidate.params) for candidate in grid}) == 29


def test_full_grid_passes_all_stages_and_meets_approval_rate_baseline(spark, output):
    stages_df = full_study.run_full_study(spark, MEDIUM_DATA_DIR, output.root)
    assert [row.status for row in stages_df.collect()] == ["ok"] * 6
    grid_results = output.read_table("models/grid_results").toPandas()
    assert (
        len(grid_results) == 29
        and (grid_results["mean_weighted_auc"] > 0.65).sum() == 28
    )

    test_set = (
        output.read_table("features/test").toPandas().fillna({"approval_rate": 0})
    )
    is_dropout = (
        test_set.sort_values(["approval_rate", "record_id"])["outcome"] == "Dropout"
    )
    baseline_capture_rate = (
        is_dropout[: -(-3 * len(test_set) // 10)].sum() / is_dropout.sum()
    )
    assert (
        output.read_json("models/summary.json")["capture_rate"] >= baseline_capture_rate
    )


def test_baseline_is_not_released_when_it_is_the_only_candidate(spark, tmp_path):
    baseline_scores = (
        load("cv_scores").to_pandas().query("model_name == 'Dummy Baseline'")
    )
    data_dir = make_data_dir(tmp_path, cv_scores=baseline_scores)
    assert release.run_release_evaluation(spark, data_dir).isEmpty()
    assert release.generalization_gaps(spark, data_dir).isEmpty()


def test_reweighting_narrows_gap_between_rebalanced_groups(spark, output):
    report = reweighting_experiment(spark, SMALL_DATA_DIR, output.root).toPandas()
    assert len(report) == len(mitigation.STRATEGIES) * 2 * 6
    financial_results = report.query(
        "dimension == 'financial_group' and evaluation == 'nested_cv'"
    )
    narrows_gap_by_strategy = dict(
        zip(financial_results["strategy"], financial_results["narrows_gap"])
    )
    assert narrows_gap_by_strategy == {
        "class_balanced": False,
        "reweighted": True,
        "resampled": True,
    }

    scores = output.read_table("scores").toPandas()
    report_by_trial = report.set_index(["strategy", "evaluation", "dimension"])
    for trial, trial_scores in scores.groupby(["strategy", "evaluation"]):
        assert trial_scores["record_id"].is_unique
        dropouts = trial_scores[trial_scores["outcome"] == "Dropout"]
        is_flagged = dropouts["p_dropout"] >= dropouts["alert_threshold"]
        recall_by_gender = (
            is_flagged[dropouts["groupable"]].groupby(dropouts["gender_group"]).mean()
        )
        row = report_by_trial.loc[(*trial, "gender_group")]
        assert (row.n, row.dropout_recall) == pytest.approx(
            (len(trial_scores), is_flagged.mean())
        )
        assert row.recall_gap == pytest.approx(np.ptp(recall_by_gender))
