from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from staycourse.functions.arithmetic import wilson_interval
from staycourse.functions.groups import group_labels
from staycourse.operators import classification, curves, fairness, outreach, thresholds
from staycourse.operators.frames import create_literal_df
from staycourse.plans import common_sql, evaluation
from staycourse.plans.fairness import out_of_fold_recalibration
from staycourse.plans.fairness_sql import AUDIT_FRAME
from staycourse.plans.profiling import REVIEWED_FOR_OUTLIERS, approx_outlier_review
from staycourse.plans.tuning import approx_roc_auc
from staycourse.plans.tuning_sql import CV_MODEL_COMPARISON
from staycourse.schema import OUTCOMES
from tests.helpers import (
    MEDIUM_DATA_DIR,
    SMALL_DATA_DIR,
    query_duckdb,
    pairwise_roc_auc,
)


def load_valid_scores(data_dir):
    query = f"SELECT *, {common_sql.THRESHOLDED_PREDICTION} AS predicted FROM {common_sql.HELDOUT_SCORES}"
    scores = query_duckdb(query, data_dir).to_pandas()
    return scores.assign(dropout=scores["outcome"] == "Dropout")


def test_classification_metrics_match_known_values(spark):
    # Flattened 3x3 confusion matrix (rows: actual, columns: predicted) and its expected metrics.
    counts = [238, 14, 32, 92, 24, 43, 50, 31, 361]
    expected = {
        "accuracy": 0.703955,
        "balanced_accuracy": 0.601905,
        "macro_precision": 0.600708,
        "macro_f1": 0.583239,
        "weighted_f1": 0.678566,
        "dropout_precision": 0.626316,
        "dropout_recall": 0.838028,
        "dropout_f2": 0.784960,
    }
    confusion_df = create_literal_df(
        spark,
        [
            ("thresholded", *cell, n)
            for cell, n in zip(product(OUTCOMES, OUTCOMES), counts)
        ],
        "prediction_rule string, actual string, predicted string, students long",
    )
    actual = classification.metrics_by_rule(confusion_df).select(*expected).first()
    assert actual.asDict() == pytest.approx(expected, abs=1e-6)


def test_fairness_gaps_match_known_values(spark):
    # Dropout confusion counts (TP, FN, FP, TN), keyed by (gender, debtor).
    confusion_counts = {
        (0, 1): (53, 0, 24, 13),
        (0, 0): (57, 29, 71, 323),
        (1, 1): (59, 2, 12, 10),
        (1, 0): (69, 15, 35, 113),
    }
    # Expected parity ratio and equalized odds gap for each group.
    expected = {
        "Male": (0.647368, 0.091392),
        "Financial risk indicated": (0.380884, 0.414598),
        "Female | Financial risk indicated": (0.311688, 0.468446),
        "Male | Financial risk indicated": (0.311737, 0.365251),
        "Male | No immediate financial risk": (0.594872, 0.158638),
    }
    outcome_scores = list(product(("Dropout", "Graduate"), (0.9, 0.1)))
    rows = [
        (*group_key, *outcome_score)
        for group_key, counts in confusion_counts.items()
        for outcome_score, count in zip(outcome_scores, counts)
        for _ in range(count)
    ]
    scores_df = create_literal_df(
        spark, rows, "gender int, debtor int, outcome string, p_dropout double"
    )
    constant_columns = (
        "tuition_paid",
        "age_at_enrollment",
        "international",
        "scholarship_holder",
    )
    audit_df = scores_df.withColumns(
        dict.fromkeys(constant_columns, F.lit(1))
    ).withColumns(group_labels())
    gaps = fairness.compute_group_gaps(fairness.group_metrics(audit_df)).collect()
    assert {
        row.group_name: (row.parity_ratio, row.equalized_odds_gap) for row in gaps
    } == {
        group: pytest.approx(metrics, abs=1e-6) for group, metrics in expected.items()
    }


def test_capacity_metrics_match_known_values(spark):
    scores_df = spark.range(885).selectExpr(
        "id AS record_id",
        "1 - id / 885 AS p_dropout",
        "IF(id BETWEEN 59 AND 342, 'Dropout', 'Graduate') AS outcome",
    )
    expected = (885, 266, 207, 284, 0.728873, 0.778195, 0.320904, 2.425011)
    assert tuple(outreach.compute_capacity_metrics(scores_df).first()) == pytest.approx(
        expected, abs=1e-6
    )


def test_wilson_intervals(spark):
    trials_df = create_literal_df(
        spark, [(205, 570), (0, 10), (10, 10), (0, 0)], "hits long, n long"
    )
    typical, no_hits, all_hits, no_trials = trials_df.select(
        *wilson_interval("hits", "n")
    ).collect()
    assert tuple(typical) == pytest.approx((0.3213121981, 0.3998652139))
    assert (no_hits[0], all_hits[1]) == pytest.approx((0, 1)) and tuple(no_trials) == (
        None,
        None,
    )


def test_score_equal_to_threshold_triggers_alert(spark):
    boundaries = [percent / 100 for percent in range(101)]
    rows = [
        ("Dropout", p, 0.0, 0.0)
        for p in [*boundaries, *np.nextafter(boundaries[1:], 0).tolist()]
    ]
    schema = "outcome string, p_dropout double, p_enrolled double, p_graduate double"
    sweep_df = thresholds.sweep(create_literal_df(spark, rows, schema))
    expected = {percent: 2 * (100 - percent) + 1 for percent in range(5, 96)}
    assert dict(sweep_df.select("threshold_pct", "alerts").collect()) == expected


def test_threshold_selection_relaxes_constraints_in_order(spark):
    rows = [
        ("both", 10, 0.4, 0.9, 0.9, 0.5),
        ("both", 20, 0.5, 0.75, 0.6, 0.5),
        ("both", 30, 0.9, 0.7, 0.8, 0.5),
        ("precise", 10, 0.4, 0.9, 0.9, 0.5),
        ("precise", 20, 0.6, 0.5, 0.5, 0.4),
        ("precise", 30, 0.6, 0.5, 0.5, 0.5),
        ("neither", 10, 0.3, 0.7, 0.5, 0.5),
        ("neither", 20, 0.3, 0.7, 0.5, 0.5),
        ("neither", 30, 0.3, 0.9, 0.4, 0.5),
    ]
    sweep_df = create_literal_df(
        spark,
        rows,
        "name string, threshold_pct int, dropout_precision double, dropout_recall double,"
        " dropout_f2 double, macro_f1 double",
    )
    selected_df = thresholds.choose_threshold(sweep_df, ["name"]).select(
        "alert_threshold", "reason"
    )
    expected = [(0.1, "unconstrained"), (0.2, "both_targets"), (0.3, "precision_only")]
    assert sorted(selected_df.collect()) == expected


def test_undefined_gaps_are_null_and_never_flagged(spark):
    rows = [
        ("silent reference", "Female", "Dropout", 0.1),
        ("silent reference", "Male", "Graduate", 0.9),
        ("silent group", "Female", "Dropout", 0.9),
        ("silent group", "Male", "Dropout", 0.1),
        ("no reference", "Male", "Dropout", 0.9),
    ]
    schema = "site string, gender_group string, outcome string, p_dropout double"
    audit_df = create_literal_df(spark, rows, schema)
    metrics_df = fairness.group_metrics(audit_df, ["site"], dimensions=["gender_group"])
    gaps_df = fairness.compute_group_gaps(metrics_df, ["site"]).select(
        "site",
        "impact_ratio",
        "parity_ratio",
        "equalized_odds_gap",
        *fairness.GAP_FLAGS,
    )
    assert sorted(gaps_df.collect()) == [
        ("silent group", 0.0, None, None, False, False),
        ("silent reference", None, None, None, False, False),
    ]


def test_writes_predictions_in_rank_order_and_quarantines_invalid_rows(spark, output):
    ranked_df = evaluation.ranked_predictions(spark, SMALL_DATA_DIR, output.root)
    stored = pd.read_parquet(output.path("predictions"))
    assert len(ranked_df.inputFiles()) > 1
    assert list(stored["risk_rank"]) == list(range(1, len(stored) + 1))
    assert len(stored) + output.read_table("quarantine").count() == 800


def test_recalibration_matches_exact_isotonic_regression(spark, awkward, output):
    actual = evaluation.recalibrate_probabilities(
        spark, awkward, output.root
    ).toPandas()
    actual = actual.sort_values("point_no")
    points = (
        load_valid_scores(awkward).groupby("p_dropout")["dropout"].agg(["size", "sum"])
    )
    assert list(actual["point_no"]) == list(range(1, len(points) + 1))
    assert np.array_equal(
        actual[["score", "students", "dropouts"]], points.reset_index()
    )

    cum_students, cum_dropouts = (
        np.r_[0, points[name].cumsum()] for name in ("size", "sum")
    )

    def compute_isotonic_fit(i):
        start = np.arange(i + 1)[:, None]
        end = np.arange(i + 1, len(cum_students))
        rates = (cum_dropouts[end] - cum_dropouts[start]) / (
            cum_students[end] - cum_students[start]
        )
        return rates.min(axis=1).max()

    assert np.allclose(
        actual["calibrated"],
        [compute_isotonic_fit(i) for i in range(len(points))],
        atol=1e-12,
    )
    brier = output.read_table("brier_scores").first()
    assert brier.brier_after < brier.brier_before
    saved_model = IsotonicRegressionModel.load(output.path("isotonic_map"))
    assert saved_model.predict(1.0) == actual["calibrated"].max()


def test_recalibration_fits_on_training_scores_and_evaluates_on_holdout(spark, output):
    actual = (
        out_of_fold_recalibration(spark, SMALL_DATA_DIR, output.root)
        .toPandas()
        .set_index("group_name")
    )
    saved_model = IsotonicRegressionModel.load(output.path("isotonic_map"))

    def calibrate(scores):
        return np.interp(
            scores["p_dropout"], saved_model.boundaries, saved_model.predictions
        )

    best_model_query = f"""FROM {common_sql.TUNING_SCORES} SEMI JOIN (
        SELECT model_name, best_params AS params FROM ({CV_MODEL_COMPARISON}) WHERE selected
    ) USING (model_name, params)"""
    train_scores = query_duckdb(best_model_query, SMALL_DATA_DIR).to_pandas()
    assert calibrate(train_scores).mean() == pytest.approx(
        (train_scores["outcome"] == "Dropout").mean()
    )

    female_scores = (
        query_duckdb(AUDIT_FRAME, SMALL_DATA_DIR)
        .to_pandas()
        .query("gender_group == 'Female'")
    )
    predictions = {
        "brier_before": female_scores["p_dropout"],
        "brier_after": calibrate(female_scores),
    }
    for metric, probabilities in predictions.items():
        expected = ((probabilities - female_scores["actual_dropout"]) ** 2).mean()
        assert actual.loc["Female", metric] == pytest.approx(expected)
    assert len(actual) == 14 and actual.loc["Female", "n"] == len(female_scores)


def test_bootstrap_intervals_match_row_level_resampling(spark):
    scores = load_valid_scores(SMALL_DATA_DIR)
    rng = np.random.default_rng(0)
    y_true = scores["outcome"].values[:, None] == OUTCOMES
    y_pred = scores["predicted"].values[:, None] == OUTCOMES
    correct = y_true & y_pred

    def compute_metrics(indices):
        n_true, n_pred, tp = (
            mask[indices].sum(axis=0) for mask in (y_true, y_pred, correct)
        )
        return {
            "dropout_precision": tp[0] / n_pred[0],
            "dropout_recall": tp[0] / n_true[0],
            "dropout_f2": 5 * tp[0] / (4 * n_true[0] + n_pred[0]),
            "macro_f1": np.mean(2 * tp / (n_true + n_pred)),
        }

    n = len(scores)
    replicates = pd.DataFrame(
        compute_metrics(rng.integers(n, size=n)) for _ in range(10_000)
    )
    intervals = evaluation.bootstrap_intervals(spark, SMALL_DATA_DIR).collect()
    assert {row.metric for row in intervals} == set(replicates)
    for row in intervals:
        values = replicates[row.metric]
        assert row.estimate == pytest.approx(compute_metrics(np.arange(n))[row.metric])
        assert row.bootstrap_mean == pytest.approx(
            values.mean(), abs=0.15 * values.std()
        )
        bounds = values.quantile([0.025, 0.975]).tolist()
        assert [row.ci_lower, row.ci_upper] == pytest.approx(
            bounds, abs=0.35 * values.std()
        )


def test_approx_auc_is_close_to_exact_auc(spark):
    exact_auc_sql = common_sql.roc_auc_sql(
        common_sql.TUNING_SCORES, "model_name, params"
    )
    expected = query_duckdb(
        f"FROM {exact_auc_sql} ORDER BY ALL", MEDIUM_DATA_DIR
    ).to_pandas()
    actual = (
        approx_roc_auc(spark, MEDIUM_DATA_DIR)
        .orderBy("model_name", "params", "outcome")
        .toPandas()
    )
    assert actual[["positives", "negatives"]].equals(
        expected[["positives", "negatives"]]
    )
    assert np.allclose(actual["auc"], expected["auc"], rtol=0, atol=0.0011)


def test_approx_auc_handles_tied_and_tightly_clustered_scores(spark):
    rng = np.random.default_rng(2)
    positive = rng.random(6000) < 0.4
    signal = rng.normal(positive, 1)
    distributions = {
        "crowded": 0.5 + 1e-12 * signal,
        "tied": np.where(rng.random(6000) < 0.6, 0.3, signal),
        "just apart": np.where(positive, 0.5, 0.5 - 1e-15),
        "constant": np.full(6000, 0.2),
    }
    cases = [
        pd.DataFrame({"shape": shape, "score": score, "positive": positive})
        for shape, score in distributions.items()
    ]
    cases.append(pd.DataFrame({"shape": "one kind", "score": [0.1], "positive": False}))
    auc_df = curves.sketched_roc_areas(
        spark.createDataFrame(pd.concat(cases)), ["shape"]
    )
    actual = dict(auc_df.select("shape", "auc").collect())
    assert actual.pop("one kind") is None and actual["constant"] == 0.5
    assert actual == pytest.approx(
        {k: pairwise_roc_auc(v, positive) for k, v in distributions.items()}, abs=0.0011
    )


def test_approx_cutoffs_have_bounded_rank_error_and_exact_metrics(spark):
    scores = load_valid_scores(MEDIUM_DATA_DIR)
    risk, n = scores["p_dropout"], len(scores)
    actual = (
        evaluation.approx_capacity_cutoffs(spark, MEDIUM_DATA_DIR)
        .orderBy("capacity_pct")
        .toPandas()
    )
    assert list(actual["capacity_pct"]) == list(range(5, 100, 5))
    assert (
        actual["cutoff"].is_monotonic_decreasing and actual["cutoff"].isin(risk).all()
    )
    for row in actual.itertuples():
        fraction = row.capacity_pct / 100
        flagged = scores["dropout"][risk >= row.cutoff]
        assert (risk > row.cutoff).sum() <= (fraction + 0.001) * n + 1
        assert row.students_flagged == len(flagged) >= (fraction - 0.001) * n - 1
        assert row.capture_rate == flagged.sum() / scores["dropout"].sum()
        assert row.precision_at_capacity == flagged.mean()


def test_approx_quartiles_have_bounded_rank_error_and_exact_outlier_counts(spark):
    unpivot_sql = common_sql.cells(common_sql.TRAIN, REVIEWED_FOR_OUTLIERS)
    query = f"""SELECT institution_id, column_name, value
        FROM {unpivot_sql} JOIN students USING (record_id) WHERE value IS NOT NULL"""
    groups = (
        query_duckdb(query, MEDIUM_DATA_DIR)
        .to_pandas()
        .groupby(["institution_id", "column_name"])
    )
    actual = approx_outlier_review(spark, MEDIUM_DATA_DIR).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = (
            groups["value"].get_group((row.institution_id, row.column_name)).to_numpy()
        )
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, estimate in {
            0.25: row.q1,
            0.5: row.median,
            0.75: row.q3,
        }.items():
            assert (values < estimate).sum() <= (probability + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * row.n - 1
        iqr_margin = 1.5 * (row.q3 - row.q1) + 1e-9
        assert (
            row.flag_count
            == ((values < row.q1 - iqr_margin) | (values > row.q3 + iqr_margin)).sum()
        )
