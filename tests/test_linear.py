import numpy as np
import pytest

from staycourse.cluster import materialize
from staycourse.models.training_set import TrainingSet
from staycourse.plans.explanation import linear_shap_values
from staycourse.schema import STUDENT_ROLES
from staycourse.sources.tables import read_table
from tests.brute_force import fit_logistic_newton, load_model_matrices
from tests.helpers import SMALL_DATA_DIR, fit_setting, load


def fit_reference_model(data_dir):
    train, labels, holdout = load_model_matrices(data_dir)
    beta = fit_logistic_newton(train.to_numpy(), labels, c=0.1)
    return beta, train, holdout, holdout.to_numpy() @ beta[:, :-1].T + beta[:, -1]


def test_min_category_rows_is_configurable(spark, training):
    with fit_setting(spark, "min_category_rows", 100):
        reduced_encoder = TrainingSet(training.records).encoder
    assert 31 < len(reduced_encoder.features) < len(training.encoder.features) / 2


def test_linear_shap_equals_coefficients_times_centered_features(spark):
    actual = linear_shap_values(spark, SMALL_DATA_DIR).toPandas()
    beta, train, holdout, scores = fit_reference_model(SMALL_DATA_DIR)
    expected_shap = (holdout - train.mean()) * beta[0, :-1]
    shap_values = actual.pivot(
        index="record_id", columns="original_feature", values="shap_value"
    )
    assert sorted(shap_values.columns) == sorted(STUDENT_ROLES.model_inputs)
    for column in shap_values:
        encoded_shap = expected_shap.filter(
            regex=f"^numeric__{column}$|^categorical__{column}_"
        )
        assert np.allclose(shap_values[column], encoded_shap.sum(axis=1), atol=0.005)

    records = actual.groupby("record_id").first()
    assert np.allclose(records["dropout_score"], scores[:, 0], atol=0.005)
    reconstructed_scores = records["expected_value"] + shap_values.sum(axis=1)
    assert np.allclose(
        reconstructed_scores, records["dropout_score"], rtol=0, atol=1e-10
    )
