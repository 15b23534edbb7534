import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staycourse.cluster import SizeLimitExceededError
from staycourse.operators import encoding
from staycourse.operators.encoding import Encoder, TrainingCounts
from staycourse.operators.frames import create_literal_df
from staycourse.plans.inputs import read_training_students
from staycourse.plans.preparation import standardize_feature_matrix
from staycourse.schema import ColumnRoles
from tests import brute_force
from tests.helpers import SMALL_DATA_DIR, load, size_checks_failing

CLASSES = ["first", "second", "third"]


def test_jointly_fitted_encoders_match_individual_fits(spark, awkward):
    train_df = read_training_students(spark, awkward)
    cohort_sets = [[2012, 2013], [2013, 2014, 2020]]
    joint_encoders = TrainingCounts(
        train_df, part="cohort_year", sets=cohort_sets
    ).encoders
    assert joint_encoders == [
        Encoder.fit(train_df.where(F.col("cohort_year").isin(s))) for s in cohort_sets
    ]


def test_high_cardinality_fallback_matches_sort_based_fit(spark):
    jittered_gdp = F.expr("gdp + hash(record_id) / 1e12")
    train_df = read_training_students(spark, SMALL_DATA_DIR).withColumn(
        "gdp", jittered_gdp
    )
    sort_based_encoder = Encoder.fit(train_df)
    with size_checks_failing(spark):
        assert Encoder.fit(train_df) == sort_based_encoder


def test_imputation_can_make_rare_category_frequent(spark):
    codes = [5] * 4 + [3] * 4 + [None] * 6
    rows = [(code, "Dropout") for code in codes]
    train_df = create_literal_df(spark, rows, "kind int, outcome string")
    encoder = Encoder.fit(train_df, ColumnRoles(categorical=("kind",)))
    names = [feature.name for feature in encoder.features]
    assert names == ["categorical__kind_3", "categorical__kind_infrequent"]
    assert Encoder.from_document(encoder.to_document()) == encoder


def test_exceeding_max_features_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_FEATURES", 20)
    with pytest.raises(SizeLimitExceededError):
        Encoder.fit(read_training_students(spark, SMALL_DATA_DIR))


def test_written_training_matrix_is_standardised(spark, awkward, output):
    report = standardize_feature_matrix(spark, awkward, output.root).toPandas()
    matrix = np.stack(output.read_table("train").toPandas()["features"])
    assert np.allclose(matrix.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(matrix.std(axis=0), report["train_std"] > 0)


def load_standardised_matrices(data_dir):
    train, _, holdout = brute_force.load_model_matrices(data_dir)
    scale = train.std(ddof=0).where(train.nunique() > 1, 1)
    return (train - train.mean()) / scale, (holdout - train.mean()) / scale
