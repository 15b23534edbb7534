"""Read back the side outputs that jobs write and compare them with expected values."""

import numpy as np
import pandas as pd
import pytest

from staycourse.plans import (
    evaluation,
    fairness,
    preparation,
    profiling_sql,
    validation,
)
from staycourse.plans.common_sql import TRAIN
from staycourse.schema import STUDENT_ROLES
from tests.brute_force import load_model_matrices
from tests.helpers import SMALL_DATA_DIR, query_duckdb, assert_same_rows, load


def test_fill_values_and_scales_match_training_statistics(spark, output):
    preparation.impute_missing_values(spark, SMALL_DATA_DIR, output.root)
    preparation.robust_scale(spark, SMALL_DATA_DIR, output.root)
    train = query_duckdb(f"FROM {TRAIN}", SMALL_DATA_DIR).to_pandas()
    numeric = train[list(STUDENT_ROLES.numeric)]
    fill_values = output.read_json("fill_values.json")
    assert (
        fill_values["modes"]
        == train[list(STUDENT_ROLES.categorical)].mode().iloc[0].to_dict()
    )
    assert fill_values["medians"] == pytest.approx(numeric.median().to_dict())

    iqr = (
        numeric.fillna(numeric.median())
        .quantile([0.25, 0.75])
        .diff()
        .iloc[1]
        .replace(0, 1)
    )
    scales = {
        entry["column"]: entry["scale"]
        for entry in output.read_json("scaling.json")["numbers"]
    }
    assert scales == pytest.approx(iqr.to_dict())


def test_rule_violations_are_stored_with_prepared_datasets(spark, output):
    preparation.prepare_study_datasets(spark, SMALL_DATA_DIR, output.root)
    expected = query_duckdb(profiling_sql.QUALITY_RULE_VIOLATIONS, SMALL_DATA_DIR)
    assert_same_rows(output.read_table("quality_rules"), expected)


def test_failing_attributions_are_stored(spark, output):
    failing_df = validation.validate_attributions(
        spark, SMALL_DATA_DIR, output.root
    ).where("NOT passed")
    assert not failing_df.isEmpty()
    assert_same_rows(output.read_table("failing_records"), failing_df)


def test_every_score_is_audited_or_quarantined_with_a_reason(spark, output):
    audited = fairness.audit_frame(spark, SMALL_DATA_DIR, output.root).toPandas()
    quarantined = output.read_table("quarantine").toPandas()
    assert len(quarantined) and quarantined["reason"].notna().all()
    scored_ids = load("risk_scores")["record_id"].to_pylist()
    assert sorted([*audited["record_id"], *quarantined["record_id"]]) == sorted(
        scored_ids
    )


def test_outreach_lists_are_partitioned_by_institution(spark, output):
    outreach_df = evaluation.institution_outreach_lists(
        spark, SMALL_DATA_DIR, output.root
    )
    expected = outreach_df.where("institution_id = 1").orderBy("risk_rank").toPandas()
    partition = pd.read_parquet(output.path("lists/institution_id=1"))
    assert len(partition) > 1 and partition.equals(
        expected.drop(columns="institution_id")
    )
