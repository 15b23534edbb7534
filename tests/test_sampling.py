import numpy as np
import pandas as pd
import pytest

from staycourse.operators.frames import create_literal_df
from staycourse.operators.sampling import sample_records, with_folds, with_split
from staycourse.plans.preparation import stratified_folds, stratified_split
from staycourse.schema import OUTCOMES
from tests.helpers import MEDIUM_DATA_DIR, assert_same_rows, load

SIZES = [(0, 0, 0), (1, 0, 2), (3, 7, 4), (101, 53, 222)]


def records(spark, sizes):
    outcomes = [*np.repeat(OUTCOMES, sizes).tolist(), None, "dropout"]
    rows = [(-40 + 3 * idx, outcome) for idx, outcome in enumerate(outcomes)]
    return create_literal_df(spark, rows, "record_id bigint, outcome string")


@pytest.mark.parametrize("sizes", SIZES)
def test_split_sizes_are_exact(spark, sizes):
    split = with_split(records(spark, sizes)).toPandas()
    test_outcomes = split[split["split"] == "test"]["outcome"]
    assert len(split) == sum(sizes)
    assert [(test_outcomes == name).sum() for name in OUTCOMES] == [
        round(n / 5) for n in sizes
    ]


@pytest.mark.parametrize("sizes", SIZES)
def test_folds_are_balanced_per_outcome_and_overall(spark, sizes):
    folds = with_folds(records(spark, sizes)).toPandas()
    assert len(folds) == sum(sizes)
    for subset in [folds, *(group for _, group in folds.groupby("outcome"))]:
        counts = np.bincount(subset["fold"], minlength=5)
        assert len(counts) == 5 and np.ptp(counts) <= 1


@pytest.mark.parametrize(
    "draw", [with_split, with_folds, lambda df: sample_records(df, 9)]
)
def test_sampling_is_independent_of_row_order_and_partitioning(spark, draw):
    df = records(spark, SIZES[-1])
    assert_same_rows(draw(df), draw(df.orderBy(df.record_id.desc()).repartition(5)))


def test_different_seed_produces_different_split(spark):
    df = records(spark, SIZES[-1])
    assert with_split(df).exceptAll(with_split(df, seed=1)).count() > 0


@pytest.mark.parametrize(
    ("job", "column", "parts"),
    [(stratified_split, "split", ["test"]), (stratified_folds, "fold", range(5))],
)
def test_splits_and_folds_are_independent_of_ids_and_attributes(
    spark, job, column, parts
):
    assignments = (
        job(spark, MEDIUM_DATA_DIR)
        .toPandas()
        .merge(load("students", MEDIUM_DATA_DIR).to_pandas())
    )
    assignments["tenth"] = pd.qcut(assignments["record_id"], 10, labels=False)
    for attribute in ("institution_id", "cohort_year", "course", "tenth"):
        for _, group in assignments.groupby(attribute):
            fractions = [(group[column] == part).mean() for part in parts]
            assert len(group) < 200 or np.allclose(
                fractions, 0.2, atol=2.5 / len(group) ** 0.5
            )
