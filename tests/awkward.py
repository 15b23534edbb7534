"""The small test tables with synthetic edge cases injected."""

import numpy as np
import pandas as pd
import pyarrow as pa

from staycourse.schema import PREDICTORS, PROBABILITY_COLUMNS, SOURCE_COLUMNS
from tests.helpers import load


def make_edge_case_tables() -> dict:
    rng = np.random.default_rng(7)

    def load_shuffled(name: str) -> pd.DataFrame:
        return (
            load(name).to_pandas().sample(frac=1, random_state=1).reset_index(drop=True)
        )

    def sample_mask(pdf: pd.DataFrame, fraction: float) -> np.ndarray:
        return rng.random(len(pdf)) < fraction

    students = load_shuffled("students")
    holdout = load_shuffled("holdout_students")
    for records in (students, holdout):
        for column in PREDICTORS:
            records.loc[sample_mask(records, 0.05), column] = None
    duplicate_mask = sample_mask(students, 1 / 3)
    for column in SOURCE_COLUMNS[:-1]:
        students.loc[duplicate_mask, column] = students[column].iloc[0]
    students.loc[sample_mask(students, 1 / 3), "institution_id"] = 1
    students.loc[sample_mask(students, 0.6), "previous_grade"] = None
    students.loc[sample_mask(students, 0.01), "outcome"] = "\t "
    students[["gdp", "father_qualification"]] = np.nan
    students["inflation_rate"] = 0.1
    holdout["sem1_credited"] = np.nan

    scores = load_shuffled("risk_scores")
    scores.loc[sample_mask(scores, 1 / 3), list(PROBABILITY_COLUMNS)] = [
        0.23,
        0.385,
        0.385,
    ]
    scores.loc[sample_mask(scores, 0.02), list(PROBABILITY_COLUMNS)] = 0.0
    scores.loc[sample_mask(scores, 0.02), "p_enrolled"] = np.inf
    risk_table = pa.Table.from_pandas(
        scores, load("risk_scores").schema, preserve_index=False
    )
    p_dropout_with_nans = np.where(
        sample_mask(scores, 0.02), np.nan, scores["p_dropout"]
    )
    risk_table = risk_table.set_column(2, "p_dropout", pa.array(p_dropout_with_nans))

    cv_scores = load_shuffled("cv_scores")
    cv_scores.loc[cv_scores["fold"] == 4, "outcome"] = "Graduate"
    cv_scores[list(PROBABILITY_COLUMNS)] = cv_scores[list(PROBABILITY_COLUMNS)].round(2)
    cv_scores.loc[cv_scores["params"].str.contains("max_depth"), "p_graduate"] = None

    attributions = load_shuffled("attributions")
    attributions["shap_value"] = attributions["shap_value"].round(2)
    attributions.loc[
        attributions["record_id"] == attributions["record_id"][0], "shap_value"
    ] = None
    attributions.loc[
        attributions["encoded_feature"] == "numeric__gdp", "feature_value"
    ] = None

    updates = load_shuffled("student_updates")
    events = load_shuffled("score_events")
    updates.loc[updates["update_id"] % 3 == 0, "record_id"] = students["record_id"][0]
    events.loc[events["event_id"] % 3 == 0, "record_id"] = events["record_id"][0]

    return {
        "students": students,
        "holdout_students": holdout,
        "risk_scores": risk_table,
        "cv_scores": pd.concat([cv_scores, cv_scores.head(300)]),
        "attributions": attributions,
        "student_updates": pd.concat([updates, updates.head(60)]),
        "score_events": pd.concat([events, events.head(200)]),
    }
