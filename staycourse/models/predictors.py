"""Prediction, explanation and persistence for fitted models that take encoded records.

``predict`` replaces ``inputs`` with the three probabilities and ``dropout_score``, the quantity
that SHAP values sum to: the probability for a forest, otherwise the logit before the softmax.
``explain`` replaces it with ``totals``: one SHAP value per feature, followed by the expected score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.functions.arithmetic import softmax
from staycourse.models.ensembles import BroadcastTrees, TreeTable, load_trees
from staycourse.operators.encoding import Feature, feature_array, linear_score
from staycourse.schema import OUTCOMES, PROBABILITY_COLUMNS
from staycourse.sources.outputs import OutputFolder


@dataclass(frozen=True)
class PriorPredictor:
    """Predicts the training set's class priors for every record."""

    shares: list[float]

    def predict(self, encoded_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
        priors = [F.lit(prior) for prior in self.shares]
        return _with_score_columns(encoded_df, priors, priors[0]).drop("inputs")

    def explain(self, encoded_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
        totals = F.array_append(
            F.array_repeat(F.lit(0.0), len(features)), self.shares[0]
        )
        return encoded_df.withColumn("totals", totals).drop("inputs")

    def save(self, folder: OutputFolder) -> dict:
        return {"kind": "prior", "fitted": asdict(self)}


@dataclass(frozen=True)
class LinearPredictor:
    """Predicts probabilities as the softmax of one linear score per outcome."""

    coefficients: list[list[float]]
    intercepts: list[float]
    feature_means: list[float]
    iterations: int
    converged: bool

    @property
    def expected_score(self) -> float:
        """The mean dropout score of the training records."""
        return self.intercepts[0] + float(
            np.dot(self.coefficients[0], self.feature_means)
        )

    def predict(self, encoded_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
        logits = {
            f"_score_{outcome}": linear_score(features, weights, intercept)
            for outcome, weights, intercept in zip(
                OUTCOMES, self.coefficients, self.intercepts
            )
        }
        logit_cols = [F.col(name) for name in logits]
        scored_df = _with_score_columns(
            encoded_df.withColumns(logits), softmax(logit_cols), logit_cols[0]
        )
        return scored_df.drop("inputs", *logits)

    def explain(self, encoded_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
        shap_values = feature_array(features, self.feature_means, self.coefficients[0])
        totals = F.array_append(shap_values, self.expected_score)
        return encoded_df.withColumn("totals", totals).drop("inputs")

    def save(self, folder: OutputFolder) -> dict:
        return {"kind": "linear", "fitted": asdict(self)}


@dataclass(frozen=True)
class TreePredictor:
    """Averages probabilities over ``averaged`` trees or, if unset, applies softmax to the sum."""

    trees: BroadcastTrees | TreeTable
    averaged: int | None = None

    def predict(self, encoded_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
        return self.from_totals(self.trees.outputs(encoded_df))

    def from_totals(self, df: DataFrame) -> DataFrame:
        """Replace ``totals``, the summed tree outputs, with the score columns."""
        scores = [
            F.col("totals")[index] / (self.averaged or 1)
            for index in range(len(OUTCOMES))
        ]
        probabilities = scores if self.averaged else softmax(scores)
        return _with_score_columns(df, probabilities, scores[0]).drop("totals")

    def explain(self, encoded_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
        players = {
            (feature.input_no, feature.level): i for i, feature in enumerate(features)
        }
        scaled = F.transform("totals", lambda value: value / (self.averaged or 1))
        return self.trees.contributions(encoded_df, players).withColumn(
            "totals", scaled
        )

    def save(self, folder: OutputFolder) -> dict:
        return {"kind": "trees", "averaged": self.averaged, **self.trees.save(folder)}


Predictor = PriorPredictor | LinearPredictor | TreePredictor


def load_predictor(folder: OutputFolder, metadata: dict) -> Predictor:
    """Load a predictor from the metadata returned by its ``save`` method."""
    if metadata["kind"] == "trees":
        return TreePredictor(load_trees(folder, metadata), metadata["averaged"])
    predictor_classes = {"prior": PriorPredictor, "linear": LinearPredictor}
    return predictor_classes[metadata["kind"]](**metadata["fitted"])


def _with_score_columns(
    df: DataFrame, probabilities: Sequence[Column], dropout_score: Column
) -> DataFrame:
    probability_cols = dict(zip(PROBABILITY_COLUMNS, probabilities))
    return df.withColumns(probability_cols | {"dropout_score": dropout_score})
