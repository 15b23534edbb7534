"""A fitted model with its preprocessing, and the bundle that packages it for release."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.functions.decisions import thresholded_prediction
from staycourse.models.predictors import Predictor, TreePredictor, load_predictor
from staycourse.models.training_set import TrainingSet
from staycourse.operators import response
from staycourse.operators.encoding import Encoder, Feature, RawInputs
from staycourse.operators.frames import create_literal_df
from staycourse.operators.records import with_derived_inputs
from staycourse.schema import OUTCOMES, STUDENT_ROLES, SchemaError
from staycourse.sources.outputs import OutputFolder


class Learner(Protocol):
    """A model family with its hyperparameters.

    If ``shares_passes`` is true, fitting several models together takes no more passes over the
    data than fitting one.
    """

    shares_passes: ClassVar[bool]

    @staticmethod
    def fit_all(
        training_set: TrainingSet,
        fit_specs: Sequence[tuple[Learner, Sequence[Feature]]],
    ) -> Sequence[Predictor]: ...


@dataclass(frozen=True)
class RiskModel:
    """Scores and explains student records, which must already include the derived columns."""

    encoder: Encoder | RawInputs
    features: Sequence[Feature]
    predictor: Predictor

    @classmethod
    def fit(
        cls,
        learner: Learner,
        training_set: TrainingSet,
        feature_names: Sequence[str] | None = None,
    ) -> RiskModel:
        """Fit on all encoded features, or only on ``feature_names`` if given."""
        return cls.fit_all(training_set, [(learner, feature_names)])[0]

    @classmethod
    def fit_all(
        cls,
        training_set: TrainingSet,
        fit_specs: Sequence[tuple[Learner, Sequence[str] | None]],
    ) -> list[RiskModel]:
        """Fit several learners of one family on the same records, each with its own features."""
        (learner_cls,) = {type(learner) for learner, _ in fit_specs}
        resolved_specs = [
            (learner, _select_features(training_set.encoder, names))
            for learner, names in fit_specs
        ]
        fitted = zip(resolved_specs, learner_cls.fit_all(training_set, resolved_specs))
        return [
            cls(training_set.encoder, features, predictor)
            for (_, features), predictor in fitted
        ]

    @classmethod
    def load(cls, folder: OutputFolder) -> RiskModel:
        """Load a saved model, rejecting it if it uses audit-only or future columns."""
        metadata = folder.read_json("model.json")
        encoder = Encoder.from_document(metadata["preprocessing"])
        STUDENT_ROLES.require_model_inputs(encoder.input_columns)
        features = _select_features(encoder, metadata["features"])
        return cls(encoder, features, load_predictor(folder, metadata["predictor"]))

    def save(self, folder: OutputFolder) -> RiskModel:
        """Save the model with its preprocessing and return the reloaded model."""
        metadata = {
            "features": [feature.name for feature in self.features],
            "preprocessing": self.encoder.to_document(),
            "predictor": self.predictor.save(folder),
        }
        folder.write_json("model.json", metadata)
        return RiskModel.load(folder)

    @property
    def columns_used(self) -> list[str]:
        """The input columns that the features are derived from."""
        return sorted({feature.column for feature in self.features})

    def score(
        self, df: DataFrame, keep_cols: Sequence[str] = ("record_id",)
    ) -> DataFrame:
        """Return ``keep_cols`` (which must be a unique key), probabilities and ``dropout_score``."""
        return self.predictor.predict(self.encoder.encode(df, keep_cols), self.features)

    def responses(self, df: DataFrame, grids: response.Grids) -> DataFrame:
        """Score every record at each grid value, varying one numeric input at a time.

        Tree models evaluate all grid points in one pass; other models score every variant.
        """
        predictor, encoder = self.predictor, self.encoder
        if not isinstance(predictor, TreePredictor):
            return self.score(
                response.build_grid_variants(df, grids),
                ["record_id", *response.GRID_POINT_COLUMNS],
            )
        indexed_grids = zip(map(encoder.input_columns.index, grids), grids.values())
        scaled_grids = {
            i: np.array(encoder.scaled(i, grid)) for i, grid in indexed_grids
        }
        totals_df = predictor.trees.varied_outputs(encoder.encode(df), scaled_grids)
        point_totals = F.slice(
            "totals", F.col("point_no") * len(OUTCOMES) + 1, len(OUTCOMES)
        )
        points_df = response.expand_over_grid(totals_df, grids).withColumn(
            "totals", point_totals
        )
        return predictor.from_totals(points_df.drop("point_no"))

    def explain(self, df: DataFrame) -> DataFrame:
        """Return SHAP values for the dropout score, with one row per record and feature."""
        encoded_df = self.encoder.encode(df).withColumn("seen", F.col("inputs"))
        feature_lookup_df = create_literal_df(
            df.sparkSession,
            [(position, *feature) for position, feature in enumerate(self.features)],
            "position int, encoded_feature string, original_feature string, input int, level int",
        )
        return (
            self.predictor.explain(encoded_df, self.features)
            .select("*", F.posexplode_outer("totals").alias("position", "shap_value"))
            .join(F.broadcast(feature_lookup_df), "position")
            .selectExpr(
                "record_id",
                "encoded_feature",
                "original_feature",
                "IF(level IS NULL, seen[input], double(seen[input] = level)) AS feature_value",
                "shap_value",
                "element_at(totals, -1) AS expected_value",
            )
        )


@dataclass(frozen=True)
class ModelBundle:
    """Everything needed to turn raw records into alerts, without any training data."""

    model: RiskModel
    model_name: str
    alert_threshold: float = policy.ALERT_THRESHOLD
    capacity_share: float = policy.CAPACITY_PCT / 100

    @classmethod
    def load(cls, folder: OutputFolder) -> ModelBundle:
        """Load a bundle, rejecting it if it has mismatched outcomes or forbidden inputs."""
        metadata = folder.read_json("bundle.json")
        STUDENT_ROLES.require_model_inputs(metadata.pop("input_columns"))
        if tuple(metadata.pop("outcomes")) != OUTCOMES:
            raise SchemaError(
                f"the bundle at {folder.root} does not predict {OUTCOMES}"
            )
        return cls(RiskModel.load(folder), **metadata)

    def save(self, folder: OutputFolder) -> ModelBundle:
        """Save the bundle and return the reloaded copy."""
        self.model.save(folder)
        metadata = {
            "model_name": self.model_name,
            "outcomes": OUTCOMES,
            "input_columns": self.model.encoder.input_columns,
            "alert_threshold": self.alert_threshold,
            "capacity_share": self.capacity_share,
        }
        folder.write_json("bundle.json", metadata)
        return ModelBundle.load(folder)

    def score(
        self, raw_df: DataFrame, keep_cols: Sequence[str] = ("record_id",)
    ) -> DataFrame:
        """Return probabilities and the thresholded prediction for raw records."""
        scores_df = self.model.score(with_derived_inputs(raw_df), keep_cols).drop(
            "dropout_score"
        )
        return scores_df.select(
            "*",
            F.lit(self.alert_threshold).alias("alert_threshold"),
            thresholded_prediction(self.alert_threshold).alias(
                "thresholded_prediction"
            ),
        )


def _select_features(encoder: Encoder, names: Sequence[str] | None) -> list[Feature]:
    selected = None if names is None else set(names)
    return [
        feature
        for feature in encoder.features
        if selected is None or feature.name in selected
    ]
