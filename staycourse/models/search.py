"""Hyperparameter grid and cross-validation for the candidate models."""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse import policy
from staycourse.cluster import repartition_if_small, map_concurrently, materialize
from staycourse.models.boosting import BoostingLearner
from staycourse.models.forest import UNLIMITED_DEPTH, Forest
from staycourse.models.linear import Logistic, Prior
from staycourse.models.risk_model import Learner, RiskModel
from staycourse.models.training_set import build_training_sets
from staycourse.operators.frames import compute_fingerprint, union_all
from staycourse.operators.information import information_ranking, selected_names
from staycourse.operators.sampling import with_folds
from staycourse.schema import STUDENT_ROLES
from staycourse.sources.outputs import OutputFolder
from staycourse.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Candidate:
    """A model family with one set of hyperparameters and optional feature selection."""

    model_name: str
    settings: dict
    learner: Learner
    selects_features: bool = False

    @property
    def params(self) -> str:
        """The hyperparameters as JSON with sorted keys."""
        return json.dumps(self.settings, sort_keys=True)


def candidate_grid() -> list[Candidate]:
    """Return the baseline plus 14 configs of four families, with and without feature selection."""
    configs = [
        *[("Logistic Regression", {"C": c}, Logistic(c)) for c in (0.1, 1.0, 10.0)],
        *[
            (
                "Decision Tree",
                {"max_depth": depth},
                Forest.single_tree(depth or UNLIMITED_DEPTH),
            )
            for depth in (4, 8, None)
        ],
        *[
            ("Random Forest", params, Forest(**params))
            for params in _expand_param_grid(
                min_leaf=(2, 5), max_features=("sqrt", 0.5)
            )
        ],
        *[
            ("Histogram Gradient Boosting", params, BoostingLearner(**params))
            for params in _expand_param_grid(
                learning_rate=(0.05, 0.1), max_leaves=(15, 31)
            )
        ],
    ]
    return [
        Candidate(policy.BASELINE_MODEL, {"strategy": "prior"}, Prior()),
        *[
            Candidate(name, params | {"k": k}, learner, selects_features=k != "all")
            for (name, params, learner), k in product(
                configs, (policy.NUM_SELECTED_FEATURES, "all")
            )
        ],
    ]


class CrossValidation:
    """Stratified k-fold cross-validation of candidate models.

    Imputation, encoding, scaling, feature selection and class weights are all fitted without the
    held-out fold. They are computed once per fold and shared by the candidates.
    """

    def __init__(
        self,
        records: DataFrame,
        candidates: Sequence[Candidate],
        folds: int = policy.NUM_FOLDS,
    ) -> None:
        required_cols = ["record_id", "outcome", "fold", *STUDENT_ROLES.model_inputs]
        self.records = materialize(with_folds(records, folds).select(*required_cols))
        self.candidates = list(candidates)
        self._folds = folds
        # Training set f holds out fold f. The last set includes all folds, for the final refit.
        train_folds = [set(range(folds)) - {holdout} for holdout in range(folds + 1)]
        self._sets, counts = build_training_sets(self.records, "fold", train_folds)
        self.size = self._sets[folds].size
        needs_selection = any(candidate.selects_features for candidate in candidates)
        self._selected = (
            selected_names(information_ranking(counts)) if needs_selection else {}
        )
        self._encoded: dict[int, DataFrame] = {}
        self._encoding = [threading.Lock() for _ in range(folds)]

    def out_of_fold_scores(self, folder: OutputFolder) -> DataFrame:
        """Return every candidate's out-of-fold probabilities for every record.

        Scores are checkpointed per candidate group and fold, keyed by the data fingerprint and
        settings. A restart reuses completed checkpoints, but never those from different data.
        """
        spark = self.records.sparkSession
        checkpoints = folder.child(compute_fingerprint(self.records))
        finished = set(checkpoints.finished_tables())

        def fit_and_score(job: tuple[list[Candidate], int]) -> str:
            candidates, fold = job
            config_hash = hashlib.sha256(
                f"{candidates} {self._sets[fold].settings}".encode()
            ).hexdigest()
            table_name = f"{config_hash[:16]}-fold{fold}-of{self._folds}"
            if table_name not in finished:
                checkpoints.write_table(table_name, self._score_fold(candidates, fold))
            return checkpoints.path(table_name)

        paths = map_concurrently(
            spark, fit_and_score, product(self._teams(), range(self._folds))
        )
        return spark.read.schema(SCHEMAS["cv_scores"]).parquet(*paths)

    def refit(self, candidate: Candidate) -> RiskModel:
        """Fit a candidate on all folds together."""
        return self._fit([candidate], self._folds)[0]

    def _teams(self) -> list[list[Candidate]]:
        """Group candidates that can share passes over the data, largest group first."""
        groups: dict[object, list[Candidate]] = {}
        for index, candidate in enumerate(self.candidates):
            group_key = (
                type(candidate.learner) if candidate.learner.shares_passes else index
            )
            groups.setdefault(group_key, []).append(candidate)
        return sorted(groups.values(), key=len, reverse=True)

    def _fit(self, candidates: Sequence[Candidate], set_index: int) -> list[RiskModel]:
        selected = self._selected.get(set_index)
        fit_specs = [
            (c.learner, selected if c.selects_features else None) for c in candidates
        ]
        return RiskModel.fit_all(self._sets[set_index], fit_specs)

    def _unseen(self, fold: int) -> DataFrame:
        """Return the held-out fold, encoded and materialized once for all candidates."""
        with self._encoding[fold]:
            if fold not in self._encoded:
                training_set = self._sets[fold]
                holdout_df = self.records.filter(f"fold = {fold}")
                encoded_df = training_set.encoder.encode(
                    holdout_df, ["record_id", "outcome", "fold"]
                )
                self._encoded[fold] = materialize(
                    repartition_if_small(encoded_df, self.size - training_set.size)
                )
        return self._encoded[fold]

    def _score_fold(self, candidates: Sequence[Candidate], fold: int) -> DataFrame:
        holdout_df = self._unseen(fold)
        return union_all(
            model.predictor.predict(holdout_df, model.features)
            .drop("dropout_score")
            .withColumns(
                {
                    "model_name": F.lit(candidate.model_name),
                    "params": F.lit(candidate.params),
                }
            )
            for candidate, model in zip(candidates, self._fit(candidates, fold))
        )


def _expand_param_grid(**param_grid: Sequence) -> list[dict]:
    return [dict(zip(param_grid, values)) for values in product(*param_grid.values())]
