"""Training sets and the data representations used for model fitting."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.features import outcome_index
from staycourse.operators.encoding import Encoder, Feature, TrainingCounts
from staycourse.operators.matrices import matrix_from_arrow
from staycourse.operators.parts import StoredParts
from staycourse.operators.records import filter_labelled
from staycourse.operators.sampling import stratified_sample
from staycourse.schema import OUTCOMES
from staycourse.settings import FitSettings
from staycourse.shipping import ship_package


class TreeSample(NamedTuple):
    """Binned training sample for tree models. A cell is the bin for one distinct input value.

    Cells are indexed by input, then by ascending value.
    """

    # Per record.
    cells: np.ndarray
    label: np.ndarray
    # Per cell.
    input: np.ndarray
    value: np.ndarray
    is_code: np.ndarray

    @classmethod
    def of(
        cls, inputs: np.ndarray, label: np.ndarray, num_categorical: int
    ) -> TreeSample:
        """Build a sample from encoded records, sorted by value for a deterministic row order."""
        order = np.lexsort([label, *inputs.T])
        values, ranks = zip(
            *(np.unique(col[order], return_inverse=True) for col in inputs.T)
        )
        sizes = np.array(list(map(len, values)))
        cells = np.column_stack(ranks) + (sizes.cumsum() - sizes)
        input_idx = np.arange(len(sizes)).repeat(sizes)
        downcast = cells.astype(np.min_scalar_type(sizes.sum()))
        return cls(
            downcast,
            label[order],
            input_idx,
            np.concatenate(values),
            input_idx < num_categorical,
        )

    def cell_features(self, features: Sequence[Feature]) -> np.ndarray:
        """Map each cell to its feature index, or to ``len(features)`` if no feature matches."""
        feature_indices = np.full(len(self.input), len(features))
        for feature_idx, feature in enumerate(features):
            cells = slice(
                *self.input.searchsorted([feature.input_no, feature.input_no + 1])
            )
            selector = (
                slice(None)
                if feature.level is None
                else self.value[cells] == feature.level
            )
            feature_indices[cells][selector] = feature_idx
        return feature_indices


class TrainingSet:
    """Labelled records and their fitted preprocessing.

    ``counts`` may come from a scan shared by several sets, with ``set_no`` as this set's index.
    Those sets also share their stored inputs and outcomes; ``batches`` returns this set's portion.
    """

    def __init__(
        self,
        records: DataFrame,
        counts: TrainingCounts | None = None,
        set_no: int = 0,
        batches: Callable[[], DataFrame] | None = None,
    ) -> None:
        counts = counts or TrainingCounts(records)
        self.records = filter_labelled(records).withColumn("label", outcome_index())
        self.batches = batches
        self.settings = FitSettings.of(records.sparkSession)
        self.encoder: Encoder = counts.encoders[set_no]
        self.class_counts = np.array(counts.class_counts[set_no])
        self._sample: Broadcast | None = None
        self._sampling = threading.Lock()

    @property
    def size(self) -> int:
        """The number of records."""
        return int(self.class_counts.sum())

    @property
    def class_weights(self) -> np.ndarray:
        """Balanced class weights: each outcome's total weight is a third of the record count."""
        if np.count_nonzero(self.class_counts) < 2:
            raise ValueError("a model needs training records of at least two outcomes")
        return self.size / (len(OUTCOMES) * np.maximum(self.class_counts, 1))

    @property
    def tree_sample(self) -> Broadcast[TreeSample]:
        """A sample of up to ``max_fitting_rows`` records, broadcast once and reused by all fits."""
        with self._sampling:
            self._sample = self._sample or self._draw_sample()
        return self._sample

    def _draw_sample(self) -> Broadcast[TreeSample]:
        spark = self.records.sparkSession
        ship_package(spark)
        encoded = self.encoder.encode(self.records, ["record_id", "outcome", "label"])
        sampled = stratified_sample(
            encoded, self.class_counts, self.settings.max_fitting_rows
        )
        table = sampled.select("inputs", "label").toArrow()
        inputs = matrix_from_arrow(table["inputs"])
        label = table["label"].to_numpy()
        sample = TreeSample.of(inputs, label, len(self.encoder.categories))
        return spark.sparkContext.broadcast(sample)


def build_training_sets(
    records: DataFrame,
    part_col: str,
    part_sets: Sequence[Collection[int]],
    stored_parts: StoredParts | None = None,
) -> tuple[list[TrainingSet], TrainingCounts]:
    """Build one training set per collection of parts, fitting preprocessing separately on each.

    The sets share the labelled records' outcomes and inputs. Pass ``stored_parts`` if these are
    already stored.
    """
    counts = TrainingCounts(records, part=part_col, sets=part_sets)
    if stored_parts is None:
        labelled = filter_labelled(records).select(
            part_col, "outcome", *counts.roles.model_inputs
        )
        stored_parts = StoredParts(
            labelled, part_col, max(map(sum, counts.class_counts))
        )

    def build_training_set(set_no: int, parts: Collection[int]) -> TrainingSet:
        subset = records.filter(F.col(part_col).isin(*parts))
        return TrainingSet(subset, counts, set_no, partial(stored_parts.batches, parts))

    return [
        build_training_set(set_no, parts) for set_no, parts in enumerate(part_sets)
    ], counts
