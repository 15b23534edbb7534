"""Encoded records as NumPy matrices, for the tasks that do linear algebra on them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staycourse.operators.encoding import Feature

# Categorical inputs are taken together while their levels occur in at most so many combinations.
_MAX_GROUP_PATTERNS = 128


def matrix_from_arrow(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix; null becomes NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column with one array per row."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int, enough_bytes: float = np.inf
) -> Iterator[pa.RecordBatch]:
    """The batches joined until they have so many rows or bytes, for work that is dear per batch."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if (
            sum(map(len, waiting)) >= rows
            or sum(one.nbytes for one in waiting) >= enough_bytes
        ):
            joined, waiting = pa.concat_batches(waiting), []
            yield joined
    if any(map(len, waiting)):
        yield pa.concat_batches(waiting)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Log probabilities from one line of scores per outcome, without overflow."""
    shifted = scores - scores.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


class DictionaryEncodedArray(NamedTuple):
    """Numbers as their distinct ``values`` and, in as few bytes as will do, the place of each."""

    values: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, numbers: np.ndarray) -> DictionaryEncodedArray:
        """Pack some numbers; nothing is rounded."""
        coded = pa.array(numbers).dictionary_encode()
        values = coded.dictionary.to_numpy()
        return cls(
            values, coded.indices.to_numpy().astype(np.min_scalar_type(len(values)))
        )

    def unpacked(self) -> np.ndarray:
        """The numbers as they were."""
        return self.values.take(self.places)


class _OneHotGroup(NamedTuple):
    """Some one-hot features, each record's ``kind``, and which of the features each kind sets."""

    lines: np.ndarray
    kind: np.ndarray
    sets: np.ndarray

    @property
    def kinds(self) -> int:
        return self.sets.shape[1]


class DesignMatrix:
    """The features of some rows of ``inputs``, and a last feature that is always 1.

    The one-hot features are never spelt out. A record sets at most one of each input, so a sum over
    records is a sum per level, and a record costs the same however many levels there are.
    ``weights`` have a column per record, and each of their lines gives one result.
    """

    def __init__(self, inputs: np.ndarray, features: Sequence[Feature]) -> None:
        columns = np.ascontiguousarray(inputs.T)
        numeric = [
            line for line, feature in enumerate(features) if feature.level is None
        ]
        self._records = len(inputs)
        self._width = len(features) + 1
        self._numeric = np.array([*numeric, len(features)])
        self._packed_numbers = [
            DictionaryEncodedArray.of(columns[features[line].input_no])
            for line in numeric
        ]
        self._packed_groups = list(_build_one_hot_groups(columns, features))

    def scores(self, coefficients: np.ndarray) -> np.ndarray:
        """Every record's weighted sum of its features, for each line of coefficients."""
        scores = coefficients[:, self._numeric] @ self._numbers
        for group in self._groups:
            scores += (coefficients[:, group.lines] @ group.sets).take(
                group.kind, axis=1
            )
        return scores

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each feature."""
        sums = np.empty((len(weights), self._width))
        sums[:, self._numeric] = weights @ self._numbers.T
        for group in self._groups:
            sums[:, group.lines] = (
                _weighted_bincount(group.kind, weights, group.kinds) @ group.sets.T
            )
        return sums

    def totals(self) -> np.ndarray:
        """The plain sum of each feature."""
        return self.sums(np.ones((1, self._records)))[0]

    def products(self, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of the product of every two features."""
        half = np.zeros((len(weights), self._width, self._width))
        numeric = self._numeric
        among_numbers = [
            (self._numbers * line) @ self._numbers.T / 2 for line in weights
        ]
        half[:, numeric[:, None], numeric] = among_numbers
        by_record = self._numbers.T.copy()
        for lines, kind, sets in self._packed_groups:
            by_kind = _sum_by_pattern(kind, weights, by_record)
            half[:, lines[:, None], numeric] = sets @ by_kind
            half[:, lines[:, None], lines] = sets * by_kind[:, None, :, -1] @ sets.T / 2
        for one, other in combinations(self._groups, 2):
            both = _weighted_bincount(
                one.kind * other.kinds + other.kind, weights, one.kinds * other.kinds
            )
            crossed = both.reshape(-1, one.kinds, other.kinds)
            half[:, one.lines[:, None], other.lines] = one.sets @ crossed @ other.sets.T
        return half + half.swapaxes(1, 2)

    @cached_property
    def _numbers(self) -> np.ndarray:
        return np.array(
            [*(one.unpacked() for one in self._packed_numbers), np.ones(self._records)]
        )

    @cached_property
    def _groups(self) -> list[_OneHotGroup]:
        return [
            _OneHotGroup(lines, kind.astype(np.intp), sets.astype(float))
            for lines, kind, sets in self._packed_groups
        ]


def _build_one_hot_groups(
    columns: np.ndarray, features: Sequence[Feature]
) -> Iterator[_OneHotGroup]:
    one_hot = {
        line: feature
        for line, feature in enumerate(features)
        if feature.level is not None
    }
    levels = {
        no: DictionaryEncodedArray.of(columns[no])
        for no in {one.input_no for one in one_hot.values()}
    }
    joined: list[tuple[list[int], DictionaryEncodedArray]] = []
    for no, own in sorted(
        levels.items(), key=lambda item: (len(item[1].values), item[0])
    ):
        if joined:
            members, kinds = joined[-1]
            both = DictionaryEncodedArray.of(
                kinds.places.astype(np.intp) * len(own.values) + own.places
            )
            if len(both.values) <= _MAX_GROUP_PATTERNS:
                joined[-1] = [*members, no], both
                continue
        joined.append(([no], own))
    for members, kinds in joined:
        example = np.empty(len(kinds.values), np.intp)
        example[kinds.places] = np.arange(len(kinds.places))
        own = {line: one for line, one in one_hot.items() if one.input_no in members}
        sets = [
            columns[one.input_no].take(example) == one.level for one in own.values()
        ]
        yield _OneHotGroup(np.array(list(own)), kinds.places, np.array(sets))


def _sum_by_pattern(
    kind: np.ndarray, weights: np.ndarray, by_record: np.ndarray
) -> np.ndarray:
    """Per line of weights and kind, the weighted sums of the records' numbers."""
    order = kind.argsort(kind="stable")
    ends = np.bincount(kind).cumsum()
    members = (order[begin:end] for begin, end in pairwise([0, *ends.tolist()]))
    return np.stack(
        [weights.take(own, 1) @ by_record.take(own, 0) for own in members], axis=1
    )


def _weighted_bincount(cells: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(cells, line, size) for line in weights])
