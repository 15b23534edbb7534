"""Feature preprocessing for student records: imputation, one-hot encoding and robust scaling.

``TrainingCounts`` aggregates the training records into counts per input value and outcome in one
scan. All preprocessing is fitted from those counts, for any number of training sets at once, so
refitting per fold or cohort needs no additional scan. The result is an ``Encoder``, which holds a
few parameters per feature and applies them as plain column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import product, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staycourse.cluster import collect_at_most, materialize, run_concurrently
from staycourse.functions.arithmetic import sum_columns
from staycourse.functions.features import (
    NUMERIC_PREFIX,
    INFREQUENT_CATEGORY,
    one_hot_feature_name,
    format_code_label,
    lookup_value,
    outcome_index,
)
from staycourse.operators.frames import skew_join_with_key_counts
from staycourse.operators.quantiles import (
    interpolated_quantile_sql,
    cumulative_counts_near,
    value_at,
    value_counts,
)
from staycourse.operators.records import filter_labelled
from staycourse.schema import OUTCOMES, STUDENT_ROLES, ColumnRoles, require_columns
from staycourse.settings import FitSettings

# Maximum width of the dense feature matrix; raise ``FitSettings.min_category_rows`` to narrow it.
MAX_FEATURES = 30_000

CLASS_COUNTS = tuple(f"rows_{outcome.lower()}" for outcome in OUTCOMES)
SERIES = ("set_no", "column_name")

_MEDIAN = (
    f"({value_at('(known_total - 1) DIV 2')} + {value_at('known_total DIV 2')}) / 2"
)


class Feature(NamedTuple):
    """An encoded feature: the numeric input at ``input_no``, or its indicator for ``level``."""

    name: str
    column: str
    input_no: int
    level: int | None


@dataclass(frozen=True)
class CategoryCoding:
    """Fitted encoding for one categorical input.

    A value's level is its 1-based index in ``codes``, or 0 for any other value. ``names`` holds the
    feature name of each code, followed by that of level 0 if training had infrequent categories.
    """

    column: str
    fill: int
    codes: list[int]
    names: list[str]

    def filled_sql(self) -> str:
        """Return SQL that imputes nulls with the training mode."""
        return f"coalesce(`{self.column}`, {self.fill})"

    def encoded_sql(self) -> str:
        """Return SQL that maps the input to its level."""
        codes = ", ".join(map(str, self.codes))
        return (
            f"double(array_position(array({codes}), {self.filled_sql()}))"
            if codes
            else "0D"
        )

    def encoded(self, values: pa.Array) -> np.ndarray:
        """Apply the same encoding as ``encoded_sql`` to an Arrow array."""
        imputed = values.cast(pa.float64(), safe=False).fill_null(self.fill)
        return (
            pc.index_in(imputed, pa.array(self.codes, pa.float64()))
            .fill_null(-1)
            .to_numpy()
            + 1
        )

    def features_by_level(self) -> dict[int, str]:
        """Map each level to its one-hot feature name, omitting levels without a feature."""
        return dict(zip([*range(1, len(self.codes) + 1), 0], self.names))


@dataclass(frozen=True)
class NumericScaling:
    """Robust scaling for one numeric input, using its training median and interquartile range."""

    column: str
    median: float
    scale: float

    def filled_sql(self) -> str:
        """Return SQL that imputes nulls with the training median."""
        return f"coalesce(double(`{self.column}`), {_double_literal_sql(self.median)})"

    def encoded_sql(self) -> str:
        """Return SQL that subtracts the median and divides by the IQR; nulls become 0."""
        return f"coalesce((`{self.column}` - {_double_literal_sql(self.median)}) / {_double_literal_sql(self.scale)}, 0D)"

    def encoded(self, values: pa.Array) -> np.ndarray:
        """Apply the same encoding as ``encoded_sql`` to an Arrow array."""
        centred = pc.subtract(values.cast(pa.float64(), safe=False), self.median)
        return pc.divide(centred, self.scale).fill_null(0).to_numpy()

    def scaled(self, values: Iterable[float]) -> list[float]:
        """Apply robust scaling to raw input values."""
        return [(value - self.median) / self.scale for value in values]


@dataclass(frozen=True)
class Encoder:
    """Fitted preprocessing for all model inputs.

    Records are encoded compactly as ``inputs``, one number per model input. This is expanded to
    the full one-hot vector only where an algorithm needs it.
    """

    categories: list[CategoryCoding]
    numbers: list[NumericScaling]

    @classmethod
    def fit(cls, records: DataFrame, roles: ColumnRoles = STUDENT_ROLES) -> Encoder:
        """Fit an encoder on the labelled rows of ``records``."""
        return TrainingCounts(records, roles).encoders[0]

    @classmethod
    def from_document(cls, document: dict) -> Encoder:
        """Deserialize an encoder from the output of ``to_document``."""
        return cls(
            [CategoryCoding(**entry) for entry in document["categories"]],
            [NumericScaling(**entry) for entry in document["numbers"]],
        )

    def to_document(self) -> dict:
        """Return the fitted parameters and ordered feature names as a JSON-serializable dict."""
        return {
            "feature_names": [feature.name for feature in self.features],
            **asdict(self),
        }

    @property
    def codings(self) -> list[CategoryCoding | NumericScaling]:
        """The fitted encoding of each input, in the order of ``inputs``."""
        return [*self.categories, *self.numbers]

    @property
    def input_columns(self) -> list[str]:
        """The columns that the encoder reads."""
        return [coding.column for coding in self.codings]

    @cached_property
    def features(self) -> list[Feature]:
        """All encoded features, sorted by name in code-point order."""
        one_hot = [
            Feature(name, coding.column, input_index, level)
            for input_index, coding in enumerate(self.categories)
            for level, name in coding.features_by_level().items()
        ]
        scaled = [
            Feature(NUMERIC_PREFIX + scaling.column, scaling.column, input_index, None)
            for input_index, scaling in enumerate(
                self.numbers, start=len(self.categories)
            )
        ]
        return sorted(one_hot + scaled)

    def scaled(self, input_index: int, values: Iterable[float]) -> list[float]:
        """Scale raw values of a numeric input to match their encoding in ``inputs``."""
        return self.codings[input_index].scaled(values)

    def feature_column(self, name: str) -> Column:
        """Return a column, aliased to ``name``, that computes that feature from a raw record."""
        (feature,) = (
            candidate for candidate in self.features if candidate.name == name
        )
        value = self.codings[feature.input_no].encoded_sql()
        if feature.level is not None:
            value = f"double({value} = {feature.level})"
        return F.expr(value).alias(name)

    def encode(
        self, records: DataFrame, keep: Sequence[str] = ("record_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns and the ``inputs`` array. All input columns are required."""
        require_columns(records.columns, self.input_columns, "records to encode")
        inputs = ", ".join(coding.encoded_sql() for coding in self.codings)
        return records.select(*keep, F.expr(f"array({inputs})").alias("inputs"))

    def matrix(self, records: pa.RecordBatch) -> np.ndarray:
        """Encode an Arrow batch as a matrix whose rows match the ``inputs`` from ``encode``."""
        return np.array(
            [coding.encoded(records[coding.column]) for coding in self.codings], float
        ).T


@dataclass(frozen=True)
class RawInputs:
    """Passthrough encoder for models that read raw columns, including nulls."""

    input_columns: list[str]

    def scaled(self, input_index: int, values: Iterable[float]) -> list[float]:
        """Return the values unchanged, since raw inputs are not scaled."""
        return list(values)

    def encode(
        self, records: DataFrame, keep: Sequence[str] = ("record_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns and the ``inputs`` array. All input columns are required."""
        require_columns(records.columns, self.input_columns, "records to encode")
        inputs = ", ".join(f"double(`{name}`)" for name in self.input_columns)
        return records.select(*keep, F.expr(f"array({inputs})").alias("inputs"))


def feature_array(
    features: Sequence[Feature],
    centres: Iterable[float] = repeat(0.0),
    factors: Iterable[float] = repeat(1.0),
) -> Column:
    """Build an array of ``(value - centre) * factor`` per feature, with one-hot features first.

    Numeric features use a SQL lambda here and in ``linear_score``. That keeps the projection out of
    whole-stage code generation, where it would produce a method too large for the JVM to compile.
    """
    one_hot, numeric = [], []
    for feature, centre, factor in zip(features, centres, factors):
        if feature.level is None:
            numeric.append(
                f"({feature.input_no}, {_double_literal_sql(centre)}, {_double_literal_sql(factor)})"
            )
        else:
            on, off = (
                _double_literal_sql((value - centre) * factor) for value in (1, 0)
            )
            one_hot.append(
                f"IF(inputs[{feature.input_no}] = {feature.level}, {on}, {off})"
            )
    params_sql = _struct_array_sql(numeric, "input int, centre double, factor double")
    scaled = (
        f"transform({params_sql}, one -> (inputs[one.input] - one.centre) * one.factor)"
    )
    return F.expr(f"concat(array({', '.join(one_hot)}), {scaled})")


def linear_score(
    features: Sequence[Feature], weights: Sequence[float], intercept: float
) -> Column:
    """Return the weighted feature sum plus ``intercept``, using one lookup or product per input."""
    numeric, categorical = [], {}
    for feature, weight in zip(features, weights, strict=True):
        if feature.level is None:
            numeric.append(f"({feature.input_no}, {_double_literal_sql(weight)})")
        else:
            categorical.setdefault(feature.input_no, {})[feature.level] = weight
    params_sql = _struct_array_sql(numeric, "input int, weight double")
    add_product = "(sum, one) -> sum + inputs[one.input] * one.weight"
    terms = [f"reduce({params_sql}, {_double_literal_sql(intercept)}, {add_product})"]
    for input_index, level_weights in categorical.items():
        weights_sql = ", ".join(
            _double_literal_sql(level_weights.get(level, 0))
            for level in range(max(level_weights) + 1)
        )
        terms.append(
            f"coalesce(get(array({weights_sql}), int(inputs[{input_index}])), 0D)"
        )
    return F.expr(" + ".join(terms))


class TrainingCounts:
    """Counts of labelled records per training set, model input, value and outcome.

    By default all records form a single training set with index 0. If a ``part`` column is given,
    such as the fold, ``sets`` lists the values of that column that make up each training set.
    """

    def __init__(
        self,
        records: DataFrame,
        roles: ColumnRoles = STUDENT_ROLES,
        part: str | None = None,
        sets: Sequence[Collection[int]] = (),
    ) -> None:
        self.roles = roles
        self.set_count = len(sets) if part else 1
        self._min_category_rows = FitSettings.of(records.sparkSession).min_category_rows
        labelled = filter_labelled(records).withColumns(
            {"set_no": F.col(part) if part else F.lit(0), "label": outcome_index()}
        )
        class_aggs = [
            f"count_if(label = {i}) AS {name}" for i, name in enumerate(CLASS_COUNTS)
        ]
        counts = value_counts(labelled, roles.model_inputs, ["set_no"], class_aggs)
        if part:
            set_indices = [
                F.when(F.col("set_no").isin(*parts), i) for i, parts in enumerate(sets)
            ]
            counts = counts.withColumn(
                "set_no", F.explode(F.array_compact(F.array(*set_indices)))
            )
            counts = counts.groupBy(*SERIES, "value").agg(*sum_class_counts())
        self._counts = materialize(counts.withColumn("rows", sum_columns(CLASS_COUNTS)))

    def of_columns(self, columns: Sequence[str]) -> DataFrame:
        """Return the counts for ``columns``; missing values are counted under a null ``value``."""
        return self._counts.filter(F.col("column_name").isin(*columns))

    def vocabulary(self) -> DataFrame:
        """Return each categorical ``code`` after imputation, with counts and ``encoded_feature``."""
        counts = self.of_columns(self.roles.categorical)
        mode_sql = (
            "min_by(int(value), struct(-rows, value)) FILTER (WHERE value IS NOT NULL)"
        )
        fill_values = counts.groupBy(*SERIES).agg(F.expr(f"nvl({mode_sql}, 0) AS fill"))
        column = F.col("column_name")
        frequent = F.expr(f"training_rows >= {self._min_category_rows}")
        label = F.when(frequent, format_code_label(column, F.col("code"))).otherwise(
            INFREQUENT_CATEGORY
        )
        return (
            counts.join(F.broadcast(fill_values), list(SERIES))
            .groupBy(*SERIES, F.expr("nvl(int(value), fill) AS code"), "fill")
            .agg(F.expr("sum(rows) AS training_rows"), *sum_class_counts())
            .withColumns(
                {
                    "frequent": frequent,
                    "encoded_feature": one_hot_feature_name(column, label),
                }
            )
        )

    @cached_property
    def encoders(self) -> list[Encoder]:
        """The fitted encoder for each training set."""
        categories, numeric_stats = run_concurrently(
            self._counts.sparkSession, self._fit_categories, self._fit_numbers
        )
        return [
            Encoder(
                [
                    _build_category_coding(name, categories.get((i, name), []))
                    for name in self.roles.categorical
                ],
                [
                    _build_numeric_scaling(name, numeric_stats.get((i, name)))
                    for name in self.roles.numeric
                ],
            )
            for i in range(self.set_count)
        ]

    @cached_property
    def class_counts(self) -> list[list[int]]:
        """The number of records of each outcome in each training set."""
        per_set = self.of_columns(self.roles.model_inputs[:1]).groupBy("set_no")
        counts_by_set = {
            i: counts for i, *counts in per_set.sum(*CLASS_COUNTS).collect()
        }
        return [
            counts_by_set.get(i, [0] * len(OUTCOMES)) for i in range(self.set_count)
        ]

    def _fit_categories(self) -> dict[tuple, list[Row]]:
        if not self.roles.categorical:
            return {}
        frequent_code = F.when(F.col("frequent"), F.col("code")).alias("code")
        features = (
            self.vocabulary()
            .select(*SERIES, "fill", frequent_code, "encoded_feature")
            .distinct()
        )
        rows_by_key: dict[tuple, list[Row]] = {}
        limit_message = "one-hot features; raise min_category_rows"
        for row in collect_at_most(
            features, MAX_FEATURES * self.set_count, limit_message
        ):
            rows_by_key.setdefault((row.set_no, row.column_name), []).append(row)
        return rows_by_key

    def _fit_numbers(self) -> dict[tuple, Row]:
        if not self.roles.numeric:
            return {}
        counts = self.of_columns(self.roles.numeric).selectExpr(
            *SERIES,
            "value",
            "nvl2(value, rows, 0) AS known",
            "nvl2(value, 0, rows) AS missing",
        )
        total_rows = "known_total + missing_total"
        q1, q3 = (
            interpolated_quantile_sql(q, total_rows, _imputed_value_at)
            for q in (0.25, 0.75)
        )
        # Positions of the median and the quartiles, which may fall before or after imputed values.
        positions = ["0.5D * (known_total - 1)"]
        for q, offset in product((0.25, 0.75), ("0", "missing_total")):
            positions.append(f"{q}D * ({total_rows} - 1) - {offset}")
        cumulative = cumulative_counts_near(counts, positions, SERIES)
        statistics = cumulative.groupBy(*SERIES).agg(
            F.expr(f"{_MEDIAN} AS median"), F.expr(f"{q3} - {q1} AS spread")
        )
        return {(row.set_no, row.column_name): row for row in statistics.collect()}


def sum_class_counts() -> list[Column]:
    """Return aggregate expressions that sum each class count column, preserving its name."""
    return [F.expr(f"sum({name}) AS {name}") for name in CLASS_COUNTS]


def one_hot_encode_long(
    records: DataFrame, encoder: Encoder, vocabulary: DataFrame
) -> DataFrame:
    """Return the active one-hot feature and an ``unseen`` flag per record and categorical input.

    ``vocabulary`` is expected to be materialized. It holds every training code, so its size grows
    with the number of infrequent categories.
    """
    imputed = [
        f"{coding.filled_sql()} AS `{coding.column}`" for coding in encoder.categories
    ]
    join_keys = ["column_name", "code"]
    long_df = records.selectExpr("record_id", *imputed).unpivot(
        "record_id", None, *join_keys
    )
    lookup = vocabulary.select(*join_keys, "training_rows", "encoded_feature")
    fallbacks = {
        coding.column: coding.features_by_level().get(0)
        for coding in encoder.categories
    }
    return skew_join_with_key_counts(long_df, lookup, join_keys).select(
        "record_id",
        "column_name",
        F.coalesce("encoded_feature", lookup_value("column_name", fallbacks)).alias(
            "encoded_feature"
        ),
        F.isnull("training_rows").alias("unseen"),
    )


def _imputed_value_at(position: str) -> str:
    """Return SQL for ``value_at`` after median imputation, where nulls sort to the middle."""
    non_null_position = (
        f"CASE WHEN {position} < known_total DIV 2 THEN {position}"
        f" WHEN {position} >= known_total DIV 2 + missing_total THEN {position} - missing_total END"
    )
    return f"nvl({value_at(non_null_position)}, {_MEDIAN})"


def _build_category_coding(column: str, features: list[Row]) -> CategoryCoding:
    levels = sorted(
        features, key=lambda row: math.inf if row.code is None else row.code
    )
    return CategoryCoding(
        column,
        fill=levels[0].fill if levels else 0,
        codes=[row.code for row in levels if row.code is not None],
        names=[row.encoded_feature for row in levels],
    )


def _build_numeric_scaling(column: str, found: Row | None) -> NumericScaling:
    if found is None or found.median is None:
        return NumericScaling(column, 0.0, 1.0)
    return NumericScaling(column, found.median, found.spread or 1.0)


def _struct_array_sql(rows: Sequence[str], fields: str) -> str:
    return f"CAST(array({', '.join(rows)}) AS array<struct<{fields}>>)"


def _double_literal_sql(number: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return f"({float(number)!r}D)" if math.isfinite(number) else f"double('{number}')"
