"""URL classification by explicit rules, falling back to logistic regression on character n-grams."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.llm.arrays import chunk_slices, mix64, segment_ids_from_sizes, sigmoid
from staycourse.shipping import ship_package

NGRAM_SIZES = (3, 4, 5)
FEATURE_BITS = 18

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule allows or blocks, not {self.verdict!r}")

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches the host and path."""
        in_domain = (host == self.host) | host.endswith(f".{self.host}")
        return in_domain & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights and intercept for hashed n-gram features."""

    weights: np.ndarray
    intercept: float

    def block_chance(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Return the probability that each URL should be blocked."""
        logits = np.full(len(hosts), self.intercept)
        for field, texts in enumerate((hosts, paths)):
            for chunk in chunk_slices(texts):
                rows, features, values = _hash_ngrams(texts[chunk], field)
                n_rows = chunk.stop - chunk.start
                logits[chunk] += np.bincount(
                    rows, values * self.weights[features], n_rows
                )
        return sigmoid(logits)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, 2)


def train_url_model(
    labelled_df: DataFrame, max_examples: int = 20_000, l2_penalty: float = 1e-4
) -> UrlModel:
    """Fit an L2-regularised logistic regression on the ``url`` and boolean ``blocked`` columns.

    At most ``max_examples`` distinct examples are sampled by hash. Rows with a null in either column
    are ignored. If there are no examples, the model blocks nothing.
    """
    examples = (
        labelled_df.filter("url IS NOT NULL AND blocked IS NOT NULL")
        .select(
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
            "blocked",
        )
        .distinct()
        .orderBy(F.xxhash64("host", "path"), "blocked")
        .limit(max_examples)
        .toArrow()
    )
    if not (n_rows := examples.num_rows):
        return UrlModel(np.zeros(2**FEATURE_BITS), -np.inf)
    labels = examples["blocked"].to_numpy().astype(float)
    ngrams = (_hash_ngrams(examples[field].combine_chunks(), field) for field in (0, 1))
    intercept_feature = np.arange(n_rows), np.full(n_rows, -1), np.ones(n_rows)
    rows, features, values = map(np.concatenate, zip(intercept_feature, *ngrams))
    active_features, features = np.unique(features, return_inverse=True)

    # Nesterov accelerated gradient descent. Squared row norms are about 3, so step size 1 is stable.
    coefs = lookahead = np.zeros(len(active_features))
    for step in range(_TRAINING_STEPS):
        errors = (
            sigmoid(np.bincount(rows, values * lookahead[features], n_rows)) - labels
        )
        gradient = (
            np.bincount(features, values * errors[rows]) / n_rows
            + l2_penalty * lookahead
        )
        coefs, prev_coefs = lookahead - gradient, coefs
        lookahead = coefs + step / (step + 3) * (coefs - prev_coefs)
    weights = np.zeros(2**FEATURE_BITS)
    weights[active_features[1:]] = coefs[1:]
    return UrlModel(weights, float(coefs[0]))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` columns.

    The matching rule with the longest combined host and path takes precedence, and block rules win
    ties. The model decides when no rule matches. Rules compile to a single expression, so use at
    most a few hundred. A ``url`` that is null or has no ``://`` gets an empty host and path.
    Rows are classified independently, with no shuffle.
    """
    ship_package(pages.sparkSession)
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def predict_proba(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.block_chance(hosts, paths))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    conditions = [
        (rule, rule.fits(F.col("host"), F.col("path"))) for rule in sorted_rules
    ]
    rule_names = [
        F.when(matches, rule.host + rule.path) for rule, matches in conditions
    ]
    rule_verdicts = [F.when(matches, rule.verdict) for rule, matches in conditions]
    model_verdict = F.when(F.col("block_score") >= threshold, "block").otherwise(
        "allow"
    )
    return (
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn("block_score", F.arrow_udf(predict_proba, "double")("host", "path"))
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )


def _hash_ngrams(
    texts: pa.Array, field: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hashed feature index and value of each n-gram, L2-normalised per text."""
    padded = [b"^%b$" % text.lower() for text in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b"".join(padded), np.uint8)
    row_ids = segment_ids_from_sizes(np.fromiter(map(len, padded), np.int64))
    ngrams = np.full(len(data), field + 1, np.uint64)
    rows = []
    features = []
    for width in range(1, min(max(NGRAM_SIZES), len(data)) + 1):
        ngrams = ngrams[: len(data) - width + 1] << 8 | data[width - 1 :]
        is_valid = (row_ids[: len(ngrams)] == row_ids[width - 1 :]) & (
            width in NGRAM_SIZES
        )
        rows.append(row_ids[: len(ngrams)][is_valid])
        features.append(mix64(ngrams[is_valid]) >> (64 - FEATURE_BITS))
    rows = np.concatenate(rows)
    features = np.concatenate(features).astype(np.int64)
    return rows, features, np.bincount(rows)[rows] ** -0.5
