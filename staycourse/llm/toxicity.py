"""Compression-based toxicity classification using two zstandard dictionaries.

Each window of a text is compressed with one dictionary trained on toxic text and another trained on
non-toxic text. A window is flagged if the first saves a calibrated number of bytes over the second.
The document score combines the flags across the whole text with those in its densest span.

Toxic text differs from non-toxic text in only a few words, and random variation between two
general-purpose dictionaries would outweigh that signal. Each dictionary therefore keeps only the
discriminative words for its class. Words are encoded as an eight-byte word hash plus an eight-byte
stem hash, which prevents accidental substring matches but still matches unseen forms of known insults.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.cluster import broadcast_if_small, materialize
from staycourse.llm.arrays import (
    offsets_from_sizes,
    chunk_slices,
    lists,
    mix64,
    concat_ranges,
    segment_sums,
    sigmoid,
)
from staycourse.llm.tasks import make_text_udf, unique_column_name
from staycourse.llm.words import ALPHANUMERIC, Words

WINDOW_WORDS = 16
STEM_BYTES = 5
# Maximum number of words and stems per dictionary.
DICTIONARY_WORDS = 8192
FOLDS = 5

# Minimum class frequency ratio and log-likelihood ratio (in nats) for a word to be discriminative.
_LIFT = 15
_CALIBRATION_FEATURES = 8
# Zero padding keeps every window compressible, so zstandard never falls back to a raw block.
_MARGIN_CODES = 4


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def savings(self, texts: pa.Array) -> pa.ListArray:
        """Return the bytes saved by the toxic dictionary for each window of each text."""
        words = Words.of(texts, ALPHANUMERIC)
        offsets = offsets_from_sizes(-(-words.counts // WINDOW_WORDS))
        codes = np.zeros((offsets[-1] * WINDOW_WORDS, 2), np.int64)
        codes[concat_ranges(offsets[:-1] * WINDOW_WORDS, words.counts)] = _encode_words(
            words
        )
        pad_width = [(0, 0), (_MARGIN_CODES, _MARGIN_CODES)]
        padded = np.pad(codes.reshape(-1, 2 * WINDOW_WORDS), pad_width)
        windows = padded.view(f"V{padded.shape[1] * 8}").ravel().tolist()
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(_make_compressor(content).compress, windows)), np.int16
            )
            for content in (self.ordinary, self.toxic)
        )
        return lists(ordinary_sizes - toxic_sizes, offsets)


@dataclass(frozen=True)
class WindowRule:
    """The minimum byte saving that flags a window, and the resulting flag rate per class."""

    least_saving: int
    toxic_rate: float
    ordinary_rate: float

    def evidence(self, savings: pa.ListArray) -> np.ndarray:
        """Return the arcsinh-scaled log-likelihood ratio that each text is toxic.

        Combines two hypotheses: the whole text is toxic, or a single span is. The best span's ratio
        is penalised for the number of possible spans.
        """
        flagged_llr = math.log(self.toxic_rate / self.ordinary_rate)
        unflagged_llr = math.log((1 - self.toxic_rate) / (1 - self.ordinary_rate))
        llrs = np.where(
            savings.flatten().to_numpy() >= self.least_saving,
            flagged_llr,
            unflagged_llr,
        )
        window_counts = pc.list_value_length(savings).to_numpy()
        max_span_llr = np.zeros(len(savings))
        for i, (start, end) in enumerate(
            pairwise(offsets_from_sizes(window_counts).tolist())
        ):
            prefix_sums = np.cumsum(llrs[start:end])
            running_min = np.minimum.accumulate(np.minimum(prefix_sums, 0))
            max_span_llr[i] = (prefix_sums - running_min).max(initial=0)
        total_llr = segment_sums(llrs, offsets_from_sizes(window_counts))
        return np.arcsinh(
            np.logaddexp(total_llr, max_span_llr - 2 * np.log1p(window_counts))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the calibration that maps their byte savings to a probability."""

    dictionaries: Dictionaries
    rule: WindowRule
    # Logistic calibration coefficients, applied to the evidence score.
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        evidence = self.rule.evidence(self.dictionaries.savings(texts))
        return pa.array(sigmoid(self.slope * evidence + self.intercept))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, per_label: int = 20_000
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 0 or 1.

    At most ``per_label`` texts per label are sampled by hash. Exact duplicates and most
    near-duplicates are removed. Thresholds are calibrated on out-of-fold savings. Null ids and
    labels are ignored, and an id with conflicting labels is treated as toxic. If there are no toxic
    examples, every score is below 0.5.
    """
    examples, weights = _sample_examples(docs, labels, per_label)
    counts = _WordCounts(examples)
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        [counts.dictionaries(leave_out=fold) for fold in range(FOLDS)]
    )

    def compute_out_of_fold_savings(texts: pa.Array, fold: int) -> dict:
        return {"savings": broadcast_dictionaries.value[fold].savings(texts)}

    savings_df = materialize(
        _map_folds(examples, compute_out_of_fold_savings, "savings array<smallint>")
    )
    rule = _fit_window_rule(savings_df)
    return ToxicityModel(
        counts.dictionaries(), rule, *_fit_calibration(savings_df, rule, weights)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the document-level probability that ``text`` is toxic.

    Null and empty texts have no windows, so they receive the baseline score for no evidence.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_proba(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.probabilities(texts)

    return docs.withColumn(
        output_col, make_text_udf(docs.sparkSession, predict_proba, "double")("text")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _encode_words(words: Words) -> np.ndarray:
    """Return a (word hash, stem hash) pair for each word."""
    stems = replace(words, ends=np.minimum(words.ends, words.starts + STEM_BYTES))
    return mix64(np.column_stack([words.hashes(), ~stems.hashes()])).view(np.int64)


@functools.lru_cache(maxsize=2 * (FOLDS + 1))
def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # The fast strategy with a target length disables literal compression, so only matches save bytes.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        window_log=18,
        hash_log=18,
        min_match=5,
        target_length=1,
    )
    padded = b"\x01" * 8 + content + b"\x01" * 16
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a deduplicated training sample and the inverse sampling rate of each label."""
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic")
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.expr("max(toxic) AS toxic"))
    )
    label_counts = dict(doc_labels.groupBy("toxic").count().collect())

    def sample_per_label(df: DataFrame, key: str) -> DataFrame:
        ordinary_df, toxic_df = (
            df.filter(F.col("toxic") == label).orderBy(F.xxhash64(key)).limit(per_label)
            for label in (0, 1)
        )
        return broadcast_if_small(ordinary_df.union(toxic_df), 2 * per_label)

    minhash_udf = make_text_udf(docs.sparkSession, _min_shingle_hash, "bigint")
    labelled_df = docs.select("doc_id", "text").join(
        sample_per_label(doc_labels, "doc_id"), "doc_id"
    )
    deduped_df = materialize(
        labelled_df.withColumn("family", minhash_udf("text"))
        .groupBy("toxic", "family")
        .agg(F.expr("min(text) AS text"))
    )
    # Sample again, because one id can map to any number of texts.
    sample_df = deduped_df.join(
        sample_per_label(deduped_df.drop("text"), "family"), ["toxic", "family"]
    )
    examples = sample_df.selectExpr(
        "toxic", f"int(pmod(family, {FOLDS})) AS fold", "text"
    )
    return examples, np.array(
        [max(1, label_counts.get(label, 0) / per_label) for label in (0, 1)]
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    hashes, offsets = Words.of(texts, ALPHANUMERIC).shingles(5)
    groups = np.split(hashes.view(np.int64), offsets[1:-1])
    return pa.array(
        [group.min() if len(group) else 0 for group in groups[: len(texts)]], pa.int64()
    )


def _map_folds(
    examples: DataFrame, func: Callable[[pa.Array, int], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to text chunks grouped by fold and label, appending ``fold`` and ``toxic``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = batch["fold"].to_numpy() * 2 + batch["toxic"].to_numpy()
            for key in np.unique(group_keys):
                texts, (fold, toxic) = batch["text"].filter(group_keys == key), divmod(
                    key, 2
                )
                for chunk in chunk_slices(texts):
                    result = pa.record_batch(func(texts[chunk], fold))
                    result = result.append_column(
                        "fold", pa.array(np.full(len(result), fold))
                    )
                    yield result.append_column(
                        "toxic", pa.array(np.full(len(result), toxic))
                    )

    return examples.mapInArrow(process_batches, f"{schema}, fold int, toxic int")


class _WordCounts:
    """Document frequencies of the most discriminative words, by label and fold.

    A stem is counted once for each distinct word that shares it. Words that repeatedly have the same
    neighbours are treated as boilerplate and excluded, regardless of label.
    """

    def __init__(self, examples: DataFrame) -> None:
        def count_doc_frequencies(texts: pa.Array, _: int) -> dict:
            words = Words.of(texts, ALPHANUMERIC)
            codes = _encode_words(words)
            spans = pairwise(words.bounds)
            context_hashes = mix64(
                (np.roll(codes[:, 0], 1) - np.roll(codes[:, 0], -1)).view(np.uint64)
            )
            first_by_doc = [
                start + np.unique(codes[start:end, 0], return_index=True)[1]
                for start, end in spans
            ]
            first_indices = np.concatenate(first_by_doc)
            distinct, inverse = np.unique(
                codes[first_indices].ravel(), return_inverse=True
            )
            contexts = np.zeros(len(distinct), np.uint64)
            np.bitwise_or.at(
                contexts, inverse, (1 << (context_hashes[first_indices] & 63)).repeat(2)
            )
            return {
                "code": distinct,
                "texts": np.bincount(inverse),
                "contexts": contexts.view("i8"),
            }

        groups = [(toxic, fold) for toxic in (0, 1) for fold in range(FOLDS)]
        count_cols = [f"texts_{toxic}_{fold}" for toxic, fold in groups]
        sum_exprs = [
            f"sum(if(toxic = {toxic} AND fold = {fold}, texts, 0))"
            for toxic, fold in groups
        ]
        partial_counts = _map_folds(
            examples,
            count_doc_frequencies,
            "code bigint, texts bigint, contexts bigint",
        )
        per_word = partial_counts.groupBy("code").agg(
            *map(F.expr, [*sum_exprs, "bit_count(bit_or(contexts))"])
        )
        counts = materialize(per_word.toDF("code", *count_cols, "contexts"))
        totals = counts.groupBy().sum(*count_cols).first()
        self._totals = np.reshape([total or 0 for total in totals], (2, FOLDS))

        def select_candidates(label: int) -> DataFrame:
            cols_by_label = count_cols[:FOLDS], count_cols[FOLDS:]
            label_freq, other_freq = (
                F.expr(" + ".join(cols_by_label[n])) for n in (label, 1 - label)
            )
            odds = (self._totals[label].sum() + 1) / (self._totals[1 - label].sum() + 1)
            # Halve the lift threshold to retain words that only qualify when a fold is held out.
            candidates = counts.filter(
                label_freq >= other_freq * float(odds * _LIFT / 2)
            )
            candidates = candidates.filter(
                2 * F.col("contexts") > F.least(label_freq, F.lit(16))
            ).drop("contexts")
            return candidates.orderBy(label_freq.desc(), "code").limit(
                4 * DICTIONARY_WORDS
            )

        self._candidates = [select_candidates(label).toArrow() for label in (0, 1)]

    def dictionaries(self, leave_out: int | None = None) -> Dictionaries:
        """Build a dictionary of discriminative words per class, optionally holding out one fold."""
        fold_mask = np.arange(FOLDS) != leave_out
        return Dictionaries(
            toxic=self._content(1, fold_mask), ordinary=self._content(0, fold_mask)
        )

    def _content(self, label: int, fold_mask: np.ndarray) -> bytes:
        codes, *counts = (
            column.to_numpy() for column in self._candidates[label].columns
        )
        doc_freqs = np.reshape(counts, (2, FOLDS, len(codes)))[:, fold_mask].sum(axis=1)
        priors = self._totals[:, fold_mask].sum(axis=1, keepdims=True) + 1.0
        priors /= priors.sum()
        observed_to_expected = np.maximum(doc_freqs, 1) / (
            np.maximum(doc_freqs.sum(axis=0), 1) * priors
        )
        llrs = (doc_freqs * np.log(observed_to_expected)).sum(axis=0)
        rates = doc_freqs / priors
        selected = np.flatnonzero(
            (llrs >= _CALIBRATION_FEATURES) & (rates[label] >= _LIFT * rates[1 - label])
        )
        # Put the highest-scoring words last so they are not overwritten in zstandard's hash table.
        ranked = selected[np.argsort(llrs[selected], kind="stable")]
        return codes[ranked[-DICTIONARY_WORDS:]].tobytes()


def _fit_window_rule(savings_df: DataFrame) -> WindowRule:
    """Select the savings threshold that best separates the flag rates of the two classes."""
    histogram_df = (
        savings_df.select("toxic", F.explode("savings")).groupBy("toxic", "col").count()
    )
    counts = Counter(
        {(toxic, saving): count for toxic, saving, count in histogram_df.collect()}
    )

    def flag_rate(label: int, threshold: int) -> float:
        class_counts = {
            saving: count for (toxic, saving), count in counts.items() if toxic == label
        }
        n_flagged = sum(
            count for saving, count in class_counts.items() if saving >= threshold
        )
        return (n_flagged + 0.5) / (sum(class_counts.values()) + 1)

    rules = (
        WindowRule(n, flag_rate(1, n), flag_rate(0, n))
        for n in range(1, 8 * WINDOW_WORDS)
    )
    return max(
        rules,
        key=lambda rule: math.sqrt(rule.toxic_rate) - math.sqrt(rule.ordinary_rate),
    )


def _fit_calibration(
    savings_df: DataFrame, rule: WindowRule, label_weights: np.ndarray
) -> np.ndarray:
    """Fit a regularised logistic regression of labels on evidence scores using Newton's method."""

    def compute_evidence(savings: pa.Array) -> pa.Array:
        return pa.array(rule.evidence(savings))

    sample = savings_df.select(
        "toxic", F.arrow_udf(compute_evidence, "double")("savings")
    ).toArrow()
    labels = sample[0].to_numpy()
    inputs = np.vander(sample[1].to_numpy(), 2)
    weights = label_weights[labels]
    # Prior: more evidence raises the score, and a text with no evidence is non-toxic.
    prior, l2_penalty = np.array([1.0, -2.0]), 0.5
    coefs = prior.copy()
    for _ in range(100):
        probs = sigmoid(inputs @ coefs)
        gradient = inputs.T @ (weights * (probs - labels)) + l2_penalty * (
            coefs - prior
        )
        hessian = (
            inputs.T * weights * probs * (1 - probs)
        ) @ inputs + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, 2 * np.abs(step).max())
    return coefs
