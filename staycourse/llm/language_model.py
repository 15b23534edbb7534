"""Train a maximum-entropy language model on a corpus and use it to score texts.

Texts are split on ASCII whitespace, with only A to Z lowercased and an end-of-text token appended.
Counts for all tokens are stored in a table. The most frequent tokens form the output vocabulary,
which is broadcast. All other tokens, seen or unseen, share one extra output class whose probability
is split by their smoothed counts, looked up by joining with the table. Probabilities therefore sum
to 1 for any vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.cluster import materialize, get_parallelism, get_shuffle_partitions
from staycourse.llm.arrays import (
    offsets_from_sizes,
    to_binary_array,
    chunk_slices,
    lists,
    record,
    segment_sums,
)
from staycourse.llm.maxent import CHOICES, MaxEnt
from staycourse.llm.tasks import prepare_text_tasks, make_text_udf, unique_column_name
from staycourse.llm.words import LOWER_CASE, Words

SMOOTHING = 0.5

# Larger chunks have more repeated words and amortise the cost of indexing the vocabulary per chunk.
_CHUNK_BYTES = 2**22
_MAX_OUTPUT_TOKEN_LENGTH = 64
# The weights scale with corpus size from 6 MB to 50 MB, capped so each task can hold two copies.
_TOKENS_PER_ROW = 128
_LEAST_HASH_BITS, _MOST_HASH_BITS = 15, 18
# Each training task emits one update, split into blocks that are summed in parallel. A core gets
# multiple tasks only if each has at least _TASK_TOKENS tokens, to amortise the cost of its update.
_TASKS_PER_CORE = 8
_TASK_TOKENS = 2**25
_UPDATE_BLOCKS = 256
_UPDATE_SCHEMA = "block int, numbers binary"
_SCORE_SCHEMA = "n_tokens bigint, base_score double, score double, rare array<binary>"


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens in lexicographic order, plus totals over all training tokens."""

    tokens: pa.BinaryArray
    counts: np.ndarray
    total: int
    distinct: int

    @property
    def masses(self) -> np.ndarray:
        """Smoothed count per token, plus a final entry for all rare tokens and one unknown token."""
        num_rare = self.distinct + 1 - len(self.counts)
        rare_mass = self.total - self.counts.sum() + SMOOTHING * num_rare
        return np.append(self.counts + SMOOTHING, rare_mass)

    def number(self, tokens: pa.BinaryArray) -> np.ndarray:
        """Map tokens to indices into ``masses``; out-of-vocabulary tokens get the last index."""
        return pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with the materialized ``(token, count)`` table of all training tokens."""

    vocabulary: Vocabulary
    maxent: MaxEnt
    counts: DataFrame


def train_language_model(
    docs: DataFrame,
    outputs: int = 2**18,
    levels: int = 2,
    hash_bits: int | None = None,
    epochs: int = 1,
) -> LanguageModel:
    """Train a language model on all tokens in ``text``, treating null text as empty.

    The ``outputs`` most frequent tokens are predicted from context with a hierarchical softmax.
    The top ``levels`` of the hierarchy group tokens lexicographically, and the rest by frequency.
    Each feature type has ``2 ** hash_bits`` weight rows, which by default scales with corpus size.
    In each epoch, every task runs gradient descent on its own partition, and the updates are
    merged, weighted by how often each task visited each weight row. The weights therefore depend
    slightly on the input partitioning, but the token counts do not.
    """
    prepare_text_tasks(docs.sparkSession)
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_tokens, "token binary, count bigint")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.expr("sum(count) AS count"))
    )
    vocabulary = _build_vocabulary(counts, outputs)
    if hash_bits is None:
        target_bits = (vocabulary.total // _TOKENS_PER_ROW).bit_length() - 1
        hash_bits = min(max(target_bits, _LEAST_HASH_BITS), _MOST_HASH_BITS)
    maxent = MaxEnt.untrained(vocabulary.masses, levels, hash_bits)
    for _ in range(epochs):
        maxent = maxent.updated(_compute_epoch_update(texts, vocabulary, maxent))
    return LanguageModel(vocabulary, maxent, counts)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``base_score`` and ``score`` are log10 probabilities of the whole text under the smoothed
    unigram baseline and the trained model, respectively. ``n_known`` counts the tokens seen in
    training. A null or empty text consists of only the end-of-text token. Rows are scored
    independently, and existing columns with these names are overwritten. A model trained on no
    rows treats every token as unknown and scores 0.
    """
    spark = docs.sparkSession
    vocabulary = model.vocabulary
    broadcast_model = spark.sparkContext.broadcast((vocabulary, model.maxent))

    def score_batch(texts: pa.Array) -> pa.Array:
        return _score_outputs(*broadcast_model.value, texts)

    row_id_col, scores_col, rare_col = (
        unique_column_name(docs, name) for name in ("row", "scored", "rare")
    )
    partial_scores = docs.withColumn(
        scores_col,
        make_text_udf(spark, score_batch, _SCORE_SCHEMA, _CHUNK_BYTES)("text"),
    )
    partial_scores = materialize(
        partial_scores.drop("text").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )

    conditional_prob = (F.coalesce("count", F.lit(0)) + SMOOTHING) / float(
        vocabulary.masses[-1]
    )
    rare_agg = F.struct(
        F.sum(F.log10(conditional_prob)).alias("score"),
        F.expr("count_if(count IS NULL) AS new"),
    )
    rare_tokens = partial_scores.select(
        row_id_col, F.explode(F.col(scores_col)["rare"]).alias("token")
    )
    rare_sums = (
        rare_tokens.join(model.counts, "token", "left")
        .groupBy(row_id_col)
        .agg(rare_agg.alias(rare_col))
    )

    scores = F.col(scores_col)
    rare_score, num_unseen = (
        F.coalesce(F.col(rare_col)[name], F.lit(0)) for name in ("score", "new")
    )
    output_columns = {
        "n_tokens": scores["n_tokens"],
        "n_known": scores["n_tokens"] - num_unseen,
        "base_score": scores["base_score"] + rare_score,
        "score": scores["score"] + rare_score,
    }
    return (
        partial_scores.join(rare_sums, row_id_col, "left")
        .withColumns(output_columns)
        .drop(row_id_col, scores_col, rare_col)
    )


def _tokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a flat token array and per-text token counts. An empty token ends each text."""
    words = Words.of(texts, LOWER_CASE)
    lengths = np.insert(words.ends - words.starts, words.bounds[1:], 0)
    return (
        to_binary_array(words.letters(), offsets_from_sizes(lengths)),
        words.counts + 1,
    )


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from (
            batch["text"][chunk] for chunk in chunk_slices(batch["text"], _CHUNK_BYTES)
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_chunks(batches):
        yield pa.record_batch(
            _tokenize(texts)[0].value_counts().flatten(), ["token", "count"]
        )


def _build_vocabulary(counts: DataFrame, max_size: int) -> Vocabulary:
    """Build a vocabulary from the most frequent tokens within the length limit.

    Uses the lowest frequency cutoff that keeps at most ``max_size`` tokens.
    """
    is_short = F.length("token") <= _MAX_OUTPUT_TOKEN_LENGTH
    # Safe to collect: there are fewer than sqrt(2 * total tokens) distinct counts.
    histogram = (
        counts.groupBy("count").agg(F.count("*"), F.count_if(is_short)).toArrow()
    )
    histogram = histogram.sort_by([("count", "descending")])
    frequencies, num_tokens, num_short = (
        column.to_numpy() for column in histogram.columns
    )
    cutoff = frequencies[np.cumsum(num_short) > max_size].max(initial=0)
    top_tokens = (
        counts.filter(is_short & (F.col("count") > int(cutoff)))
        .toArrow()
        .sort_by("token")
    )
    tokens = top_tokens["token"].combine_chunks()
    token_counts = top_tokens["count"].to_numpy()
    return Vocabulary(
        tokens, token_counts, int(frequencies @ num_tokens), int(num_tokens.sum())
    )


def _compute_epoch_update(
    texts: DataFrame, vocabulary: Vocabulary, maxent: MaxEnt
) -> np.ndarray:
    """Train each partition for one epoch from the same initial weights and sum the updates."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast((vocabulary, maxent))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, initial_model = broadcast_model.value
        local_model = replace(initial_model, weights=initial_model.weights.copy())
        visit_counts = np.zeros(len(local_model.weights), int)
        for tokens, sizes in map(_tokenize, _iter_text_chunks(batches)):
            local_model.descend(vocab.number(tokens), sizes, visit_counts)
        if visit_counts.any():
            for block_id, rows in enumerate(
                np.array_split(np.arange(len(visit_counts)), _UPDATE_BLOCKS)
            ):
                yield _to_update_batch(
                    {
                        block_id: local_model.evidence_against(
                            initial_model, visit_counts, rows
                        )
                    }
                )

    num_cores = get_parallelism(texts)
    tasks_per_core = min(
        max(1, vocabulary.total // (num_cores * _TASK_TOKENS)), _TASKS_PER_CORE
    )
    updates = texts.coalesce(tasks_per_core * num_cores).mapInArrow(
        train_partition, _UPDATE_SCHEMA
    )
    block_sums = updates.repartition(get_shuffle_partitions(texts), "block").mapInArrow(
        _sum_blocks, _UPDATE_SCHEMA
    )
    update_bytes = b"".join(
        block_sums.toArrow().sort_by("block")["numbers"].to_pylist()
    )
    broadcast_model.destroy()
    shape = len(maxent.weights), CHOICES + 1
    return (
        np.frombuffer(update_bytes, np.float32).reshape(shape)
        if update_bytes
        else np.zeros(shape)
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_sums = {}
    for batch in batches:
        for block_id, payload in zip(batch["block"].to_pylist(), batch["numbers"]):
            block_sums[block_id] = block_sums.get(
                block_id, np.zeros(1)
            ) + np.frombuffer(payload.as_buffer(), "f4")
    yield _to_update_batch(block_sums)


def _to_update_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    payloads = pa.array(
        [block.astype("f4").tobytes() for block in blocks.values()], pa.binary()
    )
    return pa.record_batch(
        {"block": pa.array(list(blocks), pa.int32()), "numbers": payloads}
    )


def _score_outputs(
    vocabulary: Vocabulary, maxent: MaxEnt, texts: pa.Array
) -> pa.StructArray:
    """Compute unigram and model scores with rare tokens as one class, and list the rare tokens."""
    tokens, sizes = _tokenize(texts)
    token_ids = vocabulary.number(tokens)
    offsets = offsets_from_sizes(sizes)
    masses = vocabulary.masses
    rare_indices = np.flatnonzero(token_ids == len(vocabulary.tokens))
    return record(
        n_tokens=sizes,
        base_score=segment_sums(np.log10(masses / masses.sum())[token_ids], offsets),
        score=segment_sums(maxent.log10_chances(token_ids, sizes), offsets),
        rare=lists(tokens.take(rare_indices), np.searchsorted(rare_indices, offsets)),
    )
