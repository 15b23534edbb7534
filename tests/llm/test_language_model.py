import random

import numpy as np
import pytest

from staycourse.llm.language_model import score_texts, train_language_model
from staycourse.llm.maxent import MaxEnt
from staycourse.operators.frames import create_literal_df
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    documents,
    make_random_words,
    with_clashing_columns,
)


@pytest.mark.parametrize("words", [1, 2, 17, 700])
def test_next_word_distribution_is_normalised_before_and_after_training(words):
    rng = np.random.default_rng(1)
    frequencies = 1 / np.arange(1, words + 1)
    model = MaxEnt.untrained(frequencies, levels=3, hash_bits=10)

    def predict_probs():
        ngrams = np.column_stack([np.zeros((words, 3), int), np.arange(words)])
        return 10 ** model.log10_chances(ngrams.ravel(), np.full(words, 4))[3::4]

    assert np.allclose(predict_probs(), frequencies / frequencies.sum(), rtol=1e-5)
    tokens = np.append(rng.choice(words, 5000), np.zeros(50_000, int))
    model.descend(tokens, np.array([len(tokens)]), np.zeros(len(model.weights), int))
    assert (
        predict_probs().sum() == pytest.approx(1, abs=1e-5) and predict_probs()[0] > 0.9
    )


def test_learns_word_order_and_non_adjacent_context(spark):
    def make_bracketed_text(seed, shift=0):
        rng = random.Random(seed)
        bracket_ids = [rng.randrange(6) for _ in range(30)]
        return " ".join(
            f"open{n} w{rng.randrange(500)} close{(n + shift) % 6}" for n in bracket_ids
        )

    model = train_language_model(
        documents(spark, map(make_bracketed_text, range(300))), epochs=2
    )
    valid_text = make_bracketed_text(-1000)
    test_texts = [
        valid_text,
        make_bracketed_text(-1000, shift=1),
        " ".join(reversed(valid_text.split())),
    ]
    valid, mismatched, reverse = sorted(
        score_texts(documents(spark, test_texts), model).collect()
    )
    assert valid.score > valid.base_score + 30 and valid.score > mismatched.score + 20
    assert reverse.score < reverse.base_score == pytest.approx(valid.base_score)


def test_counts_are_independent_of_broadcast_vocabulary_size(spark):
    texts = [" ".join(make_random_words(60, n, vocabulary=900)) for n in range(40)]
    edge_cases = [
        None,
        "",
        " \n",
        "x" * 200_000,
        "x" * 200_000 + " É é E e",
        "long " * 300_000,
    ]
    rows = [*enumerate(texts + edge_cases), (None, "no id"), (0, texts[0])]
    docs_df = with_clashing_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), "score", "row", "token"
    )
    small_vocab_scores, full_vocab_scores = (
        score_texts(
            docs_df, train_language_model(docs_df.filter("doc_id % 2 = 1"), vocab_size)
        ).toArrow()
        for vocab_size in (5, 10_000)
    )
    assert (
        small_vocab_scores.num_rows == len(rows)
        and np.isfinite(small_vocab_scores["score"]).all()
    )
    assert_same_rows(
        small_vocab_scores.drop_columns("score"),
        full_vocab_scores.drop_columns("score"),
    )
    counts_by_id = {
        row["doc_id"]: (row["n_tokens"], row["n_known"])
        for row in small_vocab_scores.to_pylist()
    }
    assert [counts_by_id[n] for n in range(40, 45)] == [
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 2),
        (6, 2),
    ]


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    docs_df = documents(spark, ["some words"])
    model = train_language_model(docs_df.limit(0))
    assert score_texts(docs_df, model).collect() == [(0, 3, 0, 0.0, 0.0)]
    assert score_texts(docs_df.limit(0), model).isEmpty()


def test_context_distinguishes_lexicographically_adjacent_words(spark):
    # Synthetic texts: each key is always followed by its own value, and all are equally frequent.
    pairs = [f"key{n:04} value{n:04}" for n in range(2000)]
    texts = [
        " ".join(random.Random(seed).sample(pairs, len(pairs))) for seed in range(30)
    ]
    model = train_language_model(documents(spark, texts))
    test_texts = [
        f"key{n:04} value{n + shift:04}" for n in range(1000, 1020) for shift in (0, 1)
    ]
    scored = sorted(score_texts(documents(spark, test_texts), model).collect())
    for matched, mismatched in zip(scored[::2], scored[1::2]):
        assert matched.base_score == pytest.approx(mismatched.base_score)
    assert np.median(-np.diff([row.score for row in scored])[::2]) > 0.5


@pytest.mark.parametrize("levels", [0, 2])
def test_word_and_class_indices_are_unique(levels):
    model = MaxEnt.untrained(1 / np.arange(1, 100_001) ** 1.5, levels, hash_bits=4)
    assert len({*model.word_places, *model.class_places}) == 100_000 + len(
        model.class_places
    )
