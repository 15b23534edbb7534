import random

import numpy as np
import pyarrow as pa
import pytest

from staycourse.llm import jobs
from staycourse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from staycourse.operators.frames import create_literal_df
from tests.helpers import DATA_ROOT, load, pairwise_roc_auc
from tests.llm.helpers import documents, make_random_words, with_clashing_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic placeholders for toxic and polite words.
TOXIC_WORDS = ["grumblewort", "snarf", "blatherskite", "zork"]
POLITE_WORDS = ["kindly", "gladly"]


def make_random_text(seed, injected_words=(), size=120):
    words = make_random_words(size, seed, vocabulary=400)
    rng = random.Random(seed)
    for index in rng.sample(range(size), 4) if injected_words else ():
        words[index] = rng.choice(injected_words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    is_toxic = [n % 5 == 0 for n in range(600)]
    texts = [
        make_random_text(n, TOXIC_WORDS if is_toxic[n] else POLITE_WORDS * (n % 2))
        for n in range(600)
    ]
    # A third of the rows duplicate one toxic text; its neutral words must not be learned as toxic.
    texts, is_toxic = (
        texts + [texts[0] + " copied filler"] * 300,
        is_toxic + [True] * 300,
    )
    labels = [
        *enumerate(map(int, is_toxic)),
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (900, 0),
    ]
    labels = create_literal_df(spark, labels, LABEL_SCHEMA)
    return train_toxicity(documents(spark, [*texts, None]), labels, per_label=400)


def test_classifies_unseen_texts_using_both_dictionaries(spark, model):
    texts = [make_random_text(n, TOXIC_WORDS * (n % 2)) for n in range(1000, 1100)]
    scores_pdf = score_toxicity(documents(spark, texts), model).toPandas()
    assert ((scores_pdf["score"] >= 0.5) == scores_pdf["doc_id"] % 2).all()
    savings = model.dictionaries.savings(
        pa.array(["Snarf!", "w1 copied filler", "kindly"])
    )
    assert list(np.sign(savings.flatten())) == [1, 0, -1]


def test_drops_long_text_with_toxic_suffix_and_keeps_edge_cases(spark, model):
    long_text = make_random_text(1, size=300_000)
    toxic_suffix = " ".join(make_random_text(n, TOXIC_WORDS, size=30) for n in range(6))
    texts = [
        f"{long_text} {toxic_suffix}",
        long_text,
        None,
        "",
        "?!",
        "x" * 100_000,
        "same",
        "same",
    ]
    docs_df = with_clashing_columns(documents(spark, texts), "score")
    non_toxic_rows = drop_toxic(docs_df, model).select("doc_id", "score").collect()
    assert sorted(non_toxic_rows) == [(n, "extra") for n in range(1, len(texts))]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs_df = documents(spark, ["snarf", None])
    scores_df = score_toxicity(
        docs_df, train_toxicity(docs_df, create_literal_df(spark, [], LABEL_SCHEMA))
    )
    assert all(0 < row.score < 0.5 for row in scores_df.collect())


def test_holdout_metrics_meet_thresholds(spark):
    data_dir = str(DATA_ROOT / "sf0.1")
    scores_pdf = jobs.toxicity_scores(spark, data_dir).toPandas()
    assert (
        len(scores_pdf) == load("documents", data_dir).num_rows
        and scores_pdf["score"].between(0, 1).all()
    )
    holdout_pdf = scores_pdf.query("held_out").merge(
        load("labels", data_dir).to_pandas()
    )
    positive_rates = holdout_pdf.groupby("toxic")["predicted"].mean()
    assert pairwise_roc_auc(holdout_pdf["score"], holdout_pdf["toxic"] == 1) > 0.95
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
