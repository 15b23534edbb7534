import numpy as np
import pyarrow as pa
import pytest

from staycourse.llm import decontamination
from staycourse.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from staycourse.llm.words import ALPHANUMERIC, Words
from staycourse.operators.frames import create_literal_df
from tests.llm.helpers import (
    alphanumeric_words,
    documents,
    make_random_words,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_overlap(text, items, ngram_size):
    words = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = alphanumeric_words(item)
        width = min(ngram_size, len(item))
        ngrams = [item[start : start + width] for start in range(len(item) - width + 1)]
        for start in range(len(words) - width + 1):
            if width and words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 150], ids=["one_pass", "several_passes"]
)
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    items = [(n, " ".join(make_random_words(n, n, vocabulary=4))) for n in range(3, 14)]
    items += [
        items[0],
        (1, None),
        (2, "?!"),
        (None, "No id"),
        (20, "Émile"),
        (20, "ends here"),
    ]
    texts = [
        ",\n".join(make_random_words(n % 40, -n, vocabulary=4)).upper()
        for n in range(100, 200)
    ]
    texts += [
        None,
        "",
        "no-ID",
        "émile",
        "x Émile",
        "ends",
        "here",
        "y " * 20_000 + "ends here",
    ]
    docs_df = with_clashing_columns(
        documents(spark, texts), "hit_words", "finding"
    ).coalesce(1)
    result_df = find_contamination(
        docs_df.orderBy("doc_id"),
        create_literal_df(spark, items, ITEM_SCHEMA),
        window=5,
    )
    rows = (
        result_df.orderBy("doc_id").select("n_words", "hit_words", "item_ids").collect()
    )
    assert rows == [brute_force_overlap(text, items, 5) for text in texts]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    index = decontamination.NgramIndex(pa.table({"item_id": ["1"], "text": ["a b"]}), 2)
    words = Words.of(pa.array(["x y a b"]), ALPHANUMERIC)
    assert list(index.occurrences(words)) == [(0, 2, 2, {"1"})]


def test_removes_only_contaminated_spans_or_documents(spark):
    benchmark_df = create_literal_df(spark, [(1, "one two three four")], ITEM_SCHEMA)
    docs_df = documents(
        spark, ["É (One, two THREE four!) é two three four", "one two", None]
    )
    cleaned = (
        remove_contaminated_spans(docs_df, benchmark_df, window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert cleaned == [(0, "É (!) é "), (1, "one two"), (2, None)]
    assert (
        sorted(drop_contaminated(docs_df, benchmark_df, window=3).collect())
        == cleaned[1:]
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3
    assert remove_contaminated_spans(docs_df.limit(0), benchmark_df).isEmpty()
