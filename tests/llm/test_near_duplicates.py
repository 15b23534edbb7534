import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from staycourse.llm import near_duplicates
from staycourse.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from staycourse.llm.superminhash import SIGNATURE_SIZE, ShingleSets
from staycourse.operators.frames import create_literal_df
from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    connected_components,
    documents,
    lower_words,
    make_random_words,
    collect_row_counts,
    with_clashing_columns,
)


def shingles(text, width):
    words = lower_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_groups(texts, width, threshold_pct):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    groups = connected_components(shingle_sets, edges)
    return Counter(
        (n, len(shingle_sets[n]), group, n == group) for n, group in groups.items()
    )


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def make_near_threshold_texts():
    """Generate near-threshold texts: a large star, an edit chain and a shared-passage group."""
    rng = random.Random(5)
    centre = make_random_words(100, 1)
    passage = make_random_words(80, 2)
    star = [apply_random_edits(centre, rng.randrange(8), rng) for _ in range(250)]
    chain = [make_random_words(100, 3)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 4, rng))
    overlapping = [
        passage + make_random_words(rng.randrange(8, 30), seed)
        for seed in range(10, 90)
    ]
    texts = [" ".join(words) for words in star + chain + overlapping]
    return rng.sample(texts, len(texts))


def test_groups_match_brute_force_when_buckets_span_many_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 8000)
    texts = make_near_threshold_texts()
    expected = brute_force_groups(dict(enumerate(texts)), 2, 80)
    assert 50 < len({group for _, _, group, _ in expected}) < 200
    assert (
        collect_row_counts(
            group_near_duplicates(documents(spark, texts), SimilarityConfig(2, 80))
        )
        == expected
    )


def test_applies_exact_threshold_and_handles_edge_case_rows(spark):
    long_doc = make_random_words(300_000, 7, vocabulary=10**12)
    rows = [
        *[(1, "a b c d e"), (2, "A\tB c\nd"), (3, "p q r s"), (4, "p q r")],
        *[(5, None), (6, ""), (7, " \n"), (8, " \n"), (None, "p q r s")],
        *[
            (9, "twice"),
            (9, "twice"),
            (10, "first version"),
            (10, "Twice"),
            (11, "É"),
            (12, "é"),
        ],
        *[
            (13, " ".join(long_doc)),
            (-14, " ".join(long_doc[:250_000])),
            (15, " ".join(long_doc[:190_000])),
        ],
    ]
    docs_df = with_clashing_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), "component_id", "digest"
    )
    result_df = group_near_duplicates(docs_df, SimilarityConfig(1, 80))
    expected_groups = [1, 1, 3, 4, 5, 6, 7, 8, None, 9, 9, 9, 9, 11, 12, -14, -14, 15]
    assert collect_row_counts(result_df) == Counter(
        (doc_id, len(shingles(text, 1)), group, doc_id == group)
        for (doc_id, text), group in zip(rows, expected_groups, strict=True)
    )


@pytest.mark.parametrize("size", [5, 50, 500])
def test_signatures_are_unbiased_have_lower_variance_than_minhash_and_share_a_band(
    size,
):
    unions = [[f"{pair}-{word}" for word in range(size)] for pair in range(1500)]
    full_signatures, subset_signatures = (
        ShingleSets.of(
            pa.array(" ".join(words[offset:]) for words in unions), 1
        ).signatures()
        for offset in (0, size // 5)
    )
    matches = full_signatures == subset_signatures
    config = SimilarityConfig()
    assert matches.mean() == pytest.approx(0.8, abs=0.003)
    assert matches.mean(axis=1).var() < 0.9 * 0.8 * 0.2 / SIGNATURE_SIZE
    bands = matches[:, : SIGNATURE_SIZE - SIGNATURE_SIZE % config.band_slots].reshape(
        len(matches), -1, config.band_slots
    )
    assert (
        bands.all(axis=2).any(axis=1).all()
        and matches.sum(axis=1).min() >= config.least_agreement
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [" ".join(make_random_words(size, size)) for size in (1, 3, 40, 3000)]
    batched = ShingleSets.of(pa.array([*texts, None]), 5).signatures()
    unbatched = [ShingleSets.of(pa.array([text]), 5).signatures() for text in texts]
    assert np.array_equal(batched[:-1], np.concatenate(unbatched))
