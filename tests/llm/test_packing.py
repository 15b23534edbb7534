import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staycourse.llm import jobs
from staycourse.llm.bin_evolution import Island
from staycourse.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_documents,
    pack,
)
from staycourse.llm.token_ids import encoder_for, vocabulary_path
from staycourse.operators.frames import create_literal_df
from tests.helpers import MEDIUM_DATA_DIR, load
from tests.llm.helpers import documents, with_clashing_columns

WORD_BPE_PATH = vocabulary_path(jobs.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(WORD_BPE_PATH))


@pytest.fixture(scope="module")
def encoder():
    return encoder_for(WORD_BPE_PATH.read_text())


def encode_texts(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_same_ids(encoder, tokenizer, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert [
        chunk.tolist() for chunk in np.split(ids, lengths.cumsum())[:-1]
    ] == encode_texts(tokenizer, texts)


def assert_contiguous(packed_pdf, capacity):
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = packed_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets - packed_pdf["length"] == packed_pdf["offset"]
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.none() | st.text() | st.text("abEÉßÿİΣ.,'s1 \n\xa0\u0301"), max_size=5
    )
)
def test_fast_path_ids_match_reference_tokenizer(encoder, tokenizer, texts):
    assert_same_ids(encoder, tokenizer, texts)


def test_bpe_merges_match_tokenizer_for_entire_vocabulary(encoder, tokenizer):
    words = sorted(token.removesuffix("</w>") for token in tokenizer.get_vocab())
    assert_same_ids(encoder, tokenizer, words + [word + "q" for word in words])


def test_encoder_matches_whitespace_preserving_tokenizer():
    tokenizer_json = vocabulary_path("byte_bpe_50k.json").read_text()
    texts = ["Two  blanks\n\nand Lines.", None]
    assert_same_ids(
        encoder_for(tokenizer_json), Tokenizer.from_str(tokenizer_json), texts
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [
        None,
        "",
        "a " * 15,
        "a " * 16,
        "a " * 31,
        "same",
        "same",
        "<|endoftext|> é🙂 " * 900,
    ]
    packed_df = pack(
        split_documents(documents(spark, texts), WORD_BPE_PATH, capacity=16),
        capacity=16,
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    )
    reconstructed = [[] for _ in texts]
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(reconstructed[row.doc_id]) == 16 * row.piece
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        reconstructed[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert reconstructed == [[*ids, 0] for ids in encode_texts(tokenizer, texts)]


def test_evolutionary_packing_uses_fewer_sequences_than_best_fit_decreasing(spark):
    # Generate triples that fill a sequence exactly; best-fit decreasing misses this packing.
    rng = np.random.default_rng(1)
    first = rng.integers(38, 50, 40)
    second = rng.integers(25, 31, 40)
    lengths = np.concatenate([first, second, 100 - first - second])
    greedy_packing = Island(lengths, 100, rng).founders(1)[0]
    pieces_df = create_literal_df(spark, lengths[:, None].tolist(), "length bigint")
    packed_pdf = pack(
        pieces_df, 100, EvolutionConfig(children_per_epoch=300)
    ).toPandas()
    assert_contiguous(packed_pdf, 100)
    assert len(packed_pdf) == 120 and packed_pdf["sequence_id"].nunique() <= 42 < len(
        greedy_packing.fills
    )


def test_pack_returns_null_offsets_for_invalid_lengths_and_preserves_extra_columns(
    spark,
):
    lengths = [[None], [0], [11], *[[10], [6], [4]] * 20]
    pieces_df = with_clashing_columns(
        create_literal_df(spark, lengths, "length int"), "row", "offset"
    )
    packed_pdf = pack(pieces_df, 10, EvolutionConfig(shard_pieces=15)).toPandas()
    assert len(packed_pdf) == 63 and packed_pdf["offset"].isna().sum() == 3
    assert set(packed_pdf["row"]) == {"extra"}
    assert_contiguous(packed_pdf.dropna(), 10)


def test_corpus_sequence_count_is_near_lower_bound(spark, tokenizer):
    packed_pdf = jobs.packed_sequences(spark, MEDIUM_DATA_DIR).toPandas()
    docs = load("documents", MEDIUM_DATA_DIR).to_pydict()
    expected = [
        (
            doc_id,
            start,
            zlib.crc32(np.array([*ids, 0][start : start + 2048], "<u4").tobytes()),
        )
        for doc_id, ids in zip(docs["doc_id"], encode_texts(tokenizer, docs["text"]))
        for start in range(0, len(ids) + 1, 2048)
    ]
    assert sorted(
        zip(packed_pdf["doc_id"], packed_pdf["start"], packed_pdf["ids_crc32"])
    ) == sorted(expected)
    assert_contiguous(packed_pdf, 2048)
    assert (
        packed_pdf["sequence_id"].nunique() <= 1.01 * packed_pdf["length"].sum() / 2048
    )
