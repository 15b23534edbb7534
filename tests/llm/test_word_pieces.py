import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from staycourse.llm import jobs
from staycourse.llm.word_pieces import PieceCounter, count_tokens
from tests.helpers import SMALL_DATA_DIR, load
from tests.llm.helpers import documents, lower_words, with_clashing_columns

PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)


@settings(deadline=None, database=None, max_examples=300)
@given(PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=14), max_size=20))
def test_piece_counts_match_wordpiece_tokenizer(
    initial_pieces, continuation_pieces, words
):
    vocab = ["?", *initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    model = models.WordPiece({token: n for n, token in enumerate(vocab)}, unk_token="?")
    counter = PieceCounter(
        map(str.encode, initial_pieces), map(str.encode, continuation_pieces)
    )
    for word in words:
        word_tokens = Tokenizer(model).encode(word).tokens
        assert counter.pieces_in(word.encode()) == (
            0 if word_tokens == ["?"] else len(word_tokens)
        )


def test_count_tokens_handles_edge_case_texts(spark, tmp_path):
    (tmp_path / "pieces.txt").write_text(
        "un\nunable\n##a\n##abl\n##ly\n##é\n", encoding="utf-8"
    )
    counter = PieceCounter.from_file(tmp_path / "pieces.txt")
    expected = {
        "unable\tunablly\r\nuné": (3, 6, 0),
        "unab Unable a": (3, 3, 3),
        "un" + "a" * 500_000: (1, 500_001, 0),
        " ": (0, 0, 0),
        "": (0, 0, 0),
        None: (0, 0, 0),
    }
    docs_df = with_clashing_columns(
        documents(spark, [*expected] * 2), "n_tokens", "fields"
    )
    rows = count_tokens(docs_df, counter).collect()
    assert [row.fields for row in rows] == ["extra"] * 12
    assert {
        row.text: (row.n_words, row.n_tokens, row.n_unknown) for row in rows
    } == expected
    assert count_tokens(docs_df.limit(0), counter).isEmpty()


def test_greedy_token_counts_approximate_bpe_counts(spark):
    counts_pdf = (
        jobs.token_counts(spark, SMALL_DATA_DIR).toPandas().sort_values("doc_id")
    )
    texts = load("documents").sort_by("doc_id")["text"].to_pylist()
    assert list(counts_pdf["n_words"]) == [len(lower_words(text)) for text in texts]
    tokenizer = Tokenizer.from_file(str(jobs.vocabulary_path("byte_bpe_50k.json")))
    bpe_encodings = tokenizer.encode_batch(
        [" " + " ".join(text.split()) for text in texts]
    )
    assert counts_pdf["n_tokens"].sum() == pytest.approx(
        sum(map(len, bpe_encodings)), rel=0.05
    )
    assert not counts_pdf["n_unknown"].any()
