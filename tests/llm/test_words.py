import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staycourse.llm.arrays import chunk_slices
from staycourse.llm.words import ALPHANUMERIC, LOWER_CASE, Words
from tests.llm.helpers import alphanumeric_words, lower_words

TEXTS = st.lists(
    st.none() | st.text("aAbZé\x00\x1c 1\t\n-_\xa0🙂", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_reference_and_only_equal_words_share_hashes(texts):
    for mode, tokenize in [
        (LOWER_CASE, lower_words),
        (ALPHANUMERIC, alphanumeric_words),
    ]:
        words = Words.of(pa.array(texts, pa.string()), mode)
        expected = [word.encode() for text in texts for word in tokenize(text)]
        assert words.strings().to_pylist() == expected
        assert list(words.counts) == [len(tokenize(text)) for text in texts]
        hashes = words.hashes().tolist()
        assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 50))
def test_chunk_slices_cover_each_text_exactly_once(texts, chunk_size):
    slices = chunk_slices(pa.array(texts, pa.string()), chunk_size)
    assert [text for chunk in slices for text in texts[chunk]] == texts
