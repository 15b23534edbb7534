"""Batch text encoding with a ``tokenizers`` definition, using fast paths where supported."""

from __future__ import annotations

import functools
import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from staycourse.llm.arrays import offsets_from_sizes, concat_ranges
from staycourse.llm.words import PRESERVE_CASE, Words

# ASCII or Latin-1 letters with an optional trailing "." or ",". Normalisation only lowercases these.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
# Fast paths are enabled only if they reproduce the tokenizer's ids for this text.
_PROBE_TEXT = " The  QUICK\tbrown fox's\r\nStraße, Élan. naïve 1,234 x-ray... e\u0301 \u0301東京 🙂\n"
_ENCODE_BATCH_SIZE = 256

TokenIds = tuple[np.ndarray, np.ndarray]


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    If the tokenizer discards whitespace, each distinct word in a chunk is encoded only once. If it
    is also a lowercasing BPE with an end-of-word suffix, plain words use ``tiktoken``'s faster
    merge loop with the same merge rules.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = _WordEndMerger.of(json.loads(definition)["model"])
        if not self._words_suffice():
            self._merger = None
        self._by_word = self._words_suffice()

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the flattened token ids and the token count per text (0 for null texts)."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _words_suffice(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        )

    def _encode_whole(self, texts: pa.Array) -> TokenIds:
        texts = texts.fill_null("").to_pylist()
        id_lists = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            id_lists += [encoding.ids for encoding in encoded]
        return np.fromiter(chain(*id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _encode_by_word(self, texts: pa.Array) -> TokenIds:
        words = Words.of(texts, PRESERVE_CASE)
        dict_array = words.strings().dictionary_encode()
        distinct = dict_array.dictionary.view(pa.string())
        indices = dict_array.indices.to_numpy()
        groups = [(np.ones(len(distinct), bool), self._encode_whole)]
        if self._merger:
            is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            groups = [(is_plain, self._merger.encode), (~is_plain, self._encode_whole)]
        flat_ids, (starts, sizes) = np.empty(0, np.uint32), np.zeros(
            (2, len(distinct)), np.int64
        )
        for mask, encode in groups:
            ids, sizes[mask] = encode(distinct.filter(mask))
            starts[mask] = len(flat_ids) + offsets_from_sizes(sizes[mask])[:-1]
            flat_ids = np.concatenate([flat_ids, ids])
        sizes = sizes[indices]
        return flat_ids[concat_ranges(starts[indices], sizes)], np.diff(
            offsets_from_sizes(sizes)[words.bounds]
        )


@functools.lru_cache(maxsize=2)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a JSON tokenizer definition, cached per process."""
    return Encoder(definition)


class _WordEndMerger:
    """Applies byte-level BPE merges, representing the end-of-word suffix as a space."""

    def __init__(self, model: dict) -> None:
        suffix = model["end_of_word_suffix"]
        vocabulary = model["vocab"]
        symbols = _byte_symbols()
        to_bytes = str.maketrans(
            {symbol: chr(byte) for byte, symbol in enumerate(symbols)}
        )
        non_space = [symbol for byte, symbol in enumerate(symbols) if byte != ord(" ")]
        merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
        # Merging a word's last byte with the suffix takes priority over all other merges.
        tokens = list(
            dict.fromkeys(
                [*symbols, *(symbol + suffix for symbol in non_space), *merged]
            )
        )
        byte_tokens = (
            token.replace(suffix, " ").translate(to_bytes).encode("latin-1")
            for token in tokens
        )
        ranks = {byte_token: rank for rank, byte_token in enumerate(byte_tokens)}
        self._ids = np.array([vocabulary[token] for token in tokens], np.uint32)
        self._merges = tiktoken.Encoding(
            "word ends",
            pat_str=r"[^ \n]+ |\n",
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @classmethod
    def of(cls, model: dict) -> _WordEndMerger | None:
        """Build a merger for a tokenizer model, or return None if the model is unsupported."""
        suffix = model.get("end_of_word_suffix")
        supported = (
            suffix
            and not model.get("continuing_subword_prefix")
            and not model.get("dropout")
        )
        if supported and all(
            symbol + suffix in model["vocab"] for symbol in _byte_symbols()
        ):
            return cls(model)
        return None

    def encode(self, words: pa.Array) -> TokenIds:
        """Return the flattened token ids of plain words and the token count per word."""
        lines = " \n".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
        lines = lines.replace(".", " .").replace(",", " ,")
        ranks = self._merges.encode_to_numpy(lines, disallowed_special=())
        is_newline = ranks == ord("\n")
        return (
            self._ids[ranks[~is_newline]],
            np.diff(np.flatnonzero(is_newline), prepend=-1) - 1,
        )


def _byte_symbols() -> list[str]:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, others to U+0100 and up."""
    substitutes = map(chr, range(256, 512))
    visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    return [chr(byte) if visible[byte] else next(substitutes) for byte in range(256)]
