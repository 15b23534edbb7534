"""Single-pass WordPiece token counting (LinMaxMatch; Song et al., 2021).

Words are tokenized left to right by greedy longest match against a vocabulary trie. When a byte has
no transition, a failure link gives the number of completed pieces and the node to resume from.
This avoids backtracking and never materialises the pieces.
"""

from __future__ import annotations

import base64
import functools
from collections import deque
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycourse.llm.arrays import record, segment_sums
from staycourse.llm.tasks import make_text_udf, expand_struct
from staycourse.llm.words import PRESERVE_CASE, Words

# Each distinct word is looked up once per chunk, through a per-process LRU cache.
_CHUNK_BYTES = 2**22
_WORD_CACHE_SIZE = 2**18
_WORD_START, _CONTINUATION = 0, 1


class PieceCounter:
    """LinMaxMatch automaton for a vocabulary of word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ) -> None:
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_CONTINUATION, piece) for piece in continuation_pieces
        }
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _CONTINUATION])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _CONTINUATION, 1
                else:
                    self._link(parent, byte, node)
                queue.append(node)

    @classmethod
    def from_file(cls, path: str | Path) -> PieceCounter:
        """Load a ``.tiktoken`` rank file or a WordPiece vocabulary with ``##`` continuation prefixes.

        In a rank file, pieces with a leading space and all single bytes are word-initial.
        """
        lines = Path(path).read_bytes().splitlines()
        if Path(path).suffix == ".tiktoken":
            pieces = [base64.b64decode(line.split()[0]) for line in lines]
            initial_pieces = [
                p.removeprefix(b" ")
                for p in pieces
                if p.startswith(b" ") or len(p) == 1
            ]
            return cls(
                initial_pieces,
                [piece for piece in pieces if not piece.startswith(b" ")],
            )
        continuation_pieces = [
            line.removeprefix(b"##") for line in lines if line.startswith(b"##")
        ]
        return cls(
            [line for line in lines if not line.startswith(b"##")], continuation_pieces
        )

    def pieces_in(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy tokenization fails."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, count = _WORD_START, 0
        for byte in word:
            while byte not in edges[node]:
                count, node = count + popped[node], failure[node]
                if node is None:
                    return 0
            node = edges[node][byte]
        while node != _CONTINUATION:
            count, node = count + popped[node], failure[node]
            if node is None:
                return 0
        return count

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Count the words, tokens and unknown words in each text."""
        words = Words.of(texts, PRESERVE_CASE)
        dict_array = words.strings().dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        piece_counts = np.fromiter(map(_make_cached_counter(self), distinct), np.int64)[
            dict_array.indices.to_numpy()
        ]
        unknown_counts = segment_sums(
            (piece_counts == 0).astype(np.int64), words.bounds
        )
        token_counts = segment_sums(piece_counts, words.bounds) + unknown_counts
        return record(
            n_words=words.counts, n_tokens=token_counts, n_unknown=unknown_counts
        )

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            if byte not in self._edges[node]:
                self._edges[node][byte] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][byte]
        return node

    def _link(self, parent: int, byte: int, node: int) -> None:
        """Set a node's failure link by following the parent's links to a transition on ``byte``."""
        popped = self._popped[parent]
        fallback = self._failure[parent]
        while fallback is not None and byte not in self._edges[fallback]:
            popped = popped + self._popped[fallback]
            fallback = self._failure[fallback]
        if fallback is not None:
            self._failure[node], self._popped[node] = (
                self._edges[fallback][byte],
                popped,
            )


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Add or replace the ``n_words``, ``n_tokens`` and ``n_unknown`` columns.

    Text is split on ASCII whitespace, with no normalisation or word length limit. A word that cannot
    be tokenized counts as one unknown token. Null and empty texts have zero counts. Rows are
    processed independently.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count(texts: pa.Array) -> pa.Array:
        return broadcast_counter.value.count(texts)

    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return expand_struct(
        docs, make_text_udf(docs.sparkSession, count, schema, _CHUNK_BYTES)("text")
    )


@functools.lru_cache(maxsize=1)
def _make_cached_counter(counter: PieceCounter) -> Callable[[bytes], int]:
    return functools.lru_cache(_WORD_CACHE_SIZE)(counter.pieces_in)
