"""Detect and remove benchmark contamination in training text.

Benchmark n-grams are broadcast as a hash index. Tasks compute the same rolling hash over each
document and verify every match against the actual words, so documents are never shuffled and hash
collisions cause no false positives. Words are runs of digits, letters and non-ASCII characters,
with only A to Z lowercased.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.cluster import materialize
from staycourse.llm.arrays import (
    GOLDEN_GAMMA,
    chunk_slices,
    lists,
    concat_ranges,
    record,
)
from staycourse.llm.tasks import prepare_text_tasks, unique_column_name, expand_struct
from staycourse.llm.words import ALPHANUMERIC, Words

# Target bytes of benchmark text per broadcast. Larger benchmarks are searched in multiple passes.
BROADCAST_BYTES = 2**24

_FINDING = "struct<n_words: bigint, hit_words: array<bigint>, item_ids: array<string>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` columns, replacing any with those names.

    An n-gram is ``window`` consecutive words of a benchmark item's ``text``, or the whole item if
    it is shorter. ``hit_words`` holds the zero-based positions of the document's words covered by
    a matching n-gram; ``item_ids`` holds the distinct ids of the matched items as sorted strings.
    Null text has no words. An item with a null id still matches but is not listed. Each row of
    ``docs`` is checked independently, and benchmark items are deduplicated.
    """
    matches_col = unique_column_name(docs, "finding")
    return expand_struct(
        _add_benchmark_matches(docs, benchmark, window, matches_col), F.col(matches_col)
    ).drop(matches_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows with no benchmark match, unchanged."""
    matches_col = unique_column_name(docs, "finding")
    annotated = _add_benchmark_matches(docs, benchmark, window, matches_col)
    return annotated.filter(F.size(F.col(matches_col)["hit_words"]) == 0).drop(
        matches_col
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove each span of consecutive matched words from ``text``, keeping all rows.

    A span runs from the first character of its first word to the last character of its last word.
    """
    matches_col = unique_column_name(docs, "finding")
    annotated = _add_benchmark_matches(docs, benchmark, window, matches_col)
    hit_words = F.col(matches_col)["hit_words"]
    contaminated_text = F.when(F.size(hit_words) > 0, F.col("text"))
    cleaned_text = F.arrow_udf(_remove_matched_words, "string")(
        contaminated_text, hit_words
    )
    return annotated.withColumn("text", F.coalesce(cleaned_text, "text")).drop(
        matches_col
    )


class NgramIndex:
    """Hash index of benchmark n-grams, with a bitmap prefilter that rejects most non-matches."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.item_ids = items["item_id"].to_pylist()
        self._words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
        counts = self._words.counts
        self._widths = set(np.minimum(counts[counts > 0], window).tolist())
        ngrams = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for width, hashes in _rolling_hashes(self._words, self._widths):
            has_width = np.minimum(counts, window) == width
            starts = concat_ranges(
                self._words.bounds[:-1][has_width], counts[has_width] - width + 1
            )
            ngrams.append((hashes[starts], starts))
        hashes, starts = map(np.concatenate, zip(*ngrams))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._firsts = starts[order]
        self._item_widths = np.minimum(counts, window)
        bits = (16 * len(hashes)).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(2**bits, bool)
        self._occupied[hashes >> self._shift] = True

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield the row index, start word index, width and item ids of each verified match."""
        items_by_phrase = {}
        for width, hashes in _rolling_hashes(words, self._widths):
            starts = np.flatnonzero(
                self._occupied[(hashes >> self._shift).view(np.int64)]
            )
            indexed_hashes = self._hashes.take(
                self._hashes.searchsorted(hashes[starts]), mode="clip"
            )
            starts = starts[indexed_hashes == hashes[starts]]
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + width <= words.bounds[rows + 1]
            for row, start in zip(rows[in_bounds].tolist(), starts[in_bounds].tolist()):
                phrase = words.phrase(start, width)
                if phrase not in items_by_phrase:
                    items_by_phrase[phrase] = self._items_with(
                        phrase, width, hashes[start]
                    )
                if items_by_phrase[phrase]:
                    yield row, start, width, items_by_phrase[phrase]

    def _items_with(
        self, phrase: bytes, width: int, phrase_hash: np.uint64
    ) -> frozenset:
        hash_range = slice(
            *(
                self._hashes.searchsorted(phrase_hash, side)
                for side in ("left", "right")
            )
        )
        starts = self._firsts[hash_range]
        item_indices = np.searchsorted(self._words.bounds, starts, "right") - 1
        return frozenset(
            self.item_ids[item_index]
            for item_index, start in zip(item_indices, starts)
            if self._item_widths[item_index] == width
            and self._words.phrase(start, width) == phrase
        )


def _rolling_hashes(words: Words, widths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with its n-gram hashes by start position. The array is reused in place."""
    word_hashes = words.hashes()
    hashes = np.zeros_like(word_hashes)
    for width in range(1, min(max(widths, default=0), len(word_hashes)) + 1):
        hashes = hashes[: len(word_hashes) - width + 1]
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[width - 1 :]
        if width in widths:
            yield width, hashes


def _add_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, matches_col: str
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs a word")
    spark = docs.sparkSession
    prepare_text_tasks(spark)
    items = benchmark.selectExpr("string(item_id) AS item_id", "text")
    items = materialize(items.filter("text IS NOT NULL").distinct())
    total_bytes = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    num_passes = math.ceil((total_bytes or 1) / BROADCAST_BYTES)
    empty_matches = F.expr("struct(0, array(), array())").cast(_FINDING)
    docs = docs.withColumn(matches_col, empty_matches)
    for pass_index in range(num_passes):
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_passes) == pass_index
        )
        broadcast_index = spark.sparkContext.broadcast(
            NgramIndex(shard.toArrow(), window)
        )
        docs = docs.withColumn(
            matches_col, _match_ngrams(broadcast_index, F.col(matches_col))
        )
        if pass_index < num_passes - 1:
            docs = materialize(docs)
            broadcast_index.unpersist()
    return docs


def _match_ngrams(broadcast_index: Broadcast, previous_matches: Column) -> Column:
    def match_batch(texts: pa.Array, previous: pa.Array) -> pa.Array:
        chunks = chunk_slices(texts)
        return pa.concat_arrays(
            [
                _accumulate_matches(
                    broadcast_index.value, texts[chunk], previous[chunk]
                )
                for chunk in chunks
            ]
        )

    return F.arrow_udf(match_batch, _FINDING).asNondeterministic()(
        "text", previous_matches
    )


def _accumulate_matches(
    index: NgramIndex, texts: pa.Array, previous: pa.StructArray
) -> pa.StructArray:
    """Merge the matches from this pass with those from previous passes."""
    words = Words.of(texts, ALPHANUMERIC)
    is_hit = np.zeros(words.bounds[-1], bool)
    previous_hits = previous.field("hit_words")
    row_offsets = np.repeat(words.bounds[:-1], previous_hits.value_lengths().to_numpy())
    is_hit[row_offsets + previous_hits.flatten().to_numpy()] = True
    id_sets_by_row = defaultdict(set)
    for row, start, width, matched_ids in index.occurrences(words):
        is_hit[start : start + width] = True
        id_sets_by_row[row].add(matched_ids)
    item_ids = previous.field("item_ids").to_pylist()
    for row, id_sets in id_sets_by_row.items():
        item_ids[row] = sorted(set(item_ids[row]).union(*id_sets) - {None})
    hits = np.flatnonzero(is_hit)
    hit_offsets = np.searchsorted(hits, words.bounds)
    return record(
        n_words=words.counts,
        hit_words=lists(
            hits - np.repeat(words.bounds[:-1], np.diff(hit_offsets)), hit_offsets
        ),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
    )


def _remove_matched_words(texts: pa.Array, hit_words: pa.Array) -> pa.Array:
    cleaned_texts = [None] * len(texts)
    for row in np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False)):
        words = Words.of(texts[row : row + 1], ALPHANUMERIC)
        hits = hit_words[row].values.to_numpy()
        # Word offsets include the space prepended to each text.
        content = bytearray(b" " + texts[row].as_py().encode())
        for span in reversed(np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)):
            del content[words.starts[span[0]] : words.ends[span[-1]]]
        cleaned_texts[row] = content[1:].decode()
    return pa.array(cleaned_texts, pa.string())
