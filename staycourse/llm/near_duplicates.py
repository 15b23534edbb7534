"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

Identical texts are collapsed into one equivalence class. Classes whose signatures match on a whole
band share a bucket. Buckets are never exploded into all pairs, regardless of size:

1. Every member is compared with the bucket's pivot, which connects most duplicate groups.
2. Buckets that still contain several groups are split into tiles. Cross-group pairs in a tile are
   filtered by signature, then compared unless an earlier band or edge already covers them.

Every edge is verified on the full shingle sets. The signatures' false negative rate is about five
in a million at exactly 80% similarity, and less than one in a hundred million at 85%.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycourse.cluster import broadcast_if_small, materialize
from staycourse.llm.arrays import to_binary_array, chunk_slices, record
from staycourse.llm.components import EDGE_SCHEMA, find_connected_components
from staycourse.llm.superminhash import SIGNATURE_SIZE, ShingleSets
from staycourse.llm.tasks import (
    replicate_to_tiles,
    map_tiles,
    numpy_columns,
    make_text_udf,
)
from staycourse.operators.frames import skew_join

# Approximate number of shingles per tile side. Each text's signature slots also count toward it.
BLOCK_SHINGLES = 250_000

# The maximum probability that a pair at the threshold shares no band, and the number of standard
# deviations its signature agreement may fall below the threshold before it is skipped.
_MISS_CHANCE = 1e-5
_DEVIATIONS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words and Jaccard similarity threshold (``percent``) for near-duplicates."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity lies from 10 to 100 %"
            )

    @property
    def band_slots(self) -> int:
        """The largest band width with an acceptable false negative rate at the threshold."""
        threshold = self.percent / 100
        widths = range(1, SIGNATURE_SIZE + 1)
        return max(
            n
            for n in widths
            if (1 - threshold**n) ** (SIGNATURE_SIZE // n) <= _MISS_CHANCE
        )

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching signature slots for a candidate pair."""
        threshold = self.percent / 100
        return SIGNATURE_SIZE * threshold - _DEVIATIONS * math.sqrt(
            SIGNATURE_SIZE * threshold * (1 - threshold)
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. Null texts and texts
    without words have no shingles and match nothing. Rows with a null id also match nothing; they
    are kept with a null component. Rows that share an id are treated as versions of one document
    and share a component. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize(_compute_sketches(docs, similarity))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(
        valid_sketches.groupBy("digest", "n_shingles", "signature")
        .agg(F.expr("min(doc_id) AS doc_id"), F.expr("count(*) AS copies"))
        .withColumn("class_id", F.monotonically_increasing_id())
    )
    duplicates = classes.filter("copies > 1").selectExpr(
        "digest", "doc_id AS root", "copies"
    )
    doc_digests = valid_sketches.selectExpr("digest", "doc_id AS node")
    exact_edges = skew_join(doc_digests, duplicates, ["digest"], "copies").select(
        "node", "root"
    )
    components = find_connected_components(
        _find_duplicate_edges(docs, classes, similarity).union(exact_edges)
    )
    return (
        sketches.join(broadcast_if_small(components), F.expr("doc_id = node"), "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    groups = group_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        groups.groupBy("doc_id", "kept").count().filter("count > 1 OR NOT kept")
    )
    repeated_kept_ids = duplicate_ids.filter("kept")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.selectExpr("doc_id AS listed_id"))
        return docs.join(ids, docs["doc_id"] == ids["listed_id"], how)

    unique_docs = filter_by_ids(duplicate_ids, "left_anti")
    if repeated_kept_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_kept_ids, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def _text_digest() -> Column:
    return F.expr("substring(unhex(sha2(text, 256)), 1, 16) AS digest")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, similarity.shingle_words)
        signatures = to_binary_array(
            sets.signatures().ravel(), np.arange(len(texts) + 1) * SIGNATURE_SIZE
        )
        return record(n_shingles=sets.sizes, signature=signatures)

    sketch_udf = make_text_udf(
        docs.sparkSession, sketch_texts, "n_shingles bigint, signature binary"
    )
    sketches = docs.select("doc_id", _text_digest(), sketch_udf("text").alias("sketch"))
    return sketches.select("doc_id", "digest", "sketch.*")


def _find_duplicate_edges(
    docs: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges between distinct texts to connect each near-duplicate group."""
    members = materialize(_find_candidate_buckets(classes, similarity.band_slots))
    candidates = materialize(
        classes.join(members.select("class_id"), "class_id", "left_semi")
    )
    candidate_keys = broadcast_if_small(
        candidates.select("doc_id", "digest", "class_id")
    )
    texts = materialize(
        docs.select("*", _text_digest())
        .join(candidate_keys, ["doc_id", "digest"])
        .select("class_id", "doc_id", "text")
        .distinct()
    )
    comparator = _TileComparator(similarity)
    pivot_tiles = _build_pivot_tiles(members).join(texts, "class_id")
    components = find_connected_components(
        map_tiles(pivot_tiles, comparator.link_with_pivots, EDGE_SCHEMA)
    )

    labels = candidates.join(
        broadcast_if_small(components), F.expr("doc_id = node"), "left"
    )
    labels = materialize(
        labels.selectExpr("class_id", "coalesce(component_id, doc_id) AS group")
    )
    labelled_members = members.join(broadcast_if_small(labels), "class_id")
    cross_group_tiles = _build_cross_group_tiles(
        labelled_members, candidates.select("class_id", "signature")
    )
    filtered_tiles = map_tiles(
        cross_group_tiles, comparator.screen, cross_group_tiles.schema.toDDL()
    )
    cross_group_edges = map_tiles(
        filtered_tiles.join(texts, "class_id"),
        comparator.link_across_groups,
        EDGE_SCHEMA,
    )
    return cross_group_edges.union(components)


def _find_candidate_buckets(classes: DataFrame, band_width: int) -> DataFrame:
    """Return the members of buckets with multiple classes. A bucket id's low byte is its band."""
    bucket_exprs = (
        f"shiftleft(xxhash64(substring(signature, {band * band_width + 1}, {band_width})), 8)"
        f" | {band}"
        for band in range(SIGNATURE_SIZE // band_width)
    )
    banded = classes.selectExpr(
        "class_id",
        f"n_shingles + {SIGNATURE_SIZE} AS weight",
        f"explode(array({', '.join(bucket_exprs)})) AS bucket",
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.expr("count(*) AS size"),
        F.expr("sum(weight) AS load"),
        F.expr("min(class_id) AS pivot"),
        F.expr("max(class_id) AS last"),
    )
    shared_buckets = materialize(bucket_stats.filter("size > 1"))
    # Most buckets have two classes, already given by min and max. Only larger ones need a join.
    pair_members = shared_buckets.filter("size = 2").selectExpr(
        "bucket",
        "load",
        "pivot",
        "explode(array(pivot, last)) AS class_id",
        "load DIV 2 AS weight",
    )
    large_bucket_members = skew_join(
        banded, shared_buckets.filter("size > 2"), ["bucket"], "size"
    ).filter("size > 2")
    return pair_members.union(large_bucket_members.select(*pair_members.columns))


def _block_count(weight_expr: str) -> Column:
    return F.expr(f"ceil(({weight_expr}) / {BLOCK_SHINGLES})")


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing one pivot (left) with a block of classes that share a bucket with it."""
    pairs = members.filter("class_id != pivot").groupBy("pivot", "class_id")
    max_loads = pairs.agg(F.expr("max(load) AS load"))
    block = F.pmod(F.xxhash64("class_id"), _block_count("load"))
    tile_members = max_loads.select(F.struct("pivot", block).alias("tile"), "class_id")
    sides_expr = "stack(2, class_id, false, tile.pivot, true) AS (class_id, left)"
    return tile_members.selectExpr("tile", sides_expr).distinct()


def _build_cross_group_tiles(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Build tiles for buckets with multiple groups, skipping pairs within the largest group."""
    group_weights = members.groupBy("bucket", "group").agg(
        F.expr("sum(weight) AS weight")
    )
    bucket_stats = group_weights.groupBy("bucket").agg(
        F.expr("max(struct(weight, group)) AS major"), F.expr("sum(weight) AS total")
    )
    mixed_buckets = materialize(bucket_stats.filter("total > major.weight"))
    rows = skew_join(members, mixed_buckets, ["bucket"], "total").filter(
        "total IS NOT NULL"
    )
    minor_blocks = _block_count("total - major.weight")
    major_blocks = _block_count("major.weight")
    is_major = F.expr("group = major.group")
    class_hash = F.xxhash64("class_id")
    block = F.when(is_major, minor_blocks + F.pmod(class_hash, major_blocks))
    block = block.otherwise(F.pmod(class_hash, minor_blocks))
    num_blocks = F.when(is_major, minor_blocks).otherwise(minor_blocks + major_blocks)
    tiles = replicate_to_tiles(
        rows.join(signatures, "class_id"), F.col("bucket"), block, num_blocks
    )
    return tiles.select("tile", "left", "right", "class_id", "group", "signature")


@dataclass(frozen=True)
class _TileComparator:
    """Executor-side filtering and verification of candidate pairs in a batch of tiles."""

    similarity: SimilarityConfig

    def link_with_pivots(
        self, batch: pa.RecordBatch, tiles: list[slice]
    ) -> pa.RecordBatch:
        ids, is_pivot = numpy_columns(batch, "doc_id", "left")
        roots = ids.copy()
        for tile, sets, offset in self._with_sets(batch, tiles):
            rows = np.arange(tile.start, tile.stop)
            pivot = rows[is_pivot[tile]][0]
            matches = rows[
                sets.reach(pivot - offset, rows - offset, self.similarity.percent)
            ]
            roots[matches] = ids[matches].min()
        return pa.record_batch({"node": ids, "root": roots}).filter(ids != roots)

    def screen(self, batch: pa.RecordBatch, tiles: list[slice]) -> pa.RecordBatch:
        pairs = _CandidatePairs(batch, self.similarity)
        is_candidate = np.zeros(batch.num_rows, bool)
        for tile in tiles:
            for row, candidates in pairs.within(tile):
                is_candidate[row] = is_candidate[candidates] = True
        return batch.filter(is_candidate)

    def link_across_groups(
        self, batch: pa.RecordBatch, tiles: list[slice]
    ) -> pa.RecordBatch:
        pairs = _CandidatePairs(batch, self.similarity)
        original_groups = pairs.groups.copy()
        for tile, sets, offset in self._with_sets(batch, tiles):
            for row, candidates in pairs.within(tile):
                matches = candidates[
                    sets.reach(
                        row - offset, candidates - offset, self.similarity.percent
                    )
                ]
                if len(matches):
                    pairs.join(tile, [row, *matches])
        edges = pa.record_batch({"node": original_groups, "root": pairs.groups})
        return edges.filter(original_groups != pairs.groups)

    def _with_sets(
        self, batch: pa.RecordBatch, tiles: list[slice]
    ) -> Iterator[tuple[slice, ShingleSets, int]]:
        """Yield each tile, the shingle sets covering it and the row offset of the first set."""
        chunks, chunk_end = chunk_slices(batch["text"]), 0
        for tile in tiles:
            if tile.stop > chunk_end:
                offset = tile.start
                chunk_end = next(
                    chunk.stop for chunk in chunks if chunk.stop >= tile.stop
                )
                sets = ShingleSets.of(
                    batch["text"][offset:chunk_end], self.similarity.shingle_words
                )
            yield tile, sets, offset


class _CandidatePairs:
    """Tracks the pairs in a batch of tiles that could still connect two groups."""

    def __init__(self, batch: pa.RecordBatch, similarity: SimilarityConfig) -> None:
        self._left, self._right, groups = numpy_columns(batch, "left", "right", "group")
        self.groups = groups.copy()
        self._bands = batch["tile"].field("bucket").to_numpy() & 0xFF
        signatures = b"".join(batch["signature"].to_pylist())
        self._signatures = np.frombuffer(signatures, np.uint8).reshape(
            -1, SIGNATURE_SIZE
        )
        self._band_slots = similarity.band_slots
        self._least = similarity.least_agreement

    def within(self, tile: slice) -> Iterator[tuple[int, np.ndarray]]:
        """Yield rows with their candidates.

        A candidate is in another group, has a similar signature and matches in no earlier band.
        """
        rows = np.arange(tile.start, tile.stop)
        right = rows[self._right[tile]]
        band = self._bands[tile.start]
        for row in rows[self._left[tile]]:
            candidates = right[right > row] if self._right[row] else right
            candidates = candidates[self.groups[candidates] != self.groups[row]]
            slot_matches = self._signatures[candidates] == self._signatures[row]
            is_similar = slot_matches.sum(axis=1, dtype=np.uint8) >= self._least
            if is_similar.any():
                earlier_bands = slot_matches[is_similar, : band * self._band_slots]
                earlier_bands = earlier_bands.reshape(
                    len(earlier_bands), band, self._band_slots
                )
                candidates = candidates[is_similar][
                    ~earlier_bands.all(axis=2).any(axis=1)
                ]
                if len(candidates):
                    yield row, candidates

    def join(self, tile: slice, rows: list[int]) -> None:
        """Merge the groups of the given rows within a tile, using the smallest group id."""
        group_ids = self.groups[rows]
        self.groups[tile][np.isin(self.groups[tile], group_ids)] = group_ids.min()
