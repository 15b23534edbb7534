"""Exact near-duplicate search over embeddings, using tiled int8 products and error bounds.

Identical vectors are deduplicated first. The distinct vectors are hash-partitioned into blocks,
and each pair of blocks forms a tile that holds only their quantised 8-bit codes. A unit vector
equals its code times a scale, plus a quantisation error of known norm. For error norms ``e`` and
``f``, the cosine similarity therefore exceeds the dot product of the scaled codes by at most
``e + f + e * f``. Full vectors are fetched only for candidate pairs that may reach the threshold,
and only those pairs are recomputed in double precision. Tiles return neighbour counts and star
graphs rather than all matching pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.cluster import broadcast_if_small, materialize, get_parallelism
from staycourse.llm.arrays import record
from staycourse.llm.components import find_connected_components, union
from staycourse.llm.tasks import (
    replicate_to_tiles,
    map_tiles,
    numpy_columns,
    expand_struct,
)
from staycourse.operators.frames import skew_join
from staycourse.shipping import ship_package

# Approximate number of vector elements in each of a tile's two blocks.
VALUES_PER_BLOCK = 2**22

_QUANTISED_SCHEMA = "digest binary, code binary, scale double, error double"
_MATCH_SCHEMA = "digest binary, links bigint, node bigint, root bigint"
# Matrices are multiplied in square blocks that fit in the CPU cache.
_MATMUL_BLOCK_SIZE = 512
_PAIR_BATCH_SIZE = 4096


def group_similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Group rows whose ``embedding`` cosine similarity is at least ``threshold`` (must be below 1).

    Returns ``vec_id``, ``n_links`` (the number of other rows matched directly), ``component_id``
    (the smallest reachable id) and ``kept`` for each row. Vectors that are null, empty, all zero
    or contain a null or non-finite element match nothing, and vectors of different dimensions
    never match each other. A row with a null id matches nothing and is kept. Rows that share an
    id count as separate vectors but belong to one component. Other columns are ignored.
    """
    if not -1 <= threshold < 1:
        raise ValueError("the threshold is a cosine below 1")
    ship_package(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    eligible_embedding = F.when(F.isnotnull("vec_id"), F.col("embedding"))
    quantised = materialize(
        expand_struct(
            vectors, F.arrow_udf(_quantise, _QUANTISED_SCHEMA)(eligible_embedding)
        )
    )
    distinct_vectors = materialize(
        quantised.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.expr("min(vec_id) AS vec_id"),
            F.expr("count(*) AS copies"),
            *[
                F.first(name).alias(name)
                for name in ("embedding", "code", "scale", "error")
            ],
        )
    )
    tiles = _build_tiles(distinct_vectors.select("digest", "code", "scale", "error"))
    candidates = map_tiles(
        tiles, partial(_filter_candidates, threshold), tiles.schema.toDDL()
    )
    candidate_vectors = candidates.join(
        distinct_vectors.select("digest", "vec_id", "copies", "embedding"), "digest"
    )
    matches = materialize(
        map_tiles(
            candidate_vectors, partial(_verify_candidates, threshold), _MATCH_SCHEMA
        )
    )

    duplicate_counts = distinct_vectors.selectExpr(
        "digest", "copies - 1 AS links", "vec_id AS first", "copies"
    )
    neighbour_counts = materialize(
        duplicate_counts.unionByName(
            matches.select("digest", "links"), allowMissingColumns=True
        )
        .groupBy("digest")
        .agg(
            *map(
                F.expr,
                ["sum(links) AS links", "min(first) AS first", "max(copies) AS copies"],
            )
        )
        .filter("links > 0")
    )
    ids_with_counts = materialize(
        skew_join(
            quantised.select("vec_id", "digest"), neighbour_counts, ["digest"], "copies"
        )
    )
    edges = matches.select("node", "root").union(
        ids_with_counts.select("vec_id", "first")
    )
    return (
        ids_with_counts.join(
            broadcast_if_small(find_connected_components(edges)),
            F.expr("vec_id = node"),
            "left",
        )
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .selectExpr("vec_id", "coalesce(links, 0) AS n_links", "component_id")
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _build_tiles(codes: DataFrame) -> DataFrame:
    total_values = codes.selectExpr("sum(length(code))").first()[0] or 0
    min_blocks = math.ceil(math.sqrt(2 * get_parallelism(codes)))
    num_blocks = F.lit(max(min_blocks, math.ceil(total_values / VALUES_PER_BLOCK)))
    return replicate_to_tiles(
        codes, F.length("code"), F.pmod(F.xxhash64("digest"), num_blocks), num_blocks
    )


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension into a float64 matrix.

    Each row is scaled by a power of two to avoid overflow and underflow when squaring.
    """
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = values.astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _quantise(vectors: pa.Array) -> pa.Array:
    dims = pc.list_value_length(vectors).fill_null(0).to_numpy()
    digests, codes = np.full((2, len(vectors)), None)
    scales, errors = np.zeros((2, len(vectors)))
    for dim in np.unique(dims[dims > 0]):
        rows = np.flatnonzero(dims == dim)
        matrix = _matrix(vectors.take(rows))
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        rows, matrix = rows[is_valid], matrix[is_valid]
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        scale = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
        quantised = np.rint(unit_vectors / scale).astype(np.int8)
        scales[rows], errors[rows] = scale[:, 0], np.linalg.norm(
            unit_vectors - quantised * scale, axis=1
        )
        for row, vector, code in zip(rows, matrix, quantised):
            digests[row] = hashlib.blake2b(vector.tobytes(), digest_size=16).digest()
            codes[row] = code.tobytes()
    digests = pa.array(digests, pa.binary())
    codes = pa.array(codes, pa.binary())
    return record(digest=digests, code=codes, scale=scales, error=errors)


def _find_candidate_pairs(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[np.ndarray]:
    """Yield pairs whose similarity may reach the threshold, as ``(2, n)`` arrays of row indices."""
    is_left, is_right, scales, errors = numpy_columns(
        tile, "left", "right", "scale", "error"
    )
    codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.int8).reshape(
        tile.num_rows, -1
    )
    # Codes are multiplied as float32 to use BLAS. This margin covers the worst-case rounding error.
    cutoff = threshold - (codes.shape[1] + 8) * 2.0**-22
    dequantised = codes * scales[:, None].astype(np.float32)
    for left_rows in _iter_chunks(np.flatnonzero(is_left), _MATMUL_BLOCK_SIZE):
        left_vectors = dequantised[left_rows]
        for right_rows in _iter_chunks(np.flatnonzero(is_right), _MATMUL_BLOCK_SIZE):
            is_diagonal_tile = is_right[left_rows[0]]
            if is_diagonal_tile and right_rows[-1] <= left_rows[0]:
                continue
            products = left_vectors @ dequantised[right_rows].T
            max_error_bounds = (1 + errors[left_rows]) * (
                1 + errors[right_rows].max()
            ) - 1
            candidates = np.flatnonzero(
                products.max(axis=1) + max_error_bounds >= cutoff
            )
            error_bounds = (
                np.outer(1 + errors[left_rows[candidates]], 1 + errors[right_rows]) - 1
            )
            left_indices, right_indices = np.nonzero(
                products[candidates] + error_bounds >= cutoff
            )
            pairs = np.column_stack(
                [left_rows[candidates[left_indices]], right_rows[right_indices]]
            )
            pairs = pairs[pairs[:, 0] < pairs[:, 1]] if is_diagonal_tile else pairs
            yield from (chunk.T for chunk in _iter_chunks(pairs, _PAIR_BATCH_SIZE))


def _iter_chunks(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _filter_candidates(
    threshold: float, batch: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    is_candidate = np.zeros(batch.num_rows, bool)
    for tile in tiles:
        for pairs in _find_candidate_pairs(batch[tile], threshold):
            is_candidate[tile][pairs] = True
    return batch.filter(is_candidate)


def _verify_candidates(
    threshold: float, batch: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    return pa.concat_batches([_verify_tile(threshold, batch[tile]) for tile in tiles])


def _verify_tile(threshold: float, tile: pa.RecordBatch) -> pa.RecordBatch:
    tile = tile.sort_by("vec_id")
    ids, copies = numpy_columns(tile, "vec_id", "copies")
    matrix = _matrix(tile["embedding"])
    norms = np.linalg.norm(matrix, axis=1)
    neighbour_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for left_rows, right_rows in _find_candidate_pairs(tile, threshold):
        similarities = np.vecdot(matrix[left_rows], matrix[right_rows]) / (
            norms[left_rows] * norms[right_rows]
        )
        left_rows = left_rows[similarities >= threshold]
        right_rows = right_rows[similarities >= threshold]
        np.add.at(neighbour_counts, left_rows, copies[right_rows])
        np.add.at(neighbour_counts, right_rows, copies[left_rows])
        union(roots, left_rows, right_rows)
    columns = {
        "digest": tile["digest"],
        "links": neighbour_counts,
        "node": ids,
        "root": ids[roots],
    }
    return pa.record_batch(columns).filter(neighbour_counts > 0)
