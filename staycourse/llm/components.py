"""Distributed connected components over an edge table, without collecting the edges."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.cluster import materialize, get_parallelism
from staycourse.operators.frames import skew_join
from staycourse.shipping import ship_package

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 2_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component_id)`` for every node except the smallest in each component.

    ``edges`` holds undirected edges between the ids ``node`` and ``root``; edges with a null id
    are ignored. Each iteration repartitions the edges evenly, contracts each partition to star
    graphs with union-find, then merges and flattens overlapping stars. The edge count never
    increases, and the number of iterations is logarithmic in the length of the longest path.
    """
    ship_package(edges.sparkSession)
    edges = materialize(edges.filter("node != root").select("node", "root"))
    num_partitions = max(
        get_parallelism(edges), math.ceil(edges.count() / EDGES_PER_TASK)
    )
    while True:
        stars = materialize(
            edges.repartition(num_partitions).mapInArrow(
                _contract_to_stars, EDGE_SCHEMA
            )
        )
        parents = materialize(_select_parents(stars))
        unconverged = parents.filter("unsettled").select("node", "parent", "links")
        num_unconverged = unconverged.count()
        if not num_unconverged:
            return parents.selectExpr("node", "parent AS component_id")
        merge_edges = skew_join(
            stars, unconverged, ["node"], "links", num_unconverged
        ).filter("root > parent")
        children = parents.selectExpr("node AS child", "parent AS node")
        flattened = skew_join(children, unconverged, ["node"], "links", num_unconverged)
        edges = merge_edges.selectExpr("root AS node", "parent AS root").union(
            flattened.selectExpr("child", "coalesce(parent, node)")
        )


def union(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each ``(src, dst)`` pair in place, pointing every node at its set's smallest member."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, (src, dst) = np.unique(np.hstack(edges), return_inverse=True)
        roots = np.arange(len(nodes))
        union(roots, src, dst)
        is_child = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def _select_parents(stars: DataFrame) -> DataFrame:
    """Select each node's smallest root as its parent.

    A node is flagged ``unsettled`` if it has multiple roots or is itself a root.
    """
    endpoints = stars.selectExpr(
        "stack(2, node, root, root, bigint(NULL)) AS (node, root)"
    )
    node_stats = endpoints.groupBy("node").agg(
        F.expr("min(root) AS parent"),
        F.expr("count(*) AS links"),
        F.expr("min(root) < max(root) OR count(root) < count(*) AS unsettled"),
    )
    return node_stats.filter("parent IS NOT NULL")
