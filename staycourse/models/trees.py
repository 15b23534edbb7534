"""In-memory layout, serialization and traversal of decision trees.

A tree is an array of nodes in level order, so it needs no child pointers: the children of the
i-th internal node are at 2i + 1 and 2i + 2. In a table, each tree is a row and each node field is
an array column. Prediction functions take records as ``columns``: a matrix with one row per input.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from staycourse.schema import OUTCOMES

LEAF = -1
OUTPUTS = tuple(f"for_{outcome.lower()}" for outcome in OUTCOMES)

# Up to this many nodes, evaluating each split on whole columns is faster than per-record traversal.
SMALL_TREE = 511

# Number of levels to descend before filtering out records that have reached a leaf.
_STEPS_AT_ONCE = 6

# Records per batch, sized so that their ranks fit in the CPU cache.
_CACHED_RECORDS = 8192

# A record goes right if its input equals ``cut`` (categorical split) or exceeds it (numeric split).
_FIELDS = (
    ("input", "i2", "smallint"),
    ("is_code", "?", "boolean"),
    ("cut", "f8", "double"),
    ("null_right", "?", "boolean"),
    ("cover", "f8", "double"),
    ("gain", "f4", "float"),
    *[(name, "f8", "double") for name in OUTPUTS],
)
NODE = np.dtype([(name, dtype) for name, dtype, _ in _FIELDS], align=True)
TEST = ["input", "is_code", "cut", "null_right"]
TREE_SCHEMA = ", ".join(f"{name} array<{sql_type}>" for name, _, sql_type in _FIELDS)


class FeatureMatrix:
    """Feature matrix shared across trees, indexed like an array with one row per input.

    Large trees compare ranks instead of values. Ranks are computed lazily, cached, and downcast so
    that all the ranks of a record are fetched from memory together.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        self._matrix, self.shape = matrix, matrix.shape

    @classmethod
    def of(cls, columns: np.ndarray | FeatureMatrix) -> FeatureMatrix:
        """Wrap an array, or return an existing instance as is to reuse its cached ranks."""
        return columns if isinstance(columns, cls) else cls(columns)

    def __getitem__(self, index: int | slice) -> np.ndarray:
        return self._matrix[index]

    @cached_property
    def ranked(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Distinct values per input, and a row of 1-based dense ranks per record (0 for null)."""
        values, inverse = zip(
            *(np.unique(col, return_inverse=True) for col in self._matrix)
        )
        ranks = (np.array(inverse) + 1) * ~np.isnan(self._matrix)
        downcast = ranks.T.astype(
            np.min_scalar_type(ranks.max(initial=0) + 1), order="C"
        )
        return [distinct[~np.isnan(distinct)] for distinct in values], downcast


def allocate_nodes(count: int) -> np.ndarray:
    """Allocate ``count`` nodes, initialized as leaves with zero outputs."""
    nodes = np.zeros(count, NODE)
    nodes["input"] = LEAF
    return nodes


def trees_to_arrow(trees: Sequence[np.ndarray], **keys: pa.Array) -> pa.RecordBatch:
    """Convert trees to an Arrow batch with one row per tree and the key columns first."""
    nodes = np.concatenate([allocate_nodes(0), *trees], dtype=NODE)
    offsets = pa.array(np.cumsum([0, *map(len, trees)]), pa.int32())
    fields = {
        name: pa.ListArray.from_arrays(offsets, nodes[name].copy())
        for name in NODE.names
    }
    return pa.record_batch(keys | fields)


def trees_from_arrow(table: pa.Table) -> Iterator[np.ndarray]:
    """Yield one tree per row of an Arrow table."""
    for batch in table.to_batches():
        end_offsets = batch["input"].value_lengths().to_numpy().cumsum()
        nodes = allocate_nodes(end_offsets.max(initial=0))
        for name in NODE.names:
            nodes[name] = batch[name].flatten().to_numpy(zero_copy_only=False)
        yield from np.split(nodes, end_offsets)[:-1]


def pack_tree(tree: np.ndarray, with_cover: bool) -> bytes:
    """Compress a tree for inference, keeping only splits, leaf outputs and optionally cover."""
    stripped = allocate_nodes(len(tree))
    for name in [*TEST, "cover"] if with_cover else TEST:
        stripped[name] = tree[name]
    for name in OUTPUTS:
        stripped[name] = np.where(tree["input"] == LEAF, tree[name], 0)
    return len(tree).to_bytes(8) + pa.compress(
        stripped.view(np.uint8), "zstd", asbytes=True
    )


def unpack_tree(packed: bytes) -> np.ndarray:
    """Deserialize a tree produced by ``pack_tree``."""
    num_bytes = int.from_bytes(packed[:8]) * NODE.itemsize
    return np.frombuffer(pa.decompress(packed[8:], num_bytes, "zstd"), NODE)


def gather(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Take values at indices known to be in range. Wrap mode is faster than bounds checking."""
    return values.take(indices, axis, mode="wrap")


def right_split_mask(
    columns: Sequence[np.ndarray],
    input_idx: int,
    is_categorical: bool,
    cut: float,
    null_right: bool,
) -> np.ndarray:
    """Return a mask of the records that a split sends to the right child."""
    go_right = columns[input_idx] == cut if is_categorical else columns[input_idx] > cut
    return go_right | np.isnan(columns[input_idx]) if null_right else go_right


def leaf_outputs(tree: np.ndarray, columns: np.ndarray | FeatureMatrix) -> np.ndarray:
    """Return the outputs of the leaf that each record reaches, one row per record."""
    if len(tree) > SMALL_TREE:
        return _get_node_outputs(
            tree, _TreeTraversal(tree, FeatureMatrix.of(columns)).leaves()
        )
    return _get_node_outputs(
        tree, np.broadcast_to(_find_leaves_bottom_up(tree, columns), columns.shape[1])
    )


def varied_outputs(
    tree: np.ndarray,
    columns: np.ndarray | FeatureMatrix,
    grids: Mapping[int, np.ndarray],
) -> np.ndarray:
    """Sweep each input in turn over its grid and stack the ``leaf_outputs`` column-wise.

    Small trees re-evaluate only the splits on that input and their ancestors. Large trees restart
    each record's traversal at the first split whose result changes with the next grid value.
    """
    num_records, leaves = columns.shape[1], []
    traversal = (
        _TreeTraversal(tree, FeatureMatrix.of(columns))
        if len(tree) > SMALL_TREE
        else None
    )
    for input_idx, grid in grids.items():
        if traversal is None:
            varied = [*columns[:input_idx], grid[:, None], *columns[input_idx + 1 :]]
            leaves.append(
                np.broadcast_to(
                    _find_leaves_bottom_up(tree, varied), (len(grid), num_records)
                )
            )
        else:
            leaves.append(traversal.varied_leaves(input_idx, grid))
    return _get_node_outputs(tree, np.concatenate(leaves).T).reshape(num_records, -1)


def _get_node_outputs(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return np.column_stack([tree[name] for name in OUTPUTS]).take(nodes, axis=0)


def _find_leaves_bottom_up(
    tree: np.ndarray, columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Find each record's leaf by propagating leaf indices from the leaves up to the root."""
    leaves = list(np.arange(len(tree), dtype=np.min_scalar_type(len(tree))))
    inner = np.flatnonzero(tree["input"] != LEAF)[::-1]
    for node, split in zip(inner, tree[TEST][inner].tolist()):
        go_right = right_split_mask(columns, *split)
        if_right = leaves.pop()
        if_left = leaves.pop()
        leaves[node] = if_left ^ go_right.view(np.uint8) * (if_left ^ if_right)
    return leaves[0]


class _TreeTraversal:
    """Vectorized top-down traversal of a large tree.

    Each node is a row of four small integers: the input index, the lowest rank that goes right, the
    number of ranks that go right, and the offset to the left child. A leaf sends no ranks right and
    points to itself.
    """

    def __init__(self, tree: np.ndarray, columns: FeatureMatrix) -> None:
        values, self._ranks = columns.ranked
        self._tree = tree
        self._is_inner = tree["input"] != LEAF
        self._inner = inner = np.flatnonzero(self._is_inner)
        self._null_right = tree["null_right"] & self._is_inner
        input_idx, is_categorical, cut = (
            tree[name][inner] for name in ("input", "is_code", "cut")
        )
        start, end = np.zeros((2, len(inner)), np.intp)
        for i, distinct in enumerate(values):
            splits = np.flatnonzero(input_idx == i)
            start[splits], end[splits] = distinct.searchsorted(
                cut[splits], "right"
            ), len(distinct)
            cat_splits = splits[is_categorical[splits]]
            start[cat_splits], end[cat_splits] = (
                distinct.searchsorted(cut[cat_splits]),
                start[cat_splits],
            )
        left_offsets = 2 * np.arange(len(inner)) + 1 - inner
        min_dtype = np.min_scalar_type(
            max(left_offsets.max(initial=0) + 1, len(values))
        )
        self._nodes = np.zeros(
            (len(tree), 4), np.promote_types(min_dtype, self._ranks.dtype)
        )
        for field, data in zip(
            self._nodes.T, (input_idx, start + 1, end - start, left_offsets)
        ):
            field[inner] = data

    def leaves(self) -> np.ndarray:
        """Return the leaf index for each record."""
        return self._descend(
            self._nodes, self._null_right, np.zeros(len(self._ranks), np.intp)
        )

    def varied_leaves(self, input_idx: int, grid: np.ndarray) -> np.ndarray:
        """Return ``leaves`` with one input set to each grid value, one row per value."""
        split_idx = np.flatnonzero(self._tree["input"] == input_idx)
        splits = self._tree[split_idx]
        left_offsets = self._nodes[split_idx, 3]
        nodes = self._nodes.copy()
        null_right = self._null_right.copy()
        nodes[split_idx, 2], null_right[split_idx] = 0, False
        leaves = np.zeros((len(grid) + 1, len(self._ranks)), np.intp)
        for value, prev_leaves, next_leaves in zip(grid, leaves, leaves[1:]):
            go_right = np.where(
                splits["is_code"], value == splits["cut"], value > splits["cut"]
            )
            offsets = left_offsets + (go_right | np.isnan(value) & splits["null_right"])
            restart_nodes = self._highest_above(
                split_idx[nodes[split_idx, 3] != offsets]
            )
            nodes[split_idx, 3] = offsets
            next_leaves[:] = self._descend(
                nodes, null_right, gather(restart_nodes, prev_leaves)
            )
        return leaves[1:]

    def _highest_above(self, marked: np.ndarray) -> np.ndarray:
        """Return each node's highest marked ancestor, or the node itself if it has none."""
        num_nodes = len(self._tree)
        ancestors = np.full(num_nodes, num_nodes)
        ancestors[marked] = marked
        start, end = 0, self._inner.searchsorted(1)
        while start < end:
            children = ancestors[2 * start + 1 : 2 * end + 1]
            np.minimum(
                children, ancestors[self._inner[start:end]].repeat(2), out=children
            )
            start = end
            end = self._inner.searchsorted(2 * end + 1)
        return np.where(ancestors < num_nodes, ancestors, np.arange(num_nodes))

    def _descend(
        self, nodes: np.ndarray, null_right: np.ndarray, node_idx: np.ndarray
    ) -> np.ndarray:
        """Advance every record from its current node to a leaf, updating ``node_idx`` in place."""
        num_inputs = self._ranks.shape[1]
        any_null_right = null_right.any()
        active = np.flatnonzero(gather(self._is_inner, node_idx))
        while len(active):
            active_nodes, row_offsets = gather(node_idx, active), active * num_inputs
            for start in range(0, len(active), _CACHED_RECORDS):
                node, row = (
                    arr[start : start + _CACHED_RECORDS]
                    for arr in (active_nodes, row_offsets)
                )
                for _ in range(_STEPS_AT_ONCE):
                    input_idx, min_rank, num_ranks, left_offsets = gather(
                        nodes, node, axis=0
                    ).T
                    rank = gather(self._ranks, row + input_idx)
                    # Unsigned subtraction wraps a rank below min_rank to a value above num_ranks.
                    go_right = rank - min_rank < num_ranks
                    if any_null_right:
                        go_right |= (rank == 0) & gather(null_right, node)
                    node += left_offsets + go_right
            node_idx[active] = active_nodes
            active = active.compress(gather(self._is_inner, active_nodes))
        return node_idx
