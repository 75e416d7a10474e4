"""A regression tree stored as flat arrays, with vectorized traversal over batches of rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEAF = -1
# One row per tree.
TREE_SCHEMA = "tree bigint, feature array<bigint>, threshold array<double>, value array<double>, cover array<bigint>"
NODE_FIELDS = ("feature", "threshold", "value", "cover", "impurity")


class PermutedLeaves(NamedTuple):
    """Each row's original leaf, and the new `leaves` that `rows` reach when the features in `inputs` are permuted."""

    own_leaves: np.ndarray
    rows: np.ndarray
    inputs: np.ndarray
    leaves: np.ndarray


@dataclass(frozen=True, eq=False)
class Tree:
    """A regression tree with nodes in level order, so the children of the k-th split are nodes 2k + 1 and 2k + 2.

    A row goes left if its value at index `feature` is at most `threshold`. A leaf has the feature LEAF and an
    infinite threshold. `value` is a node's prediction and `cover` is the number of training rows that reached it.
    `impurity`, if available, is the variance of their labels.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    impurity: np.ndarray | None = None

    @classmethod
    def single_leaf(cls, cover: int = 0) -> "Tree":
        """Create a tree with no splits."""
        return cls(np.array([LEAF]), np.array([np.inf]), np.zeros(1), np.array([cover]))

    @cached_property
    def left(self) -> np.ndarray:
        """The index of each node's left child. Leaves point to themselves, so rows stay at a leaf once there."""
        is_split = self.feature != LEAF
        return np.where(is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(is_split)))

    @cached_property
    def parent(self) -> np.ndarray:
        """The index of each node's parent. The root points to itself."""
        return np.concatenate([[0], np.flatnonzero(self.feature != LEAF).repeat(2)])

    @cached_property
    def depths(self) -> np.ndarray:
        """The depth of each node, with the root at depth 0."""
        level_ends = [1]
        while level_ends[-1] < len(self.feature):
            level_ends.append(self.parent.searchsorted(level_ends[-1]))
        return np.repeat(np.arange(len(level_ends)), np.diff(level_ends, prepend=0))

    def arrays(self) -> list[np.ndarray]:
        """Return the node arrays that are not None, in NODE_FIELDS order."""
        return [
            array
            for field in NODE_FIELDS
            if (array := getattr(self, field)) is not None
        ]

    def with_last_replaced(self, n_nodes: int, replacement: "Tree") -> "Tree":
        """Return a copy with the last `n_nodes` nodes replaced by those in `replacement`."""
        pairs = zip(self.arrays(), replacement.arrays(), strict=True)
        return Tree(*(np.concatenate([old[:-n_nodes], new]) for old, new in pairs))

    def numbers(self) -> np.ndarray:
        """Return binary heap node IDs: the root is 1 and the children of n are 2n and 2n + 1. Valid up to depth 62."""
        node_ids = np.ones(len(self.feature), np.int64)
        for level in np.split(
            np.arange(len(node_ids)), np.flatnonzero(np.diff(self.depths)) + 1
        )[1:]:
            node_ids[level] = 2 * node_ids[self.parent[level]] + (level % 2 == 0)
        return node_ids

    def stopped_at(self, stop_mask: np.ndarray) -> "Tree":
        """Return a copy in which each descendant of a masked node takes the value of its topmost masked ancestor.

        `stop_mask` must include all descendants of every node it marks.
        """
        source = np.where(
            stop_mask[self.parent], self.parent, np.arange(len(stop_mask))
        )
        while not np.array_equal(ancestor := source[source], source):
            source = ancestor
        return replace(self, value=self.value[source])

    def paths(self, x: np.ndarray) -> list[np.ndarray]:
        """Return the decision paths of the rows of `x`, as one array of node indices per depth."""
        flat_x = x.ravel()
        row_offsets = np.arange(len(x)) * x.shape[1]
        path = [np.zeros(len(x), np.intp)]
        while (feature := self.feature.take(path[-1])).max(initial=LEAF) != LEAF:
            path.append(
                self.left.take(path[-1])
                + (flat_x.take(row_offsets + feature) > self.threshold.take(path[-1]))
            )
        return path

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches."""
        return self.paths(x)[-1]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        return self.value.take(self.leaves(x))

    def detours(self, x: np.ndarray, donors: np.ndarray) -> PermutedLeaves:
        """Find the leaves reached when one feature at a time is replaced with the value from the row's donor.

        Only replacements that change the row's decision path can affect the result, so only those are traversed.
        """
        path = np.array(self.paths(x))
        n_features = x.shape[1]
        offsets = np.arange(len(x)) * n_features + self.feature.take(path[:-1])
        donor_nodes = self.left.take(path[:-1]) + (
            donors.take(offsets) > self.threshold.take(path[:-1])
        )
        diverges = donor_nodes != path[1:]
        offsets, first_divergence = np.unique(offsets[diverges], return_index=True)
        current_nodes, (rows, features) = donor_nodes[diverges][
            first_divergence
        ], np.divmod(offsets, n_features)

        active = np.flatnonzero(self.feature.take(current_nodes) != LEAF)
        while len(active):
            node = current_nodes.take(active)
            split_offsets = rows.take(active) * n_features + self.feature.take(node)
            value = np.where(
                split_offsets == offsets.take(active),
                donors.take(split_offsets),
                x.take(split_offsets),
            )
            current_nodes[active] = node = self.left.take(node) + (
                value > self.threshold.take(node)
            )
            active = active[self.feature.take(node) != LEAF]
        return PermutedLeaves(path[-1], rows, features, current_nodes)


def sum_permuted_predictions(
    trees: Sequence[Tree], x: np.ndarray, donors: np.ndarray
) -> np.ndarray:
    """Sum the trees' predictions per row: first the baseline, then with each feature taken from the donor in turn."""
    baseline = np.zeros(len(x))
    deltas = np.zeros((len(x), 1 + x.shape[1]))
    for tree in trees:
        original_leaves, rows, features, permuted_leaves = tree.detours(x, donors)
        baseline += tree.value[original_leaves]
        deltas[rows, 1 + features] += (
            tree.value[permuted_leaves] - tree.value[original_leaves[rows]]
        )
    return baseline[:, None] + deltas


def trees_to_arrow(
    trees: Sequence[Tree], tree_ids: Sequence[int] | None = None
) -> pa.Table:
    """Serialize trees to TREE_SCHEMA rows, plus `impurity` if available. `tree_ids` defaults to 0, 1, 2, ..."""
    columns = dict(
        zip(
            NODE_FIELDS,
            map(pa.array, zip(*(tree.arrays() for tree in trees), strict=True)),
            strict=False,
        )
    )
    return pa.table(
        {"tree": pa.array(tree_ids or range(len(trees)), pa.int64()), **columns}
    )


def trees_from_arrow(table: pa.Table | pa.RecordBatch) -> list[Tree]:
    """Deserialize the output of `trees_to_arrow`, sorted by tree ID."""
    columns = [table[field] for field in NODE_FIELDS if field in table.column_names]
    order = np.argsort(table["tree"].to_numpy(), kind="stable")
    return [
        Tree(*(column[row].values.to_numpy() for column in columns)) for row in order
    ]
