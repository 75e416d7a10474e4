"""Split finding for the forest's trees, from a node's histogram or directly from the rows of a small node.

Weights are integers and labels are multiples of a power of two, so all sums are exact. A node therefore gets the
same split from its histogram as from its rows, regardless of row order.
"""

import numpy as np

from nightrate.models.bins import HistogramLayout
from nightrate.models.trees import LEAF, Tree

# An entry packs a bin index into its high bits and a row index into this many low bits.
ROW_BITS = 32
ROW_MASK = (1 << ROW_BITS) - 1
# Features are processed in blocks of about this many entries, to fit in the CPU cache.
BLOCK_ENTRIES = 12_000


def build_histogram(
    bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, layout: HistogramLayout
) -> np.ndarray:
    """Return the weighted count, label sum and squared label sum for each bin of each feature."""
    flat_bins = (bins[:, layout.columns] + layout.starts).ravel()
    terms = (weights, weights * labels, weights * labels**2)
    return np.array(
        [
            np.bincount(flat_bins, term.repeat(len(layout.columns)), layout.size)
            for term in terms
        ]
    )


def split_node(histogram: np.ndarray, layout: HistogramLayout) -> Tree:
    """Build a node from its histogram, with two children if a split has positive gain. Non-empty bins act as rows."""
    bins_by_feature = np.split(np.arange(layout.size), layout.starts[1:])
    entries = np.empty((len(bins_by_feature), max(map(len, bins_by_feature))), np.int64)
    for feature_entries, feature_bins, start in zip(
        entries, bins_by_feature, layout.starts, strict=True
    ):
        nonempty_bins = feature_bins[histogram[0, feature_bins] > 0]
        feature_entries[:] = nonempty_bins[-1] - start << ROW_BITS | layout.size
        feature_entries[: len(nonempty_bins)] = (
            nonempty_bins - start << ROW_BITS | nonempty_bins
        )
    (is_split,), (best_feature,), (split_position,) = _find_best_splits(
        entries, np.append(histogram[1] + 1j * histogram[0], 0), np.array([0])
    )

    bin_stats = histogram[:, bins_by_feature[best_feature]]
    child_stats = (
        np.split(
            bin_stats,
            [_split_threshold(entries, best_feature, split_position) + 1],
            axis=1,
        )
        if is_split
        else []
    )
    weight, label_sum, sum_squares = np.array(
        [stats.sum(axis=1) for stats in (bin_stats, *child_stats)]
    ).T
    tree = _make_leaves(
        label_sum / weight,
        weight,
        np.maximum(sum_squares / weight - (label_sum / weight) ** 2, 0),
    )
    if is_split:
        tree.feature[0], tree.threshold[0] = layout.columns[
            best_feature
        ], _split_threshold(entries, best_feature, split_position)
    return tree


def grow_tree(
    bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, features: np.ndarray
) -> Tree:
    """Grow a tree level by level until no split has positive gain. Ties are broken by the order of `features`."""
    entries = np.sort(
        bins.T[features].astype(np.int64) << ROW_BITS | np.arange(len(labels))
    )
    moments = weights * (labels + 1j)
    row_sides = np.zeros(len(labels), np.int8)
    tree = _make_leaves(*np.zeros((3, 2 * len(labels))))
    nodes, sizes, n_nodes = np.array([0]), np.array([len(labels)]), 1
    while len(nodes):
        rows = entries[0] & ROW_MASK
        starts = np.cumsum(sizes) - sizes
        positions = np.arange(len(rows))
        entry_nodes = np.repeat(np.arange(len(nodes)), sizes)
        totals = np.add.reduceat(moments[rows], starts)
        tree.value[nodes], tree.cover[nodes] = totals.real / totals.imag, totals.imag
        squared_errors = (
            weights[rows] * (labels[rows] - tree.value[nodes][entry_nodes]) ** 2
        )
        tree.impurity[nodes] = np.add.reduceat(squared_errors, starts) / totals.imag

        is_split, best_features, best_positions = _find_best_splits(
            entries, moments, starts
        )
        parents = nodes[is_split]
        split_positions = best_positions[is_split]
        split_features = best_features[is_split]
        tree.feature[parents], tree.threshold[parents] = features[
            split_features
        ], _split_threshold(entries, split_features, split_positions)

        entry_sides = (
            np.where(positions <= best_positions[entry_nodes], -1, 1)
            * is_split[entry_nodes]
        )
        row_sides[entries[best_features[entry_nodes], positions] & ROW_MASK] = (
            entry_sides
        )
        n_left = split_positions + 1 - starts[is_split]
        left = n_nodes + 2 * parents.argsort().argsort()
        nodes = np.concatenate([left, left + 1])
        sizes = np.concatenate([n_left, sizes[is_split] - n_left])
        entries = _partition_entries(entries, row_sides, n_left.sum(), sizes.sum())
        n_nodes += len(nodes)
    return Tree(*(array[:n_nodes] for array in tree.arrays()))


def _make_leaves(value: np.ndarray, cover: np.ndarray, impurity: np.ndarray) -> Tree:
    return Tree(
        np.full(len(value), LEAF),
        np.full(len(value), np.inf),
        value,
        cover.astype(np.int64),
        impurity,
    )


def _find_best_splits(
    entries: np.ndarray, moments: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return, per node, whether a split reduces squared error, the best feature, and the position to split after.

    `entries[i]` holds the rows grouped by node at offsets `starts`, sorted within each node by their bin of feature i.
    `moments` holds each row's weighted label as the real part and its weight as the imaginary part, so one cumulative
    sum evaluates every candidate split. Ties go to the first feature, then to the first position.
    """
    n_entries = entries.shape[1]
    sizes = np.diff(starts, append=n_entries)
    totals = np.add.reduceat(moments[entries[0] & ROW_MASK], starts)
    preceding_totals = (totals.cumsum() - totals).repeat(sizes)
    node_weight = totals.imag.repeat(sizes)
    node_mean = (totals.real / totals.imag).repeat(sizes)
    gains = np.empty(entries.shape, np.float32)
    for block in _block_slices(entries):
        prefix_sums = np.cumsum(
            moments.take(entries[block] & ROW_MASK, mode="wrap"), axis=1
        )
        left_weight = prefix_sums.imag - preceding_totals.imag
        deviation = prefix_sums.real - preceding_totals.real - left_weight * node_mean
        gains[block] = (
            deviation * deviation / (left_weight * (node_weight - left_weight) + 1e-9)
        )
        flat_entries = entries[block].ravel()
        gains[block].ravel()[:-1] *= (flat_entries[1:] ^ flat_entries[:-1]) > ROW_MASK
    best_gains = gains.max(axis=0)
    best_gains[starts + sizes - 1] = 0
    tied_positions = np.flatnonzero(
        best_gains == np.maximum.reduceat(best_gains, starts).repeat(sizes)
    )
    candidates = gains[:, tied_positions].argmax(axis=0) * n_entries + tied_positions
    best_features, best_positions = np.divmod(
        np.minimum.reduceat(candidates, tied_positions.searchsorted(starts)), n_entries
    )
    return best_gains[best_positions] > 0, best_features, best_positions


def _split_threshold(
    entries: np.ndarray, feature: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Return the last bin of the left child, midway through any empty bins between the two children."""
    return (
        (entries[feature, position] >> ROW_BITS)
        + (entries[feature, position + 1] >> ROW_BITS)
        - 1
    ) // 2


def _partition_entries(
    entries: np.ndarray, row_sides: np.ndarray, n_left: int, n_active: int
) -> np.ndarray:
    """Stably partition entries into left (side -1) then right (side 1), dropping rows with side 0."""
    partitioned = np.empty((len(entries), n_active), entries.dtype)
    for block in _block_slices(entries):
        entry_sides = row_sides[entries[block] & ROW_MASK]
        for side, target in (
            (-1, partitioned[block, :n_left]),
            (1, partitioned[block, n_left:]),
        ):
            target[:] = (
                entries[block]
                .compress((entry_sides == side).ravel())
                .reshape(target.shape)
            )
    return partitioned


def _block_slices(entries: np.ndarray) -> list[slice]:
    step = max(1, BLOCK_ENTRIES // entries.shape[1])
    return [slice(start, start + step) for start in range(0, len(entries), step)]
