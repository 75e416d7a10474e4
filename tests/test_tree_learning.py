"""Check executor-side tree routines against brute-force implementations."""

import numpy as np
import pytest

from nightrate.models.bagging import bootstrap_counts
from nightrate.models.bins import Bins
from nightrate.models.full_trees import grow_tree, build_histogram, split_node
from nightrate.models.trees import LEAF, sum_permuted_predictions
from tests.support import fit_bagged_tree


@pytest.fixture(scope="module")
def rows():
    """Return (x, y) with tied values, a constant column and duplicate feature rows with different labels."""
    rng = np.random.default_rng(3)
    x = np.column_stack(
        [
            rng.integers(0, 30, 150),
            rng.integers(0, 3, 150),
            np.ones(150),
            rng.integers(0, 9, 150),
        ]
    )
    x[:10] = x[0]
    return x, np.sin(x[:, 0] / 4) + x[:, 1] * (x[:, 3] > 4) + rng.normal(size=150) / 5


def members(tree, x):
    """Return a boolean mask for each node, selecting the rows that pass through it."""
    return [
        (np.array(tree.paths(x)) == node).any(axis=0)
        for node in range(len(tree.feature))
    ]


def candidate_splits(x, node_mask):
    return [
        node_mask & (column <= value)
        for column in x.T
        for value in np.unique(column[node_mask])[:-1]
    ]


def test_fully_grown_tree_chooses_best_split_until_no_candidates_remain(rows):
    x, y = rows
    tree = fit_bagged_tree(x, y, 5)
    weights = bootstrap_counts(np.arange(len(y)), 5)

    def weighted_sse(*masks):
        return sum(
            weights[mask] @ (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
            for mask in masks
        )

    in_bag_masks = [node_mask & (weights > 0) for node_mask in members(tree, x)]
    for node, node_mask in enumerate(in_bag_masks):
        assert (
            tree.cover[node],
            tree.value[node],
            tree.cover[node] * tree.impurity[node],
        ) == pytest.approx(
            (
                weights[node_mask].sum(),
                np.average(y[node_mask], weights=weights[node_mask]),
                weighted_sse(node_mask),
            )
        )
        split_errors = [
            weighted_sse(left_mask, node_mask & ~left_mask)
            for left_mask in candidate_splits(x, node_mask)
        ]
        assert (tree.feature[node] == LEAF) == (not split_errors)
        if split_errors:
            assert weighted_sse(
                *in_bag_masks[tree.left[node] : tree.left[node] + 2]
            ) == pytest.approx(min(split_errors), abs=1e-4)


def test_histogram_split_matches_row_based_split_with_ties(rows):
    (x, y), rng = rows, np.random.default_rng(6)
    bins = Bins([np.arange(int(column.max())) + 0.5 for column in x.T])
    for size in [*range(1, 12)] * 20 + [150]:
        sample_indices = rng.permutation(150)[:size]
        layout = bins.layout(rng.permutation(4))
        node_data = (
            x[sample_indices].astype(np.uint8),
            np.rint(y[sample_indices]),
            rng.integers(1, 3, size),
        )
        actual = split_node(build_histogram(*node_data, layout), layout)
        expected = grow_tree(*node_data, layout.columns)
        assert (actual.feature[0], actual.threshold[0]) == (
            expected.feature[0],
            expected.threshold[0],
        )
        np.testing.assert_array_equal(
            [actual.value, actual.cover], [expected.value[:3], expected.cover[:3]]
        )
        np.testing.assert_allclose(actual.impurity, expected.impurity[:3], atol=1e-12)


def test_bootstrap_samples_are_independent_across_trees():
    counts_a, counts_b = (
        bootstrap_counts(np.arange(100_000), tree_id) for tree_id in (0, 1)
    )
    assert (counts_a.mean(), counts_a.var(), (counts_a > 0).mean()) == pytest.approx(
        (1, 1, 0.632), abs=0.02
    )
    assert abs(np.corrcoef(counts_a, counts_b)[0, 1]) < 0.02


def test_tree_can_be_pruned_to_any_depth(rows):
    x, y = rows
    tree = fit_bagged_tree(x, y, 5)
    for depth, nodes in enumerate(tree.paths(x)):
        assert tree.depths[nodes].max() == depth
        np.testing.assert_array_equal(
            tree.stopped_at(tree.depths >= depth).predict(x), tree.value[nodes]
        )


def test_permutation_errors_match_brute_force(rows):
    x, y = rows
    trees = [fit_bagged_tree(x, y, tree_id) for tree_id in range(3)]
    x_permuted = np.roll(x, 17, axis=0)
    variants = [
        x,
        *(
            np.where(np.arange(4) == feature_index, x_permuted, x)
            for feature_index in range(4)
        ),
    ]
    expected = [
        (y - np.mean([tree.predict(variant) for tree in trees], axis=0)) ** 2
        for variant in variants
    ]
    np.testing.assert_allclose(
        (y - sum_permuted_predictions(trees, x, x_permuted).T / 3) ** 2,
        expected,
        atol=1e-12,
    )
