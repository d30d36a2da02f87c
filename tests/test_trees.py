"""Tests for vectorized tree routing and histogram aggregation against naive reference implementations."""

from dataclasses import replace
from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest

from doortime.models import trees
from doortime.models.routing import TreeRouter
from doortime.models.trees import Histograms, Tree

BIN_COUNTS = np.array([1, 2, 3, 7, 40, 256, 700])


def make_random_tree(
    rng: np.random.Generator, depth: int, bins: np.ndarray
) -> tuple[Tree, np.ndarray]:
    """Return a random tree with threshold and categorical splits, and the leaf index of each row."""
    parents = []
    features = []
    split_masks = [np.zeros(0, bool)]
    leaf_ids = np.zeros(bins.shape[1], int)
    for _ in range(depth):
        for parent in np.flatnonzero(rng.random(len(parents) + 1) < 0.8).tolist():
            feature = int(rng.integers(len(BIN_COUNTS)))
            split_mask = rng.random(BIN_COUNTS[feature]) < 0.5
            split_mask[1:] = (
                np.sort(split_mask[1:]) if rng.random() < 0.5 else split_mask[1:]
            )
            parents = [*parents, parent]
            features = [*features, feature]
            split_masks = [*split_masks, split_mask]
            leaf_ids[(leaf_ids == parent) & split_mask[bins[feature]]] = len(parents)
    return (
        Tree(
            tuple(parents),
            tuple(features),
            np.packbits(np.concatenate(split_masks)),
            depth,
        ),
        leaf_ids,
    )


def make_random_bins(rng: np.random.Generator, n_rows: int) -> np.ndarray:
    return np.array(
        [rng.integers(n_bins, size=n_rows) for n_bins in BIN_COUNTS], np.uint16
    )


@pytest.mark.parametrize("n_rows", [0, 1, 1001, 40_003])
def test_router_assigns_rows_to_correct_leaves_across_trees(n_rows):
    rng = np.random.default_rng(0)
    bins = make_random_bins(rng, n_rows)
    expected = dict(make_random_tree(rng, depth, bins) for depth in (0, 6, 1, 10, 3, 6))
    trees_with_values = [
        replace(tree, values=rng.normal(size=tree.n_leaves)) for tree in expected
    ]
    residuals, leaves = TreeRouter([*trees_with_values, *expected], BIN_COUNTS).apply(
        bins, np.zeros(n_rows)
    )
    assert all(
        np.array_equal(leaves[tree], leaf_ids) for tree, leaf_ids in expected.items()
    )
    np.testing.assert_array_equal(
        residuals,
        -sum(
            t.values[leaf_ids]
            for t, leaf_ids in zip(trees_with_values, expected.values())
        ),
    )


@pytest.mark.parametrize("signs", [True, False])
def test_histograms_accumulate_across_blocks(signs):
    rng = np.random.default_rng(0)
    bins = make_random_bins(rng, 300_000)
    residuals = rng.integers(-40, 3, 300_000) / 2
    leaves = dict(make_random_tree(rng, depth, bins) for depth in (7, 3, 1, 0))
    histograms = Histograms(list(leaves), BIN_COUNTS, signs)
    for block in np.array_split(np.arange(len(residuals)), 5):
        histograms.count(
            {tree: leaf_ids[block] for tree, leaf_ids in leaves.items()},
            bins[:, block],
            residuals[block],
        )
    for actual, weights in zip(
        histograms.totals(), (None, np.sign(residuals) if signs else residuals)
    ):
        expected = [
            [
                np.bincount(leaf_ids * w + b, weights, tree.n_leaves * w).reshape(-1, w)
                for b, w in zip(bins, BIN_COUNTS)
            ]
            for tree, leaf_ids in leaves.items()
        ]
        np.testing.assert_array_equal(actual, np.block(expected))


def reference_histograms(
    leaves: dict[Tree, np.ndarray], bins: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    per_tree = [
        [
            np.bincount(leaf_ids * w + b, weights, tree.n_leaves * w).reshape(-1, w)
            for b, w in zip(bins, BIN_COUNTS)
        ]
        for tree, leaf_ids in leaves.items()
    ]
    return np.block(per_tree)


def make_skewed_leaves(
    rng: np.random.Generator, n_rows: int, skew_fractions: tuple[float, ...]
) -> dict[Tree, np.ndarray]:
    """Assign rows to trees of 32, 16, 8 and 4 leaves, forcing ``skew_fractions`` of them into each third leaf."""
    return {
        Tree((0,) * (n_leaves - 1)): np.where(
            rng.random(n_rows) < fraction, 2, rng.integers(n_leaves, size=n_rows)
        )
        for n_leaves, fraction in zip((32, 16, 8, 4), skew_fractions)
    }


@pytest.mark.parametrize("signs", [True, False])
@pytest.mark.parametrize("expected_rows", [0, 10**7])
@pytest.mark.parametrize(
    "shares", [(0.9, 0.9, 0.9, 0.9), (0.9, 0, 1, 0.8), (1, 1, 1, 1)]
)
def test_histograms_of_skewed_trees_are_exact_for_any_table_width(
    signs, expected_rows, shares
):
    rng = np.random.default_rng(0)
    bins = make_random_bins(rng, 9000)
    residuals = rng.integers(-9, 3, 9000) / 2
    leaves = make_skewed_leaves(rng, 9000, shares)
    for tree, leaf_ids in leaves.items():
        leaf_ids[6000:] = (leaf_ids[6000:] + 1) % tree.n_leaves
    histograms = Histograms(list(leaves), BIN_COUNTS, signs, expected_rows)
    for block in np.split(np.arange(9000), 3):
        histograms.count(
            {tree: leaf_ids[block] for tree, leaf_ids in leaves.items()},
            bins[:, block],
            residuals[block],
        )
    for actual, weights in zip(
        histograms.totals(), (None, np.sign(residuals) if signs else residuals)
    ):
        np.testing.assert_array_equal(
            actual, reference_histograms(leaves, bins, weights)
        )


def test_rows_in_dominant_leaves_are_counted_once_across_trees(monkeypatch):
    rng, update_sizes = np.random.default_rng(0), []
    add_spy = partial(np.add)
    add_spy.at = lambda sums, indices, weights: update_sizes.append(len(indices))
    monkeypatch.setattr(trees, "np", SimpleNamespace(**vars(np) | {"add": add_spy}))
    leaves = make_skewed_leaves(rng, 9000, (0.95, 0.95, 0.95, 0.95))
    Histograms(list(leaves), BIN_COUNTS, signs=True).count(
        leaves, make_random_bins(rng, 9000), rng.normal(size=9000)
    )
    assert 0 < sum(update_sizes) < 9000 * len(BIN_COUNTS)
