"""Tests for per-block histogram aggregation for trees with shared nodes, using synthetic data."""

import numpy as np
import pytest

from panelcast.models import forks, nodes
from panelcast.models.nodes import TreeParams, BootstrapSample

MINIMUMS = [1, 10, 200]
WIDTH = 16


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(0)
    bins = rng.integers(WIDTH, size=(5003, 6), dtype=np.uint8)
    y = np.rint(bins[:, 0] + 5 * rng.pareto(2, len(bins)))
    return BootstrapSample(bins, y, rng.poisson(size=len(bins)).astype(np.uint8))


def counted_levels(sample, depth):
    block, levels = forks.Block(sample.bins), []
    for _ in range(depth):
        frontier = forks.get_frontier_nodes(levels, MINIMUMS)
        features = forks.sample_node_features(
            frontier, 0, 6, TreeParams(depth, 1, 3, bootstrap=True, seed=1)
        )
        histograms = forks.count(levels, frontier, features, block, sample, WIDTH)
        levels.append(forks.split(frontier, histograms, features, MINIMUMS))
        yield frontier, features, histograms, levels[-1]


@pytest.mark.parametrize("crowded_cells", [0, 300, np.inf])
def test_frontier_histograms_match_rows_routed_to_each_node(
    sample, monkeypatch, crowded_cells
):
    monkeypatch.setattr(forks, "_CROWDED_CELLS", crowded_cells)
    monkeypatch.setattr(forks, "_ROUTED_ROWS", 1000)
    node_samples, has_multi_split_node = [sample], []
    for frontier, features, histograms, level in counted_levels(sample, 11):
        expected = np.zeros_like(histograms)
        for (feature_slot, node_slot), feature in np.ndenumerate(features):
            node_sample = node_samples[frontier["node"][node_slot]]
            np.add.at(
                expected[feature_slot, node_slot],
                node_sample.bins[:, feature],
                node_sample.draws * (1 + 1j * node_sample.y),
            )
        np.testing.assert_array_equal(histograms, expected)
        node_samples = [
            node_samples[node].take(
                np.flatnonzero(
                    (node_samples[node].bins[:, feature] > threshold) == goes_right
                )
            )
            for node, feature, threshold in level[["node", "feature", "cut"]]
            for goes_right in (False, True)
        ]
        has_multi_split_node.append(0 in np.diff(level["node"]))
    assert any(has_multi_split_node[:7]) and any(has_multi_split_node[7:10])


def test_top_levels_avoid_per_row_traversal(sample, monkeypatch):
    monkeypatch.delattr(nodes.TraversalTable, "descend")
    assert all(len(level) for *_, level in counted_levels(sample, 8))
