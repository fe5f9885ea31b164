"""NumPy helpers for the few steps that run Python inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# One row per tree node. Nodes are numbered from 0 within their tree, and the children of a leaf are -1.
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, value double"

# Rows scored at a time, so that the rows-by-trees matrices stay in the processor's cache.
_CHUNK_ROWS = 512


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """View a non-empty column of equally long arrays as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


class Trees(NamedTuple):
    """Binary trees as flat arrays. A leaf is its own child, so a walk may go on past it."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def first(self, count: int) -> Trees:
        return self._replace(roots=self.roots[:count])

    def cut_at(self, is_leaf: np.ndarray) -> Trees:
        return self._replace(
            children=np.where(
                is_leaf.repeat(2), np.arange(len(is_leaf)).repeat(2), self.children
            )
        )

    def mean_values(self, x: np.ndarray, depth: int) -> np.ndarray:
        """Send all rows ``depth`` levels down all trees, and average the values of the nodes that each one reaches."""
        means = []
        for chunk in np.array_split(x, len(x) // _CHUNK_ROWS + 1):
            at = np.tile(self.roots, (len(chunk), 1))
            cells = chunk.ravel()
            row_start = np.arange(len(chunk))[:, None] * x.shape[1]
            for _ in range(depth):
                goes_right = cells[row_start + self.feature[at]] > self.threshold[at]
                at = self.children[2 * at + goes_right]
            means.append(self.value[at].mean(axis=1))
        return np.concatenate(means)


def flatten_trees(nodes: pa.Table) -> Trees:
    """Pack rows of ``NODE_SCHEMA``, with the trees in the order of their numbers."""
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    node, feature, threshold, left, right, value = (
        nodes[name].to_numpy()
        for name in ("node", "feature", "threshold", "left", "right", "value")
    )
    index = np.arange(len(node))
    children = np.column_stack(
        [np.where(child < 0, index, index - node + child) for child in (left, right)]
    )
    return Trees(
        index[node == 0],
        np.maximum(feature, 0).astype(np.intp),
        threshold,
        children.ravel(),
        value,
    )
