"""Array-based regression trees over binned features: the NumPy routines that each task runs on its local rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

# A row goes to ``left`` if its bin is at most ``cut``, otherwise to ``left + 1``. A leaf points to itself.
FINALIZED_NODE_DTYPE = np.dtype(
    [
        ("left", "<i4"),
        ("feature", "<i2"),
        ("cut", "u1"),
        ("depth", "u1"),
        ("value", "<f8"),
    ]
)
NODE_DTYPE = np.dtype([*FINALIZED_NODE_DTYPE.descr, ("size", "<f8"), ("gain", "<f8")])
NO_SPLIT = 255

# Gains below this fraction of a node's squared labels are treated as rounding noise.
EPSILON = 1e-18

# Rows per chunk for traversal, histogram building and transposition, sized to keep their bins in the CPU cache.
CHUNK_ROWS = 8192
_TRANSPOSE_CHUNK_ROWS = 1024

# A level's histograms are cached for histogram subtraction only if it has at most this many nodes to split.
_KEPT_NODES = 2048


class TreeParams(NamedTuple):
    """Hyperparameters for a forest's trees. ``widths`` holds the bin count per feature and is set after binning."""

    max_depth: int
    leaf_minimum: int
    features_per_split: int
    bootstrap: bool
    seed: int
    widths: tuple[int, ...] = ()


class BootstrapSample(NamedTuple):
    """Binned rows with their labels and bootstrap counts."""

    bins: np.ndarray
    y: np.ndarray
    draws: np.ndarray

    def take(self, row_indices: np.ndarray) -> BootstrapSample:
        return BootstrapSample(*(array.take(row_indices, axis=0) for array in self))

    def within(
        self, at: np.ndarray, node_mask: np.ndarray
    ) -> tuple[BootstrapSample, np.ndarray]:
        """Return the rows whose current node (``at``) is selected, and that node's index among the selected nodes."""
        row_indices = np.flatnonzero(node_mask[at])
        return self.take(row_indices), (np.cumsum(node_mask) - 1)[at[row_indices]]


class TraversalTable(NamedTuple):
    """Lookup arrays for branchless tree traversal. A row's next node is ``(turn + bin) >> 8``."""

    feature: np.ndarray
    turn: np.ndarray
    depth: int

    @classmethod
    def of(cls, nodes: np.ndarray) -> TraversalTable:
        transitions = (nodes["left"].astype(np.intp) << 8) + (NO_SPLIT - nodes["cut"])
        return cls(
            nodes["feature"].astype(np.intp), transitions, int(nodes["depth"].max())
        )

    def descend(
        self, bins: np.ndarray, row_offsets: np.ndarray, at: np.ndarray, steps: int
    ) -> np.ndarray:
        """Advance rows ``steps`` levels from the nodes in ``at``. ``row_offsets`` index the flattened ``bins``."""
        for _ in range(steps):
            flat_indices = take_unchecked(self.feature, at)
            flat_indices += row_offsets
            at = take_unchecked(self.turn, at)
            at += take_unchecked(bins, flat_indices)
            at >>= 8
        return at


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values by flat index using NumPy's fastest ``take`` mode. The indices must be in bounds."""
    return values.take(indices, mode="wrap")


def leaves(count: int, depth: int, first: int = 0) -> np.ndarray:
    nodes = np.zeros(count, NODE_DTYPE)
    nodes["left"], nodes["cut"], nodes["depth"] = (
        first + np.arange(count),
        NO_SPLIT,
        depth,
    )
    return nodes


def walk(
    nodes: np.ndarray, bins: np.ndarray, at: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's leaf index, or its next node if the current nodes are given in ``at``."""
    traversal = TraversalTable.of(nodes)
    flat_bins = bins.ravel()
    steps, at = (
        (traversal.depth, np.zeros(len(bins), np.intp))
        if at is None
        else (1, at.astype(np.intp))
    )
    for start in range(0, len(bins), CHUNK_ROWS):
        chunk = at[start : start + CHUNK_ROWS]
        chunk[:] = traversal.descend(
            flat_bins,
            np.arange(start, start + len(chunk)) * bins.shape[1],
            chunk,
            steps,
        )
    return at


def predict_subforests(
    trees: Sequence[np.ndarray], subforests: Sequence[tuple[int, int]], bins: np.ndarray
) -> np.ndarray:
    """For each ``(n_trees, depth)``, average the predictions of the first ``n_trees`` trees truncated at ``depth``."""
    totals = np.zeros((len(subforests), len(bins)))
    tree_plans = []
    for tree_idx, tree in enumerate(trees):
        depth_limits = sorted(
            (depth, subforest_idx)
            for subforest_idx, (n_trees, depth) in enumerate(subforests)
            if tree_idx < n_trees
        )
        tree_plans.append((TraversalTable.of(tree), tree["value"].copy(), depth_limits))
    for start in range(0, len(bins), CHUNK_ROWS):
        chunk = bins[start : start + CHUNK_ROWS]
        row_offsets = np.arange(0, chunk.size, chunk.shape[1])
        for traversal, values, depth_limits in tree_plans:
            node_ids, level = np.zeros_like(row_offsets), 0
            for depth, subforest_idx in depth_limits:
                node_ids = traversal.descend(
                    chunk, row_offsets, node_ids, depth - level
                )
                level = depth
                totals[subforest_idx, start : start + len(chunk)] += take_unchecked(
                    values, node_ids
                )
    return totals / [[n_trees] for n_trees, _ in subforests]


def transpose_bins(bins: np.ndarray) -> np.ndarray:
    columns = np.empty(bins.shape[::-1], np.uint8)
    for start in range(0, len(bins), _TRANSPOSE_CHUNK_ROWS):
        columns[:, start : start + _TRANSPOSE_CHUNK_ROWS] = bins[
            start : start + _TRANSPOSE_CHUNK_ROWS
        ].T
    return columns


def weights(draws: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Pack sample counts (real part) and weighted labels (imaginary part), so both can be summed in one pass."""
    packed = draws.astype(complex)
    np.multiply(packed.real, y, out=packed.imag)
    return packed


def histograms(
    sample: BootstrapSample, slots: np.ndarray, n_slots: int, growth: TreeParams
) -> Iterator[np.ndarray]:
    """Yield one histogram per feature, holding sample counts and label sums by node and bin."""
    row_stats = weights(sample.draws, sample.y)
    columns = transpose_bins(sample.bins)
    max_bins = max(growth.widths)
    if len(slots) > 2 * n_slots * max_bins**2:
        for hist, width in zip(
            paired_histograms(columns, row_stats, max_bins, slots, n_slots),
            growth.widths,
        ):
            yield hist[:, :width]
        return
    offsets = {width: slots * width for width in set(growth.widths)}
    for column, width in zip(columns, growth.widths):
        hist = np.zeros(n_slots * width, complex)
        np.add.at(hist, offsets[width] + column, row_stats)
        yield hist.reshape(n_slots, width)


def paired_histograms(
    columns: Iterable[np.ndarray],
    row_stats: np.ndarray,
    width: int,
    slots: np.ndarray | int = 0,
    n_slots: int = 1,
) -> Iterator[np.ndarray]:
    """Yield histograms for nodes with many rows, two features at a time, as the marginals of a joint histogram."""
    offsets = slots * width**2
    for pair in batched(columns, 2):
        joint_bins = pair[0].astype(np.uint16)
        joint_hist = np.zeros((n_slots, width, width), complex)
        joint_bins *= width
        joint_bins += pair[-1]
        np.add.at(
            joint_hist.ravel(),
            offsets + joint_bins if n_slots > 1 else joint_bins.astype(np.intp),
            row_stats,
        )
        yield from (joint_hist.sum(axis=2), joint_hist.sum(axis=1))[: len(pair)]


def accumulate_sampled_histograms(
    sums: np.ndarray,
    sample: BootstrapSample,
    row_indices: np.ndarray,
    slots: np.ndarray,
    features: np.ndarray,
) -> None:
    """Add rows to their slots' :func:`histograms` in place. Each slot uses only its own column of ``features``."""
    for start in range(0, len(row_indices), CHUNK_ROWS):
        chunk = sample.take(row_indices[start : start + CHUNK_ROWS])
        chunk_slots = slots[start : start + CHUNK_ROWS]
        row_offsets = np.arange(0, chunk.bins.size, chunk.bins.shape[1])
        row_stats = weights(chunk.draws, chunk.y)
        slot_offsets = chunk_slots * sums.shape[2]
        for hist, feature_by_slot in zip(sums, features):
            flat_indices = take_unchecked(feature_by_slot, chunk_slots)
            flat_indices += row_offsets
            np.add.at(
                hist.ravel(),
                np.add(
                    slot_offsets,
                    take_unchecked(chunk.bins, flat_indices),
                    out=flat_indices,
                ),
                row_stats,
            )


def split(
    nodes: np.ndarray,
    leaf_ids: np.ndarray,
    feature_hists: Iterable[np.ndarray],
    growth: TreeParams,
    rng: np.random.Generator | None = None,
) -> np.ndarray:
    """Apply the split that most reduces each leaf's squared error, if any. The leaves must all have the same depth.

    ``rng`` samples the candidate features for each leaf when more than ``features_per_split`` are given.
    """
    slots, candidates = np.arange(len(leaf_ids)), []
    for sums in feature_hists:
        cumulative = sums.cumsum(axis=1)
        gains = np.zeros(sums.shape)
        # Skip empty bins: small nodes have many, and splitting after one is equivalent to splitting before it.
        total = cumulative[:, -1].copy()
        nonempty_bins = np.flatnonzero(sums.real > 0)
        left = cumulative.take(nonempty_bins)
        parent = total.take(nonempty_bins // sums.shape[1])
        left_residual = left.imag - left.real * (parent.imag / parent.real)
        right_count = parent.real - left.real
        left_residual *= np.minimum(left.real, right_count) >= growth.leaf_minimum
        gains.ravel()[nonempty_bins] = (
            left_residual * left_residual / np.maximum(left.real * right_count, 1)
        )
        threshold = gains.argmax(axis=1)
        candidates.append(
            (
                gains[slots, threshold] * total.real,
                threshold,
                cumulative[slots, threshold],
            )
        )
    gains, thresholds, left_sums = map(np.array, zip(*candidates))
    if growth.features_per_split < len(gains):
        gains *= rng.random(gains.shape).argsort(axis=0) < growth.features_per_split

    slots = np.flatnonzero(gains.max(axis=0) > EPSILON * total.imag**2 / total.real)
    best = gains.argmax(axis=0)[slots], slots
    children = leaves(2 * len(slots), nodes["depth"][leaf_ids[0]] + 1, first=len(nodes))
    nodes = np.concatenate([nodes, children])
    child_sums = np.column_stack(
        [left_sums[best], total[slots] - left_sums[best]]
    ).ravel()
    for node_ids, sums in ((leaf_ids, total), (children["left"], child_sums)):
        nodes["size"][node_ids], nodes["value"][node_ids] = (
            sums.real,
            sums.imag / sums.real,
        )
    fields = {
        "left": children["left"][::2],
        "feature": best[0],
        "cut": thresholds[best],
        "gain": gains[best],
    }
    for name, values in fields.items():
        nodes[name][leaf_ids[slots]] = values
    return nodes


def grow(
    sample: BootstrapSample, depth: int, growth: TreeParams, rng: np.random.Generator
) -> np.ndarray:
    """Grow the full subtree of a node at ``depth``, given all rows that reach that node."""
    nodes = leaves(1, depth)
    node_ids = np.zeros(len(sample.y), np.intp)
    nodes["value"] = np.average(sample.y, weights=sample.draws)
    parents = hists = None
    for level in range(depth, growth.max_depth):
        reference_labels = np.zeros(len(nodes))
        reference_labels[node_ids] = sample.y
        is_impure = (
            np.bincount(node_ids, sample.y != reference_labels[node_ids], len(nodes))
            > 0
        ) & (nodes["depth"] == level)
        if not len(impure_ids := np.flatnonzero(is_impure)):
            break
        active_sample, slots = sample.within(node_ids, is_impure)
        if parents is None:
            hists = histograms(active_sample, slots, len(impure_ids), growth)
        else:
            hists = _histograms_by_subtraction(
                nodes, parents, hists, impure_ids, sample, node_ids, growth
            )
        parents, hists = (
            (impure_ids, list(hists))
            if len(impure_ids) <= _KEPT_NODES
            else (None, hists)
        )
        nodes = split(nodes, impure_ids, hists, growth, rng)
        sample = active_sample
        node_ids = walk(nodes, active_sample.bins, impure_ids[slots])
    return nodes


def _histograms_by_subtraction(
    nodes: np.ndarray,
    parents: np.ndarray,
    parent_hists: Sequence[np.ndarray],
    leaf_ids: np.ndarray,
    sample: BootstrapSample,
    at: np.ndarray,
    growth: TreeParams,
) -> Iterator[np.ndarray]:
    """Yield the leaves' histograms. Scan only the smaller sibling and subtract it from the parent to get the larger."""
    # The root is node 0 and children are appended in pairs, so every left child has an odd index.
    left_ids, pair_indices = np.unique(leaf_ids - 1 + leaf_ids % 2, return_inverse=True)
    is_smaller = np.zeros(len(nodes), bool)
    parent_slots = np.zeros(len(nodes), np.intp)
    is_smaller[left_ids + (nodes["size"][left_ids] > nodes["size"][left_ids + 1])] = (
        True
    )
    parent_slots[nodes["left"][parents]] = np.arange(len(parents))
    larger_slots = np.flatnonzero(~is_smaller[leaf_ids])
    larger_parent_slots = parent_slots[left_ids[pair_indices[larger_slots]]]
    for smaller_hist, parent_hist in zip(
        histograms(*sample.within(at, is_smaller), len(left_ids), growth), parent_hists
    ):
        hist = smaller_hist.take(pair_indices, axis=0)
        hist[larger_slots] = parent_hist.take(larger_parent_slots, axis=0) - hist.take(
            larger_slots, axis=0
        )
        yield hist


def attach_subtrees(base_tree: np.ndarray, subtrees: Mapping[int, bytes]) -> np.ndarray:
    """Replace leaves of ``base_tree`` with their serialized subtrees, which are keyed by leaf index."""
    parts = [base_tree.copy()]
    n_nodes = len(base_tree)
    for leaf_id, serialized in sorted(subtrees.items()):
        subtree = np.frombuffer(serialized, NODE_DTYPE).copy()
        subtree["left"] = np.where(
            subtree["left"], subtree["left"] + n_nodes - 1, leaf_id
        )
        parts[0][leaf_id] = subtree[0]
        parts.append(subtree[1:])
        n_nodes += len(subtree) - 1
    return np.concatenate(parts)
