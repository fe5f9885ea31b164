"""Task-local row and histogram operations for training one tree with several minimum leaf sizes at once.

Trees with the same sampled rows and features are identical until a minimum leaf size rules out a node's best split.
That node then gets one split per range of minimum leaf sizes, and its rows are routed through all of them. A tree is a
list of levels, each an array of splits. The children of split ``i`` are nodes ``2 i`` and ``2 i + 1`` of the next level.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from panelcast.models import nodes
from panelcast.models.nodes import (
    NO_SPLIT,
    EPSILON,
    TreeParams,
    BootstrapSample,
    take_unchecked,
)

# ``path`` encodes the path from the root as bits. The node applies to minimum leaf sizes from ``least`` to ``most``.
_NODE_FIELDS = [("node", "<i4"), ("path", "<u8"), ("least", "<f8"), ("most", "<f8")]
FRONTIER_DTYPE = np.dtype(_NODE_FIELDS)
SPLIT_DTYPE = np.dtype(
    [
        *_NODE_FIELDS,
        ("feature", "<i2"),
        ("cut", "u1"),
        ("gain", "<f8"),
        ("sums", "<c16", 2),
    ]
)

# Filtering out finished rows is worth the cost when a level retains less than this fraction of the rows.
_THINNED_SHARE = 0.85

# The top levels have so few nodes that one bitset per node is cheaper than routing rows individually.
_BIT_LEVELS = 7
_ROUTED_ROWS = 6144

# In those levels, a node's histograms are built separately if expected rows per block * sampled features reaches this.
_CROWDED_CELLS = 40_000


def get_frontier_nodes(
    levels: Sequence[np.ndarray], min_leaf_sizes: Sequence[int]
) -> np.ndarray:
    """Return the last level's children that are splittable under any of the ascending ``min_leaf_sizes``.

    Return the root if there are no levels yet.
    """
    if not levels:
        return np.array([(0, 1, min_leaf_sizes[0], min_leaf_sizes[-1])], FRONTIER_DTYPE)
    children = levels[-1][list(FRONTIER_DTYPE.names)].astype(FRONTIER_DTYPE).repeat(2)
    children["node"], children["least"] = np.arange(
        len(children)
    ), _ceil_to_leaf_minimum(min_leaf_sizes, children["least"])
    children["path"] *= 2
    children["path"][1::2] += 1
    return children[
        children["least"]
        <= np.minimum(children["most"], levels[-1]["sums"].real.ravel() / 2)
    ]


def sample_node_features(
    frontier: np.ndarray, tree: int, n_features: int, params: TreeParams
) -> np.ndarray:
    """Return a column of sampled features per node. Hashing the path (SplitMix64) keeps nodes independent."""
    hashes = frontier["path"][:, None] * n_features + np.arange(
        n_features, dtype=np.uint64
    )
    hashes = hashes * 0x9E3779B97F4A7C15 + np.random.PCG64(
        [params.seed % 2**32, tree, 0, 1]
    ).random_raw(1)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ hashes >> shift) * multiplier
    return np.sort(
        hashes.argsort(axis=1)[:, : params.features_per_split], axis=1
    ).T.copy()


class Block:
    """Binned rows in row-major and column-major layouts, with a cache of split bitsets shared across trees."""

    def __init__(self, bins: np.ndarray) -> None:
        self.bins = bins
        self.columns = nodes.transpose_bins(bins)
        self._above: dict[tuple[int, int], np.ndarray] = {}

    def above(self, feature: int, cut: int) -> np.ndarray:
        """Return a bitset of the rows that this split routes to the right child."""
        if (feature, cut) not in self._above:
            self._above[feature, cut] = _pack_bitset(self.columns[feature] > cut)
        return self._above[feature, cut]


def count(
    levels: Sequence[np.ndarray],
    frontier: np.ndarray,
    features: np.ndarray,
    block: Block,
    sample: BootstrapSample,
    width: int,
) -> np.ndarray:
    """Compute a block's histograms of sample counts and label sums, by sampled feature, frontier node and bin."""
    sums = np.zeros((*features.shape, width), complex)
    row_fractions = np.ones(1)
    if levels:
        row_fractions = (
            levels[-1]["sums"].real.ravel()[frontier["node"]]
            / levels[0]["sums"][0].real.sum()
        )
    large_slots = np.flatnonzero(
        row_fractions * np.count_nonzero(sample.draws) * len(features) >= _CROWDED_CELLS
    )
    for rows, slots in reach(levels, frontier, block, sample.draws > 0):
        if len(large_slots) and len(levels) <= _BIT_LEVELS:
            remaining, *groups = _group_rows_by_slot(slots, large_slots, len(frontier))
            for slot, group in zip(large_slots, groups):
                node_rows = take_unchecked(rows, group)
                columns = (
                    take_unchecked(block.columns[feature], node_rows)
                    for feature in features[:, slot]
                )
                weights = nodes.weights(
                    take_unchecked(sample.draws, node_rows),
                    take_unchecked(sample.y, node_rows),
                )
                sums[:, slot] = np.concatenate(
                    list(nodes.paired_histograms(columns, weights, width))
                )
            rows = take_unchecked(rows, remaining)
            slots = take_unchecked(slots, remaining)
        nodes.accumulate_sampled_histograms(sums, sample, rows, slots, features)
    return sums


def reach(
    levels: Sequence[np.ndarray],
    frontier: np.ndarray,
    block: Block,
    is_sampled: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices and ``frontier`` indices, one pair per sampled row and frontier node it reaches."""
    upper_levels = levels[:_BIT_LEVELS]
    lower_levels = levels[_BIT_LEVELS:]
    sizes = [1, *(2 * len(level) for level in levels)][len(upper_levels) :]
    routes = list(map(_build_level_routes, lower_levels, sizes))
    node_to_slot = np.full(sizes[-1] + 1, -1)
    node_to_slot[frontier["node"]] = np.arange(len(frontier))
    sample_counts = np.array(
        [level["sums"].real.sum() for level in (*upper_levels[:1], *lower_levels)]
    )
    filter_flags = sample_counts[1:] < _THINNED_SHARE * sample_counts[:-1]

    def route_chunk(
        rows: np.ndarray, node_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bins = block.bins.take(rows, axis=0)
        offsets = np.arange(0, bins.size, bins.shape[1])
        for (table, next_split, has_next_split), sink, should_filter in zip(
            routes, sizes[1:], filter_flags
        ):
            copies = [(offsets, node_ids)]
            while len(next_split) and len(
                to_copy := take_unchecked(has_next_split, node_ids).nonzero()[0]
            ):
                offsets = take_unchecked(offsets, to_copy)
                node_ids = take_unchecked(next_split, take_unchecked(node_ids, to_copy))
                copies.append((offsets, node_ids))
            if len(copies) > 1:
                offsets, node_ids = map(np.concatenate, zip(*copies))
            node_ids = table.descend(bins, offsets, node_ids, 1)
            if should_filter:
                active = np.flatnonzero(node_ids != sink)
                offsets = take_unchecked(offsets, active)
                node_ids = take_unchecked(node_ids, active)
        return take_unchecked(rows, offsets // bins.shape[1]), node_ids

    chunks = [_traverse_with_bitsets(upper_levels, block, is_sampled)]
    if lower_levels:
        chunks = map(
            route_chunk,
            *(
                np.array_split(indices, len(indices) // _ROUTED_ROWS + 1)
                for indices in chunks[0]
            ),
        )
    for rows, node_ids in chunks:
        slots = take_unchecked(node_to_slot, node_ids)
        if not (in_frontier := slots >= 0).all():
            selected = np.flatnonzero(in_frontier)
            rows, slots = take_unchecked(rows, selected), take_unchecked(
                slots, selected
            )
        yield rows, slots


def split(
    frontier: np.ndarray,
    sums: np.ndarray,
    features: np.ndarray,
    min_leaf_sizes: Sequence[int],
) -> np.ndarray:
    """Find the best split by squared error per node and minimum leaf size. ``sums`` has axes (feature, node, bin)."""
    sums = sums.transpose(1, 0, 2).copy()
    cumulative = sums.cumsum(axis=2).reshape(len(frontier), -1)
    nonempty_bins = np.flatnonzero(sums.real > 0)
    total = cumulative[:, -1].copy()
    left = take_unchecked(cumulative, nonempty_bins)
    parent = take_unchecked(total, nonempty_bins // cumulative.shape[1])
    left_residual = left.imag - left.real * (parent.imag / parent.real)
    right_count = parent.real - left.real
    gains, min_child_sizes = np.zeros((2, *cumulative.shape))
    gains.ravel()[nonempty_bins] = (
        left_residual
        * left_residual
        / np.maximum(left.real * right_count, 1)
        * parent.real
    )
    min_child_sizes.ravel()[nonempty_bins] = np.minimum(left.real, right_count)

    splits, slots, lower_bounds = [], np.arange(len(frontier)), frontier["least"]
    while len(slots):
        gains *= min_child_sizes >= lower_bounds[:, None]
        best_indices = gains.argmax(axis=1)
        gain, min_child_size = (
            metric[np.arange(len(slots)), best_indices]
            for metric in (gains, min_child_sizes)
        )
        best = np.zeros(len(slots), SPLIT_DTYPE)
        best["node"], best["path"], best["gain"] = (
            frontier["node"][slots],
            frontier["path"][slots],
            gain,
        )
        best["least"], best["most"] = lower_bounds, np.minimum(
            frontier["most"][slots], min_child_size
        )
        best["feature"], best["cut"] = (
            features[best_indices // sums.shape[2], slots],
            best_indices % sums.shape[2],
        )
        best["sums"] = np.column_stack(
            [
                cumulative[slots, best_indices],
                total[slots] - cumulative[slots, best_indices],
            ]
        )
        has_gain = gain > EPSILON * total[slots].imag ** 2 / np.maximum(
            total[slots].real, 1
        )
        splits.append(best[has_gain])
        lower_bounds = _ceil_to_leaf_minimum(min_leaf_sizes, min_child_size + 1)
        pending = has_gain & (lower_bounds <= frontier["most"][slots])
        slots, lower_bounds, gains, min_child_sizes = (
            slots[pending],
            lower_bounds[pending],
            gains[pending],
            min_child_sizes[pending],
        )
    level = np.concatenate(splits)
    return level[level["node"].argsort(kind="stable")]


def extract_tree(
    levels: Sequence[np.ndarray], mean: float, min_leaf_size: int
) -> np.ndarray:
    """Return the nodes of the tree for one minimum leaf size. ``mean`` is the value of its root."""
    level_nodes = [nodes.leaves(1, depth=0)]
    node_ids = np.arange(1)
    level_nodes[0]["value"] = mean
    for depth, level in enumerate(levels, start=1):
        selected = np.flatnonzero(
            (level["least"] <= min_leaf_size) & (min_leaf_size <= level["most"])
        )
        children = nodes.leaves(
            2 * len(selected), depth, first=sum(map(len, level_nodes))
        )
        sums = level["sums"][selected].ravel()
        children["size"], children["value"] = sums.real, sums.imag / sums.real
        parents = np.searchsorted(node_ids, level["node"][selected])
        level_nodes[-1]["left"][parents] = children["left"][::2]
        for name in ("feature", "cut", "gain"):
            level_nodes[-1][name][parents] = level[name][selected]
        level_nodes.append(children)
        node_ids = (2 * selected[:, None] + [0, 1]).ravel()
    return np.concatenate(level_nodes)


def _ceil_to_leaf_minimum(
    min_leaf_sizes: Sequence[int], sizes: np.ndarray
) -> np.ndarray:
    return np.append(min_leaf_sizes, np.inf)[np.searchsorted(min_leaf_sizes, sizes)]


def _group_rows_by_slot(
    slots: np.ndarray, selected_slots: np.ndarray, n_slots: int
) -> list[np.ndarray]:
    """Return the indices of rows outside ``selected_slots``, followed by the row indices for each selected slot."""
    slot_to_rank = np.zeros(n_slots, np.min_scalar_type(len(selected_slots)))
    slot_to_rank[selected_slots] = 1 + np.arange(len(selected_slots))
    ranks = take_unchecked(slot_to_rank, slots)
    order = ranks.argsort(kind="stable")
    return np.split(
        order, ranks.searchsorted(slot_to_rank[selected_slots], sorter=order)
    )


def _traverse_with_bitsets(
    levels: Sequence[np.ndarray], block: Block, is_sampled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Route sampled rows through up to eight levels. Return row and node indices, one pair per node or sink reached.

    Following each node's first split gives a row one primary path, which fits in a byte. Alternative paths are
    enumerated node by node.
    """
    rows = np.flatnonzero(is_sampled)
    node_bitsets = [_pack_bitset(is_sampled)]
    is_primary = np.ones(1, bool)
    if not levels:
        return rows, np.zeros_like(rows)
    row_paths = np.zeros(len(is_sampled), np.uint8)
    for level in levels:
        is_primary = is_primary[level["node"]] & (
            np.diff(level["node"], prepend=-1) > 0
        )
        child_bitsets = []
        primary_right = np.zeros_like(node_bitsets[0])
        for (node, feature, cut), is_primary_split in zip(
            level[["node", "feature", "cut"]].tolist(), is_primary
        ):
            right = node_bitsets[node] & block.above(feature, cut)
            child_bitsets += [node_bitsets[node] ^ right, right]
            if is_primary_split:
                primary_right |= right
        row_paths += row_paths
        row_paths += np.unpackbits(primary_right.view(np.uint8), count=len(row_paths))
        node_bitsets = child_bitsets
        is_primary = is_primary.repeat(2)
    node_paths = (
        2 * levels[-1]["path"].astype(np.intp)[:, None] + [0, 1]
    ).ravel() - 2 ** len(levels)
    path_to_node = np.full(2 ** len(levels), len(node_bitsets))
    path_to_node[node_paths[is_primary]] = np.flatnonzero(is_primary)
    assignments = [
        (rows, take_unchecked(path_to_node, take_unchecked(row_paths, rows)))
    ]
    for node in np.flatnonzero(~is_primary):
        word_indices = np.flatnonzero(node_bitsets[node] > 0)
        bit_indices = np.flatnonzero(
            np.unpackbits(node_bitsets[node][word_indices].view(np.uint8)).view(bool)
        )
        assignments.append(
            (
                64 * word_indices[bit_indices >> 6] + (bit_indices & 63),
                np.full(len(bit_indices), node),
            )
        )
    return tuple(map(np.concatenate, zip(*assignments)))


def _pack_bitset(mask: np.ndarray) -> np.ndarray:
    packed = np.packbits(mask)
    return np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view(np.uint64)


def _build_level_routes(
    level: np.ndarray, n_nodes: int
) -> tuple[nodes.TraversalTable, np.ndarray, np.ndarray]:
    """Build a level's traversal table: its nodes, a sink for rows already at a leaf, then its alternative splits."""
    alternative_splits = np.flatnonzero(np.diff(level["node"]) == 0) + 1
    positions = level["node"].astype(np.intp)
    positions[alternative_splits] = n_nodes + 1 + np.arange(len(alternative_splits))
    feature, next_split, transitions = np.zeros(
        (3, n_nodes + 1 + len(alternative_splits)), np.intp
    )
    transitions[:] = 2 * len(level) << 8
    transitions[positions] = (2 * np.arange(len(level)) << 8) + (
        NO_SPLIT - level["cut"]
    )
    feature[positions], next_split[positions[alternative_splits - 1]] = (
        level["feature"],
        positions[alternative_splits],
    )
    return (
        nodes.TraversalTable(feature, transitions, 1),
        next_split if len(alternative_splits) else next_split[:0],
        next_split > 0,
    )
