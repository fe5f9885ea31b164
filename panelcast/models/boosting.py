"""Histogram-based gradient-boosted trees for large datasets, grown one level per pass over pre-binned row blocks.

Each pass builds a histogram for only the smaller child of each split and derives its sibling's by subtraction from the
parent. The next tree's root histogram is derived from the leaf histograms, so only the first root requires a scan.
Every split uses all of its rows, without subsampling.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from panelcast.columns import ROW_ID
from panelcast.models import nodes
from panelcast.models.deep_forest import (
    DeepForestModel,
    array_of,
    compute_bin_edges,
    pack_blocks,
)
from panelcast.models.nodes import (
    FINALIZED_NODE_DTYPE,
    NO_SPLIT,
    TreeParams,
    BootstrapSample,
)
from panelcast.models.shallow_forest import BinnedRows

# A bin index must fit in one byte, and the histograms of one tree must fit in driver memory.
MAX_BINS = 256
MAX_DEPTH = 8

_USUAL_BLOCKS = 12
_USUAL_BLOCK_ROWS = 250_000
_MAX_BLOCK_ROWS = 500_000
_BLOCKS_PER_TASK = 8
_HISTOGRAMS_PER_REDUCE = 32

# Tasks read rows in chunks that fit in the CPU cache. Rows selected from this many chunks are aggregated together.
_CHUNKS_PER_COUNT = 32

# Cached residuals are updated after this many trees. In between, pending trees are applied on the fly to selected rows.
# Each update extends the RDD lineage, so long runs checkpoint periodically to truncate it.
_TREES_PER_UPDATE = 4
_TREES_PER_CHECKPOINT = 100

# The bin indices and residuals of a chunk of rows.
Chunk = tuple[np.ndarray, np.ndarray]


def fit_boosted_trees(
    train: DataFrame,
    inputs: Sequence[str],
    n_rows: int,
    rounds: int,
    depth: int,
    rate: float,
    max_bins: int,
) -> tuple[DeepForestModel, np.ndarray]:
    """Fit boosted trees to ``y`` and return the model and each input's total gain (reduction in squared error)."""
    assembled = train.select(ROW_ID, "y", array_of(inputs).alias("x"))
    edges = compute_bin_edges(assembled, n_rows, max_bins)
    n_blocks = max(
        min(_USUAL_BLOCKS, math.ceil(n_rows / _USUAL_BLOCK_ROWS)),
        math.ceil(n_rows / _MAX_BLOCK_ROWS),
    )
    binned = BinnedRows(
        pack_blocks(assembled, edges, n_blocks), n_blocks, n_rows, inputs, edges
    )
    params = TreeParams(
        depth,
        1,
        len(inputs),
        bootstrap=False,
        seed=0,
        widths=tuple(len(cuts) + 1 for cuts in edges),
    )

    # Quantise residuals to the smallest step that keeps all their sums exact, regardless of summation order.
    mean, stddev = train.selectExpr("avg(y)", "stddev_pop(y)").first()
    step = 4 * math.ulp(max(n_rows * stddev, abs(mean)))
    mean = _quantise(mean, step)

    def unpack_block(block: Row) -> Iterator[Chunk]:
        y = np.frombuffer(block["y"])
        arrays = np.frombuffer(block["bins"], np.uint8).reshape(len(y), -1), _quantise(
            y - mean, step
        )
        return zip(
            *(
                np.array_split(array, math.ceil(len(y) / nodes.CHUNK_ROWS))
                for array in arrays
            )
        )

    n_cores = train.sparkSession.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_blocks / (n_cores * _BLOCKS_PER_TASK))
    cached = [
        binned.blocks.coalesce(n_tasks)
        .rdd.flatMap(unpack_block)
        .persist(StorageLevel.MEMORY_AND_DISK)
    ]
    trees = []
    pending_trees = ()
    gains = np.zeros(len(inputs))
    try:
        (root_histogram,) = _compute_histograms(
            cached[-1], pending_trees, nodes.leaves(1, depth=0), np.arange(1), params
        )
        for _ in range(rounds):
            if len(pending_trees) == _TREES_PER_UPDATE:
                cached.append(
                    cached[-1]
                    .map(partial(_update_residuals, pending_trees))
                    .persist(StorageLevel.MEMORY_AND_DISK)
                )
                pending_trees = ()
                if len(trees) % _TREES_PER_CHECKPOINT == 0:
                    cached[-1].checkpoint()
            tree, histograms = _grow_residual_tree(
                cached[-1], pending_trees, root_histogram, params
            )
            while len(cached) > 1:
                cached.pop(0).unpersist()
            gains += np.bincount(tree["feature"], tree["gain"], len(inputs))
            tree = tree[list(FINALIZED_NODE_DTYPE.names)].astype(FINALIZED_NODE_DTYPE)
            tree["value"], is_leaf = (
                _quantise(rate * tree["value"], step),
                tree["cut"] == NO_SPLIT,
            )
            root_histogram = root_histogram - 1j * (
                tree["value"][is_leaf, None] * histograms.real[is_leaf]
            ).sum(axis=0)
            trees.append(tree.copy())
            pending_trees = (*pending_trees, tree)
    finally:
        for blocks in cached:
            blocks.unpersist()

    # Rescale the node values because the model averages its trees instead of summing them.
    for tree in trees:
        tree["value"] = mean + rounds * tree["value"]
    return binned.model(trees, (-sys.float_info.max, sys.float_info.max)), gains


def _grow_residual_tree(
    blocks: RDD,
    pending_trees: Sequence[np.ndarray],
    root: np.ndarray,
    params: TreeParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a tree on the residuals from the ``root`` histogram, and return it with the histograms of all its nodes."""
    tree = nodes.leaves(1, depth=0)
    histograms = root[None]
    level = np.arange(1)
    for _ in range(params.max_depth):
        tree = nodes.split(
            tree,
            level,
            np.split(histograms[level], np.cumsum(params.widths)[:-1], axis=1),
            params,
        )
        if not len(parents := level[tree["cut"][level] != NO_SPLIT]):
            break
        left = tree["left"][parents]
        level = np.arange(len(histograms), len(tree))
        is_left_larger = tree["size"][left] > tree["size"][left + 1]
        smaller = left + is_left_larger
        larger = left + ~is_left_larger
        histograms = np.pad(histograms, ((0, len(level)), (0, 0)))
        histograms[smaller] = _compute_histograms(
            blocks, pending_trees, tree, smaller, params
        )
        histograms[larger] = histograms[parents] - histograms[smaller]
    return tree, histograms


def _compute_histograms(
    blocks: RDD,
    pending_trees: Sequence[np.ndarray],
    tree: np.ndarray,
    leaf_ids: np.ndarray,
    params: TreeParams,
) -> np.ndarray:
    """Return the row count and residual sum per leaf, feature and bin. ``leaf_ids`` must be in ascending order."""
    is_selected = np.isin(np.arange(len(tree)), leaf_ids)

    def select_leaf_rows(chunk: Chunk) -> tuple[np.ndarray, ...]:
        all_rows = BootstrapSample(*chunk, np.ones(len(chunk[1]), np.uint8))
        sample, slots = all_rows.within(nodes.walk(tree, all_rows.bins), is_selected)
        return *sample, slots

    def build_partial_histograms(chunks: Iterable[Chunk]) -> Iterator[np.ndarray]:
        for batch in batched(map(select_leaf_rows, chunks), _CHUNKS_PER_COUNT):
            bins, residuals, weights, slots = map(np.concatenate, zip(*batch))
            sample = BootstrapSample(
                *_update_residuals(pending_trees, (bins, residuals)), weights
            )
            yield np.hstack(
                list(nodes.histograms(sample, slots, len(leaf_ids), params))
            )

    reduce_depth = math.ceil(
        math.log(blocks.getNumPartitions() + 1, _HISTOGRAMS_PER_REDUCE)
    )
    return blocks.mapPartitions(build_partial_histograms).treeReduce(
        np.add, reduce_depth
    )


def _update_residuals(trees: Sequence[np.ndarray], chunk: Chunk) -> Chunk:
    bins, residuals = chunk
    return bins, residuals - sum(
        nodes.take_unchecked(tree["value"], nodes.walk(tree, bins)) for tree in trees
    )


def _quantise(values: np.ndarray | float, step: float) -> np.ndarray:
    return np.rint(values / step) * step
