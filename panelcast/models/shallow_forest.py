"""Depth-limited forests for large datasets. Histograms are smaller than the data, so rows are not shuffled per tree.

Trees grow one level per pass. Each task builds histograms for its block of binned rows, using only the features sampled
for each node. Spark merges the non-empty bins by tree and node chunk, so every split sees all rows of its node.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from panelcast.columns import ROW_ID
from panelcast.models import forks, nodes
from panelcast.models.deep_forest import (
    BINS,
    DeepForestModel,
    BinEdges,
    array_of,
    compute_bin_edges,
    pack_blocks,
)
from panelcast.models.nodes import FINALIZED_NODE_DTYPE, TreeParams, BootstrapSample
from panelcast.operators.frames import aggregate
from panelcast.session import run_concurrently
from panelcast.workspace import get_scratch_dir

# Every block builds every histogram, so use a small number of large blocks.
MAX_BLOCK_ROWS = 400_000
_MIN_BLOCKS = 2

# Upper bounds on the nodes per tree group, and on the bins that one task builds or merges (in total and per batch).
_NODES_PER_GROUP = 5_000_000
_BINS_PER_TASK = 2**25
_BINS_AT_ONCE = 2**22
_NODES_PER_RUN = 512

# As in MLlib, bootstrap counts follow Poisson(1). This inverse CDF lookup table has one entry per 16-bit random value.
_POISSON = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)]),
    np.arange(0.5, 2**16),
)
_POISSON = _POISSON.astype(np.uint8)

# One (number of trees, max depth) pair per forest.
Shapes = Sequence[tuple[int, int]]
FittedTrees = tuple[list[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class BinnedRows:
    """Labelled rows, binned once and reused across forests."""

    blocks: DataFrame
    n_blocks: int
    n_rows: int
    inputs: Sequence[str]
    edges: BinEdges

    @classmethod
    def of(
        cls, df: DataFrame, inputs: Sequence[str], n_rows: int, edges: BinEdges = ()
    ) -> BinnedRows:
        df = df.select(ROW_ID, "y", array_of(inputs).alias("x"))
        edges = edges or compute_bin_edges(df, n_rows)
        n_blocks = max(_MIN_BLOCKS, math.ceil(n_rows / MAX_BLOCK_ROWS))
        return cls(pack_blocks(df, edges, n_blocks), n_blocks, n_rows, inputs, edges)

    def alike(self, df: DataFrame, n_rows: int) -> BinnedRows:
        """Bin ``df`` with the same edges, so that trees fitted on this dataset can score it."""
        return self.of(df, self.inputs, n_rows, self.edges)

    def grow(self, n_trees: int, params: TreeParams, cores: int = 1) -> FittedTrees:
        """Fit a forest and return its trees and squared error reduction per feature. Neither depends on ``cores``."""
        shapes = {params.leaf_minimum: [(n_trees, params.max_depth)]}
        return self.grow_together(shapes, params, cores)[params.leaf_minimum]

    def grow_together(
        self, shapes: Mapping[int, Shapes], params: TreeParams, cores: int = 1
    ) -> dict[int, FittedTrees]:
        """Fit one forest per minimum leaf size, covering all its shapes. ``shapes`` overrides the limits in ``params``.

        The trees are identical to those from :meth:`grow`, but histograms of shared nodes are computed only once.
        """
        depths = defaultdict(dict)
        for min_leaf, forest_shapes in sorted(shapes.items()):
            for tree_id in range(max(n_trees for n_trees, _ in forest_shapes)):
                depths[tree_id][min_leaf] = max(
                    depth for n_trees, depth in forest_shapes if tree_id < n_trees
                )
        # Trees for different minimum leaf sizes share most nodes, so assume they total at most twice the largest tree.
        max_leaves = [
            min(2**depth, math.ceil(self.n_rows / min_leaf))
            for min_leaf, depth in depths[0].items()
        ]
        nodes_per_tree = 2 * min(sum(max_leaves), 2 * max(max_leaves))
        concurrency = math.ceil(cores / self.n_blocks)
        group_size = min(
            _NODES_PER_GROUP // nodes_per_tree or 1,
            math.ceil(len(depths) / concurrency),
        )
        fit_tasks = [
            partial(self._grow_group, dict(group), params)
            for group in batched(depths.items(), group_size)
        ]
        trees = defaultdict(list)
        gains = defaultdict(float)
        for min_leaf, tree, gain in chain(
            *run_concurrently(self.blocks.sparkSession, fit_tasks, concurrency)
        ):
            trees[min_leaf].append(tree)
            gains[min_leaf] += gain
        return {min_leaf: (trees[min_leaf], gains[min_leaf]) for min_leaf in shapes}

    def model(
        self, trees: Sequence[np.ndarray], label_range: Sequence[float]
    ) -> DeepForestModel:
        spark = self.blocks.sparkSession
        folder = get_scratch_dir(spark).unique("trees")
        serialized = list(enumerate(tree.tobytes() for tree in trees))
        trees_df = spark.createDataFrame(serialized, "tree long, nodes binary")
        trees_df.write.option("maxRecordsPerFile", 1).parquet(folder.path)
        return DeepForestModel(folder, self.inputs, self.edges, label_range)

    def errors(self, trees: Sequence[np.ndarray], shapes: Shapes) -> list[float]:
        """For each ``(n, depth)`` shape, return the MAE of the first ``n`` trees truncated at ``depth``, in one pass."""
        broadcast_trees = self.blocks.sparkSession.sparkContext.broadcast(trees)

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, bins, y in _unpack_blocks(batches):
                errors = np.abs(
                    y - nodes.predict_subforests(broadcast_trees.value, shapes, bins)
                ).sum(axis=1)
                yield pa.record_batch(
                    {
                        "member": np.arange(len(shapes)),
                        "error": errors,
                        "n": [len(y)] * len(shapes),
                    }
                )

        sums = self.blocks.mapInArrow(score_blocks, "member long, error double, n long")
        maes = sorted(
            aggregate(sums, ("member",), {"mae": "sum(error) / sum(n)"}).collect()
        )
        broadcast_trees.destroy()
        return [mae for _, mae in maes]

    def _grow_group(
        self, depths: Mapping[int, Mapping[int, int]], params: TreeParams
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Fit trees from ``{tree_id: {min_leaf: depth}}`` (``min_leaf`` ascending) as ``(min_leaf, nodes, gains)``."""
        levels = {tree_id: [] for tree_id in depths}
        root_means = {}
        fitted = []
        for depth in range(
            max(
                max(depth_by_min_leaf.values()) for depth_by_min_leaf in depths.values()
            )
        ):
            active_trees = {}
            for tree_id, prior_levels in levels.items():
                min_sizes = [
                    min_leaf
                    for min_leaf, max_depth in depths[tree_id].items()
                    if depth < max_depth
                ]
                if (
                    min_sizes
                    and len(prior_levels) == depth
                    and len(
                        frontier := forks.get_frontier_nodes(prior_levels, min_sizes)
                    )
                ):
                    active_trees[tree_id] = prior_levels, frontier, min_sizes
            if not active_trees:
                break
            max_bins = (
                max(len(frontier) for _, frontier, _ in active_trees.values())
                * params.features_per_split
                * BINS
            )
            for tree_batch in batched(
                active_trees.items(), _BINS_PER_TASK // max_bins or 1
            ):
                for tree_id, chunks in self._split_level(
                    dict(tree_batch), params
                ).items():
                    levels[tree_id].append(
                        np.frombuffer(
                            b"".join(chunk["forks"] for chunk in chunks),
                            forks.SPLIT_DTYPE,
                        )
                    )
                    root_means.setdefault(tree_id, chunks[0]["mean"])
        for tree_id, depth_by_min_leaf in depths.items():
            for min_leaf, depth in depth_by_min_leaf.items():
                tree = forks.extract_tree(
                    levels[tree_id][:depth], root_means[tree_id], min_leaf
                )
                gains = np.bincount(tree["feature"], tree["gain"], len(self.edges))
                fitted.append(
                    (
                        min_leaf,
                        tree[list(FINALIZED_NODE_DTYPE.names)].astype(
                            FINALIZED_NODE_DTYPE
                        ),
                        gains,
                    )
                )
        return fitted

    def _split_level(
        self, active_trees: Mapping[int, tuple], params: TreeParams
    ) -> dict[int, list[Row]]:
        """Find the next level's splits, given each tree's levels, frontier nodes and minimum leaf sizes.

        For each tree, return one row per node chunk with its splits (``forks``) and its first node's ``mean`` label.
        """
        broadcast_trees = self.blocks.sparkSession.sparkContext.broadcast(active_trees)
        n_features = len(self.edges)
        features_per_split = params.features_per_split
        chunk_size = _NODES_PER_RUN
        batch_size = chunk_size * (
            _BINS_AT_ONCE // (chunk_size * features_per_split * BINS) or 1
        )

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, bins, y in _unpack_blocks(batches):
                block_data = forks.Block(bins)
                for tree, (levels, frontier, _) in broadcast_trees.value.items():
                    chunk_starts = np.arange(0, len(frontier), chunk_size)
                    partials = []
                    features = forks.sample_node_features(
                        frontier, tree, n_features, params
                    )
                    sample = BootstrapSample(
                        bins, y, _bootstrap_counts(params, tree, block, len(y))
                    )
                    for start in range(0, len(frontier), batch_size):
                        batch_nodes = frontier[start : start + batch_size]
                        batch_features = features[:, start : start + batch_size]
                        sums = forks.count(
                            levels,
                            batch_nodes,
                            batch_features,
                            block_data,
                            sample,
                            BINS,
                        )
                        partials += map(
                            _pack_sparse_histogram,
                            np.split(
                                sums,
                                range(chunk_size, len(batch_nodes), chunk_size),
                                axis=1,
                            ),
                        )
                    columns = [
                        *np.broadcast_arrays(tree, chunk_starts, block),
                        *zip(*partials),
                    ]
                    yield pa.record_batch(
                        columns, ["tree", "first", "block", "filled", "draws", "labels"]
                    )

        def find_splits(partials: pa.Table) -> pa.Table:
            tree = partials["tree"][0].as_py()
            start = partials["first"][0].as_py()
            _, frontier, min_sizes = broadcast_trees.value[tree]
            features = forks.sample_node_features(
                frontier[start : start + chunk_size], tree, n_features, params
            )
            sums = np.zeros((*features.shape, BINS), complex)
            for part in sorted(partials.to_pylist(), key=lambda part: part["block"]):
                bin_indices = np.flatnonzero(
                    np.unpackbits(np.frombuffer(part["filled"], np.uint8)).view(bool)
                )
                bin_stats = np.frombuffer(
                    part["draws"], np.uint32
                ) + 1j * np.frombuffer(part["labels"])
                np.add.at(sums.ravel(), bin_indices, bin_stats)
            splits = forks.split(
                frontier[start : start + chunk_size], sums, features, min_sizes
            )
            total = sums[0, 0].sum()
            mean = total.imag / total.real
            return pa.table(
                {
                    "tree": [tree],
                    "first": [start],
                    "forks": [splits.tobytes()],
                    "mean": [mean],
                }
            )

        schema = "tree long, first long, block long, filled binary, draws binary, labels binary"
        n_frontier_nodes = sum(
            len(frontier) for _, frontier, _ in active_trees.values()
        )
        n_partitions = math.ceil(
            n_frontier_nodes
            * features_per_split
            * BINS
            * self.n_blocks
            / _BINS_PER_TASK
        )
        by_chunk = (
            self.blocks.mapInArrow(build_histograms, schema)
            .repartition(n_partitions, "tree", "first")
            .groupBy("tree", "first")
        )
        splits_rdd = by_chunk.applyInArrow(
            find_splits, "tree long, first long, forks binary, mean double"
        ).rdd
        chunks_by_tree = {}
        for row in sorted(splits_rdd.collect()):
            chunks_by_tree.setdefault(row["tree"], []).append(row)
        # Delete shuffle files now; waiting for garbage collection lets histograms from many passes accumulate on disk.
        splits_rdd.cleanShuffleDependencies()
        broadcast_trees.destroy()
        return chunks_by_tree


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block, bins, labels in zip(batch["block"], batch["bins"], batch["y"]):
            y = np.frombuffer(labels.as_buffer())
            yield block.as_py(), np.frombuffer(bins.as_buffer(), np.uint8).reshape(
                len(y), -1
            ), y


def _bootstrap_counts(
    params: TreeParams, tree: int, block: int, n_rows: int
) -> np.ndarray:
    """Return each row's bootstrap count for a tree and block. The counts are deterministic across passes."""
    if not params.bootstrap:
        return np.ones(n_rows, np.uint8)
    random_bits = np.random.PCG64([params.seed % 2**32, tree, block, 0]).random_raw(
        n_rows // 4 + 1
    )
    return nodes.take_unchecked(_POISSON, random_bits.view(np.uint16)[:n_rows])


def _pack_sparse_histogram(sums: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Encode a histogram as a bitmap of non-empty bins, plus their sample counts and label sums."""
    sums = sums.ravel()
    is_nonempty = sums.real > 0
    bin_stats = sums.take(np.flatnonzero(is_nonempty))
    return (
        np.packbits(is_nonempty).tobytes(),
        bin_stats.real.astype(np.uint32).tobytes(),
        bin_stats.imag.copy().tobytes(),
    )
