"""Random forests too large for driver memory. Trees are built, written and read entirely on the executors.

A tree's upper nodes, those with many rows, form its trunk. All trunks are trained together, one level per pass, from
histograms aggregated by node. At deeper levels the histograms would be larger than the data, so the rows are shuffled
by tree and node instead, and each bounded group trains a complete subtree. In both phases a split uses all rows of
its node.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from panelcast.columns import ROW_ID
from panelcast.folders import Location
from panelcast.models import nodes
from panelcast.models.arrays import to_matrix
from panelcast.models.nodes import FINALIZED_NODE_DTYPE, TreeParams, BootstrapSample
from panelcast.models.regressor import Regressor
from panelcast.workspace import checkpoint, get_scratch_dir

# As in MLlib, a feature has up to 32 bins, whose edges are quantiles of a sample. Every row is then binned.
BINS = 32
_EDGE_ROWS = 20_000

# A node is split as part of the trunk if its sample count exceeds this limit or this fraction of the total.
MAX_BRANCH_ROWS = 250_000
_MAX_BRANCH_SHARE = 1 / 8

_USUAL_BLOCKS = 24
_MIN_BLOCK_ROWS = 20_000
_MAX_BLOCK_ROWS = 600_000
_DRAWS_PER_TASK = 1_000_000

# Number of Arrow batches a task scores per pass over the tree files. Trees are loaded one at a time.
_BATCHES_PER_READ = 16

BinEdges = Sequence[Sequence[float]]
ArraysByTree = Mapping[int, np.ndarray]


@dataclass(frozen=True)
class DeepForestModel(Regressor):
    """Averages trees stored one per file in a scratch directory. Features are the ``inputs``, binned at ``edges``."""

    trees: Location
    inputs: Sequence[str]
    edges: BinEdges
    label_range: Sequence[float]

    def predict(self, df: DataFrame, output: str = "pred") -> DataFrame:
        uri = self.trees.uri()
        edges = self.edges
        label_range = self.label_range
        files = [name for name in self.trees.children() if name.endswith(".parquet")]

        @arrow_udf("double")
        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for binned_batches in batched(
                (binned(x, edges) for x in batches if len(x)), _BATCHES_PER_READ
            ):
                bins = np.concatenate(binned_batches)
                total = 0.0
                n_trees = 0
                for tree in _read_trees(uri, files):
                    total = total + tree["value"][nodes.walk(tree, bins)]
                    n_trees = n_trees + 1
                yield pa.array(np.clip(total / n_trees, *label_range))

        return df.select("*", predict_batches(array_of(self.inputs)).alias(output))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error, or all zeros if no tree has a split."""
        return self.details["importances"]

    def _write_state(self, folder: Location) -> dict[str, Any]:
        self.trees.copy_to(folder / "trees")
        return {
            "inputs": self.inputs,
            "edges": self.edges,
            "label_range": self.label_range,
        }

    @classmethod
    def _read_state(cls, folder: Location, state: dict[str, Any]) -> dict[str, Any]:
        # The scratch directory is the only location guaranteed to be accessible from every executor.
        trees_dir = get_scratch_dir(folder.spark).unique("trees")
        (folder / "trees").copy_to(trees_dir)
        return {**state, "trees": trees_dir}


def grow_forest(
    train: DataFrame,
    inputs: Sequence[str],
    n_rows: int,
    n_trees: int,
    params: TreeParams,
) -> tuple[DeepForestModel, np.ndarray]:
    """Train a forest to predict ``y``. Return the model and the total reduction in squared error per feature."""
    features_df = train.select(ROW_ID, "y", array_of(inputs).alias("x"))
    edges = compute_bin_edges(features_df, n_rows)
    params = params._replace(widths=tuple(len(thresholds) + 1 for thresholds in edges))
    n_blocks = max(
        min(_USUAL_BLOCKS, math.ceil(n_rows / _MIN_BLOCK_ROWS)),
        math.ceil(n_rows / _MAX_BLOCK_ROWS),
    )
    blocks = pack_blocks(features_df, edges, n_blocks)
    max_subtree_rows = min(MAX_BRANCH_ROWS, n_rows * _MAX_BRANCH_SHARE)

    root = nodes.leaves(1, depth=0)
    root["size"] = n_rows
    trunks = dict.fromkeys(range(n_trees), root)
    for depth in range(params.max_depth):
        split_masks = {
            tree: (trunk["depth"] == depth) & (trunk["size"] > max_subtree_rows)
            for tree, trunk in trunks.items()
        }
        if not any(map(np.any, split_masks.values())):
            break
        trunks = _split_trunks(blocks, trunks, split_masks, params)

    trees_dir = get_scratch_dir(train.sparkSession).unique("trees")
    trees_df = _finish_trees(blocks, trunks, max_subtree_rows, params, n_rows)
    trees_df.write.option("maxRecordsPerFile", 1).parquet(trees_dir.path)
    gains = (
        train.sparkSession.read.schema(trees_df.schema)
        .parquet(trees_dir.path)
        .select("tree", "gains")
        .collect()
    )
    model = DeepForestModel(
        trees_dir, inputs, edges, tuple(train.selectExpr("min(y)", "max(y)").first())
    )
    return model, np.sum([row["gains"] for row in sorted(gains)], axis=0)


def _split_trunks(
    blocks: DataFrame,
    trunks: ArraysByTree,
    split_masks: ArraysByTree,
    params: TreeParams,
) -> ArraysByTree:
    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, sample, slots in _route_rows_to_leaves(
            batches, trunks, split_masks, params
        ):
            histograms = np.hstack(
                list(nodes.histograms(sample, slots, len(keys["node"]), params))
            )
            yield pa.record_batch(
                {**keys, "sums": [histogram.tobytes() for histogram in histograms]}
            )

    def split_node(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        node = group["node"][0].as_py()
        sums = (
            _concat_buffers(group.sort_by("block")["sums"], complex)
            .reshape(len(group), -1)
            .sum(axis=0, keepdims=True)
        )
        feature_histograms = np.split(sums, np.cumsum(params.widths)[:-1], axis=1)
        leaf = nodes.leaves(1, trunks[tree]["depth"][node])
        rng = make_feature_rng(params, tree, node)
        subtree = nodes.split(leaf, np.arange(1), feature_histograms, params, rng)
        return pa.table({"tree": [tree], "node": [node], "nodes": [subtree.tobytes()]})

    by_node = blocks.mapInArrow(
        compute_histograms, "tree long, node long, block long, sums binary"
    ).groupBy("tree", "node")
    subtrees = defaultdict(dict)
    for tree, node, subtree in by_node.applyInArrow(
        split_node, "tree long, node long, nodes binary"
    ).collect():
        subtrees[tree][node] = subtree
    return {
        tree: nodes.attach_subtrees(trunk, subtrees[tree])
        for tree, trunk in trunks.items()
    }


def _finish_trees(
    blocks: DataFrame,
    trunks: ArraysByTree,
    max_subtree_rows: float,
    params: TreeParams,
    n_rows: int,
) -> DataFrame:
    leaf_masks = {
        tree: (trunk["size"] <= max_subtree_rows) & (trunk["depth"] < params.max_depth)
        for tree, trunk in trunks.items()
    }

    def partition_by_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, sample, slots in _route_rows_to_leaves(
            batches, trunks, leaf_masks, params
        ):
            offsets = np.cumsum(np.bincount(slots, minlength=len(keys["node"])))[:-1]
            columns = sample.take(np.argsort(slots, kind="stable"))._asdict()
            buffers = {
                name: [chunk.tobytes() for chunk in np.split(column, offsets)]
                for name, column in columns.items()
            }
            yield pa.record_batch({**keys, **buffers})

    def grow_subtree(group: pa.Table) -> pa.Table:
        tree = group["tree"][0].as_py()
        node = group["node"][0].as_py()
        group = group.sort_by("block")
        bins = _concat_buffers(group["bins"], np.uint8).reshape(-1, len(params.widths))
        sample = BootstrapSample(
            bins,
            _concat_buffers(group["y"], float),
            _concat_buffers(group["draws"], np.uint8),
        )
        subtree = nodes.grow(
            sample,
            int(trunks[tree]["depth"][node]),
            params,
            make_feature_rng(params, tree, node),
        )
        return pa.table({"tree": [tree], "node": [node], "nodes": [subtree.tobytes()]})

    def assemble_tree(subtrees: pa.Table) -> pa.Table:
        tree = subtrees["tree"][0].as_py()
        full_tree = nodes.attach_subtrees(
            trunks[tree],
            {row["node"]: row["nodes"] for row in subtrees.drop_null().to_pylist()},
        )
        gains = np.bincount(full_tree["feature"], full_tree["gain"], len(params.widths))
        finalized = full_tree[list(FINALIZED_NODE_DTYPE.names)].astype(
            FINALIZED_NODE_DTYPE
        )
        return pa.table(
            {"tree": [tree], "nodes": [finalized.tobytes()], "gains": [gains]}
        )

    spark = blocks.sparkSession
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        len(trunks) * n_rows // _DRAWS_PER_TASK,
    )
    samples_df = blocks.mapInArrow(
        partition_by_node,
        "tree long, node long, block long, bins binary, y binary, draws binary",
    )
    by_node = samples_df.repartition(n_partitions, "tree", "node").groupBy(
        "tree", "node"
    )
    subtrees_df = by_node.applyInArrow(
        grow_subtree, "tree long, node long, nodes binary"
    )
    # Add a placeholder row per tree so that trees without subtrees are still assembled.
    tree_ids_df = spark.range(len(trunks), numPartitions=1).toDF("tree")
    by_tree = subtrees_df.unionByName(tree_ids_df, allowMissingColumns=True).groupBy(
        "tree"
    )
    return by_tree.applyInArrow(
        assemble_tree, "tree long, nodes binary, gains array<double>"
    )


def _route_rows_to_leaves(
    batches: Iterator[pa.RecordBatch],
    trunks: ArraysByTree,
    leaf_masks: ArraysByTree,
    params: TreeParams,
) -> Iterator[tuple[dict[str, np.ndarray], BootstrapSample, np.ndarray]]:
    """For each block and tree, yield the selected leaves' keys, their sampled rows, and each row's leaf index."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        y = np.frombuffer(block["y"])
        bins = np.frombuffer(block["bins"], np.uint8).reshape(len(y), -1)
        for tree, leaf_mask in leaf_masks.items():
            if len(node_ids := np.flatnonzero(leaf_mask)):
                sample_counts = _bootstrap_sample(params, tree, block["block"], len(y))
                sample = BootstrapSample(bins, y, sample_counts).take(
                    np.flatnonzero(sample_counts)
                )
                keys = dict(
                    zip(
                        ("tree", "node", "block"),
                        np.broadcast_arrays(tree, node_ids, block["block"]),
                    )
                )
                yield keys, *sample.within(
                    nodes.walk(trunks[tree], sample.bins), leaf_mask
                )


def _bootstrap_sample(
    params: TreeParams, tree: int, block: int, n_rows: int
) -> np.ndarray:
    """Return per-row bootstrap counts for a tree and block, identical in every pass. Blocks are random partitions."""
    if not params.bootstrap:
        return np.ones(n_rows, np.uint8)
    sampled_indices = np.random.default_rng(
        [params.seed % 2**32, tree, block, 0]
    ).integers(n_rows, size=n_rows)
    return np.bincount(sampled_indices, minlength=n_rows).astype(np.uint8)


def make_feature_rng(params: TreeParams, tree: int, node: int) -> np.random.Generator:
    return np.random.default_rng([params.seed % 2**32, tree, node, 1])


def array_of(inputs: Sequence[str]) -> Column:
    return expr(f"array({', '.join(inputs)})")


def compute_bin_edges(df: DataFrame, n_rows: int, bins: int = BINS) -> BinEdges:
    """Compute approximate equal-frequency bin edges per feature, using midpoints between adjacent values."""
    sample = (
        df.filter(f"pmod(xxhash64({ROW_ID}), {max(1, n_rows // _EDGE_ROWS)}) = 0")
        .select("x")
        .toArrow()
    )
    edges = []
    for column in to_matrix(sample["x"].combine_chunks()).T:
        values, counts = np.unique(column, return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > bins:
            quantile_indices = np.searchsorted(
                np.cumsum(counts), np.arange(1, bins) * len(column) / bins
            )
            midpoints = np.unique(midpoints.take(quantile_indices, mode="clip"))
        edges.append(midpoints.tolist())
    return edges


def binned(x: pa.ListArray, edges: BinEdges) -> np.ndarray:
    columns = zip(edges, to_matrix(x).T)
    return np.column_stack(
        [
            np.searchsorted(thresholds, column).astype(np.uint8)
            for thresholds, column in columns
        ]
    )


def pack_blocks(df: DataFrame, edges: BinEdges, count: int) -> DataFrame:
    """Bin the rows and pack them into blocks. The layout depends only on the data, so seeded fits are reproducible."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            (batch["block"][0].as_py(), binned(batch["x"], edges), np.array(batch["y"]))
            for batch in batches
        ]
        if chunks:
            block_ids, bins, y = zip(*chunks)
            packed = {
                "bins": [np.concatenate(bins).tobytes()],
                "y": [np.concatenate(y).tobytes()],
            }
            yield pa.record_batch({"block": block_ids[:1], **packed})

    partitioned_df = df.repartition(count, ROW_ID).sortWithinPartitions("y", ROW_ID)
    block_rows_df = partitioned_df.selectExpr("spark_partition_id() AS block", "x", "y")
    return checkpoint(
        block_rows_df.mapInArrow(pack_partition, "block long, bins binary, y binary")
    )


def _read_trees(uri: str, files: Sequence[str]) -> Iterator[np.ndarray]:
    filesystem, folder = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    for name in files:
        with pq.ParquetFile(f"{folder}/{name}", filesystem=filesystem) as file:
            for serialized_tree in file.read(["nodes"], use_threads=False)["nodes"]:
                yield np.frombuffer(serialized_tree.as_buffer(), FINALIZED_NODE_DTYPE)


def _concat_buffers(buffers: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), kind)
