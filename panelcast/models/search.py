"""Random search over forest hyperparameters with expanding-window cross-validation.

A forest's first n trees, truncated at depth d, form a subforest of n trees and depth d. Candidates with the same
minimum leaf size and features per split therefore share their trees. The minimum leaf size accounts for
``min_samples_split``, as it does when the best candidate is refitted. On large datasets, candidates with different
minimum leaf sizes also share every node their trees have in common; see :mod:`~panelcast.models.forks`.
"""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import ROW_ID
from panelcast.models import mllib
from panelcast.models.arrays import Trees, flatten_trees, to_matrix
from panelcast.models.mllib import VECTOR_COL
from panelcast.models.preprocessing import TrainingData, feature_vector
from panelcast.models.regressor import Regressor
from panelcast.models.shallow_forest import BinnedRows
from panelcast.models.trees import Forest, should_use_mllib
from panelcast.operators.frames import aggregate, union_by_name
from panelcast.operators.splits import Fold, expanding_folds
from panelcast.session import run_concurrently
from panelcast.workspace import checkpoint, get_scratch_dir, store

# Maximum number of nodes to broadcast for scoring, at 48 bytes each. Just enough for 150 full trees of depth 15.
MAX_SHARED_NODES = 10_000_000

# One family on binned rows can occupy all cores. Running a few at once fills idle time; more only adds memory usage.
_MAX_CONCURRENT_BINNED_FAMILIES = 3


@dataclass(frozen=True)
class ForestSearch:
    """Samples ``draws`` candidates from a parameter grid, then refits the one with the lowest mean absolute error."""

    grid: Mapping[str, Sequence]
    draws: int
    folds: int = 3
    seed: int = 42

    def candidates(self) -> list[Forest]:
        combinations = list(itertools.product(*self.grid.values()))
        sampled = random.Random(self.seed).sample(
            combinations, min(self.draws, len(combinations))
        )
        return [
            Forest(**dict(zip(self.grid, values)), seed=self.seed) for values in sampled
        ]

    def fit(self, data: TrainingData) -> Regressor:
        """Refit the best candidate on the full training split. ``details["draws"]`` has one entry per candidate."""
        candidates = self.candidates()
        fold_maes = cross_validate(candidates, data, self.folds)
        best_candidate = min(candidates, key=lambda forest: fmean(fold_maes[forest]))
        trials = [
            {
                "draw": trial_number,
                **asdict(forest),
                "fold_maes": fold_maes[forest],
                "is_best": forest is best_candidate,
            }
            for trial_number, forest in enumerate(candidates, start=1)
        ]
        model = best_candidate.fit(data)
        return replace(model, details={**model.details, "draws": trials})


def cross_validate(
    candidates: Sequence[Forest], data: TrainingData, n_folds: int
) -> dict[Forest, list[float]]:
    """Return each candidate's mean absolute error on the test rows of every fold."""
    folds = expanding_folds(data.sizes.train, n_folds)
    if not folds:
        raise ValueError(
            f"{data.sizes.train} train rows are too few for {n_folds} folds"
        )
    families = defaultdict(list)
    is_binned = not should_use_mllib(data)
    for forest in candidates:
        features_per_split = forest.features_per_split(len(data.features))
        families[
            features_per_split,
            None if is_binned else forest.leaf_minimum,
            forest.bootstrap,
            forest.seed,
        ].append(forest)

    # Schedule the most expensive fits first to avoid stragglers.
    validate, estimate_cost = (
        (_validate_binned, _scan_cost) if is_binned else (_validate_family, _node_cost)
    )
    job_keys = sorted(
        itertools.product(families, folds),
        key=lambda job: -job[1].test_start * estimate_cost(families[job[0]], data),
    )
    spark = data.table.sparkSession
    jobs = [partial(validate, families[key], data, fold) for key, fold in job_keys]
    max_concurrency = (
        _MAX_CONCURRENT_BINNED_FAMILIES
        if is_binned
        else spark.sparkContext.defaultParallelism
    )
    results = dict(zip(job_keys, run_concurrently(spark, jobs, max_concurrency)))
    return {
        forest: [results[key, fold][candidate_idx] for fold in folds]
        for key, family in families.items()
        for candidate_idx, forest in enumerate(family)
    }


def covering_forests(family: Sequence[Forest]) -> list[Forest]:
    """Return batches of trees that cover every candidate in the family, each only as deep as its candidates need."""
    batches, n_covered = [], 0
    for forest in sorted(
        family, key=lambda candidate: (-candidate.max_depth, -candidate.n_estimators)
    ):
        if forest.n_estimators > n_covered:
            batch_size = forest.n_estimators - n_covered
            seed = forest.seed + n_covered
            batches.append(replace(forest, n_estimators=batch_size, seed=seed))
            n_covered = forest.n_estimators
    return batches


def read_tree_nodes(
    spark: SparkSession, forests: Sequence[RandomForestRegressionModel]
) -> pa.Table:
    """Read all nodes from MLlib's saved model files, the only place that exposes the predictions of internal nodes."""
    if (n_nodes := sum(forest.totalNumNodes for forest in forests)) > MAX_SHARED_NODES:
        raise ValueError(
            f"{n_nodes} nodes are too many to broadcast; search with fewer or shallower trees"
        )
    with get_scratch_dir(spark).passing_child("forests") as temp_dir:
        node_dfs, tree_offset = [], 0
        for forest in forests:
            forest.save((temp_dir / str(tree_offset)).path)
            node_dfs.append(
                spark.read.parquet(
                    (temp_dir / str(tree_offset) / "data").path
                ).selectExpr(
                    f"treeID + {tree_offset} AS tree",
                    "nodeData.id AS node",
                    "nodeData.split.featureIndex AS feature",
                    "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
                    "nodeData.leftChild AS left",
                    "nodeData.rightChild AS right",
                    "nodeData.prediction AS value",
                    "nodeData.rawCount AS n_rows",
                )
            )
            tree_offset += forest.getNumTrees
        return union_by_name(node_dfs).toArrow()


def evaluate_subforests(
    nodes: pa.Table, candidates: Sequence[Forest], vectors_df: DataFrame
) -> list[float]:
    """Compute each candidate's MAE in one pass, pruning the forest to its tree count, depth and minimum split size."""
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    broadcast_trees = vectors_df.sparkSession.sparkContext.broadcast(
        (tuple(flatten_trees(nodes)), nodes["n_rows"].to_numpy())
    )
    subforests = [
        (forest.n_estimators, forest.max_depth, forest.min_samples_split)
        for forest in candidates
    ]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full_forest = Trees(*broadcast_trees.value[0])
        node_sizes = broadcast_trees.value[1]
        pruned_forests = {
            min_split: full_forest.cut_at(node_sizes < min_split)
            for min_split in {params[2] for params in subforests}
        }
        errors, n_rows = np.zeros(len(subforests)), 0
        for batch in batches:
            x = to_matrix(batch["x"])
            y = batch["y"].to_numpy()
            n_rows = n_rows + len(batch)
            for candidate_idx, (n_trees, depth, min_split) in enumerate(subforests):
                errors[candidate_idx] += np.abs(
                    y - pruned_forests[min_split].first(n_trees).mean_values(x, depth)
                ).sum()
        yield pa.record_batch(
            {
                "member": np.arange(len(subforests)),
                "error": errors,
                "n": [n_rows] * len(subforests),
            }
        )

    arrays_df = vectors_df.select("y", vector_to_array(VECTOR_COL).alias("x"))
    partial_sums_df = arrays_df.mapInArrow(
        score_partition, "member long, error double, n long"
    )
    maes = sorted(
        aggregate(
            partial_sums_df, ("member",), {"mae": "sum(error) / sum(n)"}
        ).collect()
    )
    broadcast_trees.destroy()
    return [mae for _, mae in maes]


def _node_cost(family: Sequence[Forest], data: TrainingData) -> float:
    return family[0].features_per_split(len(data.features)) / family[0].leaf_minimum


def _scan_cost(family: Sequence[Forest], data: TrainingData) -> float:
    total_levels = sum(
        batch.n_estimators * batch.max_depth for batch in covering_forests(family)
    )
    return total_levels * family[0].features_per_split(len(data.features))


def _validate_binned(
    family: Sequence[Forest], data: TrainingData, fold: Fold
) -> list[float]:
    """Score a family on one fold. All families share the binned blocks, with bin edges fitted on its train rows only."""

    def build_indexed_rows() -> DataFrame:
        float_exprs = (f"float({name}) AS {name}" for name in data.features)
        return store(
            data.ordered_rows.filter("split = 'train'").selectExpr(
                ROW_ID, "ord", "y", *float_exprs
            )
        )

    indexed_df = data.derived.get("numbered rows", build_indexed_rows)
    feature_exprs = mllib.float_feature_exprs(data.features)
    train = data.derived.get(
        ("binned rows", fold),
        lambda: BinnedRows.of(
            indexed_df.filter(fold.is_train), feature_exprs, fold.test_start
        ),
    )
    test = data.derived.get(
        ("binned test rows", fold),
        lambda: train.alike(
            indexed_df.filter(fold.is_test), fold.test_end - fold.test_start
        ),
    )
    spark = data.table.sparkSession
    subforests = defaultdict(list)
    for forest in family:
        subforests[forest.leaf_minimum].append((forest.n_estimators, forest.max_depth))
    fitted = train.grow_together(
        subforests,
        family[0].growth(len(feature_exprs)),
        spark.sparkContext.defaultParallelism,
    )
    scores = run_concurrently(
        spark,
        [
            partial(test.errors, fitted[min_leaf][0], subforests[min_leaf])
            for min_leaf in subforests
        ],
    )
    errors = {
        min_leaf: dict(zip(subforests[min_leaf], maes))
        for min_leaf, maes in zip(subforests, scores)
    }
    return [
        errors[forest.leaf_minimum][forest.n_estimators, forest.max_depth]
        for forest in family
    ]


def _validate_family(
    family: Sequence[Forest], data: TrainingData, fold: Fold
) -> list[float]:
    def build_indexed_vectors() -> DataFrame:
        train_df = data.ordered_rows.filter("split = 'train'")
        return checkpoint(
            train_df.select(
                "ord",
                "y",
                feature_vector(mllib.float_feature_exprs(data.features)).alias(
                    VECTOR_COL
                ),
            )
        )

    spark = data.table.sparkSession
    batches = covering_forests(family)
    n_rows = fold.test_start
    partitions = mllib.estimate_forest_partitions(n_rows)
    features_per_split = family[0].features_per_split(len(data.features))
    indexed_df = data.derived.get("numbered vectors", build_indexed_vectors)
    train_df = data.derived.get(
        fold,
        lambda: mllib.repartition_and_checkpoint(
            indexed_df.filter(fold.is_train), "ord", partitions
        ),
    )
    with mllib.room_for(
        spark,
        sum(batch.max_nodes(n_rows) for batch in batches),
        partitions,
        features_per_split,
    ):
        nodes = read_tree_nodes(
            spark, [batch.grow(train_df, len(data.features)) for batch in batches]
        )
        return evaluate_subforests(nodes, family, indexed_df.filter(fold.is_test))
