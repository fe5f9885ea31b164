"""Random forests and gradient-boosted trees, trained with MLlib.

A forest is trained, saved and scored in groups of trees with fixed seeds. Cluster size and memory only affect how many
groups run concurrently. MLlib holds each group in driver memory, so forests whose settings and row count could exceed
the node limit for a group are delegated to :mod:`~panelcast.models.deep_forest`.
Other forests on large datasets use :mod:`~panelcast.models.shallow_forest`, which is cheaper per row,
and boosted trees on large datasets use :mod:`~panelcast.models.boosting`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from panelcast.columns import ROW_ID
from panelcast.folders import Location
from panelcast.functions.literals import double
from panelcast.limits import get_tree_memory_budget
from panelcast.models import boosting, mllib
from panelcast.models.deep_forest import DeepForestModel, grow_forest
from panelcast.models.mllib import (
    COLUMN_PARAMS,
    FINALIZED_NODE_BYTES,
    PREDICTION_COL,
    VECTOR_COL,
    float_feature_exprs,
)
from panelcast.models.nodes import TreeParams
from panelcast.models.preprocessing import TrainingData, feature_vector
from panelcast.models.regressor import Regressor
from panelcast.models.shallow_forest import BinnedRows
from panelcast.operators.frames import add_columns, with_columns
from panelcast.session import run_concurrently
from panelcast.workspace import checkpoint, get_scratch_dir

TREES_PER_GROUP = 25

# Node limit for an MLlib group, sized for a 1 GB heap. It is fixed so the forest does not depend on the actual heap.
MAX_GROUP_NODES = 2_000_000

# Maximum number of training rows for which MLlib is used to fit and validate trees.
MAX_MLLIB_ROWS = 40_000

# Several models may be in use at once, so each is limited to this fraction of the tree memory budget.
_MEMORY_FRACTION = 0.25

_Ensemble = RandomForestRegressionModel | GBTRegressionModel
_MODEL_TYPES = {"forest": RandomForestRegressionModel, "boosted": GBTRegressionModel}


def train_vectors(data: TrainingData) -> DataFrame:
    """Return the training rows as labelled vectors, repartitioned and checkpointed once for all models."""

    def build_vectors() -> DataFrame:
        vectors_df = _train_rows(data).select(
            ROW_ID,
            "y",
            feature_vector(float_feature_exprs(data.features)).alias(VECTOR_COL),
        )
        return mllib.repartition_and_checkpoint(
            vectors_df, ROW_ID, mllib.estimate_forest_partitions(data.sizes.train)
        )

    return data.derived.get("train vectors", build_vectors)


def should_use_mllib(data: TrainingData) -> bool:
    return data.sizes.train <= MAX_MLLIB_ROWS


@dataclass(frozen=True)
class TreeGroup:
    """A saved MLlib model and its prediction weight. ``resident`` caches the model when memory allows."""

    kind: str
    weight: float
    nodes: int
    folder: Location
    resident: _Ensemble | None = field(default=None, repr=False)

    @classmethod
    def saved(cls, spark: SparkSession, model: _Ensemble, weight: float) -> TreeGroup:
        folder = get_scratch_dir(spark).unique("trees")
        model.save(folder.path)
        kind = "boosted" if isinstance(model, GBTRegressionModel) else "forest"
        return cls(kind, weight, model.totalNumNodes, folder, model)

    def load(self) -> _Ensemble:
        return self.resident or _MODEL_TYPES[self.kind].load(self.folder.path)


@dataclass(frozen=True)
class TreeModel(Regressor):
    """A weighted sum of tree group predictions. ``inputs`` holds the SQL expressions for the feature vector."""

    groups: Sequence[TreeGroup]
    inputs: Sequence[str]

    def predict(self, df: DataFrame, output: str = "pred") -> DataFrame:
        """Add predictions, applying groups in batches that fit in memory and checkpointing between batches."""
        batches = list(self._turns(df.sparkSession))
        if len(batches) > 1 and df.isStreaming:
            raise MemoryError(
                "A stream can be scored only by a model whose trees fit into memory together"
            )
        # Pack the input columns into a struct to avoid replanning them for every group.
        df = df.select(
            feature_vector(self.inputs).alias(VECTOR_COL), struct("*").alias("_row")
        )
        df = add_columns(df, {output: "0D"})
        for batch_index, groups in enumerate(batches):
            df = checkpoint(df) if batch_index else df
            for group, model in zip(
                groups,
                run_concurrently(df.sparkSession, [group.load for group in groups]),
            ):
                running_sum = {
                    output: f"{output} + {double(group.weight)} * {PREDICTION_COL}"
                }
                df = with_columns(model.transform(df), running_sum).drop(PREDICTION_COL)
        return df.select("_row.*", output)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error, or all zeros if no tree splits."""
        return self.details["importances"]

    def _turns(self, spark: SparkSession) -> Iterator[Sequence[TreeGroup]]:
        max_nodes = max(group.nodes for group in self.groups)
        return batched(self.groups, max(1, _max_resident_nodes(spark) // max_nodes))

    def _write_state(self, folder: Location) -> dict[str, Any]:
        copy_tasks = [
            partial(group.folder.copy_to, folder / f"group-{i}")
            for i, group in enumerate(self.groups)
        ]
        run_concurrently(folder.spark, copy_tasks)
        groups = [
            {"kind": group.kind, "weight": group.weight, "nodes": group.nodes}
            for group in self.groups
        ]
        return {"groups": groups, "inputs": self.inputs}

    @classmethod
    def _read_state(cls, folder: Location, state: dict[str, Any]) -> dict[str, Any]:
        groups = enumerate(state["groups"])
        return {
            **state,
            "groups": [
                TreeGroup(**group, folder=folder / f"group-{i}") for i, group in groups
            ],
        }


@dataclass(frozen=True)
class Forest:
    """A forest of regression trees.

    ``max_features`` is ``all``, ``sqrt``, ``log2`` or a fraction such as ``0.5``. MLlib has no minimum split size,
    so ``min_samples_split`` is enforced by requiring at least half that many samples per leaf.
    """

    n_estimators: int = 100
    max_depth: int = 20
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    max_features: str = "all"
    bootstrap: bool = True
    seed: int = 42

    @property
    def leaf_minimum(self) -> int:
        return max(self.min_samples_leaf, math.ceil(self.min_samples_split / 2))

    def features_per_split(self, n_features: int) -> int:
        by_strategy = {
            "all": n_features,
            "sqrt": math.sqrt(n_features),
            "log2": math.log2(n_features),
        }
        subset_size = (
            by_strategy[self.max_features]
            if self.max_features in by_strategy
            else float(self.max_features) * n_features
        )
        return max(1, int(subset_size))

    def max_nodes(self, n_rows: int) -> int:
        """Return an upper bound on the node count for ``n_rows`` rows, given the max depth and minimum leaf size."""
        return (
            2
            * self.n_estimators
            * min(2**self.max_depth, math.ceil(n_rows / self.leaf_minimum))
        )

    def groups(self) -> list[Forest]:
        """Split the forest into groups, each seeded with the forest's seed plus the index of its first tree."""
        id_batches = batched(range(self.n_estimators), TREES_PER_GROUP)
        return [
            replace(self, n_estimators=len(tree_ids), seed=self.seed + tree_ids[0])
            for tree_ids in id_batches
        ]

    def growth(self, n_features: int) -> TreeParams:
        return TreeParams(
            self.max_depth,
            self.leaf_minimum,
            self.features_per_split(n_features),
            self.bootstrap,
            self.seed,
        )

    def grow(
        self, vectors_df: DataFrame, n_features: int
    ) -> RandomForestRegressionModel:
        estimator = mllib.ForestRegressor(
            numTrees=self.n_estimators,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.leaf_minimum,
            featureSubsetStrategy=str(self.features_per_split(n_features)),
            bootstrap=self.bootstrap,
            seed=self.seed,
            cacheNodeIds=True,
            maxMemoryInMB=mllib.histogram_megabytes(
                self.features_per_split(n_features)
            ),
            **COLUMN_PARAMS,
        )
        return estimator.fit(vectors_df)

    def fit(self, data: TrainingData) -> TreeModel | DeepForestModel:
        is_deep = self.groups()[0].max_nodes(data.sizes.train) > MAX_GROUP_NODES
        if not self.max_depth or (should_use_mllib(data) and not is_deep):
            return self._fit_groups(data)
        train_df = _train_rows(data)
        inputs = float_feature_exprs(data.features)
        params = self.growth(len(data.features))
        if is_deep:
            model, gains = grow_forest(
                train_df, inputs, data.sizes.train, self.n_estimators, params
            )
        else:
            binned = data.derived.get(
                "binned rows", lambda: BinnedRows.of(train_df, inputs, data.sizes.train)
            )
            trees, gains = binned.grow(
                self.n_estimators,
                params,
                train_df.sparkSession.sparkContext.defaultParallelism,
            )
            model = binned.model(
                trees, tuple(train_df.selectExpr("min(y)", "max(y)").first())
            )
        return replace(model, details=_model_details(self, data.features, gains))

    def _fit_groups(self, data: TrainingData) -> TreeModel:
        """Fit each group on the full training set. Raise an error if a single group might not fit in memory."""
        spark = data.table.sparkSession
        vectors_df = train_vectors(data)
        n_rows = data.sizes.train
        node_budget_per_tree = _max_resident_nodes(spark) / self.n_estimators
        features_per_split = self.features_per_split(len(data.features))

        def fit_and_save(forest: Forest) -> tuple[TreeGroup, np.ndarray]:
            with mllib.room_for(
                spark,
                forest.max_nodes(n_rows),
                mllib.estimate_forest_partitions(n_rows),
                features_per_split,
            ):
                model = forest.grow(vectors_df, len(data.features))
                group = TreeGroup.saved(
                    spark, model, forest.n_estimators / self.n_estimators
                )
                keep_in_memory = (
                    group.nodes <= node_budget_per_tree * forest.n_estimators
                )
                return (
                    group if keep_in_memory else replace(group, resident=None)
                ), model.featureImportances.toArray()

        fit_tasks = [partial(fit_and_save, forest) for forest in self.groups()]
        groups, importances = zip(*run_concurrently(spark, fit_tasks, len(fit_tasks)))
        gains = np.array([group.weight for group in groups]) @ np.array(importances)
        return TreeModel(
            groups,
            float_feature_exprs(data.features),
            details=_model_details(self, data.features, gains),
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with squared error loss. Shallow trees keep fine bins for long-tailed counts cheap."""

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    max_bins: int = 128
    seed: int = 42

    def fit(self, data: TrainingData) -> TreeModel | DeepForestModel:
        """Start from the mean label; each round adds a tree fitted to the residuals, scaled by the learning rate."""
        supports_blocks = (
            self.n_estimators
            and self.max_depth <= boosting.MAX_DEPTH
            and self.max_bins <= boosting.MAX_BINS
        )
        if should_use_mllib(data) or not supports_blocks:
            return self._fit_with_mllib(data)
        params = self.n_estimators, self.max_depth, self.learning_rate, self.max_bins
        model, gains = boosting.fit_boosted_trees(
            _train_rows(data),
            float_feature_exprs(data.features),
            data.sizes.train,
            *params,
        )
        return replace(model, details=_model_details(self, data.features, gains))

    def _fit_with_mllib(self, data: TrainingData) -> TreeModel:
        train_df = mllib.add_mean_init_rows(
            _train_rows(data), float_feature_exprs(data.features), self.max_depth
        )
        # The first tree predicts the mean label. MLlib fits the rest to twice the residual, so halve the learning rate.
        estimator = mllib.BoostingRegressor(
            maxIter=1 + self.n_estimators,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            stepSize=self.learning_rate / 2,
            seed=self.seed,
            weightCol=mllib.WEIGHT_COL,
            **COLUMN_PARAMS,
        )
        n_partitions = mllib.estimate_partitions(
            data.sizes.train, mllib.BOOSTING_PARTITION_FACTOR
        )
        model = estimator.fit(
            mllib.repartition_and_checkpoint(train_df, ROW_ID, n_partitions)
        )
        group = TreeGroup.saved(train_df.sparkSession, model, weight=1.0)
        # All rounds have the same weight, so their summed gains are proportional to the error reduction.
        details = _model_details(
            self, data.features, model.featureImportances.toArray()[:-1]
        )
        return TreeModel(
            [group], [*float_feature_exprs(data.features), "0D"], details=details
        )


def _train_rows(data: TrainingData) -> DataFrame:
    if not data.sizes.train:
        raise ValueError("There are no train rows to grow trees on")
    return data.rows.filter("split = 'train'")


def _model_details(
    recipe: Forest | BoostedTrees, features: Sequence[str], gains: np.ndarray
) -> dict[str, Any]:
    return {
        "settings": asdict(recipe),
        "importances": dict(zip(features, (gains / (gains.sum() or 1.0)).tolist())),
    }


def _max_resident_nodes(spark: SparkSession) -> int:
    return int(_MEMORY_FRACTION * get_tree_memory_budget(spark)) // FINALIZED_NODE_BYTES
