"""Isolation forest (Liu, Ting and Zhou 2008): rows that take few random splits to isolate are anomalies.

Spark draws a small sample for each tree and trains the trees in parallel. The fitted forest has a fixed size, so it
is broadcast to score the table without a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from panelcast.columns import ROW_ID
from panelcast.functions.literals import double
from panelcast.functions.numeric import finite
from panelcast.models.arrays import NODE_SCHEMA, Trees, flatten_trees
from panelcast.operators.frames import add_columns, last_rows
from panelcast.operators.quantiles import Distributions
from panelcast.workspace import store


@dataclass(frozen=True)
class IsolationForest:
    columns: Sequence[str]
    trees: int = 100
    sample_size: int = 256
    contamination: float = 0.1
    seed: int = 42

    def flag(self, df: DataFrame, n_rows: int | None = None) -> DataFrame:
        """Add ``score`` and ``is_outlier_if``, which flags scores strictly above the ``1 - contamination`` quantile.

        Missing inputs are treated as 0. ``df`` is scanned twice, and counted unless ``n_rows`` is given, so it should
        be stored or checkpointed.
        """
        scored_df = store(self.score(df, n_rows))
        threshold_row = (
            Distributions.of(scored_df, ["score"])
            .percentiles({"cut": 1 - self.contamination})
            .first()
        )
        return add_columns(
            scored_df,
            {
                "is_outlier_if": f"score > {double(threshold_row and threshold_row['cut'])}"
            },
        )

    def score(self, df: DataFrame, n_rows: int | None = None) -> DataFrame:
        """Add an anomaly ``score`` between 0 and 1, independent of row order and partitioning."""
        n_rows = df.count() if n_rows is None else n_rows
        if n_rows < 2:
            return add_columns(df, {"score": "0.5D"})
        feature_exprs = [
            finite(f"double({name})", otherwise="0D") for name in self.columns
        ]
        sample_size = min(self.sample_size, n_rows)
        seed = self.seed
        max_depth = math.ceil(math.log2(sample_size))

        def fit_tree(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
            return _grow_tree(int(key[0]), np.stack(sample["x"]), max_depth, seed)

        samples_df = self._samples(
            df.selectExpr(ROW_ID, f"array({', '.join(feature_exprs)}) AS x"), n_rows
        )
        nodes = (
            samples_df.groupBy("tree").applyInPandas(fit_tree, NODE_SCHEMA).toArrow()
        )
        broadcast_forest = df.sparkSession.sparkContext.broadcast(
            tuple(flatten_trees(nodes))
        )

        @pandas_udf("double")
        def anomaly_score(*columns: pd.Series) -> pd.Series:
            path_lengths = Trees(*broadcast_forest.value).mean_values(
                np.column_stack(columns), max_depth
            )
            return pd.Series(
                np.exp2(-path_lengths / _expected_path_length(sample_size))
            )

        return df.withColumn("score", anomaly_score(*map(expr, feature_exprs)))

    def _samples(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Sample each tree's rows without replacement.

        Two hash filters first downsample the table to a shared pool, and the pool to a few times the sample size per
        tree, so that the work after the scan does not grow with the table.
        """
        pool_stride = max(1, n_rows // (2 * self.trees * self.sample_size))
        tree_stride = max(1, n_rows // pool_stride // (3 * self.sample_size))
        pool_df = df.where(f"pmod(xxhash64({self.seed}, {ROW_ID}), {pool_stride}) = 0")
        candidates_df = add_columns(
            pool_df, {"tree": f"explode(sequence(0, {self.trees - 1}))"}
        )
        candidates_df = add_columns(
            candidates_df, {"_lot": f"xxhash64({self.seed}, {ROW_ID}, tree)"}
        )
        n_partitions = min(self.trees, df.sparkSession.sparkContext.defaultParallelism)
        candidates_df = candidates_df.where(
            f"pmod(_lot, {tree_stride}) = 0"
        ).repartition(n_partitions, "tree")
        return last_rows(candidates_df, ("tree",), ("_lot",), self.sample_size)


def _expected_path_length(n_samples: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_samples`` rows."""
    if n_samples <= 2:
        return float(max(n_samples - 1, 0))
    return (
        2 * (math.log(n_samples - 1) + np.euler_gamma) - 2 * (n_samples - 1) / n_samples
    )


def _grow_tree(
    tree_id: int, sample: np.ndarray, max_depth: int, seed: int
) -> pd.DataFrame:
    rng = np.random.default_rng([seed, tree_id])
    queue, nodes = [(sample, 0)], []
    for node_id, (x, depth) in enumerate(queue):
        low, high = x.min(axis=0), x.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            nodes.append(
                (
                    tree_id,
                    node_id,
                    -1,
                    0.0,
                    -1,
                    -1,
                    depth + _expected_path_length(len(x)),
                )
            )
            continue
        feature = rng.choice(splittable_features)
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], low[feature]),
        )
        nodes.append(
            (
                tree_id,
                node_id,
                feature,
                threshold,
                len(queue),
                len(queue) + 1,
                float(depth),
            )
        )
        right_mask = x[:, feature] > threshold
        queue += [(x[~right_mask], depth + 1), (x[right_mask], depth + 1)]
    return pd.DataFrame(nodes)
