"""Helpers for MLlib tree learners: deterministic partitioning, memory admission control and lightweight wrappers."""

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import ROW_ID
from panelcast.limits import get_tree_memory_budget
from panelcast.workspace import checkpoint

VECTOR_COL = "_vector"
PREDICTION_COL = "_prediction"
WEIGHT_COL = "_weight"
COLUMN_PARAMS = {
    "featuresCol": VECTOR_COL,
    "labelCol": "y",
    "predictionCol": PREDICTION_COL,
}

# Driver heap usage per node, during training and after the tree is finalized.
NODE_BYTES = 250
FINALIZED_NODE_BYTES = 130
_HISTOGRAM_OVERHEAD_FACTOR = 1.2

# Cost of one set of histograms, as the number of rows scanned in the same time. Shallow trees have few histograms.
FOREST_BALANCE = 40_000
BOOSTING_PARTITION_FACTOR = 15_000
_MAX_PARTITION_ROWS = 250_000

_admission_lock = threading.Lock()
_memory_available = threading.Condition()
_reserved_shares: list[float] = []


def float_feature_exprs(features: Sequence[str]) -> list[str]:
    """Return expressions that round features to single precision, so scaling noise cannot shift a split threshold."""
    return [f"double(float({name}))" for name in features]


def histogram_megabytes(features_per_split: int) -> int:
    """Return the histogram memory per task. It affects feature sampling order, so it must not depend on heap size."""
    return min(max(64, 8 * features_per_split), 128)


def estimate_partitions(n_rows: int, histogram_cost_rows: int) -> int:
    """Balance scan time against per-partition histogram cost. The optimal count grows with ``sqrt(n_rows)``."""
    return max(
        1,
        math.ceil(math.sqrt(n_rows / histogram_cost_rows)),
        math.ceil(n_rows / _MAX_PARTITION_ROWS),
    )


def estimate_forest_partitions(n_rows: int) -> int:
    return estimate_partitions(n_rows, FOREST_BALANCE)


def repartition_and_checkpoint(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Checkpoint with deterministic partitioning and row order, so a seeded fit is reproducible on any cluster.

    Sorting by label improves histogram cache locality, since rows with similar labels tend to reach the same nodes.
    """
    return checkpoint(
        df.repartition(partitions, key).sortWithinPartitions("y", key).drop(key)
    )


def add_mean_init_rows(df: DataFrame, features: Sequence[str], depth: int) -> DataFrame:
    """Return labelled vectors plus synthetic rows that initialize MLlib's boosting at the mean label.

    MLlib adds its first tree at full weight, which would leave almost no residual for later trees. To prevent this,
    add one synthetic row per level, each with its own category in an extra trailing feature and a label so extreme that
    isolating it is the best split. All real rows have category 0 and end up in one leaf that predicts their mean.

    The synthetic weights are too small to affect any sum over real rows. Their weights and labels are powers of two,
    so the first tree predicts them exactly and leaves zero residual.
    """
    real_df = df.selectExpr(
        ROW_ID, "y", f"1D AS {WEIGHT_COL}", f"array({', '.join(features)}, 0D) AS cells"
    )
    synthetic_df = df.sparkSession.range(1, depth + 1, numPartitions=1).selectExpr(
        "id",
        "-pow(2, 230 + 2 * id)",
        "pow(2, -360)",
        f"array_append(array_repeat(0D, {len(features)}), double(id))",
    )
    nominal_attr = {"idx": len(features), "num_vals": depth + 1}
    metadata = {
        "ml_attr": {
            "num_attrs": len(features) + 1,
            "attrs": {"nominal": [nominal_attr]},
        }
    }
    return real_df.union(synthetic_df).select(
        ROW_ID,
        "y",
        WEIGHT_COL,
        array_to_vector("cells").alias(VECTOR_COL, metadata=metadata),
    )


@contextmanager
def room_for(
    spark: SparkSession, nodes: int, tasks: int, features_per_split: int
) -> Iterator[None]:
    """Block until cores and memory can be reserved for a fit of up to ``nodes`` nodes. All forests share one budget."""
    sc = spark.sparkContext
    memory_budget = get_tree_memory_budget(spark)
    if nodes * NODE_BYTES > memory_budget:
        raise MemoryError(
            f"A group of trees may need {nodes * NODE_BYTES} bytes, but {memory_budget} are set aside for trees"
        )
    # Trees typically reach about half their maximum size. In local mode, histograms also use the driver heap.
    local_tasks = (
        min(tasks, sc.defaultParallelism) if sc.master.startswith("local") else 0
    )
    required_bytes = (
        nodes * NODE_BYTES / 2
        + local_tasks
        * _HISTOGRAM_OVERHEAD_FACTOR
        * histogram_megabytes(features_per_split)
        * 2**20
    )
    share = max(required_bytes / memory_budget, tasks / sc.defaultParallelism)
    # Hold the admission lock while waiting, so small fits cannot starve a large one.
    with _admission_lock, _memory_available:
        _memory_available.wait_for(
            lambda: not _reserved_shares or math.fsum([*_reserved_shares, share]) <= 1
        )
        _reserved_shares.append(share)
    try:
        yield
    finally:
        with _memory_available:
            _reserved_shares.remove(share)
            _memory_available.notify_all()


class _LazyTreesMixin:
    """Override ``trees`` with a plain property so that it is evaluated only on access.

    PySpark evaluates cached properties when it lists a model's params. ``trees`` creates a Python wrapper for every
    tree, which can take longer than training.
    """

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


class ForestRegressor(RandomForestRegressor):
    class Model(_LazyTreesMixin, RandomForestRegressionModel):
        pass

    def _create_model(self, java_model: JavaObject) -> RandomForestRegressionModel:
        return self.Model(java_model)


class BoostingRegressor(GBTRegressor):
    class Model(_LazyTreesMixin, GBTRegressionModel):
        pass

    def _create_model(self, java_model: JavaObject) -> GBTRegressionModel:
        return self.Model(java_model)
