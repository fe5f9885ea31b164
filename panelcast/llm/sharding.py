"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998) in pure Spark SQL.

Each key is assigned to the shard with the highest score ``weight / -ln(u)``, where ``u`` is a uniform hash of the key
and shard. Shards receive keys in proportion to their weights. A shard's score is independent of the other shards, so
adding a shard or increasing its weight only moves rows into it, and draining a shard only moves rows out of it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    lit,
    log,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from panelcast.llm.frames import temp_column_name

# Total number of hash buckets used to assign slots across all shards, and thus the size of the broadcast offset table.
SLOT_RUNS = 2**16

_UNIFORM_BITS = 52


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the zero-based shard index for a key. Shards with weight 0 receive no keys.

    Keys are hashed as strings, so widening their type does not reassign rows. Null is treated as a regular key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    key_hash = xxhash64((col(key) if isinstance(key, str) else key).cast("string"))

    def score_shard(shard: int, weight: float) -> Column:
        hash_bits = shiftrightunsigned(
            xxhash64(key_hash, lit(shard)), 64 - _UNIFORM_BITS
        )
        score = float(weight) / -log((hash_bits + 0.5) / float(2**_UNIFORM_BITS))
        return struct(score.alias("amount"), lit(shard).alias("shard"))

    return array_max(
        array(*(score_shard(i, weight) for i, weight in enumerate(weights) if weight))
    )["shard"]


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in deterministic pseudo-random order.

    Rows with the same key, including null, get the same shard and distinct slots. Empty input gives empty output.

    To avoid numbering a whole shard in one task, each shard is split into hash buckets that are numbered independently
    and offset by the cumulative size of the preceding buckets. The hash includes ``tie_breakers``, which spreads the
    rows of a hot key across buckets. The input is read twice and must be deterministic.
    """
    bucket_col = temp_column_name()
    offset_col = temp_column_name()
    sort_cols = [key, *tie_breakers]
    buckets_per_shard = max(1, SLOT_RUNS // len(weights))
    sharded = df.withColumns(
        {
            "shard": rendezvous_shard(key, weights),
            bucket_col: pmod(xxhash64(*sort_cols), lit(buckets_per_shard)),
        }
    )
    window = (
        Window.partitionBy("shard")
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucket_sizes = sharded.groupBy("shard", bucket_col).count()
    offsets = bucket_sizes.select(
        "shard",
        bucket_col,
        (F.sum("count").over(window) - col("count")).alias(offset_col),
    )
    row_idx = (
        row_number().over(Window.partitionBy("shard", bucket_col).orderBy(*sort_cols))
        - 1
    )
    numbered = sharded.join(broadcast(offsets), ["shard", bucket_col]).withColumn(
        "slot", col(offset_col) + row_idx
    )
    return numbered.drop(bucket_col, offset_col)
