"""Salted joins for data with skewed join keys on one side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when

from panelcast.limits import Limit
from panelcast.llm.frames import temp_column_name

# Keys with at most this many rows are left unsalted and processed by a single task.
MAX_UNSALTED_ROWS = Limit("spark.panelcast.corpus.unsaltedRows", 4096)

_MAX_HOT_KEYS = 1024
_SALT_BUCKETS = 1024


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join on a ``key`` column of type long, salting the hot keys of ``rows`` with a hash of ``spread_by``.

    Up to 1,024 of the most frequent keys get 1,024 salt buckets each, so no hot key sends more than a thousandth of
    the rows to one task. ``sizes`` holds the keys and their row counts, and is computed if omitted. ``how`` must not
    preserve unmatched rows of ``table``. The salt is deterministic, so task retries produce the same partitioning.
    """
    sizes = (rows.groupBy(key).count() if sizes is None else sizes).toDF(key, "n")
    hot_key_counts = sizes.filter(col("n") > MAX_UNSALTED_ROWS.of(rows.sparkSession))
    hot_keys = [
        hot_key
        for hot_key, _ in hot_key_counts.orderBy(desc("n"), key).take(_MAX_HOT_KEYS)
    ]
    if not hot_keys:
        return rows.join(table, key, how)
    salt_col = temp_column_name()
    n_buckets = when(col(key).isin(hot_keys), _SALT_BUCKETS).otherwise(1)
    salted_rows = rows.withColumn(salt_col, pmod(F.hash(spread_by), n_buckets))
    replicated_table = table.withColumn(
        salt_col, explode(sequence(lit(0), n_buckets - 1))
    )
    return salted_rows.join(replicated_table, [key, salt_col], how).drop(salt_col)
