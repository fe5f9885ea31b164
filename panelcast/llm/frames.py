"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from panelcast.llm.arrays import BLOCK_BYTES, blocks, run_offsets
from panelcast.workspace import get_scratch_dir

# Rows are keyed by id and text hash, so rows with a null or duplicate id still get their own results.
ROW_KEY = ("row_id", "text_hash")
ROW_KEY_SCHEMA = "row_id long, text_hash long"
NULL_ID = 2**63 - 1

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )


def row_key(id_column: str = "doc_id") -> list[Column]:
    key_exprs = coalesce(col(id_column).cast("long"), lit(NULL_ID)), xxhash64(
        text_or_empty()
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, ROW_KEY)]


def select_keyed_texts(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the row key and text, replacing null text with an empty string."""
    return docs.select(*row_key(id_column), text_or_empty().alias("text"))


def temp_column_name() -> str:
    """Generate a random column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same name."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def with_temp_row_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the row key as temporary columns, and return the DataFrame and the new column names."""
    key_cols = [temp_column_name() for _ in ROW_KEY]
    return docs.withColumns(dict(zip(key_cols, row_key()))), key_cols


def join_on_row_key(
    docs: DataFrame, results_df: DataFrame, derive_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results_df``, which must be unique by row key, and add the fields of ``derive_fields(result)``.

    ``result`` is a struct of the non-key columns of ``results_df``, or null for an unmatched document.
    """
    (docs, key_cols), result_col = with_temp_row_key(docs), temp_column_name()
    packed_df = results_df.select(
        *ROW_KEY, F.struct(*results_df.drop(*ROW_KEY).columns)
    ).toDF(*key_cols, result_col)
    return with_struct_fields(
        docs.join(packed_df, key_cols, "left"), derive_fields(col(result_col))
    ).drop(*key_cols, result_col)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from a kernel that returns one value per text in a block. Nulls become empty strings."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(block) for block in blocks(texts, block_bytes)])

    # Mark as nondeterministic so that predicate pushdown does not evaluate the UDF twice.
    text_udf = arrow_udf(apply_to_blocks, return_type).asNondeterministic()
    return lambda text: text_udf(text_or_empty(text))


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition and sort by the long column ``key``, then apply the kernel to batches of complete groups.

    Unlike ``applyInArrow``, this has no per-group overhead. The caller must ensure that group sizes are bounded.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
            if last_group_start:
                yield from kernel(batch[:last_group_start])
            pending = [batch[last_group_start:]]
        for batch in pending:
            yield from kernel(batch)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(apply_to_groups, schema)
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and read it back, so that it survives executor loss.

    Shuffle cleanup is enabled for the write because its shuffle files will not be needed again.
    """
    spark = df.sparkSession
    path = get_scratch_dir(spark).unique("step").path
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
