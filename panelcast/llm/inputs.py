"""Read corpus tables, define the holdout split and load the tokenizer."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from panelcast.folders import Location
from panelcast.llm.bpe import WordTokenizer
from panelcast.operators.frames import require_columns, ensure_parallelism

TOKENIZER_FILE = "word_bpe_49k.json"


def held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold, based on the CRC-32 of ``doc_id``. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def read_corpus(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return require_columns(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), columns, table
    ).select(*columns)


def read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the documents with enough partitions to use every core, even from a single small file."""
    return ensure_parallelism(
        read_corpus(spark, data_dir, "documents", "doc_id", "text", *extra_columns)
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "benchmark", "item_id", "text")


def load_tokenizer(spark: SparkSession, path: str | None = None) -> WordTokenizer:
    """Load a tokenizer from ``path``, defaulting to ``TOKENIZER_FILE`` in the local directory ``$TOKENIZER_DIR``."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"
    )
    return WordTokenizer.from_json(Location(spark, path).read_json())
