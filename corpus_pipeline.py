"""Corpus preprocessing pipeline: language filtering, fuzzy and substring deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. ``sf_dir`` is the data directory containing ``documents`` and ``benchmark``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from panelcast.llm.chosen_path import ChosenPathJoin
from panelcast.llm.decontamination import TemplateMatcher
from panelcast.llm.frames import stored
from panelcast.llm.inputs import load_tokenizer, read_benchmark
from panelcast.llm.language import fit_language_filters, filter_by_language_score
from panelcast.llm.repeats import remove_repeats
from panelcast.operators.frames import ensure_parallelism


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column."""
    docs = ensure_parallelism(docs)
    return filter_by_language_score(docs, fit_language_filters(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words are not clustered."""
    return ChosenPathJoin().keep_one_per_class(ensure_parallelism(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte substring, drop documents left empty, and recompute ``n_chars``."""
    deduped_df = remove_repeats(ensure_parallelism(docs))
    return deduped_df.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or re-parameterised. Null and empty texts are kept."""
    return TemplateMatcher().drop_contaminated(
        ensure_parallelism(docs), read_benchmark(spark, sf_dir)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids``, token counts, and checksums of the ids and decoded text. Null text is treated as empty."""
    encoded_df = load_tokenizer(spark).round_trip(ensure_parallelism(docs))
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
