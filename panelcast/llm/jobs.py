"""Jobs that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, sha2, size

from panelcast.llm.chosen_path import ChosenPathJoin
from panelcast.llm.decontamination import TemplateMatcher
from panelcast.llm.fingerprints import add_fingerprints, checksum
from panelcast.llm.frames import stored, text_or_empty
from panelcast.llm.inputs import (
    held_out,
    load_tokenizer,
    read_benchmark,
    read_corpus,
    read_documents,
)
from panelcast.llm.kneser_ney import fit_kneser_ney
from panelcast.llm.language import fit_language_filters
from panelcast.llm.quality import fit_quality_model
from panelcast.llm.repeats import find_repeats
from panelcast.llm.sharding import assign_shards, rendezvous_shard
from panelcast.llm.wrappers import extract_main_text


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_documents(spark, data_dir, "lang").withColumn(
        "held_out", held_out(4, 2)
    )
    model = fit_language_filters(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's incrementally updatable paragraph fingerprint and that fingerprint's checksum."""
    docs = add_fingerprints(read_documents(spark, data_dir))
    return docs.select(
        "doc_id", "fingerprint", checksum(col("fingerprint")).alias("checksum")
    )


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its shard after scaling to ``n_shards + 1``."""
    text_bytes = text_or_empty().cast("binary")
    metadata_cols = (length(text_bytes).cast("long") + 1).alias("size"), crc32(
        text_bytes
    ).alias("text_crc32")
    manifest_df = stored(
        read_corpus(spark, data_dir, "documents", "doc_id", "text").select(
            "doc_id", *metadata_cols
        )
    )
    sharded_df = assign_shards(
        manifest_df, [1] * n_shards, tie_breakers=("size", "text_crc32")
    )
    grown_shard = rendezvous_shard("doc_id", [1] * (n_shards + 1)).alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the token ids and decoded text."""
    encoded_df = load_tokenizer(spark, tokenizer_path).round_trip(
        read_documents(spark, data_dir)
    )
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the benchmark items each document contains, verbatim or with different numbers, names and units."""
    return (
        TemplateMatcher()
        .flag(read_documents(spark, data_dir), read_benchmark(spark, data_dir))
        .drop("text")
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    articles_df = extract_main_text(
        read_corpus(spark, data_dir, "pages", "page_id", "url", "html")
    )
    return articles_df.withColumn("n_chars", length("text").cast("long"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings, and return each document's removal counts and remaining-text digest."""
    return find_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        (octet_length(text_or_empty()) - length("kept"))
        .cast("long")
        .alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on four fifths of the labels."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(5, 0)
    labels_df = read_corpus(spark, data_dir, "labels", "doc_id", "quality").filter(
        ~is_held_out
    )
    scored_df = fit_quality_model(docs.filter(~is_held_out), labels_df).score(
        docs, threshold=0.3
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Kneser-Ney model trained on six sevenths of the corpus."""
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out(7, 2))
    model = fit_kneser_ney(docs.filter("NOT held_out"))
    count_cols = (
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
    )
    return model.score(docs).select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return ChosenPathJoin().classes(read_documents(spark, data_dir))
