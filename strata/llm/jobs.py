"""Corpus jobs over a folder of Parquet tables: ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    decontaminate,
    exact_dedup,
    hilbert,
    html_text,
    license_scan,
    mixing,
    packing,
    simhash,
    token_counts,
    toxicity,
)

SHARDS = 24
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.mark_exact_duplicates(_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicate_components(_table(spark, source_dir, "documents"), shingle_words=3, max_distance=3)


def shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, in Hilbert-curve order of source, language and length."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, source_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return hilbert.shard_by_curve(docs, SHARD_DIMENSIONS, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_lengths(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens.

    The vocabulary lies in ``tokenizer_dir``, by default the folder in ``TOKENIZER_DIR``.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(_table(spark, source_dir, "documents"), vocabulary, limit=2048)


def licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return license_scan.scan_licences(_table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a fifth of the ids are held out for measuring."""
    docs = _table(spark, source_dir, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, source_dir, "labels"))
    scores = toxicity.score_toxicity(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(_table(spark, source_dir, "pages"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, verbatim or paraphrased."""
    return decontaminate.find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def labelled_languages(docs: DataFrame) -> DataFrame:
    """Documents with their language as the domain."""
    return docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("domain"))


def language_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate and copies of every document that bring the languages to their target weights."""
    docs = _table(spark, source_dir, "documents")
    rates, _ = mixing.mixing_rates(docs, labelled_languages(docs), LANGUAGE_WEIGHTS)
    return rates


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents packed into sequences of 1024 tokens; the vocabulary lies in ``tokenizer_dir`` as for ``token_lengths``."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    docs = _table(spark, source_dir, "documents")
    return packing.pack_documents(docs, f"{vocabulary}.json", f"{vocabulary}.tiktoken", capacity=1024)
