"""Corpus jobs: each reads tables below a root folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.llm import bpe, contamination, embeddings, fingerprints, infilling, language_model, ngram_join, packing, passages, personal, phrases, sharding, toxicity
from tickwise.llm.common import documents
from tickwise.session import read_table


def ngram_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-duplicate class and its number of near duplicates, by word 5-grams."""
    return ngram_join.ngram_links(documents(spark, root))


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a word model learned from six sevenths of them."""
    return language_model.score_documents(documents(spark, root))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    found = passages.remove_repeats(documents(spark, root))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links at a cosine of 0.95 and the vector kept for its group."""
    return embeddings.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def fingerprint_edits_job(spark: SparkSession, root: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and of an edited copy of it."""
    return fingerprints.fingerprint_edits(documents(spark, root))


def token_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the decoded text."""
    return bpe.token_digests(documents(spark, root))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal.span_report(documents(spark, root))


def pack_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens; one row per piece."""
    return packing.pack_documents(documents(spark, root))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    return toxicity.score_documents(documents(spark, root), read_table(spark, root, "labels"))


def shard_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents placed in 16 shards of nearly equal bytes, equal texts together."""
    return sharding.shard_documents(documents(spark, root), 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def infilling_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its middle moved to the end, as digests of the output and of the text restored."""
    return infilling.infilling_digests(documents(spark, root))


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that also stand in benchmark items, ten or more in a row."""
    return contamination.contamination_report(documents(spark, root), read_table(spark, root, "benchmark"))


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together far more often than apart."""
    return phrases.collocations(documents(spark, root))
