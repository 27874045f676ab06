"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it left, as written to storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwise.llm import ngram_join, packing, passages, personal, toxicity
from tickwise.llm.common import crc_mod, documents, write_and_read
from tickwise.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity score under 0.3, learned from the labels below ``root``."""
    lexicon = toxicity.fit_toxicity(docs, read_table(spark, root, "labels").where(crc_mod("doc_id", 4) != 2))
    return docs.where(toxicity.toxicity("text", lexicon) < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares most word 5-grams.

    Of rows with equal ids one stays. Rows without an id cannot be compared and stay.
    """
    kept = ngram_join.ngram_links(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that earlier ones hold."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    found = passages.remove_repeats(docs, others).withColumn("text", passages.as_text("kept"))
    values = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return found.select(*[values[c].alias(c) if c in values else F.col("carried")[c].alias(c) for c in docs.columns])


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their kind in angle brackets in place of addresses and numbers of persons."""
    spans = personal.personal_spans("text", personal.fit_field(docs))
    masked = docs.withColumn("text", personal.redact("text", spans))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents in sequences of at most 4,096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
