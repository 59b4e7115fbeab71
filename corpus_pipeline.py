"""From raw documents to packed training sequences, in stages that each write a table.

Stages take ``(spark, docs, folder)`` and return a DataFrame, which is written as Parquet and
read again as the next stage's documents. All but the last return the columns of the documents.
A row whose ``doc_id`` is null can't be named by a decision and stays; rows that repeat a
``doc_id`` stay if any of them is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflux.llm.common import written
from urbanflux.llm.exact_dedup import exact_duplicates
from urbanflux.llm.packing import packed_documents
from urbanflux.llm.pii import redacted
from urbanflux.llm.quality_rules import quality_rules, without_lines
from urbanflux.llm.queries import documents, tokenizer_file
from urbanflux.llm.simhash import near_duplicates


def _keep(docs: DataFrame, decisions: DataFrame, kept: Column) -> DataFrame:
    """The documents without those whose every decision is against them.

    The rejected identifiers are written first, so Spark knows their size when it chooses
    between sending them to all executors and a join by shuffle.
    """
    rejected = written(decisions.groupBy("doc_id").agg(F.max(kept).alias("kept"))
                       .where("doc_id is not null and not kept").select("doc_id"), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with other texts, and their stated length brought up to date."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short and repetitive documents and those made of their host's boilerplate, and remove
    boilerplate lines from the others."""
    decisions = (quality_rules(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.max("kept").alias("__kept"), F.array_distinct(F.flatten(F.collect_list("lost_lines"))).alias("__lines")))
    # Nearly every document has a decision, so texts and decisions always meet by a shuffle.
    decided = docs.join(decisions.hint("merge"), "doc_id", "left").where(F.coalesce("__kept", F.lit(True)))
    text = F.when(F.size("__lines") > 0, without_lines(F.col("text"), F.col("__lines"))).otherwise(F.col("text"))
    return _with_text(decided, text).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts keep one."""
    return _keep(docs, exact_duplicates(docs), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest identifier."""
    return _keep(docs, near_duplicates(docs, shingle_words=4, max_bits=4), F.col("doc_id") == F.col("component_id"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring their stated length up to date."""
    return _with_text(docs, redacted(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign the documents' tokens to training sequences of 2,048 tokens."""
    return packed_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, length=2048)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in a folder of tables; returns where each token range is packed."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
