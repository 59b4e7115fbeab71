"""The text operators applied to a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflux.llm.byte_bpe import encoded_and_decoded
from urbanflux.llm.common import scratch_path, share_code
from urbanflux.llm.exact_dedup import exact_duplicates
from urbanflux.llm.language_id import learn_languages, predict_language
from urbanflux.llm.licenses import license_statements
from urbanflux.llm.ordered_packing import packed_in_order
from urbanflux.llm.packing import packed_documents
from urbanflux.llm.pii import personal_data, span_count, span_text
from urbanflux.llm.quality_rules import quality_rules
from urbanflux.llm.records import read_records, write_records
from urbanflux.llm.simhash import near_duplicates
from urbanflux.llm.toxicity import learn_toxicity, score_toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a folder of tables."""
    share_code(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the one with the largest identifier stays."""
    return exact_duplicates(documents(spark, folder), keep="largest")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition and boilerplate measures of each document, and whether it is kept."""
    return quality_rules(documents(spark, folder)).drop("lost_lines")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document: counts by kind, and a digest of the spans of the common kinds."""
    kinds = ("email", "ip", "card", "phone")
    spans = F.col("spans")
    return personal_data(documents(spark, folder)).select(
        "doc_id", *[span_count(spans, kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(span_text(spans, kinds).cast("binary"), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["score"])), F.lit(0.0)).alias("max_score"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by fingerprints at most 4 bits apart."""
    return near_duplicates(documents(spark, folder), shingle_words=4, max_bits=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    return packed_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), end_id=0, length=2048)


def ordered_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2,048 tokens that keep the documents' order."""
    return packed_in_order(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), end_id=1, length=2048)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids written to binary record files in order of identifier, as read back from them."""
    shards = write_records(documents(spark, folder), scratch_path(spark, "records"),
                           tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_records(shards, with_ids=False)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    return encoded_and_decoded(documents(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=False)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, by notice phrases and identifier tags."""
    return license_statements(documents(spark, folder))


def _fold(n_folds: int) -> Column:
    """A number from 0 to ``n_folds - 1`` by which rows are kept apart for learning and testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled four fifths."""
    docs = documents(spark, folder)
    model = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), may_learn=_fold(5) != 0)
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name theirs."""
    docs = documents(spark, folder)
    model = learn_languages(docs, may_learn=_fold(4) != 2)
    return predict_language(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")
