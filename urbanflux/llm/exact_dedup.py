"""Exact deduplication by a tree merge of digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflux.llm.common import lower_ascii, written

# Runs merged into one at each level of the tree.
FAN_IN = 16


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "largest", fan_in: int = FAN_IN) -> DataFrame:
    """The group of equal texts each document belongs to, and which one stays.

    Texts are equal when they match after lower-casing A-Z. Each input partition
    first forms a run: one row per distinct text with its count and the identifier to
    keep. Groups of ``fan_in`` runs then exchange rows and merge, level by level, until
    one run is left, itself spread over the cluster by digest. A level moves only what
    the level below has kept, so thousands of copies shrink to one row per run before
    the first exchange. The digest is SHA-256, verified by the text's length.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.
    A null text counts as empty. ``keep`` is ``largest`` or ``smallest``; a null
    identifier stays only when its whole group has none. Rows that repeat an identifier
    are one document and share its fate. Other columns are ignored.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    digests = written(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("folded")).select(
            "doc_id",
            F.unhex(F.sha2(F.col("folded").cast("binary"), 256)).alias("digest"),
            F.octet_length("folded").alias("n_bytes"),
            F.spark_partition_id().alias("run"),
        ), "digests")

    runs = digests.select("run", "digest", "n_bytes", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    n_runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        n_runs = -(-n_runs // fan_in)
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                .groupBy("run", "digest", "n_bytes")
                .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
        if n_runs == 1:
            break

    # Only texts with copies need the join; a text of its own keeps itself.
    copied = written(runs.where("group_size > 1").drop("run"), "copied-texts")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (digests.join(copied, ["digest", "n_bytes"], "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
