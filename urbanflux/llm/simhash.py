"""Near-duplicates by SimHash, found with a grid over per-segment bit counts.

A 64-bit fingerprint is embedded as the bit counts of its 32 two-bit segments. One differing
bit changes one count by one, so the Manhattan distance between two embeddings is a lower
bound of the number of differing bits. Fingerprints at most 4 bits apart are at most 4 apart
in the embedding, hence at most 2 apart in its first or second half. Each half is a grid in
which a fingerprint enters its own cell and all cells one step away: two that are at most 2
apart meet in a cell. Those that meet are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflux.llm.common import written
from urbanflux.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# Every second bit of a half: the lower bit of each two-bit segment.
_LOW_BITS = 0x55555555
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Hashes whose bits are counted at once, which bounds the memory a very long text takes.
_BLOCK = 1 << 16
# Cells up to this size are compared in vectorised steps over all cells at once.
_SMALL_CELL = 8
# A cell with more fingerprints is not compared pair by pair; see ``_dense_links``.
MAX_CELL = 2048


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: each bit is set if it is set in over half of the shingles' hashes."""
    words = text.translate(_FOLD).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*[words[i:] for i in range(shingle_words)]) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, _BLOCK):
        ones += np.unpackbits(hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp``: the fingerprint of each whole text as a signed long; 0 without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or b"", shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, dtype=np.uint64).view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp bigint")


def _cells(fp: Column) -> Column:
    """The grid cells a fingerprint enters: 16 two-bit counts and a bit for the half."""
    def of_half(half: int) -> Column:
        bits = F.shiftrightunsigned(fp, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
        own = bits - F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(_LOW_BITS))
        steps = []
        for i in range(16):
            count = F.shiftright(own, 2 * i).bitwiseAND(F.lit(3))
            steps += [F.when(count < 2, own + (1 << 2 * i)), F.when(count > 0, own - (1 << 2 * i))]
        return F.transform(F.array_compact(F.array(own, *steps)), lambda c: c * 2 + half)

    return F.concat(of_half(0), of_half(1))


def _within(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits


def _links_in_cells(cells: np.ndarray, fps: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that connect the fingerprints of each cell as the verified pairs do; rows are sorted by cell.

    Members of a cell above ``MAX_CELL`` are returned linked to themselves.
    """
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    left = np.repeat(sizes, sizes)
    small = np.flatnonzero((left > 1) & (left <= _SMALL_CELL))
    found = []
    for step in range(1, _SMALL_CELL):
        i = small[small + step < len(cells)]
        i = i[cells[i] == cells[i + step]]
        i = i[_within(fps[i], fps[i + step], max_bits)]
        found.append(np.stack([fps[i], fps[i + step]]))
    for at in np.flatnonzero(sizes > _SMALL_CELL):
        own = fps[starts[at]:starts[at] + sizes[at]]
        if len(own) > MAX_CELL:
            found.append(np.stack([own, own]))
            continue
        linked = _within(own[:, None], own[None, :], max_bits)
        label = np.arange(len(own))
        while True:  # each takes the smallest label among those it is linked to
            lower = np.where(linked, label[None, :], len(own)).min(axis=1)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        rest = np.flatnonzero(label != np.arange(len(own)))
        found.append(np.stack([own[rest], own[label[rest]]]))
    return found


def _dense_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints that crowd into one cell, without comparing pairs.

    Two fingerprints are at most 4 bits apart exactly if some value is at most 2 bits from
    both. So each is hung on every value within 2 bits, 2,081 in all, and linked to the
    smallest fingerprint found there: work in proportion to their number.
    """
    flips = {0} | {1 << i for i in range(64)}
    masks = {0}
    for _ in range(max_bits // 2):
        masks = {mask ^ flip for mask in masks for flip in flips}
    signed = np.array(sorted(masks), dtype=np.uint64).view(np.int64).tolist()
    near = (fps.withColumn("mask", F.explode(F.lit(signed)))
            .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("hub")))
    hubs = near.groupBy("hub").agg(F.min("fp").alias("b"), F.max("fp").alias("other")).where("b <> other").drop("other")
    return near.join(hubs, "hub").where("fp <> b").select(F.col("fp").alias("a"), "b").distinct()


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints as all pairs up to ``max_bits`` apart do."""
    if max_bits not in (0, 2, 4):
        raise ValueError("the largest bit distance is 0, 2 or 4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, fps = np.empty(0, np.int64), np.empty(0, np.int64)
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def links(cells: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
            a, b = np.concatenate(_links_in_cells(cells, fps, max_bits), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

        for batch in batches:
            cells = np.r_[cells, batch.column(0).to_numpy()]
            fps = np.r_[fps, batch.column(1).to_numpy()]
            if not len(cells):
                continue
            whole = np.searchsorted(cells, cells[-1])  # the last cell may go on in the next batch
            if whole:
                yield links(cells[:whole], fps[:whole])
                cells, fps = cells[whole:], fps[whole:]
            if len(cells) > MAX_CELL:  # pass its members on and keep enough to know it as crowded
                yield links(cells, fps)
                cells, fps = cells[:MAX_CELL + 1], fps[:MAX_CELL + 1]
        if len(cells):
            yield links(cells, fps)

    met = (fps.select(F.explode(_cells(F.col("fp"))).alias("cell"), "fp")
           .repartition("cell").sortWithinPartitions("cell"))
    found = written(met.mapInArrow(run, "a bigint, b bigint"), "fingerprint-links")
    crowded = written(found.where("a = b").select(F.col("a").alias("fp")).distinct(), "crowded-fingerprints")
    links = found.where("a <> b")
    return links if crowded.isEmpty() else links.union(_dense_links(crowded, max_bits))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near-duplicates each document belongs to.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and a
    group is all that links reach. Returns ``doc_id, fingerprint, component_id``, one row per
    input row: the fingerprint as 16 hex digits and the smallest ``doc_id`` of the group. Texts
    without words, null ones included, have the fingerprint 0 and are linked like any other.
    A group whose identifiers are all null has a null one. Other columns are ignored.
    """
    marked = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    links = fingerprint_links(distinct.select("fp"), max_bits)
    reached = connected_components(links).withColumnRenamed("node", "fp")
    linked = distinct.join(reached, "fp")
    of_linked = (linked.groupBy("component").agg(F.min("first").alias("component_id"))
                 .join(reached, "component").select("fp", "component_id"))
    copies = distinct.where("n > 1").join(reached, "fp", "left_anti").select("fp", F.col("first").alias("component_id"))
    groups = written(of_linked.union(copies).withColumn("grouped", F.lit(True)), "near-duplicate-groups")
    return marked.join(groups, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
