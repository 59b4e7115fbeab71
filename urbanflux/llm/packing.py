"""Packing documents into sequences of a fixed length, with bounds that certify the result."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflux.llm.common import written
from urbanflux.llm.word_tokens import file_encoder, text_slices

SEQUENCE_LENGTH = 2048
# Pieces packed together in one task; its memory is bounded by this.
GROUP_PIECES = 50_000


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = SEQUENCE_LENGTH,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The tokens of each document, with ``end_id`` last, cut where they exceed a sequence.

    All pieces but the first fill a sequence. Returns ``doc_id, piece, start, length, ids_crc32``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = file_encoder(tokenizer_path)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                rows, found = [], []
                for row, ids in enumerate(encode(texts).ended_by(end_id), at):
                    n = len(ids)
                    cuts = [0, *range(n % length or length, n + 1, length)] if n > length else [0, n]
                    rows += [row] * (len(cuts) - 1)
                    found += [(k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                numbers = np.array(found, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(numbers[0].astype(np.int32)), *map(pa.array, numbers[1:])],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
                at += len(texts)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound of the bins that any packing needs, by dual-feasible functions.

    For each k up to half the capacity, sizes over ``capacity - k`` count as a full bin, sizes
    under k as nothing and the rest as they are; no bin's contents then exceed its capacity.
    """
    count = np.bincount(sizes, minlength=capacity + 1)
    many, total = np.r_[0, np.cumsum(count)], np.r_[0, np.cumsum(count * np.arange(capacity + 1))]
    k = np.arange(capacity // 2 + 1)
    large = many[-1] - many[capacity - k + 1]
    between = total[capacity - k + 1] - total[k]
    return int((large + -(-between // capacity)).max())


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of each size: the largest first, each into the fullest bin with room."""
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = n_bins = 0  # bit r of rooms: some bin has r tokens of room
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, own, n_bins = capacity, n_bins, n_bins + 1
        bins[i], places[i] = own, capacity - room
        if room > size:
            with_room[room - size].append(own)
            rooms |= 1 << (room - size)
    return bins, places


def packed(items: DataFrame, capacity: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack rows with a ``length`` from 1 to ``capacity`` into as few sequences as possible.

    Rows are dealt at random into groups of about ``group_pieces``, and each group is packed by
    best fit, largest first. A lower bound certifies a group whose count no packing can beat.
    Its emptiest sequences, and in groups above their bound all that aren't full, give up their
    rows, the emptiest first and at most half of the group's; those are dealt anew into fewer groups and
    packed again until one group is left. So rounds grow with the logarithm of the rows alone.
    Adds ``sequence_id`` and ``offset``.
    """
    columns = items.columns
    schema = items.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint"),
                                "open": F.lit(True)}).schema

    def packer(level: int):
        def run(key: tuple, group: pa.Table) -> pa.Table:
            sizes = group.column("length").to_numpy()
            bins, places = best_fit_decreasing(sizes, capacity)
            room = capacity - np.bincount(bins, weights=sizes)
            certified = len(room) == fewest_bins(sizes, capacity)
            # In a certified group only the emptiest sequence can still be of use to others.
            again = (room == room.max()) & (room > 0) if certified else room > 0
            emptiest = np.argsort(-room, kind="stable")
            again[emptiest[np.cumsum(np.bincount(bins)[emptiest]) > len(sizes) / 2]] = False
            first = (level << 56) | (key[0].as_py() << 24)
            return (group.select(columns).append_column("sequence_id", pa.array(first + bins))
                    .append_column("offset", pa.array(places)).append_column("open", pa.array(again[bins])))
        return run

    done, rest, level = [], items, 0
    while True:
        n_rows = rest.count()
        n_groups = -(-n_rows // group_pieces) or 1
        dealt = rest.withColumn("group", F.floor(F.rand(level) * n_groups).cast("bigint"))
        result = written(dealt.groupBy("group").applyInArrow(packer(level), schema), "packed")
        if n_groups == 1:
            return _union(done + [result]).drop("open")
        done.append(result.where("not open"))
        rest, level = result.where("open").select(columns), level + 1


def _union(tables: list[DataFrame]) -> DataFrame:
    first, *others = tables
    for other in others:
        first = first.union(other)
    return first


def packed_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, length: int = SEQUENCE_LENGTH,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's pieces with the sequence and the offset they are packed at.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Documents longer
    than a sequence are cut, others never. A null or empty text is its end id alone; repeated
    rows are packed each; an empty table gives no rows. Other columns are ignored.
    """
    return packed(written(pieces(docs, tokenizer_path, end_id, length, id_col, text_col), "pieces"), length)
