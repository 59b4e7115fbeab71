"""Token ids of documents in length-delimited binary files with an offset index.

A shard is a sequence of frames. A frame is the length of its record (unsigned 64-bit), a
masked CRC-32 of those eight bytes, the record, and a masked CRC-32 of the record; numbers are
little-endian. A record is the width of an id in bytes (one byte), whether the document has
an identifier (one byte), the identifier (signed 64-bit), and the ids. Beside each shard an
index holds the offset of every frame and the shard's length as unsigned 64-bit integers, so
that a reader may take records in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflux.llm.common import written
from urbanflux.llm.word_tokens import file_encoder, text_slices

_LENGTH, _CHECK, _HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<B?q")
_MASK_DELTA = 0xA282EAD8
_DOCUMENTS_A_BATCH = 10_000


def masked_checksum(data: bytes) -> bytes:
    """CRC-32, rotated and shifted so that data holding checksums of its own is checked as well."""
    crc = zlib.crc32(data)
    return _CHECK.pack((((crc >> 15) | (crc << 17)) + _MASK_DELTA) & 0xFFFFFFFF)


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One document as a frame; ids that fit take two bytes each."""
    kind = np.dtype("<u2" if not len(ids) or ids.max() < 1 << 16 else "<u4")
    record = _HEAD.pack(kind.itemsize, doc_id is not None, doc_id or 0) + ids.astype(kind).tobytes()
    length = _LENGTH.pack(len(record))
    return length + masked_checksum(length) + record + masked_checksum(record)


def read_frame(stream) -> tuple[int | None, np.ndarray] | None:
    """The next document of an open shard, or nothing at its end; damage raises ``ValueError``."""
    head = stream.read(12)
    if not head:
        return None
    if masked_checksum(head[:8]) != head[8:]:
        raise ValueError("a record's length is damaged")
    n = _LENGTH.unpack(head[:8])[0]
    body = stream.read(n + 4)
    if len(body) != n + 4 or masked_checksum(body[:n]) != body[n:]:
        raise ValueError("a record is damaged")
    width, has_id, doc_id = _HEAD.unpack_from(body)
    return doc_id if has_id else None, np.frombuffer(body[_HEAD.size:n], f"<u{width}").astype("<u4")


def read_record(shard: str, number: int) -> tuple[int | None, np.ndarray]:
    """The record at a place in a shard, found through the index."""
    store, path = fs.FileSystem.from_uri(shard)
    with store.open_input_file(f"{path}.index") as index:
        index.seek(8 * number)
        offset = _LENGTH.unpack(index.read(8))[0]
    with store.open_input_file(path) as stream:
        stream.seek(offset)
        return read_frame(stream)


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and write all in ascending order of identifier.

    ``folder`` is a path or URI all executors can write to. Each task writes one shard with a
    name of its own, so a task that runs again never touches what another has written; only
    the shards in the returned table belong to the result. Returns ``shard`` (number, in the
    order of the documents), ``path, n_documents, n_tokens``. A null text counts as empty and
    yields the end id alone; rows without an identifier come first; repeated rows are
    written each. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = file_encoder(tokenizer_path)
        task = TaskContext.get()
        name = f"{folder}/shard-{task.partitionId():06d}-{task.taskAttemptId()}.records"
        store, path = fs.FileSystem.from_uri(name)
        store.create_dir(path.rpartition("/")[0])
        offsets, n_tokens = [0], 0
        with store.open_output_stream(path) as out:
            for batch in batches:
                doc_ids = iter(batch.column(0).to_pylist())
                for texts in text_slices(batch.column(1)):
                    for ids in encode(texts).ended_by(end_id):
                        own = frame(next(doc_ids), ids)
                        out.write(own)
                        offsets.append(offsets[-1] + len(own))
                        n_tokens += len(ids)
        with store.open_output_stream(f"{path}.index") as index:
            index.write(np.array(offsets, "<u8").tobytes())
        if n_tokens:
            yield pa.RecordBatch.from_pylist([{"shard": task.partitionId(), "path": name,
                                               "n_documents": len(offsets) - 1, "n_tokens": n_tokens}])

    rows = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return written(rows.mapInArrow(run, "shard bigint, path string, n_documents bigint, n_tokens bigint"), "record-shards")


def read_records(shards: DataFrame, with_ids: bool = True) -> DataFrame:
    """The documents of written shards, checked against their checksums.

    Returns ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids``. ``start`` counts
    the ids of all documents before this one; the checksum covers the ids as little-endian
    unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            start, rows = shard["start"], []
            store, path = fs.FileSystem.from_uri(shard["path"])
            with store.open_input_stream(path, buffer_size=1 << 20) as stream:
                while found := read_frame(stream):
                    doc_id, ids = found
                    rows.append({"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids)}
                                | ({"ids": ids.astype(np.int32)} if with_ids else {}))
                    start += len(ids)
                    if len(rows) >= (100 if with_ids else _DOCUMENTS_A_BATCH):
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
                       + ([("ids", pa.list_(pa.int32()))] if with_ids else []))
    # One row a shard, so the running total is a small table even for a very large corpus.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, shards.count())).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)
