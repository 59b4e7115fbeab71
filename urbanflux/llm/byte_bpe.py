"""Byte-level BPE by padded matrices: every row merges its leftmost pair of lowest rank each round."""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflux.llm.tokens import SPLIT_PATTERN, StretchEncoder, in_slices

NO_PAIR = np.int32(2**31 - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Longer pieces merge one by one with a heap, since each round of a matrix costs its width.
_WIDEST = 256


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of what they join to."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray):
        bits = max(4, int(3 * len(joined)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, dtype=np.int64)
        self._values = np.full(1 << bits, NO_PAIR, dtype=np.int32)
        keys = (left.astype(np.int64) << 32) | right
        rest, slot = np.arange(len(keys)), self._slots(keys)
        while len(rest):
            free = self._keys[slot[rest]] == -1
            self._keys[slot[rest[free]]] = keys[rest[free]]  # of several at one slot the last stays
            placed = self._keys[slot[rest]] == keys[rest]
            self._values[slot[rest[placed]]] = joined[rest[placed]]
            rest = rest[~placed]
            slot[rest] = (slot[rest] + 1) & self._mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MULTIPLIER) >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the joined pairs; ``NO_PAIR`` for pairs that don't join or have a negative member."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        slot = self._slots(keys)
        at = self._keys[slot]
        found = np.where(at == keys, self._values[slot], NO_PAIR)
        rest = np.flatnonzero((at != keys) & (at != -1) & (keys != -2))
        while len(rest):
            slot[rest] = (slot[rest] + 1) & self._mask
            at = self._keys[slot[rest]]
            hit = at == keys[rest]
            found[rest[hit]] = self._values[slot[rest[hit]]]
            rest = rest[~hit & (at != -1)]
        return found


class RankVocabulary:
    """A vocabulary given as ranks: a token's rank is its id and its place in the merge order."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self._bytes = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [(self.ids[token[:i]], self.ids[token[i:]], rank) for token, rank in self.ids.items()
                 for i in range(1, len(token)) if token[:i] in self.ids and token[i:] in self.ids]
        self._join = PairTable(*np.array(pairs, dtype=np.int64).T)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self.encode = StretchEncoder(self._encode_stretches)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _encode_stretches(self, new: list[str]) -> list[bytes]:
        cut = [[piece.encode() for piece in self._pattern.findall(s)] for s in new]
        pieces = {piece for own in cut for piece in own}
        found = {piece: np.array([self.ids[piece]], "<u4").tobytes() for piece in pieces if piece in self.ids}
        by_width: dict[int, list[bytes]] = {}
        for piece in pieces - found.keys():
            by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for width, own in by_width.items():
            found.update(zip(own, self._merge_rows(own, width) if width <= _WIDEST else map(self._merge_long, own)))
        return [b"".join(map(found.__getitem__, own)) for own in cut]

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Encode pieces of up to ``width`` bytes as the rows of one matrix."""
        lengths = np.array([len(p) for p in pieces])
        rows = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self._bytes[rows], -1).astype(np.int32)
        ranks = self._join(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), -1)
        place = np.arange(len(pieces))
        found: list[bytes] = [b""] * len(pieces)
        while len(place):
            at = ranks.argmin(axis=1)  # the leftmost of equal ranks
            lowest = ranks[np.arange(len(place)), at]
            done = lowest == NO_PAIR
            for i, row in zip(place[done].tolist(), ids[done]):
                found[i] = row[row >= 0].astype("<u4").tobytes()
            place, ids, ranks, at, lowest = (x[~done] for x in (place, ids, ranks, at, lowest))
            if not len(place):
                break
            each = np.arange(len(place))
            ids[each, at] = lowest
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)  # close the gap
            if ids.shape[1] == 1:
                ranks = np.full((len(place), 1), NO_PAIR)
                continue
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns > at[:, None]), axis=1)
            for i in (at - 1, at):  # only the pairs on either side of the new token change
                inside = (i >= 0) & (i < ranks.shape[1])
                row, i = each[inside], i[inside]
                ranks[row, i] = self._join(ids[row, i], ids[row, i + 1])
        return found

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, in time n log n: a heap of pairs over a linked list."""
        ids = self._bytes[np.frombuffer(piece, np.uint8)].tolist()
        tokens, known = self.tokens, self.ids
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        joined = self._join(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(joined) if rank != NO_PAIR]
        heapq.heapify(heap)

        def push(i: int, j: int) -> None:
            if i >= 0 and j < len(ids) and (rank := known.get(tokens[ids[i]] + tokens[ids[j]])) is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            push(before[i], i)
            push(i, after[i])
        return np.array([t for t in ids if t >= 0], dtype="<u4").tobytes()


_vocabularies: dict[str, RankVocabulary] = {}


def rank_vocabulary(path: str) -> RankVocabulary:
    """The vocabulary of a rank file; one is kept in each Python process."""
    if path not in _vocabularies:
        _vocabularies[path] = RankVocabulary(path)
    return _vocabularies[path]


def encoded_and_decoded(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                        with_ids: bool = True) -> DataFrame:
    """Encode each whole text and decode its ids again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if asked for, ``ids``, one
    row per input row. The digests are lower-case hex: of the ids as little-endian unsigned
    32-bit integers and of the decoded bytes, which are the text's own. A null text counts as
    empty and has no tokens; special tokens' strings are ordinary text. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = rank_vocabulary(ranks_path)
        for batch in batches:
            at = 0
            for texts in in_slices(batch.column(1)):
                raw = vocabulary.encode(texts)
                ids = [np.frombuffer(r, "<u4") for r in raw]
                columns = [batch.column(0).slice(at, len(texts)),
                           pa.array([len(i) for i in ids], pa.int64()),
                           pa.array([hashlib.sha256(r).hexdigest() for r in raw]),
                           pa.array([hashlib.sha256(vocabulary.decode(i)).hexdigest() for i in ids])]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    columns.append(pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
                at += len(texts)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
                                + ", ids array<int>" * with_ids)
