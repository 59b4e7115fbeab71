"""Packing documents into sequences in the order they are stored, with the best places to cut.

Documents stay beside their neighbours, no text is shuffled, and each task packs its own rows.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from urbanflux.llm.word_tokens import Tokens, file_encoder, text_slices

SEQUENCE_LENGTH = 2048
# A cut between two sentences costs as much as this many tokens of padding, one within a sentence more.
SENTENCE_CUT, INNER_CUT = 32, 256
# Where no sentence ends within a whole sequence, every so many tokens may be cut.
_INNER_STEP = 32
_SENTENCE_END = tuple(".!?…。！？")
_CLOSING = "\"'”’»)]"


@cache
def _marks(tokenizer_path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each id of a vocabulary: whether a sentence may end with it, whether it breaks the
    line, and whether it starts with white space."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    return (np.array([t.rstrip(_CLOSING).endswith(_SENTENCE_END) for t in texts]),
            np.array(["\n" in t for t in texts]), np.array([t[:1].isspace() for t in texts]))


def places_to_cut(tokens: Tokens, tokenizer_path: str, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the texts may be cut, as ascending places in their joined ids, and what each cut costs.

    Nothing between documents, little between sentences or lines. Only where that leaves more
    than ``capacity`` ids together may a sentence be cut.
    """
    ends, breaks, spaced = _marks(tokenizer_path)
    before, after = tokens.ids[:-1], tokens.ids[1:]
    cost = np.full(len(tokens.ids) + 1, INNER_CUT, np.int64)
    cost[1:-1][(ends[before] & spaced[after]) | breaks[before]] = SENTENCE_CUT
    cost[tokens.ends] = 0
    places = np.flatnonzero(cost < INNER_CUT)
    far = np.flatnonzero(np.diff(places) > capacity)
    inner = [np.arange(places[k] + _INNER_STEP, places[k + 1], _INNER_STEP) for k in far]
    places = np.sort(np.concatenate([places, *inner]))
    return places, cost[places]


def best_cuts(places: np.ndarray, costs: np.ndarray, capacity: int) -> np.ndarray:
    """The cuts with the least padding plus cost; the first and the last place are always among them.

    A sequence is padded to ``capacity`` unless its length is a power of two. The best way to a
    place goes on from one of the places at most ``capacity`` before it: by the least of
    (best cost + place) among them, which a queue of ascending values holds at its head, or from
    a place exactly a power of two before it, without padding.
    """
    index = np.full(places[-1] + 1, -1, np.int64)
    index[places] = np.arange(len(places))
    to, since = [], []
    for length in (1 << k for k in range(capacity.bit_length()) if 1 << k <= capacity):
        reached = np.flatnonzero(places >= length)
        start = index[places[reached] - length]
        to.append(reached[start >= 0])
        since.append(start[start >= 0])
    to, since = np.concatenate(to), np.concatenate(since)
    order = np.argsort(to, kind="stable")
    unpadded = zip(to[order].tolist(), since[order].tolist())
    next_to, next_since = next(unpadded, (-1, -1))

    best, came = [0] * len(places), [0] * len(places)
    queue = deque([(int(places[0]), int(places[0]), 0)])  # (best cost + place, place, its number)
    for k, (place, cost) in enumerate(zip(places[1:].tolist(), costs[1:].tolist()), 1):
        while queue[0][1] < place - capacity:
            queue.popleft()
        least, _, start = queue[0]
        least += capacity - place
        while next_to == k:
            if best[next_since] <= least:
                least, start = best[next_since], next_since
            next_to, next_since = next(unpadded, (-1, -1))
        best[k], came[k] = least + cost, start
        value = least + cost + place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, place, k))
    cuts, k = [len(places) - 1], len(places) - 1
    while k:
        k = came[k]
        cuts.append(k)
    return places[cuts[::-1]]


def packed_in_order(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = SEQUENCE_LENGTH,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where the tokens of each document, with ``end_id`` last, lie in sequences of at most ``length``.

    Returns a row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    Every id lies in exactly one piece, and documents follow each other as they are stored. A
    null or empty text is its end id alone; repeated rows are packed each; an empty table gives no
    rows. Other columns are ignored. Memory is bounded by the longest text: rows are packed some
    16 MB of text at a time, and only the last sequence of each such part is left open.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = file_encoder(tokenizer_path), TaskContext.get().partitionId() << 40
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column(1)):
                tokens = encode(texts).ended_by(end_id)
                cuts = best_cuts(*places_to_cut(tokens, tokenizer_path, length), length)
                bounds = np.union1d(cuts, tokens.ends)
                first, behind = bounds[:-1], bounds[1:]
                doc = np.searchsorted(tokens.ends, first, "right") - 1
                own = np.searchsorted(cuts, first, "right") - 1
                checks = [zlib.crc32(tokens.ids[a:b]) for a, b in zip(first.tolist(), behind.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + doc)),
                     *map(pa.array, (first - tokens.ends[doc], behind - first, np.array(checks, np.int64),
                                     np.diff(tokens.ends)[doc], sequence + own, first - cuts[own]))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
                row += len(texts)
                sequence += len(cuts) - 1

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint")
