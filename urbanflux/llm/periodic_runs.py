"""Stretches of text that repeat with a fixed period, such as looping generated text.

The words of a text are read once. Each word's earlier occurrences, at a lag back, extend the
match that is under way at that lag (a diagonal of the text laid against itself); a match that
ends is a run if it is at least as long as its lag.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflux.llm.word_tokens import text_slices

SHORTEST_RUN = 12


def find_runs(words: list, places: list[int], contexts: list[int], context: int, shortest: int) -> list[tuple[int, int, int]]:
    """The runs of a text as ``(start, length, period)``, by start and period.

    ``places`` are the words that, together with the ``context - 1`` words before them, occur
    more than once, and ``contexts`` tell these groups of words apart. A run matches itself over
    at least so many words, so other occurrences can't be part of one.

    Once a run has gone on for a while, a match at a longer lag that begins within it either
    repeats it or outlasts it. So longer lags are left until the run ends, and then only those
    are looked for that no run known before it still hides.
    """
    earlier: defaultdict[int, list[int]] = defaultdict(list)
    matched: dict[int, int] = {}  # lag: words matched so far
    periods: dict[tuple[int, int], int] = {}  # (start, end): smallest period

    def end(lag: int, stop: int) -> None:
        n = matched.pop(lag)
        if n >= lag and n + lag >= shortest:
            own = (stop - n - lag, stop)
            periods[own] = min(lag, periods.get(own, lag))

    before = -1
    for i, group in zip(places, contexts):
        if i != before + 1:
            for lag in list(matched):
                end(lag, before + 1)
        ended = []
        for lag in list(matched):
            if words[i] == words[i - lag]:
                matched[lag] += 1
            else:
                if matched[lag] >= lag + context:
                    ended.append(lag - matched[lag])
                end(lag, i)
        # Runs that have gone on for a while, and since when, counted from here.
        known = [(lag, lag - n + 1) for lag, n in matched.items() if n >= lag + context]
        within = min((lag for lag, _ in known), default=i + 1)
        for since in ended:
            within = max(within, min((lag for lag, earlier_since in known if earlier_since < since), default=i + 1))
        for j in reversed(earlier[group]):
            lag = i - j
            if lag >= within:
                break
            if lag not in matched:
                n = 0
                while n <= j and words[i - n] == words[j - n]:
                    n += 1
                if n >= context:  # else only the groups' numbers are equal
                    matched[lag] = n
        earlier[group].append(i)
        before = i
    for lag in list(matched):
        end(lag, before + 1)
    return sorted((start, stop - start, period) for (start, stop), period in periods.items())


def repeated_groups(words: list, lengths: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray]:
    """The places in joined texts where ``context`` words end that occur before or later in the same
    text, and a number for each such group of words."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    text = np.repeat(np.arange(len(lengths)), lengths)
    if len(words) < context:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    n = len(words) - context + 1
    groups = text[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(context):
        groups = (groups ^ (groups >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k:n + k]
    order = np.argsort(groups)
    same = groups[order][1:] == groups[order][:-1]
    found = np.zeros(n, bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    first = np.flatnonzero(found & (text[:n] == text[context - 1:]))
    return first + context - 1, groups[first]


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST_RUN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's runs, and its text without their repetitions.

    A run is a stretch of at least ``shortest`` words, and of two periods, in which words one
    period apart are equal, as long as it can be; its period is the smallest possible. Words are
    divided by ASCII white space. Returns ``doc_id, n_words``, ``runs`` (start, length and period in
    words, by start and period) and ``collapsed``: the words, joined by single spaces, that no
    run contains behind its first period. A null or empty text has no words and no runs; repeated
    rows are read each; an empty table gives no rows. Other columns are ignored.
    """
    if shortest < 2:
        raise ValueError("a run has at least two words")
    # A run of n words with period p matches itself over n - p words, and n >= 2 p.
    context = -(-shortest // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column(1), 4_000_000):
                cut = [text.split() for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)]
                lengths = np.fromiter(map(len, cut), np.int64, len(cut))
                places, groups = repeated_groups([word for own in cut for word in own], lengths, context)
                firsts = np.cumsum(lengths) - lengths
                bounds = np.searchsorted(places, np.append(firsts, lengths.sum()))
                runs: list[list[tuple[int, int, int]]] = [[] for _ in cut]
                for k in np.flatnonzero(np.diff(bounds)).tolist():
                    a, b = bounds[k], bounds[k + 1]
                    runs[k] = find_runs(cut[k], (places[a:b] - firsts[k]).tolist(), groups[a:b].tolist(), context, shortest)
                    if runs[k]:
                        kept = np.ones(len(cut[k]), bool)
                        for start, length, period in runs[k]:
                            kept[start + period:start + length] = False
                        cut[k] = [cut[k][i] for i in np.flatnonzero(kept)]
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                flat = np.array([own for found in runs for own in found], np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(cut)), pa.array(lengths),
                     pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                         [pa.array(np.ascontiguousarray(flat[:, c])) for c in range(3)], fields=list(kind.value_type))),
                     pa.array([b" ".join(own) for own in cut], pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])
                row += len(cut)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    own = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {own}, n_words bigint, "
                                "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
