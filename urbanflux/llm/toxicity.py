"""Toxicity by a subsequence string kernel, which also sees insults with gaps or inserted characters.

The kernel of two words sums, over all four-letter subsequences they share, the decay to the
power of the lengths these span. A mark before the first letter takes part like a letter. A support vector machine learns from words of labelled
sentences, seen through the kernel to a few landmark words (Nyström). As the kernel is an inner
product of subsequence weights, the trained machine folds into one table with a weight for each
subsequence, and scoring a word takes no kernel with any landmark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflux.llm.svm import linear_svm, logistic_scale
from urbanflux.llm.tokens import in_slices

DECAY = 0.6
ORDER = 4
N_LANDMARKS = 400
# Whole texts to learn from: at most so many of each label.
MAX_TRAINING_DOCUMENTS = 2_000
ROUNDS = 6

# Letters fall into classes: 1 to 26 for a to z, 31 for the start of a word, and 32 to 255 for all others,
# so that the letters of an alphabet each have their own.
_START, _OTHERS, _CLASSES = b"\x1f", 32, 256
# Each subsequence has a number below this: its own if it is of a to z, else a hash.
_NUMBERS = _OTHERS ** ORDER
# A longer word is read in windows of this many letters, so that endings don't outweigh its stem.
_WINDOW, _STEP = 9, 4
_MAX_KEPT = 250_000
# Of a toxic text, at most so many words count as toxic, each with a piece this much more frequent than in clean
# texts, and at least a third as much as the worst word's: the rest may be there by chance.
_WORST_WORDS, _LEAST_EXCESS = 12, 4.0
_SPACED = re.compile(r"(?<!\S)(?:\S\s){2,}\S(?!\S)")
_WORD = re.compile(r"\S+")


class _Classes(dict):
    """The class of each character as it is first met; 0 if it is no letter."""

    def __missing__(self, char: str) -> int:
        low = char.lower()[:1]
        known = ord(low) - 96 if "a" <= low <= "z" else _OTHERS + ord(low) % (_CLASSES - _OTHERS) if low.isalpha() else 0
        self[char] = known
        return known


_classes = _Classes()


def words_of(text: str) -> set[str]:
    """The distinct words of a text; single characters in a row, as in a spaced-out word, also count as one."""
    found = set(text.split())
    found.update("".join(run.split()) for run in _SPACED.findall(text))
    return found


def _letters(word: str) -> list[bytes]:
    """The letter classes of a word, in windows if it is long. Marks between letters are gone."""
    codes = _START + bytes(c for c in map(_classes.__getitem__, word) if c)
    if len(codes) <= _WINDOW:
        return [codes] if len(codes) >= ORDER else []
    return [codes[i:i + _WINDOW] for i in range(0, len(codes) - _STEP, _STEP)]


def _number_parts() -> np.ndarray:
    """What each class adds, by exclusive or, to a subsequence's number at each of its places."""
    parts = np.random.default_rng(0).integers(0, _NUMBERS, (ORDER, _CLASSES), dtype=np.int32)
    for place in range(ORDER):
        parts[place, :_OTHERS] = np.arange(_OTHERS) * _OTHERS ** (ORDER - 1 - place)
    return parts


_PARTS = _number_parts()


def _subsequences(rows: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For words of one length, the number of each subsequence with its weight."""
    parts = [part[rows.T] for part in _PARTS]
    pairs = list(combinations(range(rows.shape[1]), 2))
    firsts, lasts = [{(i, j): a[i] ^ b[j] for i, j in pairs} for a, b in (parts[:2], parts[2:])]
    for i, j, k, m in combinations(range(rows.shape[1]), ORDER):
        yield firsts[i, j] ^ lasts[k, m], DECAY ** (m - i + 1)


def _norms(rows: np.ndarray) -> np.ndarray:
    """The root of the kernel of each word with itself, by the usual recursion over prefixes."""
    n, length = rows.shape
    same = rows[:, :, None] == rows[:, None, :]
    inner = np.ones((n, length + 1, length + 1))
    for _ in range(ORDER - 1):
        grown = np.zeros_like(inner)
        for s in range(1, length + 1):
            open_end = np.zeros(n)
            for t in range(1, length + 1):
                open_end = DECAY * (open_end + DECAY * same[:, s - 1, t - 1] * inner[:, s - 1, t - 1])
                grown[:, s, t] = DECAY * grown[:, s - 1, t] + open_end
        inner = grown
    return np.sqrt(DECAY ** 2 * (same * inner[:, :-1, :-1]).sum(axis=(1, 2)))


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and letters of the words of each length, in blocks that bound the memory they take."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        for at in range(0, len(own), 20_000):
            some = own[at:at + 20_000]
            yield some, np.frombuffer(b"".join(words[i] for i in some), np.uint8).reshape(-1, length).astype(np.int32)


def kernels(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Normalised kernels between each word and each landmark."""
    number = np.zeros(_NUMBERS, dtype=np.int32)  # 0 for subsequences of no landmark
    for _, rows in _by_length(landmarks):
        for keys, _ in _subsequences(rows):
            number[keys] = 1
    number[number > 0] = np.arange(1, number.sum() + 1)
    table = np.zeros((number.max() + 1, len(landmarks)), dtype=np.float32)
    for places, rows in _by_length(landmarks):
        norms = _norms(rows)
        for keys, weight in _subsequences(rows):
            np.add.at(table, (number[keys], places), weight / norms)
    return _through(words, table, number)


def _through(words: list[bytes], table: np.ndarray, number: np.ndarray | None = None) -> np.ndarray:
    """The sum of each word's subsequence weights times their rows of a table, by the word's norm.

    ``number`` gives the row of each subsequence, if that isn't its own number.
    """
    found = np.zeros((len(words), *table.shape[1:]), dtype=np.float32)
    for places, rows in _by_length(words):
        total = np.zeros((len(places), *table.shape[1:]), dtype=np.float32)
        for keys, weight in _subsequences(rows):
            if number is None:
                total += np.float32(weight) * table[keys]
            elif len(own := np.flatnonzero(rest := number[keys])):
                total[own] += np.float32(weight) * table[rest[own]]
        norms = _norms(rows).astype(np.float32)
        found[places] = total / (norms[:, None] if total.ndim > 1 else norms)
    return found


@dataclass
class ToxicityModel:
    """Weights of subsequences and the scale from a text's worst word to a probability."""

    table: np.ndarray
    offset: float
    slope: float
    intercept: float
    _kept: dict[str, float] = field(default_factory=dict)

    def word_values(self, words: list[str]) -> np.ndarray:
        """The decision value of each word, the largest of its windows; -1 for very short ones."""
        windows = [(i, w) for i, word in enumerate(words) for w in _letters(word)]
        values = np.full(len(words), -1.0)
        if windows:
            found = np.maximum(_through([w for _, w in windows], self.table) + self.offset, -1.0)
            np.maximum.at(values, [i for i, _ in windows], found)
        return values

    def text_values(self, texts: list[str]) -> np.ndarray:
        """The largest value among each text's words."""
        own = [words_of(text) for text in texts]
        new = list(set().union(*own) - self._kept.keys())
        self._kept.update(zip(new, self.word_values(new).tolist()))
        values = np.array([max(map(self._kept.__getitem__, words), default=-1.0) for words in own])
        if len(self._kept) > _MAX_KEPT:
            self._kept.clear()
        return values

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.text_values(texts) + self.intercept, -30, 30)))


def _pieces(word: bytes) -> set[bytes]:
    return {word[i:i + 5] for i in range(max(1, len(word) - 4))}


def fit_toxicity(texts: list[str], toxic: np.ndarray, uses: tuple[float, float] = (1.0, 1.0), n_landmarks: int = N_LANDMARKS,
                 rounds: int = ROUNDS, seed: int = 0) -> ToxicityModel:
    """Learn which words make a text toxic from labels of whole texts.

    A label covers all sentences of its text, though mostly a word or two earn it. So the words
    to learn from are chosen first: from toxic texts the few whose five-letter pieces are much
    more frequent there than in clean texts, from clean texts some at random and, round by
    round, those that the machine so far takes for the worst. Copies of a text, known by their
    longest word, teach once. Every fourth text is left out of all this and sets the scale of
    the score; there each clean and each toxic text counts as often as ``uses`` says, in this
    order, as it stands for others.
    """
    stands_for = np.where(toxic, uses[1], uses[0])
    draw = np.random.default_rng(seed)
    own: list[list[bytes]] = []
    side: list[bool] = []
    known = set()
    left_out = np.arange(len(texts)) % 4 == 3
    for text, label in ((t, y) for t, y, out in zip(texts, toxic, left_out) if not out):
        words = sorted({w for word in words_of(text) for w in _letters(word)})
        if words and (longest := (max(words, key=lambda w: (len(w), w)), bool(label))) not in known:
            known.add(longest)
            own.append(words)
            side.append(bool(label))
    up, down = [[words for words, label in zip(own, side) if label == wanted] for wanted in (True, False)]
    if not up or not down:
        share = (stands_for[toxic].sum() + 0.5) / (stands_for.sum() + 2)  # without any label, not toxic
        return ToxicityModel(np.zeros(_NUMBERS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))

    in_toxic, in_clean = (Counter(p for words in rows for p in set().union(*map(_pieces, words))) for rows in (up, down))
    excess = {p: (n + 2) / (in_clean[p] * len(up) / len(down) + 2) for p, n in in_toxic.items()}
    ranked = [sorted(((max(map(excess.__getitem__, _pieces(w))), w) for w in words), reverse=True)[:_WORST_WORDS] for words in up]
    clean = sorted(set().union(*down))
    worst = (Counter(w for words in ranked for value, w in words if value >= max(_LEAST_EXCESS, words[0][0] / 3))
             or Counter(words[0][1] for words in ranked))
    bad, often = map(list, zip(*sorted(worst.items())))
    often = np.array(often, dtype=float)
    good = {clean[i] for i in draw.choice(len(clean), min(len(clean), 4000), replace=False)}
    good |= {max(words, key=lambda w: max(excess.get(p, 0.0) for p in _pieces(w))) for words in down}
    for _ in range(rounds):
        rest = sorted(good - set(bad))
        half = n_landmarks // 2
        landmarks = [bad[i] for i in draw.choice(len(bad), min(len(bad), half), replace=False, p=often / often.sum())]
        landmarks += [rest[i] for i in draw.choice(len(rest), min(len(rest), half), replace=False)]
        size, axes = np.linalg.eigh(kernels(landmarks, landmarks).astype(np.float64))
        keep = size > 1e-4
        whiten = axes[:, keep] / np.sqrt(size[keep])
        rows = kernels(bad + rest, landmarks) @ whiten
        weights, offset = linear_svm(rows, np.r_[np.ones(len(bad)), -np.ones(len(rest))],
                                     np.r_[often, np.ones(len(rest))], cost=5.0)
        table, share = np.zeros(_NUMBERS), whiten @ weights
        for at, letters in _by_length(landmarks):
            norms = _norms(letters)
            for keys, weight in _subsequences(letters):
                np.add.at(table, keys, share[at] * weight / norms)
        table = table.astype(np.float32)
        values = dict(zip(clean, _through(clean, table).tolist()))
        good.update(w for words in down for w in sorted(words, key=values.__getitem__)[-3:])

    model = ToxicityModel(table, offset, 1.0, 0.0)
    rows = np.flatnonzero(left_out) if len(set(toxic[left_out].tolist())) == 2 else np.arange(len(texts))
    model.slope, model.intercept = logistic_scale(model.text_values([texts[i] for i in rows]), np.where(toxic[rows], 1.0, -1.0),
                                                  stands_for[rows])
    model._kept.clear()
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the model on labelled rows that ``may_learn`` selects, at most ``max_documents`` of each label.

    Rows are drawn by a hash of their identifier, so that the choice doesn't depend on how
    the tables are stored. The drawn identifiers, few as they are, go to the texts.
    """
    draw = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = (labels.select(F.col(id_col).alias("doc_id"), (F.col(label_col) == 1).alias("toxic"))
                .where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).where(may_learn).distinct())
    drawn = labelled.withColumn("rank", F.row_number().over(draw)).where(F.col("rank") <= max_documents).drop("rank")
    labelled_rows = dict(labelled.groupBy("toxic").count().collect())
    sample = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "doc_id")
              .select("doc_id", "toxic", F.coalesce("text", F.lit("")).alias("text")).toPandas().sort_values("doc_id"))
    uses = tuple(max(1.0, labelled_rows.get(toxic, 0) / max_documents) for toxic in (False, True))
    return fit_toxicity(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=bool), uses)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score``: how likely each whole text is toxic, from 0 to 1.

    A text is as toxic as its worst sentence, and that as its worst word. Null and empty texts
    get the score of a text without any suspicious word. One row per input row; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(texts) for texts in in_slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores or [np.empty(0)]))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
