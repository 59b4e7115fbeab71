"""Language identification in two steps: the language family first, then the language within it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflux.llm.svm import linear_svm, logistic_scale

# Families of closely related languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "da", "sv", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bg", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "mr", "ne", "bn", "gu", "pa"),
}
UNKNOWN = "und"
# Training texts in all, shared equally by the languages.
MAX_TRAINING_DOCUMENTS = 2_000
N_FEATURES = 4096
# Characters turned into features at once, which bounds the memory a very long text takes.
_BLOCK = 1 << 20

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    if not _letters:
        table = np.zeros(0x110000, dtype=np.uint32)
        for code in range(0x110000):
            if (char := chr(code)).isalpha():
                lower = char.lower()
                table[code] = ord(lower) if len(lower) == 1 else code
        _letters.append(table)
    return _letters[0]


def text_features(text: str) -> np.ndarray | None:
    """Hashed one- to three-letter sequences of a text as a unit vector; nothing without a letter."""
    counts, letters = np.zeros(N_FEATURES), 0
    table = _letter_table()
    for at in range(0, len(text), _BLOCK):
        codes = table[np.frombuffer(text[at:at + _BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32)]
        keep = codes != 0
        letters += keep.sum()
        keep[1:] |= keep[:-1]  # one gap after each word
        codes = np.r_[np.uint32(0), codes[keep], np.uint32(0)]
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
        triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
        for order, keys in enumerate((codes[codes != 0], pairs, triples)):
            hashed = (keys + np.uint32(order)) * np.uint32(0xC2B2AE35)
            counts += np.bincount(hashed >> np.uint32(20), minlength=N_FEATURES)
    if not letters:
        return None
    root = np.sqrt(counts)
    return (root / np.linalg.norm(root)).astype(np.float32)


@dataclass
class Duels:
    """One-versus-one classifiers among some labels; the label that wins most of them is chosen."""

    labels: list[str]
    weights: np.ndarray  # a column for each pair of labels
    offsets: np.ndarray
    slopes: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, names: np.ndarray) -> Duels:
        labels = sorted(set(names.tolist()))
        fitted = []
        for a, b in combinations(labels, 2):
            own = (names == a) | (names == b)
            side = np.where(names[own] == a, 1.0, -1.0)
            weights, offset = linear_svm(rows[own], side, cost=10.0)
            slope, _ = logistic_scale(rows[own] @ weights + offset, side)
            fitted.append((weights, offset, slope))
        width = rows.shape[1]
        return cls(labels, np.array([f[0] for f in fitted], np.float32).reshape(-1, width).T,
                   np.array([f[1] for f in fitted]), np.array([f[2] for f in fitted]))

    def __call__(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen label's number for each row, and its least probability in a duel."""
        n = len(self.labels)
        values = (rows @ self.weights + self.offsets) * self.slopes
        chance = np.ones((len(rows), n, n))
        for k, (a, b) in enumerate(combinations(range(n), 2)):
            chance[:, a, b] = 1 / (1 + np.exp(-np.clip(values[:, k], -30, 30)))
            chance[:, b, a] = 1 - chance[:, a, b]
        best = ((chance >= 0.5).sum(axis=2) + chance.mean(axis=2) / 2).argmax(axis=1)
        return best, chance[np.arange(len(rows)), best].min(axis=1)


@dataclass
class LanguageModel:
    """Classifiers for the family and for the languages within each family."""

    families: Duels
    within: dict[str, Duels]

    def __call__(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.families(rows)
        names = np.empty(len(rows), dtype=object)
        for k, label in enumerate(self.families.labels):
            own = np.flatnonzero(family == k)
            if len(own):
                duels = self.within[label]
                best, more = duels(rows[own])
                names[own] = np.array(duels.labels, dtype=object)[best]
                sure[own] *= more
        return names, sure


def learn_languages(docs: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", max_documents: int = MAX_TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Fit the classifiers on at most ``max_documents`` whole texts, as many of each language.

    ``may_learn`` selects the rows that may be learned from. Rows are drawn by a hash of their
    identifier, so that the choice doesn't depend on how the table is stored; the drawn
    identifiers, few as they are, go to the texts. Returns nothing
    if no row has both a language and a letter.
    """
    labelled = (docs.where(may_learn & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
                .select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")))
    languages = [row[0] for row in labelled.select("lang").distinct().collect()]
    if not languages:
        return None
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = (labelled.select("doc_id", "lang").withColumn("rank", F.row_number().over(draw))
             .where(F.col("rank") <= max(1, max_documents // len(languages))).select("doc_id").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r if r is None else r.tobytes() for r in rows], pa.binary())], ["lang", "features"])

    sample = [row for row in labelled.join(F.broadcast(drawn), "doc_id").select("lang", "text")
              .mapInArrow(run, "lang string, features binary").collect() if row.features is not None]
    if not sample:
        return None
    rows = np.stack([np.frombuffer(row.features, np.float32) for row in sample])
    names = np.array([row.lang for row in sample], dtype=object)
    family_of = {lang: family for family, own in FAMILIES.items() for lang in own}
    families = np.array([family_of.get(lang, lang) for lang in names], dtype=object)
    return LanguageModel(Duels.fit(rows, families),
                         {f: Duels.fit(rows[families == f], names[families == f]) for f in set(families.tolist())})


def predict_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each whole text: ``doc_id, lang_pred, score``, one row per input row.

    The score is the least probability among the comparisons the language has won. Texts that
    are null or have no letter are ``und`` with score 0, as are all without a model. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict: Callable | None = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            for at in range(0, len(texts) if predict else 0, 500):
                found = [(at + i, row) for i, text in enumerate(texts[at:at + 500])
                         if text is not None and (row := text_features(text)) is not None]
                if found:
                    own = np.array([i for i, _ in found])
                    names[own], scores[own] = predict(np.stack([row for _, row in found]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
