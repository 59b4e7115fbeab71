"""Licence statements: notice phrases and identifier tags, with the expressions that tags carry."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that every result reports, and their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices. Words as they remain once punctuation is gone.
NOTICE_PHRASES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache-2",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "boost software license": "bsl",
    "sil open font license": "ofl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
# Words of a tag that a licence expression follows.
TAG_PHRASES = ("spdx license identifier", "license expression")
_TAG = re.compile(r"(?:spdx-license-identifier|license-expression)\s*:\s*([^\r\n]*)", re.IGNORECASE)
_EXPRESSION_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")

# Labels of licences that allow commercial use of derived work without sharing it alike.
PERMISSIVE = {"mit", "apache-2", "bsd", "bsl", "isc", "cc0", "cc-by", "public-domain", "unlicense", "zlib", "postgresql", "ncsa", "0bsd", "wtfpl"}

# Licence identifiers that tags may name: those with one label for all versions, and those whose
# first version number is part of the label.
UNVERSIONED = {"mit", "isc", "mpl", "epl", "lgpl", "agpl", "bsd", "bsl", "ofl", "cc0", "cc-by", "cc-by-sa", "cc-by-nc", "cc-by-nd",
               "cc-by-nc-sa", "cc-by-nc-nd", "unlicense", "zlib", "wtfpl", "cddl", "eupl", "artistic", "postgresql", "ncsa", "0bsd"}
VERSIONED = {"gpl", "apache"}

# How sure each kind of evidence is.
TAG_SCORE, PHRASE_SCORE, OTHER_PHRASE_SCORE = 1.0, 0.9, 0.7

# Operators of licence expressions, by how tightly they bind.
_BINDS = {"or": 1, "and": 2, "with": 3}

# Everything but digits, letters and bytes of other scripts parts words; A-Z become a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def license_label(identifier: str) -> str | None:
    """The label of a licence identifier, the same that its notice has, or nothing for other words."""
    name = re.sub(r"(?:-only|-or-later|\+)$", "", identifier.lower().rstrip("."))
    family, version = re.fullmatch(r"(.*?)(?:-(\d+)[\d.]*(?:-clause)?)?", name).groups()
    if family in VERSIONED and version:
        return f"{family}-{version}"
    return family if family in UNVERSIONED else name if name.startswith("licenseref-") else None


def evaluate_expression(text: str) -> tuple[set[str], bool] | None:
    """The labels an expression names, and whether some choice it offers is wholly permissive.

    A shunting-yard pass: ``with`` binds tighter than ``and``, that tighter than ``or``. An
    exception after ``with`` leaves the licence's terms as they are. Text after a complete
    expression, such as the end of a comment, is ignored; a malformed one gives nothing, nor
    does one that names an unknown licence.
    """
    values: list[tuple[set[str], bool]] = []
    pending: list[str] = []

    def reduce() -> None:
        right, left, name = values.pop(), values.pop(), pending.pop()
        if name == "with":
            values.append(left)
        else:
            values.append((left[0] | right[0], left[1] and right[1] if name == "and" else left[1] or right[1]))

    wants_value = True
    for token in _EXPRESSION_TOKEN.findall(text):
        name = token.lower()
        if token == "(" and wants_value:
            pending.append(token)
        elif wants_value:
            if token == ")" or name in _BINDS:
                return None
            label = license_label(token)
            if label is None and pending[-1:] != ["with"]:
                return None
            values.append(({label}, label in PERMISSIVE))
            wants_value = False
        elif name in _BINDS:
            while pending and pending[-1] != "(" and _BINDS[pending[-1]] >= _BINDS[name]:
                reduce()
            pending.append(name)
            wants_value = True
        elif token == ")" and "(" in pending:
            while pending[-1] != "(":
                reduce()
            pending.pop()
        else:
            break
    if wants_value or "(" in pending:
        return None
    while pending:
        reduce()
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    """All phrases as whole words: each stands between spaces, as the words of a text do."""
    found = ahocorasick.Automaton()
    for phrase, label in BASE_PHRASES.items():
        found.add_word(f" {phrase} ", (len(phrase), "base", label))
    for phrase, label in NOTICE_PHRASES.items():
        found.add_word(f" {phrase} ", (len(phrase), "notice", label))
    for phrase in TAG_PHRASES:
        found.add_word(f" {phrase} ", (len(phrase), "tag", ""))
    found.make_automaton()
    return found


def scan(text: bytes, phrases: ahocorasick.Automaton) -> dict:
    """The licence statements of one text."""
    words = text.translate(_FOLD).split()
    # One character a byte: the phrases are ASCII, and bytes of other scripts match none of it.
    line = f" {b' '.join(words).decode('latin-1')} "
    hits = [(end - length - 1, kind, label) for end, (length, kind, label) in phrases.iter(line)]
    base = sorted((start, label) for start, kind, label in hits if kind == "base")
    base_labels = {label for _, label in base}
    labels = base_labels | {label for _, kind, label in hits if kind == "notice"}
    score = PHRASE_SCORE if base else OTHER_PHRASE_SCORE if labels else 0.0
    permissive = bool(labels) and labels <= PERMISSIVE
    if any(kind == "tag" for _, kind, _ in hits):
        stated = [x for x in map(evaluate_expression, _TAG.findall(text.decode("utf-8", "replace"))) if x]
        if stated:
            permissive = all(allowed for _, allowed in stated) and labels <= PERMISSIVE
            labels = labels.union(*(names for names, _ in stated))
            score = TAG_SCORE
    return {"n_words": len(words), "n_base": len(base),
            "first_word": line.count(" ", 0, base[0][0]) if base else None,
            "last_word": line.count(" ", 0, base[-1][0]) if base else None,
            "base_labels": ",".join(sorted(base_labels)), "labels": ",".join(sorted(labels)),
            "score": score, "permissive": permissive if labels else None}


def license_statements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which licences each whole text states, and where.

    Words are runs of ASCII letters, digits and characters of other scripts, with A-Z lower-cased.
    Returns one row per input row: ``doc_id, n_words``; ``n_base, first_word, last_word`` for
    the places of the base phrases (word numbers from 0, null without any); ``base_labels`` and
    ``labels``, distinct, sorted and comma-joined; ``score``, from 0 without a statement to 1
    for a tag with a valid expression; and ``permissive``, whether the statements together
    allow free use, null without any. A null text counts as empty. Other columns are ignored.
    """
    schema = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("permissive", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _automaton()
        for batch in batches:
            found = pa.RecordBatch.from_pylist([scan(t or b"", phrases) for t in batch.column(1).to_pylist()], schema)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["doc_id", *schema.names])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                                "base_labels string, labels string, score double, permissive boolean")
