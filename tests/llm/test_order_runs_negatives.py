"""Packing in order, repeating stretches and hard negatives against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from urbanflux.llm import hard_negatives as mining
from urbanflux.llm.hard_negatives import hard_negatives
from urbanflux.llm.ordered_packing import best_cuts, packed_in_order
from urbanflux.llm.periodic_runs import periodic_runs

# Columns besides doc_id and text clash with names the operators use themselves.
SCHEMA = "doc_id bigint, text string, runs int, start string, sequence_id double, id string"
TEXTS = [None, "", "  ", "word", "One. Two! Three?\nFour", "no end " * 400, "x" * 5000, "same", "same",
         "A sentence of seven words stands here. " * 60, "日本語。" * 50]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# ---------------------------------------------------------------- packing in order

def test_cuts_cost_the_least():
    draw = random.Random(1)
    for _ in range(500):
        capacity, n = draw.choice([4, 7, 8, 16]), draw.randint(1, 8)
        places = np.cumsum([0] + [draw.randint(1, capacity) for _ in range(n)])
        costs = np.array([draw.choice([0, 1, 3]) for _ in places])

        def cost(cuts):
            lengths = [int(places[b] - places[a]) for a, b in itertools.pairwise(cuts)]
            padding = sum(0 if size & (size - 1) == 0 else capacity - size for size in lengths)
            return math.inf if max(lengths) > capacity else padding + sum(int(costs[k]) for k in cuts[1:])

        least = min(cost((0, *inner, n)) for r in range(n) for inner in itertools.combinations(range(1, n), r))
        assert cost([places.tolist().index(place) for place in best_cuts(places, costs, capacity)]) == least


def test_documents_keep_their_order_and_every_token(spark, tokenizer_path):
    docs = spark.createDataFrame([(i, text, 1, "s", 0.5, "i") for i, text in enumerate(TEXTS)], SCHEMA).coalesce(1)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = packed_in_order(docs, tokenizer_path, end_id=1, length=64).collect()
    assert [(r.doc_id, r.start) for r in rows] == sorted((r.doc_id, r.start) for r in rows)
    filled, by_document = defaultdict(int), defaultdict(list)
    for row in rows:
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
        by_document[row.doc_id].append(row)
    assert max(filled.values()) <= 64
    for i, text in enumerate(TEXTS):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for row in by_document[i]:
            assert (row.start, row.doc_tokens) == (at, len(ids))
            at += row.length
            assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start:at], "<u4"))
        assert at == len(ids)
    assert packed_in_order(docs.limit(0), tokenizer_path).isEmpty()


# ---------------------------------------------------------------- repeating stretches

def brute_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)]
        at = 0
        for equal, group in itertools.groupby(same):
            n = len(list(group))
            if equal and n + period >= max(shortest, 2 * period):
                found.setdefault((at, n + period), period)
            at += n
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_brute_force(spark, shortest):
    draw, texts = random.Random(shortest), [None, "", " \n ", "a", "a " * 3000, "  " * 20, "and again " * 2000, ("a " * 12 + "b ") * 300]
    for _ in range(1500):
        words = draw.choices("abcd"[:draw.randint(1, 4)], k=draw.randint(0, 40))
        for _ in range(draw.randint(0, 4)):
            at, own = draw.randint(0, len(words)), words[draw.randint(0, len(words)):][:draw.randint(1, 14)]
            words[at:at] = (own * draw.randint(2, 6))[:80]
        texts.append(draw.choice([" ", "\n", "\t "]).join(words[:250]))
    docs = spark.createDataFrame([(i, text, 1, "s", 0.5, "i") for i, text in enumerate([*texts, texts[-1]])], SCHEMA)
    rows = {row.doc_id: row for row in periodic_runs(docs, shortest).collect()}
    assert len(rows) == len(texts) + 1
    for i, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = brute_runs(words, shortest) if len(words) < 1000 else None
        if runs is not None:
            assert [tuple(run) for run in rows[i].runs] == runs
            dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
            assert rows[i].collapsed == " ".join(word for k, word in enumerate(words) if k not in dropped)
    assert [tuple(run) for run in rows[4].runs] == [(0, 3000, 1)] and rows[6].collapsed == "and again"
    assert periodic_runs(docs.limit(0)).isEmpty()


# ---------------------------------------------------------------- hard negatives

def brute_negatives(rows, n_positives=5, n_negatives=5):
    usable = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label, *_ in rows
              if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, (own, other) in usable.items() if i != anchor)
        for high, positive, _ in [r for r in ranked if r[2] == label][:n_positives]:
            window = [r for r in ranked if r[2] != label and 80 * high >= 100 * r[0] >= 100 * high]
            found |= {(anchor, positive, k, i, -high, -score) for k, (score, i, _) in enumerate(window[:n_negatives], 1)}
    return found


@pytest.mark.parametrize("task_components, tree_rows", [(4_000_000, 2048), (600, 40)])
def test_negatives_equal_brute_force(spark, monkeypatch, task_components, tree_rows):
    monkeypatch.setattr(mining, "TASK_COMPONENTS", task_components)
    monkeypatch.setattr(mining, "TREE_ROWS", tree_rows)
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    vectors = [[x + draw.gauss(0, 0.4) for x in draw.choice(centres)] for _ in range(250)]
    vectors += [vectors[0]] * 60 + [[0.0] * 6, [-x for x in vectors[0]], None, [1.0, None] + [0.0] * 4, [math.nan] * 6, [math.inf] * 6]
    rows = [(i, vector, draw.choice([0, 0, 1, 2, None]), "l", 0.5) for i, vector in enumerate(vectors)]
    rows += [rows[3], (None, vectors[1], 1, "l", 0.5)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, vector string, anchor double")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(row) for row in found} == brute_negatives(rows) and len(found) == len(set(found)) > 100
    assert hard_negatives(table.limit(0), F.lit(True)).isEmpty()
