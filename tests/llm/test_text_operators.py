"""The text operators against brute force, round trips and held-out accuracy on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from urbanflux.llm import packing
from urbanflux.llm import quality_rules as quality
from urbanflux.llm import simhash
from urbanflux.llm.byte_bpe import RankVocabulary, encoded_and_decoded
from urbanflux.llm.common import written
from urbanflux.llm.components import connected_components
from urbanflux.llm.exact_dedup import exact_duplicates
from urbanflux.llm.language_id import learn_languages, predict_language
from urbanflux.llm.licenses import evaluate_expression, license_statements
from urbanflux.llm.packing import best_fit_decreasing, fewest_bins, packed, packed_documents
from urbanflux.llm.pii import personal_data, redacted
from urbanflux.llm.quality_rules import quality_rules
from urbanflux.llm.records import read_record, read_records, write_records
from urbanflux.llm.simhash import near_duplicates
from urbanflux.llm.tokens import SPLIT_PATTERN
from urbanflux.llm.toxicity import fit_toxicity, learn_toxicity, score_toxicity
from urbanflux.llm.word_tokens import TextEncoder, text_slices

# Columns besides doc_id and text clash with names the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, score double, row string, fp string, kept string, length string, lang string"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts with odd white space, scripts, special strings and long runs.
ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "Word", "WORD", "É é", "é É", "a b c a b c a b c", "x  y   z \n\t end  ",
    "日本語 テキスト", "<|endoftext|> is text", "don't I'll we've", " nbsp em", "\0 nul \0", "12 345 6789 ½",
    "q" * 3000, "ab" * 400 + " " + "zz " * 500, "🙂 emoji 👩‍👩‍👧", "same text here", "same text here", "Same Text Here",
]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(1)
    words = ["alpha", "beta", "Gamma", "delta,", "eps.", "zeta", "η", "theta"]
    texts = ODD_TEXTS + [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", 0.5, "r", "f", "k", "l", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(texts: dict[int, str]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in texts.items()}


# ---------------------------------------------------------------- exact copies

@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
def test_exact_duplicates_equal_brute_force(docs, texts, keep, best):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text.translate(FOLD)].append(i)
    want = {(i, best(own), len(own), i == best(own), hashlib.sha256(text.encode()).hexdigest())
            for text, own in groups.items() for i in own}
    assert {tuple(row) for row in exact_duplicates(docs, keep=keep, fan_in=2).collect()} == want


def test_exact_duplicates_of_repeated_and_nameless_rows(spark, empty):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id bigint, text string")
    got = sorted(map(tuple, exact_duplicates(rows).select("keep_id", "group_size", "kept").collect()), key=str)
    assert got == [(1, 3, False), (1, 3, True), (1, 3, True), (None, 1, True)]
    assert exact_duplicates(empty).isEmpty()


# ---------------------------------------------------------------- quality

def test_quality_counts_equal_brute_force(docs, texts):
    for row in quality_rules(docs).collect():
        text = texts[row.doc_id]
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (row.n_symbols, row.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_boilerplate_pages_go_and_copies_stay(spark, empty):
    draw = random.Random(2)
    fresh = lambda k: " ".join("".join(draw.choices(string.ascii_lowercase, k=6)) for _ in range(k))
    menu = [fresh(20) for _ in range(12)]
    # Pages made of lines from one menu in changing order, articles with one of these lines, and copies of an article.
    pages = ["\n".join([*draw.sample(menu, 6), fresh(8)]) for _ in range(60)]
    articles = ["\n".join([fresh(40), menu[0], fresh(40)]) for _ in range(20)]
    copies = ["\n".join(fresh(20) for _ in range(5))] * 50
    rows = [(i, text, "host") for i, text in enumerate(pages + articles + copies)]
    kept = [row.kept for row in quality_rules(spark.createDataFrame(rows, "doc_id int, text string, source string"))
            .orderBy("doc_id").collect()]
    assert sum(kept[:60]) < 15 and all(kept[60:])
    assert quality_rules(empty).isEmpty()


def test_lines_count_once_for_each_different_document(spark):
    draw = random.Random(9)
    fresh = lambda k: " ".join("".join(draw.choices(string.ascii_lowercase, k=6)) for _ in range(k))
    menu, refrain = [fresh(20) for _ in range(6)], fresh(20)
    # Pages with the same menu in the same order, and a few songs that repeat a line of their own.
    pages = ["\n".join([*menu, fresh(60)]) for _ in range(30)]
    songs = ["\n".join(line for _ in range(4) for line in (fresh(40), refrain)) for _ in range(5)]
    rows = [(i, text, "host") for i, text in enumerate(pages + songs)]
    found = quality_rules(spark.createDataFrame(rows, "doc_id int, text string, source string").coalesce(1)).orderBy("doc_id").collect()
    pages, songs = found[:30], found[30:]
    # Each menu line stays in one page.
    assert sum(6 - row.n_lost_words // 20 for row in pages) == 6 and sum(row.kept for row in pages) <= 2
    assert all(row.kept and row.lost_lines is None for row in songs)


def test_quality_does_not_depend_on_the_order_of_rows(spark):
    draw = random.Random(10)
    fresh = lambda k: " ".join("".join(draw.choices(string.ascii_lowercase, k=6)) for _ in range(k))
    menu = "\n".join(fresh(20) for _ in range(4))
    rows = [(i, f"{menu}\n{fresh(70)}", "host") for i in range(30)]
    rows += [(30 + i, rows[i][1], "host") for i in range(5)]  # copies fare as their originals
    results = [{row.doc_id: tuple(row)[:-1] for row in quality_rules(
        spark.createDataFrame(own, "doc_id int, text string, source string").coalesce(1)).collect()} for own in (rows, rows[::-1])]
    assert results[0] == results[1] and all(results[0][i][1:] == results[0][30 + i][1:] for i in range(5))


# ---------------------------------------------------------------- near copies

def brute_fingerprint(text: str) -> int:
    words = WORD.findall(text.translate(FOLD))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(values: dict[int, int], max_bits: int) -> dict[int, int]:
    """The smallest key that each key reaches over values at most ``max_bits`` apart."""
    found, rest = {}, set(values)
    for start in sorted(values):
        if start in rest:
            rest.discard(start)
            stack = [start]
            while stack:
                own = stack.pop()
                found[own] = start
                near = {k for k in rest if (values[k] ^ values[own]).bit_count() <= max_bits}
                rest -= near
                stack += near
    return found


def test_near_duplicates_equal_brute_force(docs, texts, empty):
    want = {i: brute_fingerprint(text) for i, text in texts.items()}
    groups = reachable(want, 4)
    for row in near_duplicates(docs).collect():
        assert (row.fingerprint, row.component_id) == (f"{want[row.doc_id]:016x}", groups[row.doc_id])
    assert near_duplicates(empty).isEmpty()


@pytest.mark.parametrize("max_cell, max_bits", [(2048, 4), (5, 4), (5, 2)])
def test_links_connect_what_pairs_connect(spark, monkeypatch, max_cell, max_bits):
    monkeypatch.setattr(simhash, "MAX_CELL", max_cell)
    monkeypatch.setattr(simhash, "_SMALL_CELL", min(max_cell, simhash._SMALL_CELL))
    draw = random.Random(3)
    values = {draw.getrandbits(64) for _ in range(200)} | {0, 2**64 - 1}
    for centre in list(values)[:6]:  # crowds around some fingerprints
        for _ in range(40):
            values.add(centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))))
    signed = {v: int(np.uint64(v).astype(np.int64)) for v in values}
    fps = spark.createDataFrame([(s,) for s in signed.values()], "fp bigint")
    found = {row.node: row.component for row in connected_components(simhash.fingerprint_links(fps, max_bits)).collect()}
    want = reachable({signed[v]: v for v in values}, max_bits)
    assert {s: found.get(s, s) for s in want} == want


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


# ---------------------------------------------------------------- personal data

def test_personal_data_spans_scores_and_masks(spark, empty):
    # Invented addresses and numbers; the card and the account number are public test values.
    texts = [
        "mail jo.x@a.example.org now", "é🙂 a@b.c_d@e.f", "ip 10.0.0.255 and 1.2.3.256 or 1.2.3.4.5.6.7.8",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "call +49 (30) 1234-5678 or +1 2", "IBAN GB82 WEST 1234 5698 7654 32.",
        "ssn 123-45-6789", "id 123-45-6789", None, "", "a" * 200_000 + "@" + "9" * 100_000,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.spans] for r in personal_data(rows).collect()}
    assert found == {
        0: [("email", "jo.x@a.example.org")], 1: [("email", "a@b.c"), ("email", "_d@e.f")],
        2: [("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")], 3: [("card", "4111 1111 1111 1111")],
        4: [("phone", "+49 (30) 1234-5678")], 5: [("iban", "GB82 WEST 1234 5698 7654 32")], 6: [("national_id", "123-45-6789")],
        7: [], 8: [], 9: [], 10: []}
    masked = {r.doc_id: r.text for r in rows.select("doc_id", redacted(F.col("text")).alias("text")).collect()}
    assert masked[0] == "mail [EMAIL] now" and masked[2] == "ip [IP] and 1.2.3.256 or [IP].[IP]"
    assert masked[8] is None and masked[9] == "" and masked[10] == texts[10]
    assert personal_data(empty).isEmpty()


def test_account_numbers_end_where_their_country_says(spark):
    # Public example numbers with invented text around them.
    numbers = ["AT61 1904 3002 3457 3201", "BE68539007547034", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"]
    texts = [f"IBAN {number} BIC OPSKATWW" for number in numbers] + [" ".join(numbers), "AT61 1904 3002 3457 3202 BIC"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [[r.text[s.start:s.end] for s in r.spans if s.kind == "iban"] for r in personal_data(rows).orderBy("doc_id").collect()]
    assert found == [*([number] for number in numbers), numbers, []]


def test_national_ids_count_by_words_on_both_sides(spark):
    # Invented numbers.
    numbers = [f"{i}-45-6789" for i in range(123, 143)]
    texts = ["SSNs: " + ", ".join(numbers), "\n".join(numbers) + " (SSN)", "123-45-6789 (SSN)", "ssn 123-45-6789 or 124-45-6789",
             "ssn" + " far" * 12 + " 123-45-6789" + " far" * 12 + " ssn", "part 123-45-6789, part 124-45-6789"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [[r.text[s.start:s.end] for s in r.spans] for r in personal_data(rows).orderBy("doc_id").collect()]
    assert found == [numbers, numbers, numbers[:1], numbers[:2], [], []]


# ---------------------------------------------------------------- tokens

def test_words_encode_as_whole_texts(texts):
    draw = random.Random(11)
    parts = ["a", "Bc", "é", "'s", "'", " ", "  ", "\n", "\x1c", "\x85", "\u2003", "1", "½", "_", ".", "日", "\0", " b", "<|endoftext|>"]
    mixed = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(3000)]
    encode = TextEncoder(Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), max_kept=50)
    for own in (list(texts.values()), mixed[:1000], mixed[1000:]):
        found = encode(pa.array(own))
        assert [found[i].tolist() for i in range(len(found))] == list(token_ids(dict(enumerate(own))).values())


def test_byte_bpe_equals_the_library_and_decodes(docs, texts, empty):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=RankVocabulary(path).ids, special_tokens={})
    for row in encoded_and_decoded(docs, path).collect():
        text = texts[row.doc_id]
        assert row.ids == library.encode_ordinary(text) and row.n_tokens == len(row.ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(row.ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert encoded_and_decoded(empty, path).isEmpty()


def test_records_come_back_in_order_and_damage_is_seen(docs, texts, empty, tmp_path):
    shards = write_records(docs, str(tmp_path / "records"), tokenizer_path("byte_bpe_50k.json"), end_id=2).cache()
    ids, start = token_ids(texts), 0
    found = {row.doc_id: row for row in read_records(shards).collect()}
    for i in sorted(texts):
        want = [*ids[i], 2]
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(want), want)
        assert found[i].ids_crc32 == zlib.crc32(np.array(want, "<u4"))
        start += len(want)
    shard = shards.orderBy("shard").first()
    assert read_record(shard.path, 1)[1].tolist() == [*ids[1], 2]
    with open(shard.path, "r+b") as file:
        file.seek(30)
        file.write(b"\xff")
    with pytest.raises(Exception, match="damaged"):
        read_records(shards).collect()
    assert read_records(write_records(empty, str(tmp_path / "none"), tokenizer_path("byte_bpe_50k.json"), 2)).isEmpty()


# ---------------------------------------------------------------- packing

def test_packing_places_every_token_once(docs, texts, empty):
    length, ids = 50, {i: [*own, 0] for i, own in token_ids(texts).items()}
    placed, by_document = defaultdict(list), defaultdict(list)
    for row in packed_documents(docs, tokenizer_path("byte_bpe_50k.json"), length=length).collect():
        placed[row.sequence_id].append((row.offset, row.length))
        by_document[row.doc_id].append(row)
    for own in placed.values():
        at = 0
        for offset, size in sorted(own):
            assert offset == at
            at += size
        assert at <= length
    for i, own in by_document.items():
        own.sort(key=lambda row: row.piece)
        assert [row.piece for row in own] == list(range(len(own))) and sum(row.length for row in own) == len(ids[i])
        assert len(own) == 1 if len(ids[i]) <= length else all(row.length == length for row in own[1:])
        assert all(row.ids_crc32 == zlib.crc32(np.array(ids[i][row.start:row.start + row.length], "<u4")) for row in own)
    assert by_document.keys() == texts.keys()
    assert packed_documents(empty, tokenizer_path("byte_bpe_50k.json")).isEmpty()


def test_groups_exchange_what_leaves_room(spark):
    sizes = np.random.default_rng(4).integers(1, 101, 3000)
    rows = spark.createDataFrame([(int(s),) for s in sizes], "length bigint")
    together = len(set(best_fit_decreasing(sizes, 100)[0].tolist()))
    result = packed(rows, 100, group_pieces=400)
    assert result.count() == len(sizes)
    assert result.select("sequence_id").distinct().count() <= 1.02 * together


def test_texts_are_encoded_in_parts_of_some_megabytes():
    texts = pa.array(["made up " * 12_500] * 100 + [None])
    parts = list(text_slices(texts))
    assert max(sum(map(len, part.to_pylist())) for part in parts) <= 4_000_000
    assert [text for part in parts for text in part.to_pylist()] == [text or "" for text in texts.to_pylist()]


def test_few_rounds_of_packing_where_no_group_reaches_its_bound(spark, monkeypatch):
    sizes = [26 + i * i % 20 for i in range(2000)]
    rounds = []
    monkeypatch.setattr(packing, "written", lambda table, label: rounds.append(label) or written(table, label))
    result = packed(spark.createDataFrame([(size,) for size in sizes], "length bigint"), 100, group_pieces=200).collect()
    assert sorted(row.length for row in result) == sorted(sizes)
    assert len(rounds) <= 5  # each leaves at most half of the rows to the next


def test_bound_is_never_above_a_packing():
    draw = np.random.default_rng(5)
    for _ in range(200):
        sizes = draw.integers(1, 21, draw.integers(1, 30))
        bins, places = best_fit_decreasing(sizes, 20)
        assert fewest_bins(sizes, 20) <= bins.max() + 1
        assert np.bincount(bins, weights=sizes).max() <= 20
    assert fewest_bins(np.array([11, 11, 11]), 20) == 3


# ---------------------------------------------------------------- licences

def test_license_phrases_and_expressions(spark, empty):
    texts = ["Released UNDER the MIT-License. under the mit license", "Apache License, Version 2.0 and CC BY-NC 4.0",
             "# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR MIT) AND Apache-2.0 */", "the mit licenses", None, "ünder the mit license"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_statements(rows).collect()}
    assert got == {0: (9, 2, 1, 5, "mit", "mit"), 1: (11, 2, 0, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc"),
                   2: (18, 0, None, None, "", "apache-2,gpl-2,mit"), 3: (3, 0, None, None, "", ""), 4: (0, 0, None, None, "", ""),
                   5: (4, 0, None, None, "", "")}
    assert license_statements(empty).isEmpty()


def test_base_license_phrases_equal_brute_force(spark):
    draw = random.Random(12)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    parts = [*" ".join(phrases).split(), *phrases, "MIT", "é", "licenses", "(", "2.0", "\n", "-"]
    texts = [draw.choice([" ", "-", ", "]).join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(2000)]
    for row in license_statements(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].translate(FOLD))
        hits = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in hits] or [None]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(hits), min(starts), max(starts))
        assert row.base_labels == ",".join(sorted({label for _, label in hits}))


def test_only_known_licenses_are_stated(spark):
    texts = ["SPDX-License-Identifier: see LICENSE file", "SPDX-License-Identifier: MPL-2.0.", "the Mozilla Public License",
             "Permission is hereby granted, free of charge, to any person obtaining a copy", "SPDX-License-Identifier: BSD-3-Clause"]
    rows = license_statements(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == ["", "mpl", "mpl", "mit", "bsd"]


@pytest.mark.parametrize("text, want", [
    ("MIT", ({"mit"}, True)), ("GPL-3.0-or-later OR MIT AND Apache-2.0", ({"gpl-3", "mit", "apache-2"}, True)),
    ("(GPL-3.0 OR MIT) AND GPL-2.0", ({"gpl-3", "mit", "gpl-2"}, False)), ("MIT AND", None), ("(MIT", None), ("", None), ("OR MIT", None)])
def test_license_expressions(text, want):
    assert evaluate_expression(text) == want


# ---------------------------------------------------------------- learned operators

# Common words of four languages, to make texts whose language is plain.
COMMON = {"en": "the of and to in that was for with this have from they which", "de": "der die und das nicht ist ein eine mit auf für auch wird sich",
          "fr": "le la les des une est dans que pour qui avec sont cette plus", "es": "el los las una que por con para del como pero sus más este"}


def test_languages_are_learned(spark, empty):
    draw = random.Random(6)
    rows = [(i, " ".join(draw.choices(COMMON[lang].split(), k=12)), lang) for i in range(400) for lang in [draw.choice(list(COMMON))]]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "123 ...", "en"), (902, "la " * 50_000, None)], "doc_id int, text string, lang string")
    model = learn_languages(table, may_learn=F.col("doc_id") % 4 != 2)
    found = {r.doc_id: r for r in predict_language(table, model).collect()}
    held_out = [(found[i].lang_pred, lang) for i, _, lang in rows if i % 4 == 2]
    assert sum(a == b for a, b in held_out) > 0.97 * len(held_out)
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred in COMMON
    assert all(0 <= r.score <= 1 for r in found.values())
    assert predict_language(empty, learn_languages(empty, F.lit(True))).isEmpty()


def test_nothing_is_toxic_without_labels(spark, empty):
    texts = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    model = learn_toxicity(texts, spark.createDataFrame([], "doc_id bigint, toxic int"), F.lit(True))
    assert all(row.score < 0.5 for row in score_toxicity(texts, model).collect())


def test_toxicity_sees_disguised_insults(spark, empty):
    # Two invented insults among random words.
    draw = random.Random(7)
    words = ["".join(draw.choices(["ta", "re", "mi", "lo", "ne", "su", "ka", "be"], k=draw.randint(1, 4))) for _ in range(400)]
    text = lambda *more: " ".join(draw.sample([*draw.choices(words, k=30), *more], 30 + len(more)))
    toxic = np.array([i % 3 == 0 for i in range(600)])
    model = fit_toxicity([text(draw.choice(["grumwoxel", "zifpok"])) if bad else text() for bad in toxic], toxic)
    tests = [(0, text()), (1, text("zifpok")), (2, text("z.i.f.p.o.k")), (3, text() + " z i f p o k"), (4, text("grumwoxels")), (5, None), (6, "")]
    found = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(tests, "doc_id int, text string"), model).collect()}
    assert all(found[i] > 0.5 for i in (1, 2, 3, 4)) and all(found[i] < 0.5 for i in (0, 5, 6))
    assert score_toxicity(empty, model).isEmpty()


def test_toxicity_scores_hold_when_few_of_many_labels_are_drawn(spark):
    # An invented insult in every toxic text and in one of eight clean ones: eight in nine texts with it are toxic.
    draw = random.Random(10)
    words = ["".join(draw.choices(["ta", "re", "mi", "lo", "ne", "su", "ka", "be"], k=draw.randint(1, 4))) for _ in range(400)]
    text = lambda *more: " ".join([*draw.choices(words, k=12), *more])
    rows = [(i, text("zifpok") if i % 2 or i % 16 == 0 else text(), i % 2) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = learn_toxicity(table, table, F.lit(True), max_documents=200)
    with_insult, without = model.scores([text("zifpok"), text()])
    assert without < 0.5 and 0.75 < with_insult < 0.97


@pytest.mark.parametrize("first", "аαب天")
def test_toxicity_tells_words_of_other_scripts_apart(first):
    # An invented insult and a harmless word a few letters further on in the alphabet, among random words.
    draw = random.Random(11)
    letters = [chr(ord(first) + i) for i in range(17)]
    words = ["".join(draw.choices(letters, k=draw.randint(5, 8))) for _ in range(300)]
    places = draw.sample(range(13), 7)
    insult, harmless = ["".join(letters[i + step] for i in places) for step in (0, 4)]
    text = lambda *more: " ".join([*draw.choices(words, k=20), *more])
    toxic = np.array([i % 3 == 0 for i in range(400)])
    model = fit_toxicity([text(insult if bad else harmless) for bad in toxic], toxic)
    assert min(model.scores([text(insult), text(".".join(insult))])) > 0.5 > max(model.scores([text(), text(harmless)]))
