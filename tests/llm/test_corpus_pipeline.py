"""The corpus pipeline on small made-up documents: what each stage drops, changes and keeps."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    draw = random.Random(8)
    text = lambda: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(300))
    clean = [text() for _ in range(20)]
    near = " ".join([*clean[0].split()[:-1], "changed"])
    # An invented address to redact.
    texts = [*clean, clean[1], near, "too short", "again and again " * 100, clean[2] + " mail jo@mail.example.org", None]
    rows = [(i, t, "en", "host", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.dtypes == docs.dtypes, name
    found = {r.doc_id: r for r in kept.collect()}
    # 20 repeats 1 exactly and stays as the later one; 21 and 24 nearly repeat 0 and 2.
    assert set(range(20)) - found.keys() <= {1} and not found.keys() & {22, 23, 25}
    assert all("@" not in r.text and r.n_chars == len(r.text) for r in found.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == found.keys()


def test_boilerplate_lines_reach_no_later_stage(spark):
    draw = random.Random(9)
    text = lambda n: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))
    menu = "Home | Shop | Made up menu line"
    rows = [(i, f"{text(60)}\n{menu}\n{text(60)}", "host", 0) for i in range(30)] + [(None, menu, "host", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars int")
    found = corpus_pipeline.apply_quality_rules(spark, docs, "").where("doc_id is not null").collect()
    assert len(found) == 30 and sum(menu in r.text for r in found) <= 1
    assert all(len(r.text.split()) >= 120 for r in found)
