"""The corpus pipeline stage by stage on made-up documents with planted copies, shared lines and a key."""

from __future__ import annotations

import random

import corpus_pipeline
from frostline.llm.storage import stored
from tests.llm.conftest import sentence

CLEAN, COPIES = range(80), range(100, 140)
SHARED = "A line that several documents have in common."
KEY = "password=Zq7mK2xR9vTb4WpL"  # made up for this test


def edited(i: int) -> str:
    """Document ``i`` with three of its words changed."""
    words, draw = sentence(i, 120).split(), random.Random(i)
    for place in draw.sample(range(len(words)), 3):
        words[place] = f"edit{place}"
    return " ".join(words)


def test_stages_keep_clean_texts_and_drop_what_was_planted(spark):
    texts = {i: sentence(i, 120) for i in CLEAN} | {i: edited(i - 100) for i in COPIES}
    texts |= {200 + i: f"{sentence(200 + i, 120)}\n{SHARED}" for i in range(4)} | {210: f"{sentence(210, 120)} {KEY}"}
    texts |= {300: None, 301: "", 302: "too short", 303: "again and again the same words " * 40}
    rows = [(i, t, "en", None, len(t or ""), "own", i) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, kept string, n_lines long")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), name)
        if name != "packing":
            assert docs.columns == columns
            left[name] = {r["doc_id"]: r for r in docs.collect()}
            assert all((r["kept"], r["n_lines"], r["n_chars"]) == ("own", i, len(r["text"])) for i, r in left[name].items())
    assert set(left["quality_rules"]) == {i for i in texts if i < 300}
    assert [i for i, r in left["line_dedup"].items() if SHARED in r["text"]] == [203]
    stay = set(left["near_dedup"])
    assert len(stay & set(COPIES)) <= 0.1 * len(COPIES) and stay >= {*CLEAN, 200, 201, 202, 203, 210}
    assert left["secret_scan"][210]["text"] == f"{sentence(210, 120)} <secret>"
    assert all(left["secret_scan"][i]["text"] == texts[i] for i in CLEAN)
    assert {r["doc_id"] for r in docs.select("doc_id").distinct().collect()} == stay
