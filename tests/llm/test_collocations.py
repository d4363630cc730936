"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from frostline.llm import collocations, queries
from tests.llm.conftest import SCHEMA, sentence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows, at_least: int, best: int) -> dict:
    uses, n, result = defaultdict(Counter), Counter(), {}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 6):
                uses[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, found in uses.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= at_least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and found[p[i:j]] <= a}
        rows = []
        for phrase in frequent.keys() - inside:
            score, k = min((1000 * found[phrase] * n[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -found[phrase], " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1):
            result[lang, rank] = (phrase.decode(), -a, left, right, n[lang], -score)
    return result


def mined(docs, at_least: int, best: int) -> dict:
    rows = collocations.collocations(docs, at_least, best).collect()
    return {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in rows}


@pytest.mark.parametrize(("at_least", "best"), [(3, 50), (9, 5000)])
def test_equals_plain_count(docs, at_least, best):
    expected = counted([(r["lang"], r["text"]) for r in docs.collect()], at_least, best)
    assert len(expected) >= 50 and mined(docs, at_least, best) == expected


def test_small_blocks_and_repeated_words(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 500)
    texts = ["the the the the the the the the " * 40, "A\tb  c\x0bd", "x. Y! z?", ".,;", "é É é É", None, sentence(3, 900)] * 3
    docs = spark.createDataFrame([(i, t, "en", None, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert mined(docs, 2, 10_000) == counted([("en", t) for t in texts], 2, 10_000)


def test_query_counts_from_a_hundred(spark, docs, tmp_path):
    texts = ["Copper kettle on the stove, cold"] * 100 + ["copper kettle"] * 20 + ["stove copper"] * 99
    rows = [(i, t, None, None, None, None, None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in queries.phrases_by_language(spark, str(tmp_path)).orderBy("rank").collect()]
    assert found == [
        ("und", 1, "copper kettle", 120, 219, 120, 838, 3826),
        ("und", 2, "copper kettle on the stove", 100, 219, 100, 838, 3826),
    ]
    assert collocations.collocations(docs.limit(0)).count() == 0
