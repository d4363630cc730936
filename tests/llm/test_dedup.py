"""Exact, line and near deduplication against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from frostline.llm import exact_dedup, line_dedup, near_dedup


def test_exact_groups(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    for digest in (exact_dedup.sha256_hex, lambda text: F.length(text)):  # the second one clashes
        found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, digest=digest).collect()}
        assert len(found) == len(texts)
        for i, t in texts.items():
            assert (found[i]["keep_id"], found[i]["group_size"]) == (max(groups[t or ""]), len(groups[t or ""]))
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(groups)


def test_shared_lines_stay_in_one_document(docs, texts):
    holders = defaultdict(set)
    for i, t in texts.items():
        for _, key in line_dedup.long_line_keys(t, 20):
            holders[key].add(i)
    cut = line_dedup.drop_shared_lines(docs)
    assert cut.columns == [*docs.columns, "n_lines", "n_dropped"]
    found = {r["doc_id"]: r for r in cut.collect()}
    for i, t in texts.items():
        gone = {n for n, key in line_dedup.long_line_keys(t, 20) if len(holders[key]) >= 3 and max(holders[key]) != i}
        left = None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in gone)
        assert (found[i]["text"], found[i]["n_dropped"], found[i]["drop"]) == (left, len(gone), "x")
    assert found[20]["n_dropped"] == 0 and found[10]["n_dropped"] == 1


def test_near_duplicates_reach_each_other(spark, docs):
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs, size=2).collect()}
    assert {i for i, c in found.items() if c == 1} == {1, 2, 3}
    assert all(i == c for i, c in found.items() if i not in (2, 3))
    # A chain: each text changes a few words of the one before, so the ends are linked only through the middle.
    words, chain = [f"w{i}" for i in range(200)], []
    for i in range(12):
        words[i * 12 : i * 12 + 6] = [f"new{i}-{k}" for k in range(6)]
        chain.append((i, " ".join(words)))
    rows = near_dedup.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"), size=2).collect()
    assert {r["component_id"] for r in rows} == {0}


def test_empty_table(docs):
    none = docs.where("doc_id < 0")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert near_dedup.near_duplicates(none).count() == 0
