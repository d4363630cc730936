"""Fill-in-the-middle examples against cutting each text in plain Python."""

from __future__ import annotations

import hashlib
import re

from frostline.llm import fill_in_middle, queries
from tests.llm.conftest import SCHEMA


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def example(doc_id, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(units), "plain", None, None, sha(text), sha(text)
    form = "spm" if h4 % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), sha(output), sha(text)


def test_query_equals_plain_python(spark, texts, tmp_path):
    made = dict(texts) | {
        30: "é🎉 " * 100_000, 31: "a" * 300_000, 32: "x <S> y", 33: "<<P", 34: "$1 \\ $2 {3}", 35: "\r\n\r\n", None: "no id", 36: "S><P M>",
    }
    made |= {i: f"Some words, {i} of them.\nAnd another line" for i in range(100, 200)}
    rows = [(i, t, "x", None, None, None, None) for i, t in made.items()] + [(1, made[1], "x", None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in queries.fill_in_middle_examples(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted((example(r[0], r[1]) for r in rows), key=str)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_shares_are_parameters(docs):
    count = lambda **share: {r["form"]: r["count"] for r in fill_in_middle.fill_in_middle(docs.where("length(text) > 0"), **share).groupBy("form").count().collect()}
    assert set(count(plain_percent=100)) == {"plain"}
    assert set(count(plain_percent=0, spm_percent=100)) == {"spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
