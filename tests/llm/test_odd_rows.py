"""Rows without an id, rows that share one, and repeated rows, all with columns named like the operators' own."""

from __future__ import annotations

import pytest

from frostline.llm import exact_dedup, line_dedup, near_dedup, packing, quality_rules, secret_scan

SHARED = "\nA line that several documents have in common.\n"
LONG = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"other{i}" for i in range(40))
SECRET = "token=abcdefghijklmn x"  # made up for this test


@pytest.fixture(scope="module")
def odd(spark):
    rows = [
        (None, LONG + SHARED), (None, SECRET), (None, None),
        (1, LONG + SHARED), (1, LONG + SHARED), (1, OTHER + SHARED),
        (2, LONG + SHARED + "end"), (3, None), (3, ""), (4, SECRET), (4, SECRET),
    ]
    schema = "doc_id long, text string, lang string, text_hash string, kept string, spans int"
    return spark.createDataFrame([(*r, None, "x", None, None) for r in rows], schema)


def pairs(rows) -> list[tuple]:
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_exact_copies_leave_one_row(odd):
    assert exact_dedup.exact_duplicates(odd).count() == 11
    kept = exact_dedup.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted((r["text"] or "") for r in kept.collect()) == sorted(["", LONG + SHARED, OTHER + SHARED, LONG + SHARED + "end", SECRET])


def test_lines_go_from_the_row_that_holds_them(odd):
    left = pairs(line_dedup.drop_shared_lines(odd).collect())
    assert left.count((1, "")) == 2 and (1, OTHER + "\n") in left  # document 2 keeps both lines
    assert (None, LONG + SHARED) in left and (2, LONG + SHARED + "end") in left and len(left) == 11


def test_near_duplicates_leave_one_row(odd):
    assert near_dedup.near_duplicates(odd).count() == 11
    kept = near_dedup.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    left = pairs(kept.collect())
    assert left.count((1, LONG + SHARED)) == 1 and (1, OTHER + SHARED) in left and left.count((4, SECRET)) == 1
    assert not any(i == 2 for i, _ in left) and sum(i is None for i, _ in left) == 3


def test_quality_judges_each_text_of_an_id(odd, vocabulary):
    model = vocabulary("piece_bpe_32k.model")
    assert quality_rules.judge_quality(odd, model).count() == 11
    kept = quality_rules.keep_good_documents(odd, model)
    assert kept.columns == odd.columns
    assert pairs(kept.collect()) == pairs(odd.where("length(text) > 100").collect())


def test_secrets_are_located_in_their_own_text(odd):
    found = {(r["doc_id"], len(r["spans"])) for r in secret_scan.find_secrets(odd).collect()}
    assert (None, 1) in found and (4, 1) in found and (1, 1) not in found
    clean = secret_scan.redact_secrets(odd)
    assert clean.columns == odd.columns
    assert pairs(clean.collect()) == pairs({"doc_id": r["doc_id"], "text": "<secret> x" if r["text"] == SECRET else r["text"]} for r in odd.collect())


def test_packing_takes_each_row(odd, vocabulary):
    pieces = packing.pack_documents(odd, vocabulary("byte_bpe_50k.tiktoken")).collect()
    assert sum(p["start"] == 0 for p in pieces) == 11
