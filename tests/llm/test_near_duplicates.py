"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from feedpulse.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string"


def shingles(text: str | None, k: int) -> frozenset:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return frozenset(tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def all_pairs(rows: list[tuple[int, str | None]], k: int) -> dict[int, tuple[int, int]]:
    sets = {d: shingles(t, k) for d, t in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    by_shingle: dict = {}
    for d, s in sets.items():
        for x in s:
            by_shingle.setdefault(x, []).append(d)
    seen = {(a, b) for ds in by_shingle.values() for a in ds for b in ds if a < b}
    for a, b in seen:
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {d: (len(s), find(d)) for d, s in sets.items()}


def made_up_rows() -> list[tuple[int, str | None]]:
    """Invented texts: families of edited copies, exact copies, short and empty texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "one two", "one  two\n", "é è ü", "É è ü"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice((12, 60, 400)))]
        for _ in range(rng.choice((1, 3, 25))):
            copy = list(base)
            for _ in range(rng.randrange(0, max(1, len(base) // 20) + 1)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[-1]] * 30 + ["x " * 5000, "x " * 4000 + "y"]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))


@pytest.mark.parametrize("block", [256, 8])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("feedpulse.llm.near_duplicates.BLOCK_DOCUMENTS", block)
    rows = made_up_rows()
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=4).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == all_pairs(rows, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_equals_comparison_of_all_pairs_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = near_duplicates(docs, shingle_words=4).collect()
    want = all_pairs([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == want


def test_rows_without_id_empty_table_and_other_columns(spark):
    rows = [(None, "a b c d e f", 1), (None, "a b c d e f", 2), (3, "a b c d e f", 3), (2, "a b c d e f", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    out = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert out == [(0, None, True), (0, None, True), (2, 2, True), (3, 2, False)]
    assert near_duplicates(docs.limit(0)).collect() == []
