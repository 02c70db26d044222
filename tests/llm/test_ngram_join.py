"""The shingle join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from inboxlens.llm import ngram_join

SCHEMA = "doc_id long, text string, n string, sig string, piece string"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows: list[tuple[int, str | None]]) -> list[tuple[int, int, int]]:
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    low = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return sorted((d, len(s), low[r]) for (d, _), s, r in zip(rows, sets, root))


def invented_rows(seed: int) -> list[tuple[int, str | None]]:
    """Random texts with exact copies, copies at and around the limit, and odd rows, all made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeE", k=3))
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "a b c", "A B  C", "a b d", "é É é É é", "É é é É é"]
    passage = [word() for _ in range(30)]
    for _ in range(25):
        base = [word() for _ in range(rng.choice([5, 6, 8, 40, 120]))] + (passage if rng.random() < 0.4 else [])
        for _ in range(rng.randrange(1, 6)):
            one = list(base)
            for _ in range(rng.randrange(4)):
                one[rng.randrange(len(one))] = word()
            texts.append(rng.choice([" ", "\n"]).join(one))
    rng.shuffle(texts)
    return [(i * 3 - 50, t) for i, t in enumerate(texts)] + [(10_000, "x " * 5000), (10_001, "X " * 4000)]


@pytest.mark.parametrize("seed, block", [(1, 1_000_000), (2, 1_000_000), (3, 300)])
def test_same_components_as_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    rows = invented_rows(seed)
    docs = spark.createDataFrame([(*r, "n", "sig", "p") for r in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, ngram_join.jaccard_components(docs).collect())) == components(rows)


@given(st.lists(st.sets(st.integers(0, 14), max_size=14), max_size=25), st.sampled_from([50, 75, 90]))
def test_search_loses_no_link(sets, percent):
    found = ngram_join.similar_components([np.array(sorted(s), dtype=np.uint64) for s in sets], percent)
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root = [root[j] if r == root[i] else r for r in root]
    assert len(set(zip(found.tolist(), root))) == len(set(root)) == len(set(found.tolist()))


def test_members_of_a_large_group_are_linked_by_few_comparisons():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 60, 300, dtype=np.uint64)
    copies = [np.unique(np.concatenate((np.delete(base, rng.integers(0, 300, 20)), rng.integers(0, 1 << 60, 20, dtype=np.uint64))))
              for _ in range(500)]
    others = [np.unique(rng.integers(0, 1 << 60, 300, dtype=np.uint64)) for _ in range(20)]
    assert ngram_join.linked_by_leaders(copies + others, 75).tolist() == [True] * 500 + [False] * 20
    found = ngram_join.similar_components(copies + others, 75)
    assert len(set(found[:500])) == 1 and len(set(found)) == 21


def test_long_lists_are_probed_together(monkeypatch):
    rng = np.random.default_rng(7)
    bases = [np.unique(rng.integers(0, 1 << 60, 400, dtype=np.uint64)) for _ in range(30)]
    sets = bases + [np.sort(one[10:]) for one in bases]
    search, calls = np.searchsorted, []
    monkeypatch.setattr(np, "searchsorted", lambda *args, **named: calls.append(1) or search(*args, **named))
    found = ngram_join.similar_components(sets, 75)
    assert found[:30].tolist() == found[30:].tolist() and len(set(found)) == 30
    assert len(calls) < 15 * len(sets)


def test_words_are_counted_along_the_way(spark):
    texts = [None, "", " \n", "One", "a\tb  c\n", "é\u00a0É x", "x " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["n_words"] for r in ngram_join.jaccard_components(docs, with_words=True).collect()}
    assert got == dict(enumerate([0, 0, 0, 1, 3, 2, 5000]))


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (2, None), (None, "other")], "doc_id long, text string")
    got = sorted(map(str, map(tuple, ngram_join.jaccard_components(docs).collect())))
    assert got == sorted(["(5, 2, 5)", "(5, 2, 5)", "(None, 2, 5)", "(2, 0, 2)", "(None, 1, None)"])
    assert ngram_join.jaccard_components(docs.limit(0)).count() == 0
    kept = sorted(map(str, map(tuple, ngram_join.one_per_component(docs).collect())))
    assert kept == sorted([f"(5, '{text}')", f"(None, '{text}')", "(2, None)", "(None, 'other')"])
