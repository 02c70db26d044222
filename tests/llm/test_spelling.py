"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from inboxlens.llm import spelling
from inboxlens.llm.spelling import Acceptor, one_edit_pairs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@given(st.lists(st.text("abc", max_size=6), max_size=30))
def test_composition_accepts_every_pair_once(texts):
    words, texts = Acceptor(), sorted(set(texts))
    start = words.start(texts)
    found = [tuple(sorted(p)) for p in one_edit_pairs(words, start, start)]
    assert sorted(found) == sorted((a, b) for a in texts for b in texts if a < b and one_edit(a, b))


def expected(texts: list[str | None]) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w: str) -> str:
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_same_variants_as_all_pairs(spark, monkeypatch):
    """The words are made up for the test: chains of ever rarer variants, ties, runs of one letter, and a very long word."""
    monkeypatch.setattr(spelling, "TASK_WORDS", 50)
    rng = random.Random(4)
    words = ["".join(rng.choices("abé", k=rng.randrange(4, 9))) for _ in range(150)] + ["Ärger", "ärger", "x×yzab", "aaaaa", "aaaaaa", "aaaaaaa"]
    texts = [" ".join(f"{w}{rng.choice([' ', ', ', '1', 'ß-'])}" for w in rng.choices(words, weights=[3 ** (i % 8) for i in range(len(words))], k=800))
             for _ in range(12)]
    chain = [(2 ** k * 3, "m" * k + "n" * (12 - k)) for k in range(10)]
    texts += [f"{word} " * n for n, word in chain] + [None, "", "12 ,", "z" * 60_000, "Z" * 60_000, "z" * 60_000, ("z" * 59_999 + " ") * 9]
    docs = spark.createDataFrame([(t, i, "w") for i, t in enumerate(texts)], "text string, n int, word string").repartition(5)
    got = spelling_variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = list(map(tuple, got.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == expected(texts)
    assert {r[2] for r in rows if r[0] == "n" * 12} == {"m" * 9 + "nnn"}
    assert spelling_variants(docs.limit(0)).count() == 0
