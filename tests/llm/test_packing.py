"""Packed sequences hold every word once, fit, and keep conflicting documents apart."""

from __future__ import annotations

import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from inboxlens.llm import packing

ITEMS = st.lists(st.tuples(st.integers(0, 10), st.integers(0, 3), st.integers(0, 5)), max_size=25)


@given(ITEMS)
def test_every_item_takes_the_tightest_bin_allowed(items):
    chosen = packing.best_fit([s for s, _, _ in items], [a for _, a, _ in items], [b for _, _, b in items], 10)
    held: dict[int, list[int]] = defaultdict(list)
    for i in sorted(range(len(items)), key=lambda i: (-items[i][0], i)):
        size, source, cluster = items[i]
        free = {b: 10 - sum(items[j][0] for j in js) for b, js in held.items()
                if all(items[j][1] != source and items[j][2] != cluster for j in js)}
        fits = [room for room in free.values() if room >= size and room > 0]
        assert free.get(chosen[i]) == min(fits) if fits else chosen[i] not in held
        held[chosen[i]].append(i)


def test_packed_documents(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCUMENTS", 60)
    rng = random.Random(6)
    texts = [None, "", " ", "a " * 250, "A\n" * 250, "a " * 100] + [" ".join(rng.choices("abcdef", k=rng.randrange(1, 150))) for _ in range(200)]
    rows = [(i, t, rng.choice(["hot", "hot", "x", "y", None]), "k") for i, t in enumerate(texts)]
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key string")
    got = packing.pack_documents(docs, capacity=100).collect()
    by_doc, bins = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r["doc_id"]].append((r["first_word"], r["n_words"]))
        bins[r["sequence_id"]].append(r)
    for doc, text, _, _ in rows[:-2]:
        at = 0
        for first, n in sorted(by_doc[doc]):
            assert first == at
            at += n
        assert at == len((text or "").split())
    assert len(by_doc[rows[-1][0]]) == 2 * -(-len(rows[-1][1].split()) // 100)
    facts = {d: (s, " ".join((t or "").lower().split())) for d, t, s, _ in rows}
    for held in bins.values():
        assert sum(r["n_words"] for r in held) <= 100
        assert sorted(r["position"] for r in held) == list(range(len(held)))
        sources = [facts[r["doc_id"]][0] for r in held if facts[r["doc_id"]][0]]
        assert len(sources) == len(set(sources)) and len({facts[r["doc_id"]][1] for r in held}) == len(held)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_near_copies_stay_apart(spark, tmp_path):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[:at] + ["changed"] + words[at + 1:]) for at in (10, 50, 90)] + ["something else"]
    spark.createDataFrame([(i, t, f"site{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r["sequence_id"] for r in packing.packed_sequences(spark, str(tmp_path)).collect()}
    assert len(got) == 4 and len({got[i] for i in range(3)}) == 3
