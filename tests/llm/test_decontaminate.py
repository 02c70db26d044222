"""Benchmark passages in documents, as they are and with some words changed."""

from __future__ import annotations

import random

from inboxlens.llm.decontaminate import PassageIndex, benchmark_passages, most_edits, passage_distance, without_passages

import numpy as np
import pyarrow as pa

from inboxlens.llm.shingles import text_words


def test_passage_distance():
    item, text = np.array([1, 2, 3, 4]), np.array([9, 9, 1, 3, 4, 9])
    assert passage_distance(item, text) == (1, 5)
    assert passage_distance(item, item) == (0, 4) and passage_distance(item, text[:0]) == (4, 0)


def test_planted_passages(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(2000)]
    say = lambda n: rng.choices(words, k=n)
    items = [say(rng.randrange(8, 60)) for _ in range(60)]
    docs, planted = [], set()
    for i, item in enumerate(items):
        docs.append((i, " ".join(say(rng.randrange(300)) + [w.upper() + "," for w in item] + say(rng.randrange(300))), "e"))
        changed = list(item)
        changed[len(item) // 2] = "changed"
        docs.append((100 + i, " ".join(say(50) + changed + say(50)), "e"))
        docs.append((200 + i, " ".join(say(200) + item[:len(item) // 3]), "e"))
        planted |= {(i, i), (100 + i, i)}
    docs += [(300, None, "e"), (301, "", "e"), (302, " ".join(say(100_000) + items[0]), "e")]
    table = spark.createDataFrame(docs, "doc_id long, text string, edits string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(900, None), (901, ""), (902, "two words"), (0, " ".join(items[0]))],
                                      "item_id long, text string")
    found = benchmark_passages(table, benchmark).collect()
    got = {(r["doc_id"], r["item_id"]) for r in found}
    assert all((i, i) in got for i in range(60)) and (302, 0) in got
    assert len(planted & got) >= 0.95 * len(planted) and got <= planted | {(302, 0)}
    assert {r["edits"] for r in found if r["doc_id"] < 100} == {0}
    kept = without_passages(table, benchmark)
    assert kept.columns == table.columns and {r["doc_id"] for r in kept.collect()} == {d for d, _, _ in docs} - {d for d, _ in got}
    assert benchmark_passages(table, benchmark.limit(0)).count() == 0 and benchmark_passages(table.limit(0), benchmark).count() == 0


def exact_search(index: PassageIndex, words: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
    """Every (text, item) within the limit, by the edit distance of each item to the whole of each text."""
    return {(i, k) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) for k, item in enumerate(index.words)
            if passage_distance(item, words[a:b])[0] <= most_edits(len(item))}


def test_every_length_is_found_with_a_fifth_of_its_words_edited():
    rng = random.Random(3)
    say = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    every, missed = 0, 0
    for size in range(3, 61):
        items = [say(size) for _ in range(20)]
        texts = []
        for item in items:
            changed = list(item)
            for at in sorted(rng.sample(range(size), size // 5), reverse=True):
                changed[at:at + 1] = rng.choice([["other"], [], [item[at], "more"]])
            texts.append(" ".join(say(rng.randrange(40)) + changed + say(40)))
        index = PassageIndex([(i, " ".join(t)) for i, t in enumerate(items)])
        (words, bounds), = text_words(pa.array(texts))
        exact, found = exact_search(index, words, bounds), index.search(words, bounds).keys()
        assert {(i, i) for i in range(20)} <= exact and found <= exact
        assert len(found) >= 0.9 * len(exact), size
        every, missed = every + len(exact), missed + len(exact - found)
    assert missed <= 0.02 * every


def test_items_with_a_common_opening_are_told_apart():
    rng = random.Random(4)
    say = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    opening = "which of the following statements about the".split()
    items = [opening + say(rng.randrange(14, 30)) for _ in range(2000)]
    index = PassageIndex([(i, " ".join(t)) for i, t in enumerate(items)])
    (words, bounds), = text_words(pa.array([" ".join(say(50) + items[i] + say(50)) for i in range(20)]))
    assert index.search(words, bounds).keys() == {(i, i) for i in range(20)}
    windows = len(index.windows(words, bounds))
    assert sum(1 for _ in index.candidates(words, bounds)) < 0.05 * windows * len(items)
