"""Greedy longest-match counts against a plain search for the longest entry."""

from __future__ import annotations

import base64

from hypothesis import given
from hypothesis import strategies as st

from inboxlens.llm.token_count import LongestMatch, count_tokens


def greedy(word: bytes, vocabulary: set[bytes]) -> int:
    at = pieces = 0
    while at < len(word):
        size = next((n for n in range(len(word) - at, 0, -1) if word[at:at + n] in vocabulary), 0)
        if not size:
            return 1
        at, pieces = at + size, pieces + 1
    return pieces


@given(st.sets(st.binary(min_size=1, max_size=5).map(lambda b: bytes(97 + x % 3 for x in b)), max_size=12),
       st.lists(st.binary(max_size=14).map(lambda b: bytes(97 + x % 3 for x in b)), max_size=20))
def test_same_counts_as_plain_search(vocabulary, words):
    automaton = LongestMatch(sorted(vocabulary))
    assert [automaton.count(w) for w in words] == [greedy(w, vocabulary) for w in words]


def test_documents(spark, tmp_path):
    entries = [bytes([b]) for b in range(256)] + [b" the", b" th", b"er", b" there"]
    ranks = tmp_path / "ranks"
    ranks.write_bytes(b"".join(base64.b64encode(e) + b" %d\n" % i for i, e in enumerate(entries)))
    texts = [None, "", " \n", "the", "the there ther", "é", "the " * 50_000, "x" * 100_000, "the"]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    got = sorted(map(tuple, count_tokens(docs, str(ranks)).collect()))
    assert got == [(0, 0, 0), (1, 0, 0), (2, 0, 0), (3, 1, 1), (4, 3, 4), (5, 1, 3), (6, 50_000, 50_000), (7, 1, 100_001), (8, 1, 1)]
    assert count_tokens(docs.limit(0), str(ranks)).count() == 0
