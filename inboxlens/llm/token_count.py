"""Token counts by greedy longest match, in time linear in the text, without building the tokens.

The vocabulary becomes a trie.  Where a walk through it cannot go on, a failure
link leads to the node for what is left after the tokens that are then certain,
and the link knows how many those are.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from inboxlens.llm.scratch import read_table

#: Counts of so many different words are remembered at a time.
WORDS_HELD = 300_000


class LongestMatch:
    """Counts the pieces that repeatedly taking the longest vocabulary entry gives."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.next: list[dict[int, int]] = [{}]
        final = [False]
        for entry in vocabulary:
            node = 0
            for byte in entry:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    final.append(False)
                node = self.next[node][byte]
            final[node] = node > 0
        self.link = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            deeper = []
            for node in level:
                for byte, child in self.next[node].items():
                    deeper.append(child)
                    if final[child]:
                        self.link[child], self.popped[child] = 0, 1
                        continue
                    at, count = self.link[node], self.popped[node]
                    while at >= 0 and byte not in self.next[at]:
                        count += self.popped[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[child], self.popped[child] = self.next[at][byte], count
            level = deeper

    def count(self, word: bytes) -> int:
        """Number of pieces; 1 if the vocabulary cannot spell the word."""
        node = total = 0
        for byte in word:
            while byte not in self.next[node]:
                total += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.next[node][byte]
        while node > 0:
            total += self.popped[node]
            node = self.link[node]
        return total if node == 0 else 1


@lru_cache(maxsize=2)
def _automaton(rank_file: str) -> LongestMatch:
    with open(rank_file, "rb") as lines:
        return LongestMatch(base64.b64decode(line.split()[0]) for line in lines)


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Words and tokens of every whole text: ``doc_id``, ``n_words`` and ``n_tokens``.

    Words are separated by white space and counted with one leading space, as the
    vocabulary of the rank file spells them.  Null and empty texts have no tokens.
    Other columns are ignored, repeated rows are counted each, and an empty table
    gives an empty result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = _automaton(rank_file), {}
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                parts = (text.as_py() or "").split()
                for word in set(parts):
                    if word not in known:
                        known[word] = automaton.count(b" " + word.encode())
                words.append(len(parts))
                tokens.append(sum(map(known.__getitem__, parts)))
                if len(known) > WORDS_HELD:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with the byte-level vocabulary of ``tokenizer_dir`` or TOKENIZER_DIR."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, data_dir, "documents"), rank_file)
