"""Search for benchmark passages in documents, also with some words changed.

Windows of a benchmark item's size are embedded by random walks that turn edit
distance into Hamming distance: at each step a walk notes the word under it, and a
hash of that word and the step says whether it moves on, so two walks parted by an
edit soon meet again.  Samples of the noted words are looked up among those of the
items, repeatedly enough to find nearly every passage within the limit; each hit is
confirmed by the exact edit distance between the benchmark item and the passage.

Only windows that can hold a passage are embedded: an item with at most k words
changed, missing or added, cut into k + 1 pieces, has at least one piece left as it
was, and that piece says where the window begins.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.scratch import read_table
from inboxlens.llm.shingles import mix, text_words

#: An item counts as found with at most this share of its words changed, missing or added.
EDITS = 0.2
#: Items of fewer words are no passage.
SHORTEST = 3
#: Benchmark items searched in one pass over the documents.
ITEMS_PER_PASS = 20_000
#: Walks over each window, and samples of the words that each walk notes.
WALKS = 8
SAMPLES = 12
#: Steps of a walk for each word of the item; it moves on at every second step.
STEPS = 1.7
#: Words noted, or hits to confirm, that are held at once.
HELD = 2_000_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def most_edits(size: int) -> int:
    """Edits that an item of so many words may have."""
    return int(EDITS * size)


def run_keys(words: np.ndarray, widths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each width, from small to large, a 64-bit key of the run of so many words from every word."""
    keys, done = words, 1
    for width in sorted(widths):
        for done in range(done + 1, width + 1):
            keys = keys[:-1] * _FACTOR + words[done - 1:]
        yield width, keys


def passage_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Edits between an item and the closest passage of a text, and where that passage ends."""
    before = np.zeros(len(text) + 1, dtype=np.int64)
    along = np.arange(len(text) + 1)
    for i, word in enumerate(item):
        now = np.minimum(before[1:] + 1, before[:-1] + (text != word))
        now = np.concatenate(([i + 1], now))
        before = np.minimum.accumulate(now - along) + along
    end = int(np.argmin(before))
    return int(before[end]), end


def window_samples(words: np.ndarray, begin: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Keys of all samples, a row for each window of ``size`` words from ``begin``; no walk passes ``end``."""
    steps = int(STEPS * size)
    apart = 2 * steps // 3
    found = []
    for walk in range(WALKS):
        turns = mix(np.arange(steps, dtype=np.uint64) + np.uint64(walk << 32)) | np.uint64(1)
        at, noted = begin.copy(), np.zeros((len(begin), steps), dtype=np.uint64)
        for step in range(steps):
            noted[:, step] = np.where(at < end, words[np.minimum(at, len(words) - 1)], 0)
            at += (noted[:, step] * turns[step] >> np.uint64(63)).astype(np.int64)
        # A sample is two words most of a walk apart, so items that only begin alike share none.
        number = np.arange(walk * SAMPLES, (walk + 1) * SAMPLES, dtype=np.uint64)
        first = (mix(number + np.uint64(size << 32)) % np.uint64(steps - apart)).astype(np.int64)
        found.append(mix(noted[:, first] * _FACTOR + noted[:, first + apart] + number))
    return np.hstack(found)


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each ``low`` up to its ``high``, and which range each is from."""
    count = high - low
    return np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()), np.repeat(np.arange(len(low)), count)


class PassageIndex:
    """Pieces of all benchmark items, which say where to look, and samples of their walks, which say for what."""

    def __init__(self, items: list[tuple[object, str]]):
        self.ids = [i for i, _ in items]
        self.words = [words[a:b] for words, bounds in text_words(pc.utf8_lower(pa.array([t for _, t in items], pa.string())))
                      for a, b in zip(bounds[:-1], bounds[1:])]
        pieces: dict[int, set[tuple[int, int, int]]] = defaultdict(set)
        alike: dict[int, list[int]] = defaultdict(list)
        for k, words in enumerate(self.words):
            if len(words) < SHORTEST:
                continue
            alike[len(words)].append(k)
            count = most_edits(len(words)) + 1
            cuts = [len(words) * i // count for i in range(count + 1)]
            for first, last in zip(cuts[:-1], cuts[1:]):
                (_, key), = run_keys(words[first:last], [last - first])
                pieces[last - first].add((int(key[0]), first, len(words)))
        self.pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for width, rows in pieces.items():
            key, first, size = zip(*sorted(rows))
            self.pieces[width] = np.array(key, dtype=np.uint64), np.array(first), np.array(size)
        self.samples: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size, which in alike.items():
            begin = np.arange(len(which)) * size
            keys = window_samples(np.concatenate([self.words[k] for k in which]), begin, begin + size, size)
            order = np.argsort(keys, axis=None)
            self.samples[size] = keys.ravel()[order], np.repeat(which, keys.shape[1])[order]

    @cached_property
    def known(self) -> dict[int, np.ndarray]:
        """For each width, which first bits the keys of pieces have."""
        marks = {width: np.zeros(1 << 22, dtype=bool) for width in self.pieces}
        for width, (keys, _, _) in self.pieces.items():
            marks[width][keys >> np.uint64(42)] = True
        return marks

    @cached_property
    def bags(self) -> list[set[int]]:
        """The distinct words of each item."""
        return [set(words.tolist()) for words in self.words]

    def windows(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where a passage may begin, as rows of item size, text and first word."""
        found = [np.empty((0, 3), dtype=np.int64)]
        for width, own in run_keys(words, self.pieces):
            keys, offset, size = self.pieces[width]
            starts = np.flatnonzero(self.known[width][own >> np.uint64(42)])
            at, which = _expand(*(np.searchsorted(keys, own[starts], side=side) for side in ("left", "right")))
            text = np.searchsorted(bounds, starts[which], side="right") - 1
            found.append(np.column_stack((size[at], text, np.maximum(starts[which] - offset[at], bounds[text]))))
        return np.unique(np.concatenate(found), axis=0)

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, item and first word of the windows that share a sample with an item of their size."""
        windows = self.windows(words, bounds)
        for size in np.unique(windows[:, 0]).tolist():
            keys, items = self.samples[size]
            same = windows[slice(*np.searchsorted(windows[:, 0], [size, size + 1]))]
            for some in np.array_split(same, 1 + len(same) * int(STEPS * size) // HELD):
                own = window_samples(words, some[:, 2], bounds[some[:, 1] + 1], size)
                low, high = (np.searchsorted(keys, own, side=side) for side in ("left", "right"))
                hits = np.cumsum((high - low).sum(axis=1))
                for part in np.split(np.arange(len(some)), np.flatnonzero(np.diff(hits // HELD)) + 1):
                    at, sample = _expand(low[part].ravel(), high[part].ravel())
                    pairs = np.unique(part[sample // own.shape[1]] * len(self.ids) + items[at])
                    row, item = np.divmod(pairs, len(self.ids))
                    yield from zip(some[row, 1].tolist(), item.tolist(), some[row, 2].tolist())

    def search(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """Edit distance and last word of each (text, item) found in texts that lie one after another."""
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, begin in self.candidates(words, bounds):
            best = found.get((text, item), (len(words), 0))[0]
            if not best:
                continue
            size = len(self.words[item])
            most = most_edits(size)
            first, last = max(int(bounds[text]), begin - most), min(int(bounds[text + 1]), begin + size + most)
            # Every word of the item that the passage lacks costs an edit.
            if len(self.bags[item].difference(words[first:last].tolist())) > most:
                continue
            distance, end = passage_distance(self.words[item], words[first:last])
            if distance <= most and distance < best:
                found[text, item] = distance, first + end - int(bounds[text])
        return found


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold, one row for each document and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``;
    other columns are ignored.  Words are runs of letters and digits; case and
    punctuation do not count.  Returns ``doc_id``, ``item_id``, ``edits`` and
    ``end_word``.  Null and empty texts hold nothing; items of fewer than three words
    are no passage and are not searched.  Repeated rows of documents are reported each;
    of repeated items one.  Passages as they stand in the benchmark are always found, of those with a fifth of
    their words edited about 99 in 100.  Empty tables give an empty result.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    result = None
    for turn in range(passes):
        part = [tuple(r) for r in items.where(f"pmod(xxhash64(item_id, text), {passes}) = {turn}").collect()]
        shared = spark.sparkContext.broadcast(PassageIndex(part))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                doc, item, edits, end = [], [], [], []
                before = 0
                for words, bounds in text_words(pc.utf8_lower(batch.column(1))):
                    for (i, k), (distance, last) in index.search(words, bounds).items():
                        doc.append(before + i)
                        item.append(index.ids[k])
                        edits.append(distance)
                        end.append(last)
                    before += len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(item, kind), pa.array(edits, pa.int64()),
                     pa.array(end, pa.int64())], names=["doc_id", "item_id", "edits", "end_word"])

        kind = pa.string() if kinds[1] == "string" else pa.int64() if kinds[1] == "bigint" else pa.int32()
        rows = docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kinds[0]}, item_id {kinds[1]}, edits long, end_word long")
        result = rows if result is None else result.unionByName(rows)
    return result


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold benchmark passages, with the items found."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark passage."""
    found = benchmark_passages(docs, benchmark).select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["found_id"]), "left_anti")
