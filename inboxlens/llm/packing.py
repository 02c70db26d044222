"""Packing of documents into training sequences, best fit first, with conflicts between documents."""

from __future__ import annotations

import bisect
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.ngram_join import jaccard_components
from inboxlens.llm.scratch import Scratch, read_table

#: Words that fit into one sequence.
CAPACITY = 2048
#: Documents are packed in shards of about this many, each by one task.
SHARD_DOCUMENTS = 5_000


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """A bin for every item, so that no bin holds one source or one cluster twice.

    Items go in from large to small.  Bins are ordered by the room they have left;
    the search starts at the smallest sufficient room and moves on to the next
    larger one until a bin's bitmaps of sources and clusters allow the item.
    """
    chosen = [0] * len(sizes)
    room: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        source, cluster = 1 << sources[i], 1 << clusters[i]
        at = bisect.bisect_left(room, (sizes[i], -1))
        while at < len(room) and (held[room[at][1]][0] & source or held[room[at][1]][1] & cluster):
            at += 1
        if at < len(room):
            left, one = room.pop(at)
        else:
            left, one = capacity, len(held)
            held.append((0, 0))
        held[one] = held[one][0] | source, held[one][1] | cluster
        if left > sizes[i]:
            bisect.insort(room, (left - sizes[i], one))
        chosen[i] = one
    return chosen


def _sized(docs: DataFrame) -> DataFrame:
    """What packing needs of each document instead of its text: ``words``, ``key`` of the row, and ``cluster`` of equal texts."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"\s+", " "))
    return docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("key"), plain.alias("plain")).select(
        "doc_id", "source", "key", F.xxhash64("plain").alias("cluster"),
        F.when(F.col("plain") == "", 0).otherwise(F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) + 1).cast("long").alias("words"))


def near_copies(docs: DataFrame) -> DataFrame:
    """``key``, ``words`` and ``cluster`` of each row; texts linked by 0.75 or more of their five-word shingles share a cluster."""
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), F.lower("text").alias("text"))
    return jaccard_components(keyed, with_words=True).select(
        F.col("doc_id").alias("key"), F.col("component_id").alias("cluster"), F.col("n_words").alias("words")).distinct()


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, keep_near_copies_apart: bool = False) -> DataFrame:
    """Places of all documents in sequences of at most ``capacity`` words.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  A
    longer text is cut: its full pieces fill sequences of their own, and the rest is
    packed like a short text.  No sequence holds two documents of one source, or two
    copies: texts equal up to case and white space or, with ``keep_near_copies_apart``,
    also near copies.  Returns one row per piece:
    ``doc_id``, ``piece`` from 0, ``first_word``, ``n_words``, ``sequence_id`` and
    ``position`` in it.  A null or empty text is one piece of no words.  A null source
    is a source of its own for each document.  Repeated rows are packed each; an
    empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    if keep_near_copies_apart:
        # The join on shingles reads every word anyway, so it counts them too.
        sized = docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("key")).join(near_copies(docs), "key")
    else:
        sized = _sized(docs)
    sized = scratch.keep(sized, "sized")
    shards = max(1, math.ceil(sized.count() / SHARD_DOCUMENTS))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "words"], kind="stable").reset_index(drop=True)
        rest = rows.words % capacity
        full = rows.words // capacity
        rest = rest.where((rest > 0) | (full == 0), capacity)
        full = (rows.words - rest) // capacity
        sources = pd.factorize(rows.source)[0]
        alone = sources < 0
        sources[alone] = sources.max(initial=-1) + 1 + np.arange(alone.sum())
        bins = best_fit(rest.tolist(), sources.tolist(), pd.factorize(rows.cluster)[0].tolist(), capacity)
        last = pd.DataFrame({"doc_id": rows.doc_id, "piece": full, "first_word": full * capacity, "n_words": rest, "bin": bins})
        many = np.repeat(np.arange(len(rows)), full)
        piece = np.arange(len(many)) - np.repeat(np.cumsum(full) - full, full).to_numpy()
        own = pd.DataFrame({"doc_id": rows.doc_id.to_numpy()[many], "piece": piece, "first_word": piece * capacity,
                            "n_words": capacity, "bin": max(bins) + 1 + np.arange(len(many))})
        out = pd.concat([last, own]) if len(own) else last
        out["position"] = out.groupby("bin").cumcount()
        out["sequence_id"] = str(rows.shard[0]) + "-" + out.bin.astype(str)
        return out[["doc_id", "piece", "first_word", "n_words", "sequence_id", "position"]]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return sized.withColumn("shard", F.expr(f"pmod(key, {shards})")).groupBy("shard").applyInPandas(
        pack, f"doc_id {kind}, piece long, first_word long, n_words long, sequence_id string, position long")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words, near copies apart."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_near_copies_apart=True)
