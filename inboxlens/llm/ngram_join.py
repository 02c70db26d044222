"""Jaccard join of documents on word shingles, by T-occurrence search over inverted lists.

Two documents link when their shingle sets are similar enough.  The result is
exact and whole: no link between different texts is lost, and no group is
expanded into all of its pairs.

1. Shingles are ordered from rare to common by a fixed-size table of hashed
   counts over all documents.  Similar sets must share several of their first
   shingles in that order, so only those travel through the shuffle.
2. A set without enough shared first shingles has no partner and leaves.  The
   others meet in blocks: of the sets that hold a shingle, one is the hub, and
   they go to that hub's block, unless they share too little through it.
3. A block searches its inverted lists with DivideSkip: a partner must occur in
   at least T of a set's lists, so the few shortest lists are merged for
   candidates and the long ones are only probed by binary search.
4. A group too large for one block is cut into pieces that all hold its hub.  Only
   sets that are not linked with the hub within their piece meet the other pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.llm.components import connected_components
from inboxlens.llm.scratch import Scratch, read_table
from inboxlens.llm.shingles import counted_shingle_sets, mix, shingle_sets

#: Shingles are counted by so many leading bits of their hash, whatever the corpus size.
COUNT_BITS = 18
#: The counts of so many neighbouring buckets travel as one row.
COUNTS_A_ROW = 256
#: One in so many shingles is sent beyond the shortest sufficient prefix, to demand more shared ones.
SPARE = 12
#: Shingles in buckets with so many times the mean count are taken as shared without a look.
HOT = 10
#: A block holds about so many shingles; larger hub groups are cut into pieces of that size.
BLOCK_SHINGLES = 500_000
#: Documents whose texts are needed are marked under so many hashed ids, whatever the corpus size.
ID_MARKS = 1 << 24
#: A block unpacks so many texts at a time.
TEXTS_AT_ONCE = 50
#: So many long lists are probed at once.
PROBED = 64
#: Leaders are sought in a block until so many were not linked with the group found so far.
STRANGERS = 3


def share(size, percent: int):
    """Smallest overlap that a set of ``size`` shingles has with any partner."""
    return -(-size * percent // 100)


def spare(size):
    return 1 + size // SPARE


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _digest(one: np.ndarray) -> int:
    """64 bits that identify a set."""
    odd = np.arange(3, 2 * len(one) + 3, 2, dtype=np.uint64)
    total = (one * odd).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(one))
    return int(mix(total).view(np.int64)[0])


def _bucket_counts(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles of all documents by hashed bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for one in shingle_sets(batch.column(0), width):
                np.add.at(total, _bucket(one), 1)
        rows = total.reshape(-1, COUNTS_A_ROW)
        held = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array([rows[i].tobytes() for i in held], pa.binary())], names=["row", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.frombuffer(b"".join(rows.counts), dtype=np.int64).reshape(-1, COUNTS_A_ROW).sum(axis=0)
        return pd.DataFrame({"row": rows.row[:1], "counts": [total.tobytes()]})

    kind = "row long, counts binary"
    found = docs.select("text").mapInArrow(count, kind).groupBy("row").applyInPandas(add, kind).toPandas()
    total = np.zeros(((1 << COUNT_BITS) // COUNTS_A_ROW, COUNTS_A_ROW), dtype=np.int64)
    for row, counts in zip(found.row, found.counts):
        total[row] = np.frombuffer(counts, dtype=np.int64)
    return total.ravel()


def _signer(counts, width: int, percent: int) -> Callable:
    """Per document: its words, the size and 64-bit digest of its set, its first shingles from rare to common, and how many are not hot.

    A shingle is sent as its bucket's rank among all buckets, followed by the rest of its hash, so that sorting puts rare ones first.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load, rest = counts.value, np.uint64(64 - COUNT_BITS)
        rank = np.empty(len(load), dtype=np.uint64)
        rank[np.argsort(load, kind="stable")] = np.arange(len(load), dtype=np.uint64)
        rank, hot = rank << rest, np.uint64((load < HOT * max(1.0, load.mean())).sum())
        for batch in batches:
            words, sizes, digests, firsts, cold = [], [], [], [], []
            for length, one in counted_shingle_sets(batch.column(1), width):
                n = len(one)
                words.append(length)
                sizes.append(n)
                digests.append(_digest(one))
                first = n - share(n, percent) + spare(n) if n else 0
                ranked = np.sort(rank[_bucket(one)] | (one & ((np.uint64(1) << rest) - np.uint64(1))))[:first]
                firsts.append(ranked.view(np.int64))
                cold.append(int(np.searchsorted(ranked >> rest, hot)))
            ends = np.cumsum([0, *map(len, firsts)])
            values = np.concatenate(firsts) if firsts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64())), pa.array(cold, pa.int32())],
                names=["doc_id", "words", "n", "sig", "firsts", "cold"])
    return sign


def _sender(marks) -> Callable:
    """Texts as they travel to the blocks, a third of the bytes, without those whose hash is not marked."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press, marked = zstandard.ZstdCompressor(level=3), marks.value
        for batch in batches:
            batch = batch.take(pa.array(np.flatnonzero(marked[batch.column(2).to_numpy()])))
            packed = [press.compress((t.as_py() or "").encode()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["own_id", "packed"])
    return send


def _marks(ids: DataFrame) -> np.ndarray:
    """Which of ``ID_MARKS`` hashes the ids have.  With very many ids most are marked: then more texts travel than need to."""
    words = ids.select(_id_hash("first_id").alias("h")).groupBy(F.expr("h div 32").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(h % 32 as int)))").alias("bits")).toPandas()
    held = np.zeros(ID_MARKS // 32, dtype=np.uint32)
    held[words.word.to_numpy(dtype=np.int64)] = words.bits.to_numpy(dtype=np.int64)
    return np.unpackbits(held.view(np.uint8), bitorder="little").astype(bool)


def _id_hash(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(ID_MARKS)).cast("int")


def linked_by_leaders(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Marks sets that are all linked, directly or through others, found by comparing a few leaders with every set.

    Each leader is a set that is not marked yet.  The search ends when ``STRANGERS`` of them were not linked with the marked sets.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    tokens, ends = np.concatenate(sets), np.cumsum(sizes)
    marked, left = np.zeros(len(sets), dtype=bool), sizes > 0
    strangers = 0
    while left.any() and strangers <= STRANGERS:
        outside = np.flatnonzero(left)
        leader = sets[outside[len(outside) // 2]]
        held = leader[np.minimum(np.searchsorted(leader, tokens), len(leader) - 1)] == tokens
        overlap = np.diff(np.concatenate(([0], np.cumsum(held)))[ends], prepend=0)
        near = (100 + percent) * overlap >= percent * (sizes + len(leader))
        if (near & marked).any():
            marked |= near
        else:
            strangers += 1
            marked = near if near.sum() > marked.sum() else marked
        left &= ~near
    return marked


def similar_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A component label for each set, where sets with enough overlap share a component.

    Sets that leaders link are not searched for partners again; all others are, against every set.
    """
    if not len(sets):
        return np.empty(0, np.int64)
    led = linked_by_leaders(sets, percent)
    if 2 * led.sum() < len(sets):
        led[:] = False
    order = np.lexsort(([len(s) for s in sets], led))
    sizes = np.array([len(sets[i]) for i in order], dtype=np.int64)
    alone = len(order) - int(led.sum())
    parent = np.minimum(np.arange(len(order)), alone)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    # Inverted lists, one after another, each in the order of the sets: by size, those with leaders last; `place` is where a set's own entries lie.
    tokens = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    by_token = np.argsort(tokens, kind="stable")
    lists = owner[by_token]
    tokens = tokens[by_token]
    edge = np.flatnonzero(np.concatenate((tokens[1:] != tokens[:-1], [True]))) + 1
    end = np.repeat(edge, np.diff(edge, prepend=0))
    place = np.empty(len(by_token), dtype=np.int64)
    place[by_token] = np.arange(len(by_token))
    begin = np.concatenate(([0], np.cumsum(sizes)))
    # Numbered lists and their sets in one ascending sequence: a binary search tells whether a list holds a set.
    entries = end * len(order) + lists
    for x, n in enumerate(sizes[:alone]):
        own = place[begin[x]:begin[x + 1]]
        rest = end[own] - own - 1
        # Later sets are at least as large, but for those with leaders.
        least = share(n, percent) if led.any() else -(-2 * percent * n // (100 + percent))
        own, rest = own[rest > 0], rest[rest > 0]
        if not n or len(own) < least:
            continue
        own = own[np.argsort(rest, kind="stable")]
        short = len(own) - least + 1
        last = int(np.searchsorted(sizes[:alone], 100 * n // percent, side="right")) if alone == len(order) else len(order)
        lengths = end[own[:short]] - own[:short] - 1
        inner = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        found, hits = np.unique(lists[np.repeat(own[:short] + 1, lengths) + inner], return_counts=True)
        here = root(x)
        fresh = [k for k, y in enumerate(found[:np.searchsorted(found, last)].tolist()) if root(y) != here]
        if not fresh:
            continue
        found, hits = found[fresh], hits[fresh]
        needed = -(-percent * (n + sizes[found]) // (100 + percent))
        for k in range(short, len(own), PROBED):
            alive = hits + (len(own) - k) >= needed
            found, hits, needed = found[alive], hits[alive], needed[alive]
            if not len(found):
                break
            sought = end[own[k:k + PROBED], None] * len(order) + found
            hits = hits + (entries[np.minimum(np.searchsorted(entries, sought), len(entries) - 1)] == sought).sum(axis=0)
        for y in found[hits >= needed]:
            parent[root(int(y))] = root(x)
    label = np.empty(len(order), dtype=np.int64)
    label[order] = order[[root(i) for i in range(len(order))]]
    return label


def _searcher(width: int, percent: int) -> Callable:
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        texts = map(bytes.decode, map(zstandard.ZstdDecompressor().decompress, rows.packed))
        sets = [one for some in batched(texts, TEXTS_AT_ONCE) for one in shingle_sets(pa.array(some, pa.large_string()), width)]
        # Rows that share a doc_id, or have none, may bring each other's texts along.
        own = np.array([_digest(s) == sig for s, sig in zip(sets, rows.sig)])
        rows, sets = rows[own], [s for s, mine in zip(sets, own) if mine]
        label, sig = similar_components(sets, percent), rows.sig.to_numpy()
        linked = np.flatnonzero(label != np.arange(len(label)))
        found = pd.DataFrame({"a": sig[linked], "b": sig[label[linked]], "apart": False})
        hub = rows.whole.iloc[0] if len(rows) else None
        if pd.isna(hub):
            return found
        # In a piece of a large group: what is not linked with the hub has yet to meet the other pieces.
        rest = sig[label != label[np.flatnonzero(sig == hub)[0]]]
        return pd.concat([found, pd.DataFrame({"a": rest, "b": hub, "apart": True})])
    return search


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 75, with_words: bool = False) -> DataFrame:
    """The component of every document under links of at least ``percent`` Jaccard similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever
    their names.  Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable by links.  Texts that are null
    or hold no words have no shingles and link with nothing.  Repeated rows link
    with each other like any copies.  A row without doc_id takes part, and its
    component_id is null if no linked document has one.  An empty table gives an
    empty result.  ``with_words`` adds ``n_words``, the length of the text.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "jaccard")
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = spark.sparkContext.broadcast(_bucket_counts(docs, width))
    signed = scratch.keep(docs.mapInArrow(_signer(counts, width, percent),
                                          f"doc_id {id_type}, words long, n long, sig long, firsts array<long>, cold int"), "signed")
    classes = scratch.keep(signed.where("n > 0").groupBy("sig").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n")),
                           "classes")

    # First shingles that different sets share.  A cold one has few holders, so its window is small; hot ones are shared anyway.
    cold = signed.select("sig", F.explode(F.expr("slice(firsts, 1, cold)")).alias("token"))
    holders = Window.partitionBy("token")
    common = cold.withColumns({"low": F.min("sig").over(holders), "high": F.max("sig").over(holders)}).where("low < high")
    hot = signed.select("sig", F.explode(F.expr("slice(firsts, cold + 1, size(firsts))")).alias("token"))
    shared = common.select("sig", "token").unionByName(hot)

    # Sets that share enough of them.  Of the sets with a shingle, the one that shares most is the hub.
    held = scratch.keep(shared.groupBy("sig").agg(F.collect_set("token").alias("tokens")).join(classes, "sig")
                        .withColumn("least", F.expr(f"1 + ((n * {percent} + 99) div 100) div {SPARE}")).where("size(tokens) >= least"), "held")
    pairs = held.select("sig", F.size("tokens").alias("held"), F.explode("tokens").alias("token"))
    hubs = scratch.keep(pairs.groupBy("token").agg(F.max(F.struct("held", "sig")).getField("sig").alias("hub")), "hubs")
    # Partners share at least `least` shingles.  If each leaves the hubs of fewer than half of them, they still meet at another.
    rising = Window.partitionBy("sig").orderBy("through", "hub").rowsBetween(Window.unboundedPreceding, 0)
    joined = scratch.keep(pairs.join(hubs, "token").groupBy("hub", "sig").agg(F.count("*").alias("through"))
                          .join(held.select("sig", "n", "first_id", "least"), "sig").withColumn("left", F.sum("through").over(rising))
                          .where("hub = sig or 2 * left >= least").select("hub", "sig", "n", "first_id"), "joined")
    company = joined.where("hub != sig").select("hub").distinct()
    members = scratch.keep(joined.join(company, "hub", "left_semi"), "members")

    # Small hub groups fill blocks together.  A large one is cut into pieces, and its hub goes to each of them.
    total = members.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    blocks = max(1, int(total) // BLOCK_SHINGLES)
    loads = members.groupBy("hub").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("pieces"))
    large = scratch.keep(loads.where("pieces > 1"), "large")
    placed = members.join(large, "hub", "left").withColumn("piece", F.explode(F.expr(
        "if(hub = sig, sequence(0L, coalesce(pieces, 1L) - 1), array(pmod(xxhash64(sig), coalesce(pieces, 1L))))")))
    in_piece = F.concat_ws("-", "hub", "piece")
    wanted = scratch.keep(placed.select(
        "sig", "first_id", F.when(F.col("pieces").isNotNull(), F.col("hub")).alias("whole"),
        F.when(F.col("pieces").isNull(), F.concat(F.lit("b"), F.expr(f"pmod(xxhash64(hub), {blocks})"))).otherwise(in_piece).alias("block")).distinct(), "wanted")
    marks = spark.sparkContext.broadcast(_marks(wanted))
    texts = docs.select("doc_id", "text", _id_hash("doc_id").alias("hash")).mapInArrow(_sender(marks), f"own_id {id_type}, packed binary")

    def search(some: DataFrame) -> DataFrame:
        return (some.join(texts, some.first_id.eqNullSafe(texts.own_id)).select("sig", "whole", "block", "packed")
                .groupBy("block").applyInPandas(_searcher(width, percent), "a long, b long, apart boolean"))

    links = scratch.keep(search(wanted), "links")
    rest = links.where("apart").select(F.col("a").alias("sig"), F.col("b").alias("hub")).distinct()
    if not rest.isEmpty():
        # The others of a group are linked through its hub; what is not meets every piece.
        again = placed.join(rest.select("hub").distinct(), "hub", "left_semi").select("sig", "first_id", in_piece.alias("block"))
        everywhere = (rest.join(large, "hub").join(classes.select("sig", "first_id"), "sig")
                      .withColumn("piece", F.explode(F.expr("sequence(0L, pieces - 1)"))).select("sig", "first_id", in_piece.alias("block")))
        met = again.unionByName(everywhere).distinct().withColumn("whole", F.lit(None).cast("long"))
        links = links.where("not apart").unionByName(search(scratch.keep(met, "met")))
    roots = connected_components(links, scratch)
    named = classes.join(roots, classes.sig == roots.node, "left").select("sig", "first_id", F.coalesce("root", "sig").alias("root"))
    lowest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    resolved = scratch.keep(named.join(lowest, "root").select("sig", "component_id"), "resolved")
    scratch.drop("held", "hubs", "joined", "members", "large", "wanted", "classes", "links", "met")
    return (signed.select("doc_id", "words", "sig", "n").join(resolved, "sig", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    *([F.col("words").alias("n_words")] if with_words else [])))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: five-word shingles, similarity 0.75 or more."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def one_per_component(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, that have the smallest doc_id of their component.

    Of rows that repeat the doc_id and the text one stays; rows without doc_id stay.
    """
    found = jaccard_components(docs).where("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    kept = docs.join(found, docs["doc_id"] == found["copy_id"], "left_anti")
    return kept.dropDuplicates(["doc_id", "text"])
