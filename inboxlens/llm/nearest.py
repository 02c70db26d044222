"""Exact nearest neighbours by a block matrix join of quantised vectors.

Vectors are rounded to 8-bit integers with one scale per vector.  The product of
two such blocks gives every distance up to a known rounding error; only pairs
whose lower bound does not exceed the k-th smallest upper bound are computed
again from the original values, in double precision.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlens.llm.scratch import Scratch, read_table

#: Queries of one block, and candidates multiplied with them at a time.
QUERY_BLOCK, TILE = 4096, 2048


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values (as float32, in which their products are exact), scales and lengths of the rounding errors."""
    scale = np.abs(vectors).max(axis=1) / 127
    rounded = np.rint(vectors / scale[:, None])
    lost = np.linalg.norm(vectors - rounded * scale[:, None], axis=1)
    return rounded.astype(np.float32), scale, lost


def nearest_in_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                    k: int, heaps: list[list]) -> None:
    """Merge one tile of candidates into each query's heap of its k nearest, as (-distance, -id)."""
    q8, q_scale, q_lost = quantise(queries)
    v8, v_scale, v_lost = quantise(vectors)
    product = (q8 @ v8.T).astype(np.float64) * q_scale[:, None] * v_scale[None]
    square = lambda x, s: (x.astype(np.float64) ** 2).sum(axis=1) * s ** 2
    about = np.sqrt(np.maximum(square(q8, q_scale)[:, None] + square(v8, v_scale)[None] - 2 * product, 0))
    error = q_lost[:, None] + v_lost[None] + 1e-6 * (1 + about)
    low, high = about - error, about + error
    high[query_ids[:, None] == ids[None]] = np.inf
    bound = np.partition(high, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    for i, heap in enumerate(heaps):
        most = min(bound[i], -heap[0][0]) if len(heap) == k else bound[i]
        near = np.flatnonzero((low[i] <= most) & (ids != query_ids[i]))
        exact = np.sqrt(((vectors[near] - queries[i]) ** 2).sum(axis=1))
        order = np.lexsort((ids[near], exact))[:k]
        for distance, one in zip(exact[order].tolist(), ids[near][order].tolist()):
            entry = (-distance, -one)
            if len(heap) < k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest vectors of each query by Euclidean distance, exactly.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the distance);
    ties go to the smaller vec_id, and a query with fewer candidates gets them all.
    Rows whose id or vector is null, zero, or holds a null or non-finite component
    take no part; vectors of another length than the query are no candidates.  Of
    repeated rows one counts.  Empty tables give an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "nearest")
    usable = ("vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0) and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    asked = queries.where(usable).select("vec_id", F.col("embedding").cast("array<double>")).distinct()
    asked = scratch.keep(asked, "queries")
    n = asked.count()
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = math.ceil(n / QUERY_BLOCK)
    # Each block of queries meets every slice of the candidates once; a slice stays small enough for one task.
    tiles = vectors.where(usable).select("vec_id", F.col("embedding").cast("array<double>"))
    slices = max(8, math.ceil(vectors.count() / 65536))
    asked = asked.withColumn("block", F.expr(f"pmod(xxhash64(vec_id), {blocks})"))
    asked = asked.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    tiles = tiles.withColumn("slice", F.expr(f"cast(pmod(xxhash64(vec_id), {slices}) as int)"))
    tiles = tiles.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        right = right.drop_duplicates("vec_id")
        for size, part in left.groupby(left.embedding.map(len)):
            ids, values = part.vec_id.to_numpy(), np.stack(part.embedding.to_numpy())
            same = right[right.embedding.map(len) == size]
            heaps: list[list] = [[] for _ in ids]
            for first in range(0, len(same), TILE):
                tile = same.iloc[first:first + TILE]
                nearest_in_tile(values, ids, np.stack(tile.embedding.to_numpy()), tile.vec_id.to_numpy(), k, heaps)
            found += [(q, -v, -d) for q, heap in zip(ids.tolist(), heaps) for d, v in heap]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    near = (asked.groupBy("block", "slice").cogroup(tiles.groupBy("block", "slice"))
            .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose vec_id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
