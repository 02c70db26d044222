"""Pairwise Pearson correlations as a long table (the heatmap's data)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, corr)`` for every ordered pair of ``cols``, diagonal included.

    Each pair uses the rows where both values are present.  The correlation is
    NULL with fewer than two such rows or when either column is constant over
    them.  Every row is unpivoted with ``stack`` into one ``(pair, x, y)`` row
    per pair of one triangle, and a single group-by computes the co-moments per
    pair (``regr_sxx``, ``regr_syy`` and ``regr_sxy`` skip incomplete rows).
    Map-side partial aggregation leaves one row per pair and task to shuffle.
    The other triangle mirrors the first.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    args = ", ".join(f"{k}, CAST({_quoted(a)} AS DOUBLE), CAST({_quoted(b)} AS DOUBLE)"
                     for k, (a, b) in enumerate(pairs))
    long = df.selectExpr(f"stack({len(pairs)}, {args}) AS (pair, x, y)")
    stats = long.groupBy("pair").agg(F.regr_count("y", "x").alias("n"), F.regr_sxx("y", "x").alias("sxx"),
                                     F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    first = F.element_at(F.array(*[F.lit(a) for a, _ in pairs]), F.col("pair") + 1)
    second = F.element_at(F.array(*[F.lit(b) for _, b in pairs]), F.col("pair") + 1)
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    pearson = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    corr = F.when(defined, F.when(first == second, F.lit(1.0)).otherwise(pearson))
    both = F.when(first == second, F.array(F.struct(first.alias("col_a"), second.alias("col_b"), corr.alias("corr")))) \
        .otherwise(F.array(F.struct(first.alias("col_a"), second.alias("col_b"), corr.alias("corr")),
                           F.struct(second.alias("col_a"), first.alias("col_b"), corr.alias("corr"))))
    return stats.select(F.inline(both))
