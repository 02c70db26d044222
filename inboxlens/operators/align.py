"""Combining two keyed results: the value for a key missing on one side is NULL or a fill value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.metrics import ratio


def _sides(left: DataFrame, right: DataFrame, keys: Sequence[str], left_value: str, right_value: str):
    a = left.select(*keys, F.col(left_value).alias("_a"))
    b = right.select(*keys, F.col(right_value).alias("_b"))
    return a.join(b, list(keys), "full")


def aligned_difference(left: DataFrame, right: DataFrame, keys: Sequence[str], left_value: str,
                       right_value: str | None = None, fill=None, name: str = "difference") -> DataFrame:
    """``left - right`` per key over the union of keys.

    With ``fill=None`` a key missing on either side gives NULL; with a number
    the missing side counts as that number (e.g. 0 for counts).
    """
    joined = _sides(left, right, keys, left_value, right_value or left_value)
    a, b = F.col("_a"), F.col("_b")
    if fill is not None:
        a, b = F.coalesce(a, F.lit(fill)), F.coalesce(b, F.lit(fill))
    return joined.select(*keys, (a - b).alias(name))


def aligned_ratio(left: DataFrame, right: DataFrame, keys: Sequence[str], left_value: str,
                  right_value: str | None = None, name: str = "ratio") -> DataFrame:
    """``left / right`` per key over the union of keys; NULL when a side is missing or the divisor is 0."""
    joined = _sides(left, right, keys, left_value, right_value or left_value)
    return joined.select(*keys, ratio("_a", "_b").alias(name))
