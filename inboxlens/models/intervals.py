"""Bootstrap intervals of click rates that allow for one person's mails being alike."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.metrics import CLICK

#: Times that a list's recipients are drawn anew, and how many draws are held in memory at once.
DRAWS, DRAWS_HELD = 2000, 100


def recipient_kinds(sends: DataFrame, activity: DataFrame) -> DataFrame:
    """Per list, how many ``people`` got so many ``mails`` and clicked so many of them: all that the draws depend on."""
    clicked = activity.where(F.col("action") == CLICK).select(F.col("email_id").alias("person"), F.col("campaign_id").alias("campaign")).distinct()
    mails = sends.select("list_id", "email_id", "campaign_id").distinct()
    return (mails.join(clicked, (F.col("email_id") == F.col("person")) & (F.col("campaign_id") == F.col("campaign")), "left")
            .groupBy("list_id", "email_id").agg(F.count(F.lit(1)).alias("mails"), F.count("campaign").alias("clicked"))
            .groupBy("list_id", "mails", "clicked").agg(F.count("email_id").alias("people")))


def drawn_interval(kinds: pd.DataFrame, level: float, seed: int) -> tuple[float, float]:
    """The range that holds ``level`` of the click rates when people are drawn at random with replacement.

    Drawing people one by one gives each kind of person a multinomial count, so the
    work depends on the number of kinds, not of people.
    """
    kinds = kinds.sort_values(["mails", "clicked"])
    people, mails, clicked = (kinds[c].to_numpy(dtype=np.int64) for c in ("people", "mails", "clicked"))
    rng, rates = np.random.default_rng(seed), []
    for _ in range(DRAWS // DRAWS_HELD):
        drawn = rng.multinomial(people.sum(), people / people.sum(), DRAWS_HELD)
        rates.append((drawn @ clicked) / (drawn @ mails))
    low, high = np.quantile(np.concatenate(rates), [(1 - level) / 2, (1 + level) / 2])
    return float(low), float(high)


def list_click_rate_intervals(sends: DataFrame, activity: DataFrame, level: float = 0.95) -> DataFrame:
    """Each list's click rate over its mails, with a bootstrap interval over its recipients.

    The draws are seeded by the list's id and made from sorted counts, so partitioning
    and repeated runs change nothing.
    """
    def interval(kinds: pd.DataFrame) -> pd.DataFrame:
        name = kinds.list_id.iloc[0]
        low, high = drawn_interval(kinds, level, zlib.crc32(name.encode()))
        mails, clicked = (int((kinds.people * kinds[c]).sum()) for c in ("mails", "clicked"))
        return pd.DataFrame([(name, int(kinds.people.sum()), mails, clicked, clicked / mails, low, high)])

    return recipient_kinds(sends, activity).groupBy("list_id").applyInPandas(
        interval, "list_id string, recipients long, mails long, clicked long, click_rate double, low double, high double")
