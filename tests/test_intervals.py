"""Click rate intervals against drawing people one by one."""

from __future__ import annotations

import numpy as np
import pandas as pd

from inboxlens.models.intervals import drawn_interval, list_click_rate_intervals


def test_same_range_as_drawing_people():
    rng = np.random.default_rng(1)
    mails = rng.integers(1, 30, 400)
    clicked = rng.binomial(mails, rng.beta(1, 6, 400))
    people = rng.integers(0, 400, (20_000, 400))
    low, high = np.quantile(clicked[people].sum(axis=1) / mails[people].sum(axis=1), [0.025, 0.975])
    kinds = pd.DataFrame({"mails": mails, "clicked": clicked}).value_counts().rename("people").reset_index()
    got = drawn_interval(kinds, 0.95, 3)
    assert abs(got[0] - low) < 0.1 * (high - low) and abs(got[1] - high) < 0.1 * (high - low)


def test_order_repeats_and_partitions_change_nothing(spark):
    sends = spark.createDataFrame([("l" if i % 3 else "m", f"p{i % 40}", f"c{i % 7}") for i in range(300)], "list_id string, email_id string, campaign_id string")
    acts = spark.createDataFrame([(f"p{i}", f"c{i % 7}", "click" if i % 2 else "open") for i in range(40)], "email_id string, campaign_id string, action string")
    one = sorted(list_click_rate_intervals(sends, acts).collect())
    two = sorted(list_click_rate_intervals(sends.unionByName(sends).repartition(7), acts.unionByName(acts).repartition(3)).collect())
    assert one == two and [r["list_id"] for r in one] == ["l", "m"]
    assert all(0 <= r["low"] <= r["click_rate"] <= r["high"] <= 1 and r["mails"] >= r["clicked"] for r in one)
