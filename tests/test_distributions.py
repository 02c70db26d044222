"""Histogram, quantiles and approximate counts checked against exact or NumPy results."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from inboxlens.operators import engagement, funnel
from inboxlens.sources import read_email_tables
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return read_email_tables(spark, os.path.join(data_root(), request.param))


def test_histogram_matches_numpy(spark, tables):
    gaps = engagement.engagement_gap(tables.activity, tables.campaigns).cache()
    values = np.array([r["gap"] for r in gaps.collect() if r["gap"] is not None], dtype=float)
    rows = sorted(engagement.gap_histogram(gaps).collect(), key=lambda r: r["bin"])
    counts, edges = np.histogram(values, bins=10)
    assert [r["count"] for r in rows] == counts.tolist()
    assert np.allclose([r["lower"] for r in rows], edges[:-1])
    assert np.allclose([r["upper"] for r in rows], edges[1:])


def test_histogram_edge_cases(spark):
    one = spark.createDataFrame([(0.25,), (0.25,), (None,)], "gap double")
    rows = sorted(engagement.gap_histogram(one).collect(), key=lambda r: r["bin"])
    assert sum(r["count"] for r in rows) == 2 and rows[0]["lower"] == -0.25 and rows[-1]["upper"] == 0.75
    empty = spark.createDataFrame([(None,)], "gap double")
    rows = sorted(engagement.gap_histogram(empty).collect(), key=lambda r: r["bin"])
    assert len(rows) == 10 and sum(r["count"] for r in rows) == 0
    assert rows[0]["lower"] == 0.0 and rows[-1]["upper"] == 1.0


def test_quantiles_within_rank_bound(spark, tables):
    gaps = engagement.engagement_gap(tables.activity, tables.campaigns).cache()
    values = sorted(r["gap"] for r in gaps.collect() if r["gap"] is not None)
    n = len(values)
    for row in engagement.gap_quantiles_approx(gaps).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == row["value"]]
        assert ranks, row
        # The nearest rank to q * N is at most half a rank away; beyond 50 values 0.01 * N is wider.
        assert any(abs(rank - row["q"] * n) <= max(0.01 * n, 0.5) for rank in ranks), row


@pytest.mark.parametrize("n", [1, 4, 7, 20, 31, 103, 2500])
def test_quantiles_pick_the_nearest_rank(spark, n):
    values = spark.range(1, n + 1).select(F.col("id").cast("double").alias("gap"))
    for row in engagement.gap_quantiles_approx(values).collect():
        nearest = min(n, max(1, int(row["q"] * n + 0.5)))
        assert row["value"] == nearest or abs(row["value"] - row["q"] * n) <= 0.01 * n, (n, row)


def test_quantiles_of_nothing_are_null(spark):
    empty = spark.createDataFrame([(None,)], "gap double")
    rows = engagement.gap_quantiles_approx(empty).collect()
    assert len(rows) == 9 and all(r["value"] is None for r in rows)


def test_approximate_funnel_within_five_percent(tables):
    exact = {r["campaign_id"]: r for r in funnel.campaign_funnel(tables.activity).collect()}
    approx = {r["campaign_id"]: r for r in funnel.campaign_funnel_approx(tables.activity).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        for col in ("opens", "clicks", "hard_bounces"):
            a = approx[key][col]
            assert (a == 0) if e[col] == 0 else abs(a - e[col]) <= 0.05 * e[col], (key, col, a, e[col])


def test_approximate_list_reach_within_five_percent(tables):
    act = tables.activity
    exact = (act.groupBy("list_id")
             .agg(F.count_distinct("email_id").alias("people"),
                  F.count_distinct(F.when(F.col("action") == "open", F.col("email_id"))).alias("openers"),
                  F.count_distinct(F.when(F.col("action") == "click", F.col("email_id"))).alias("clickers")))
    exact = {r["list_id"]: r for r in exact.collect()}
    approx = {r["list_id"]: r for r in funnel.list_reach_approx(act).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        for col in ("people", "openers", "clickers"):
            a = approx[key][col]
            assert (a == 0) if e[col] == 0 else abs(a - e[col]) <= 0.05 * e[col]


def test_response_latency_against_exact_first_actions(spark, tables):
    import pandas as pd

    got = {(r["id"], r["action"]): r for r in engagement.response_latency(tables.activity, tables.campaigns).collect()}
    act = tables.activity.where(F.col("action").isin("open", "click") & F.col("email_id").isNotNull()
                                & F.col("timestamp").isNotNull()).toPandas()
    camp = tables.campaigns.where(F.col("send_time").isNotNull()).select("id", "send_time").distinct().toPandas()
    first = act.groupby(["campaign_id", "action", "email_id"])["timestamp"].min().reset_index()
    merged = first.merge(camp, left_on="campaign_id", right_on="id")
    merged["hours"] = (merged["timestamp"] - merged["send_time"]) / pd.Timedelta(hours=1)
    assert len(got) == merged.groupby(["id", "action"]).ngroups
    for (cid, action), grp in merged.groupby(["id", "action"]):
        r = got[(cid, action)]
        values = sorted(grp["hours"])
        n = len(values)
        assert r["people"] == n
        assert r["late_people"] == sum(1 for v in values if v > 24 * 30)
        for q, est in ((0.5, r["median_hours"]), (0.9, r["p90_hours"])):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n), (cid, action, q)
