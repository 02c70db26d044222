"""Forecasts use only what was known before, and agree with plain versions."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from inboxlens.models import forecast
from inboxlens.sources import read_email_tables, read_sends
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_connection

CUTOFF, EXCLUDED = "2016-12-01 00:00:00", ("d4e73a4b06",)

OUTLOOK_SQL = """
WITH c AS (SELECT DISTINCT id, recipients_list_id AS l, send_time, date_trunc('month', send_time) AS m, report_summary_click_rate AS rate
           FROM email_campaigns WHERE status IN ('sent', 'schedule') AND send_time IS NOT NULL AND recipients_list_id IS NOT NULL)
SELECT id, l, send_time, rate, (SELECT avg(rate) FROM c AS o WHERE o.l = c.l AND o.m < c.m),
       (SELECT count(DISTINCT email_id) FROM email_activity WHERE action = 'click' AND list_id = c.l AND "timestamp" < c.m
        AND "timestamp" >= c.m - INTERVAL 4 MONTH) FROM c
"""


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_outlook_matches_sql(spark, name):
    folder = os.path.join(data_root(), name)
    t = read_email_tables(spark, folder)
    assert_same_rows(forecast.campaign_outlook(t.campaigns, t.activity).collect(), duck_connection(folder).execute(OUTLOOK_SQL).fetchall())


def newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.column_stack([np.ones(len(x)), x])
    scale = np.abs(x).max(axis=0)
    x, b = x / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return b / scale


def test_own_report_changes_nothing(spark):
    t = read_email_tables(spark, os.path.join(data_root(), "odd"))
    ask = lambda campaigns: forecast.forecast_success(forecast.campaign_outlook(campaigns, t.activity), CUTOFF, EXCLUDED, 0.07).collect()
    before = {r["id"]: r for r in ask(t.campaigns)}
    latest = t.campaigns.where(F.col("send_time").isNotNull() & (F.col("status") == "sent")).orderBy(F.desc("send_time")).first()["id"]
    changed = t.campaigns.withColumn("report_summary_click_rate", F.when(F.col("id") == latest, 0.9).otherwise(F.col("report_summary_click_rate")))
    assert {r["id"]: r for r in ask(changed)}[latest] == before[latest]


@pytest.mark.parametrize("rates", [[0.1] * 6, [0.01, 0.02, 0.03, 0.1, 0.2, 0.3]])
def test_no_finite_estimate_gives_no_probability(spark, rates):
    rows = [(f"c{i}", "l", "2016-05-01", r, r, i) for i, r in enumerate(rates)] + [("new", "l", "2016-12-05", None, 0.1, 3)]
    outlook = spark.createDataFrame(rows, "id string, recipients_list_id string, send_time string, report_summary_click_rate double, list_rate double, clickers long")
    got = forecast.forecast_success(outlook.withColumn("send_time", F.col("send_time").cast("timestamp_ntz")), CUTOFF, EXCLUDED, 0.07).collect()
    assert [tuple(r) for r in got] == [("new", 0.1, 3, None)]


def test_clickers_are_ranked_before_others(spark):
    t = read_email_tables(spark, os.path.join(data_root(), "sf0.01"))
    sends = read_sends(spark, os.path.join(data_root(), "sf0.01"))
    end = F.lit(CUTOFF).cast("timestamp_ntz")
    known = forecast.predict_clickers(sends.where(F.col("delivered_at") < end), t.activity.where(F.col("timestamp") < end), CUTOFF).toPandas()
    found = forecast.predict_clickers(sends, t.activity, CUTOFF).toPandas()
    one, other = (f.set_index("email_id").probability.sort_index() for f in (known, found))
    assert one.index.equals(other.index) and np.allclose(one, other, atol=1e-6) and other.between(0, 1).all()
    clicked = {r[0] for r in forecast.clickers_between(t.activity, end, F.lit("2017-04-01").cast("timestamp_ntz")).collect()}
    hit = other.index.isin(clicked)
    rank = other.rank().to_numpy()
    area = (rank[hit].sum() - hit.sum() * (hit.sum() + 1) / 2) / (hit.sum() * (~hit).sum())
    assert area >= 0.78
    assert forecast.predict_clickers(sends, t.activity, "2015-01-01").count() == 0
