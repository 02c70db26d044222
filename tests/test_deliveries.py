"""Effects of mailing frequency on a few made-up deliveries, and how often the tables are read for them."""

from __future__ import annotations

from datetime import datetime

import pytest

from inboxlens.operators import deliveries
from inboxlens.schemas import ACTIVITY_SCHEMA, SENDS_SCHEMA
from tests.compare import assert_same_rows


@pytest.fixture
def tables(spark):
    """Two people get one mail in May and three in June, a third gets one mail; every row comes twice."""
    mails = [(c, p, datetime(2016, 5 if c == "c1" else 6, 3)) for c in ("c1", "c2", "c3", "c4") for p in ("ann", "bob")]
    mails += [("c1", "eve", datetime(2016, 5, 3)), ("c9", "eve", None)]
    sends = [(c, p, where, at) for c, p, at in mails for where in ("l1", None)]
    clicks = [("c2", "ann"), ("c3", "ann"), ("c1", "bob"), ("c4", "bob"), ("c9", "eve"), ("c1", None)]
    activity = [("click", c, None, p, "l2", None, None) for c, p in clicks] + [("open", "c1", None, "eve", "l1", None, None)]
    return spark.createDataFrame(sends * 2, SENDS_SCHEMA), spark.createDataFrame(activity * 2, ACTIVITY_SCHEMA)


def test_frequency_effect(tables):
    found = deliveries.mailing_frequency_effect(*tables).collect()
    assert_same_rows(found, [("l1", 5, 4 / 9, 0.5, 2 ** 0.5 / 4), (None, 5, 4 / 9, 0.5, None)])


def test_frequency_effect_of_nobody(tables):
    sends, activity = tables
    assert deliveries.mailing_frequency_effect(sends.where("false"), activity).collect() == []
    alone = deliveries.mailing_frequency_effect(sends.where("email_id = 'eve' and list_id = 'l1'"), activity.where("false"))
    assert_same_rows(alone.collect(), [("l1", 1, 0.0, None, None)])


def test_frequency_effect_reads_each_table_once(tables):
    effect = deliveries.mailing_frequency_effect(*tables)
    effect.collect()
    plan = effect._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("Scan ExistingRDD") == 2, plan
