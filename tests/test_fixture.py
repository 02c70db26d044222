"""Hand-computed cases on a tiny set of rows built here, covering the boundary cases.

Rows and expected values were worked out by hand: an exact repeated click, a
cohort cutoff hit exactly, a person active only through a bounce, a click
exactly four months before a send, a campaign with no clicks, a campaign sent
exactly on the modelling cutoff, an excluded list, and an unsent campaign.
"""

from __future__ import annotations

import datetime as dt

import pytest

from inboxlens.operators import cohorts, engagement, frequency, funnel, lists, quality
from inboxlens.schemas import ACTIVITY_SCHEMA, CAMPAIGNS_SCHEMA, MEMBERS_SCHEMA
from tests.compare import assert_same_rows


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def frame(spark, schema, rows, cols):
    full = []
    for row in rows:
        values = dict(zip(cols, row))
        full.append(tuple(values.get(f.name) for f in schema))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def act(spark):
    cols = ["email_id", "campaign_id", "action", "type", "timestamp"]
    rows = [
        ("u1", "c1", "open", None, ts("2016-05-02 00:00:00")),
        ("u1", "c1", "click", None, ts("2016-05-02 00:00:00")),
        ("u1", "c1", "click", None, ts("2016-05-02 00:00:00")),
        ("u1", "c2", "open", None, ts("2016-12-01 00:00:00")),
        ("u2", "c9", "click", None, ts("2016-01-31 00:00:00")),
        ("u2", "c1", "open", None, ts("2016-05-03 00:00:00")),
        ("u3", "c9", "click", None, ts("2016-02-01 00:00:00")),
        ("u3", "c1", "open", None, ts("2016-10-01 00:00:00")),
        ("u4", "c1", "open", None, ts("2016-05-04 00:00:00")),
        ("u4", "c2", "open", None, ts("2016-12-01 00:00:00")),
        ("u4", "c2", "click", None, ts("2016-12-02 00:00:00")),
        ("u4", "c3", "open", None, ts("2016-12-03 00:00:00")),
        ("u5", "c1", "bounce", "soft", ts("2016-05-01 00:00:00")),
        ("u5", "c2", "bounce", "hard", ts("2016-12-01 00:00:00")),
    ]
    return frame(spark, ACTIVITY_SCHEMA, rows, cols)


@pytest.fixture(scope="module")
def camp(spark):
    cols = ["id", "recipients_list_id", "send_time", "emails_sent", "report_summary_click_rate"]
    rows = [
        ("c1", "A", ts("2016-05-01 00:00:00"), 100, 0.10),
        ("c2", "B", ts("2016-11-30 23:59:59"), 200, 0.07),
        ("c3", "A", ts("2016-12-01 00:00:00"), 150, 0.02),
        ("c4", "C", ts("2016-06-01 00:00:00"), 5, 0.20),
        ("c5", "A", None, 0, None),
    ]
    return frame(spark, CAMPAIGNS_SCHEMA, rows, cols)


@pytest.fixture(scope="module")
def members(spark):
    cols = ["id", "list_id", "status", "last_changed", "stats_avg_click_rate", "stats_avg_open_rate"]
    rows = [
        ("u1", "A", "subscribed", ts("2016-05-10 00:00:00"), 0.5, 1.0),
        ("u2", "A", "subscribed", ts("2016-05-20 00:00:00"), 0.25, 0.5),
        ("u3", "A", "unsubscribed", ts("2016-07-01 00:00:00"), 0.0, 0.0),
        ("u4", "B", "subscribed", ts("2017-01-15 00:00:00"), 0.125, 0.75),
        ("u5", "B", "cleaned", ts("2016-12-01 00:00:00"), None, None),
    ]
    return frame(spark, MEMBERS_SCHEMA, rows, cols)


def test_duplicates(act):
    got = quality.activity_duplicates(act).select("email_id", "campaign_id", "action", "dup_count")
    assert_same_rows(got.collect(), [("u1", "c1", "click", 2)])


def test_active_cohort_cutoff_is_strict_and_counts_bounces(act):
    got = cohorts.active_cohort(act, "2016-10-01 00:00:00")
    assert_same_rows(got.collect(), [("u1",), ("u4",), ("u5",)])


def test_campaign_funnel(act):
    assert_same_rows(funnel.campaign_funnel(act).collect(),
                     [("c1", 4, 1, 0, 0.25), ("c2", 2, 1, 1, 0.5), ("c3", 1, 0, 0, 0.0)])


def test_active_campaign_funnel(act):
    assert_same_rows(funnel.active_campaign_funnel(act, "2016-10-01 00:00:00").collect(),
                     [("c1", 2, 1, 0, 0.5), ("c2", 2, 1, 1, 0.5), ("c3", 1, 0, 0, 0.0)])


def test_bounces_vs_click_rate(act, camp):
    assert_same_rows(funnel.bounces_vs_click_rate(camp, act).collect(),
                     [("c1", 0.10, 1), ("c2", 0.07, 1), ("c3", 0.02, 0), ("c4", 0.20, 0), ("c5", 0.0, 0)])


def test_clicks_by_frequency(act):
    assert_same_rows(frequency.clicks_by_frequency(act).collect(), [(1, 4 / 9, 9), (2, 1.0, 1)])


def test_active_clicks_by_frequency(act):
    assert_same_rows(frequency.active_clicks_by_frequency(act, "2016-09-01 00:00:00").collect(),
                     [(1, 3 / 7, 7), (2, 1.0, 1)])


def test_known_campaign_reach(act, camp):
    assert_same_rows(engagement.known_campaign_reach(act, camp).collect(),
                     [("c1", 1, 4), ("c2", 1, 2), ("c3", None, 1)])


def test_engaged_campaign_reach(act, camp):
    assert_same_rows(engagement.engaged_campaign_reach(act, camp).collect(),
                     [("c1", 1, 3), ("c2", 1, 1), ("c3", None, 1)])


def test_engagement_gap(act, camp):
    assert_same_rows(engagement.engagement_gap(act, camp).collect(),
                     [("c1", 1 / 4 - 1 / 3), ("c2", 1 / 2 - 1.0), ("c3", None)])


def test_list_member_rates(members):
    assert_same_rows(lists.member_rates(members).collect(), [("A", 0.25, 0.5, 3), ("B", 0.125, 0.75, 2)])


def test_list_campaign_click_rate(camp):
    assert_same_rows(lists.list_campaign_click_rate(camp).collect(),
                     [("A", 0.06, 3), ("B", 0.07, 1), ("C", 0.20, 1)])


def test_list_net_growth_has_negative_month(members):
    assert_same_rows(lists.list_net_growth(members).collect(),
                     [("A", 2016, 5, 2), ("A", 2016, 7, -1), ("B", 2017, 1, 1)])


def test_engaged_audience_size_counts_people_who_did_not_act(act, camp):
    # Latest click months: u1 2016-05, u2 2016-01, u3 2016-02, u4 2016-12.  Engaged means
    # the latest click is less than four months before the send month:
    # c1 (2016-05): u1, u3, u4; c2 (2016-11): u4; c3 (2016-12): u4; c4 (2016-06): u1, u4.
    assert_same_rows(engagement.engaged_audience_size(act, camp).collect(),
                     [("c1", 3), ("c2", 1), ("c3", 1), ("c4", 2)])


def test_reach_sweep_grows_with_the_window(act, camp):
    rows = engagement.engaged_reach_sweep(act, camp).collect()
    by_key = {(r["id"], r["months"]): (r["clicks"], r["opens"]) for r in rows}
    # u2's last click is exactly four months before c1's send: engaged from a 5-month window on.
    assert by_key[("c1", 4)] == (1, 3)
    assert by_key[("c1", 5)] == (1, 4)
    assert by_key[("c1", 1)] == (1, 2)
    for (cid, m), (c, o) in by_key.items():
        if (cid, m + 1) in by_key:
            nc, no = by_key[(cid, m + 1)]
            assert (nc or 0) >= (c or 0) and (no or 0) >= (o or 0)
