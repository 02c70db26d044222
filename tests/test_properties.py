"""Laws that hold for any input, checked on small generated tables.

Generated rows mix NULL people and times, repeated rows, bounces of every type
and clicks before and after sends.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inboxlens.operators import engagement, frequency, funnel, lists
from inboxlens.schemas import ACTIVITY_SCHEMA, CAMPAIGNS_SCHEMA, MEMBERS_SCHEMA
from tests.compare import assert_same_rows

PEOPLE = st.sampled_from(["u1", "u2", "u3", "u4", None])
CAMPAIGNS = st.sampled_from(["c1", "c2", "c3", "c9"])
ACTIONS = st.sampled_from(["open", "click", "bounce", "Open"])
TYPES = st.sampled_from(["hard", "soft", None])
TIMES = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2016, 1, 1), max_value=dt.datetime(2017, 3, 1)))
ROW = st.tuples(PEOPLE, CAMPAIGNS, ACTIONS, TYPES, TIMES)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
SINCE = "2016-10-01 00:00:00"


def activity(spark, rows):
    data = [(action, cid, None, email, "l1", ts, typ) for email, cid, action, typ, ts in rows]
    return spark.createDataFrame(data, ACTIVITY_SCHEMA)


def campaigns(spark):
    rows = [(dt.datetime(2016, 1, 1), False, 10, "c1", "l1", 10, 0.1, 1, 0.2, 2, 2, dt.datetime(2016, 5, 1)),
            (dt.datetime(2016, 1, 1), False, 10, "c2", "l1", 10, 0.1, 1, 0.2, 2, 2, dt.datetime(2016, 11, 30)),
            (dt.datetime(2016, 1, 1), False, 0, "c3", None, 0, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, CAMPAIGNS_SCHEMA)


def brute_force_engaged_reach(rows, camp_rows, months=4):
    """Every campaign against every click, as the correlated definition reads."""
    def idx(t):
        return t.year * 12 + t.month

    clicks = defaultdict(list)
    for email, _, action, _, ts in rows:
        if action == "click" and email is not None and ts is not None:
            clicks[email].append(idx(ts))
    out = {}
    for cid, send in camp_rows.items():
        if send is None:
            continue
        engaged = {e for e, ms in clicks.items() if any(idx(send) - m < months for m in ms)}
        c = {e for e, cc, a, _, _ in rows if cc == cid and a == "click" and e in engaged}
        o = {e for e, cc, a, _, _ in rows if cc == cid and a == "open" and e in engaged}
        if c or o:
            out[cid] = (len(c) or None, len(o) or None)
    return sorted((k, *v) for k, v in out.items())


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_engaged_reach_equals_brute_force(spark, rows):
    camp = campaigns(spark)
    sends = {r["id"]: r["send_time"] for r in camp.collect()}
    got = engagement.engaged_campaign_reach(activity(spark, rows), camp).collect()
    assert_same_rows(got, brute_force_engaged_reach(rows, sends))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_repeats_leave_distinct_counts_and_double_row_counts(spark, rows):
    once, twice = activity(spark, rows), activity(spark, rows + rows)
    assert_same_rows(funnel.campaign_funnel(twice).collect(), funnel.campaign_funnel(once).collect())
    b1 = {r["campaign_id"]: r["bounces"] for r in funnel.bounce_events(once).collect()}
    b2 = {r["campaign_id"]: r["bounces"] for r in funnel.bounce_events(twice).collect()}
    assert b2 == {k: 2 * v for k, v in b1.items()}


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_cohort_counts_never_exceed_overall(spark, rows):
    act = activity(spark, rows)
    overall = {r["campaign_id"]: r for r in funnel.campaign_funnel(act).collect()}
    for r in funnel.active_campaign_funnel(act, SINCE).collect():
        o = overall[r["campaign_id"]]
        assert r["opens"] <= o["opens"] and r["clicks"] <= o["clicks"] and r["hard_bounces"] <= o["hard_bounces"]


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_person_month_clicks_sum_to_dated_clicks(spark, rows):
    act = activity(spark, rows)
    total = frequency.recipient_months(act).agg(F.sum("clicks")).first()[0] or 0
    assert total == sum(1 for e, _, a, _, t in rows if a == "click" and e is not None and t is not None)
    curve = frequency.clicks_by_frequency(act).agg(F.sum("n")).first()[0] or 0
    assert curve == frequency.recipient_months(act).count()


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_results_do_not_depend_on_partitioning_or_time_zone(spark, rows):
    act = activity(spark, rows)
    base = frequency.recipient_months(act).collect()
    assert_same_rows(frequency.recipient_months(act.repartition(7)).collect(), base)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert_same_rows(frequency.recipient_months(act).collect(), base)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["subscribed", "unsubscribed", "cleaned"]),
                          TIMES), min_size=1, max_size=30))
def test_net_growth_sums_to_status_difference(spark, rows):
    data = [(None, None, None, f"m{i}", None, ts, lst, None, None, None, None, status, None)
            for i, (lst, status, ts) in enumerate(rows)]
    members = spark.createDataFrame(data, MEMBERS_SCHEMA)
    total = lists.list_net_growth(members).agg(F.sum("net")).first()[0] or 0
    expected = sum((1 if s == "subscribed" else -1) for _, s, t in rows if t is not None and s != "cleaned")
    assert total == expected


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(min_value=-1, max_value=1)), min_size=1, max_size=30))
def test_histogram_counts_every_value(spark, values):
    gaps = spark.createDataFrame([(v,) for v in values], "gap double")
    rows = engagement.gap_histogram(gaps).collect()
    assert len(rows) == 10
    assert sum(r["count"] for r in rows) == sum(1 for v in values if v is not None)


def brute_force_person_summary(rows):
    """Per person: (first, last, rows, opens, clicks, bounces, campaigns, active months) by plain Python."""
    people = defaultdict(list)
    for email, cid, action, _typ, ts in rows:
        if email is not None:
            people[email].append((cid, action, ts))
    out = []
    for email, acts in people.items():
        times = [ts for _, _, ts in acts if ts is not None]
        out.append((email, min(times) if times else None, max(times) if times else None, len(acts),
                    sum(a == "open" for _, a, _ in acts), sum(a == "click" for _, a, _ in acts),
                    sum(a == "bounce" for _, a, _ in acts), len({c for c, _, _ in acts}),
                    len({(t.year, t.month) for t in times})))
    return out


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_person_summary_equals_brute_force(spark, rows):
    from inboxlens.operators import cohorts

    got = cohorts.person_activity_summary(activity(spark, rows)).collect()
    assert_same_rows(got, brute_force_person_summary(rows))


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=40))
def test_cadence_counts_every_sent_campaign_once(spark, rows):
    camp = campaigns(spark)
    doubled = camp.unionByName(camp)
    got = engagement.campaign_cadence(activity(spark, rows), doubled).collect()
    reach = {r["id"]: r["clicks"] or 0
             for r in engagement.engaged_campaign_reach(activity(spark, rows), camp).collect()}
    assert sum(r["campaigns"] for r in got) == 2
    assert sum(r["engaged_clickers"] for r in got) == reach.get("c1", 0) + reach.get("c2", 0)
    for r in got:
        assert abs(r["mean_engaged_clickers"] - r["engaged_clickers"] / r["campaigns"]) < 1e-9
