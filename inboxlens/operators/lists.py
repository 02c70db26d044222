"""Mailing-list performance and growth.

``email_lists`` holds the current state of each member of each list, so list
"growth" is a net monthly figure: members whose last status change in a month
left them subscribed, minus those it left unsubscribed.  Other statuses are
ignored and there is no running total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from inboxlens.schemas import MEMBERS_SCHEMA
from inboxlens.functions.dates import index_month, index_year, month_index, month_of, shift_month, year_of

MEMBER_COLUMNS = [f.name for f in MEMBERS_SCHEMA]

SUBSCRIBED = "subscribed"
UNSUBSCRIBED = "unsubscribed"


def member_rates(members: DataFrame) -> DataFrame:
    """Per list: unweighted mean of members' own click and open rates, and member rows.

    Every status counts and repeated rows count each time.
    """
    return (members.groupBy("list_id")
            .agg(F.avg("stats_avg_click_rate").alias("click_rate"),
                 F.avg("stats_avg_open_rate").alias("open_rate"),
                 F.count(F.lit(1)).alias("members")))


def sort_lists_by_rate(rates: DataFrame, metric: str = "click_rate") -> DataFrame:
    """Order per-list rates best first; NULL rates last and ties by list id (for presentation only)."""
    return rates.orderBy(F.col(metric).desc_nulls_last(), F.col("list_id").asc_nulls_last())


def list_rate_ranking(members: DataFrame) -> DataFrame:
    """Lists ranked best first by mean member click rate and by mean open rate.

    NULL rates rank after all others and ties go to the smaller list id, so
    ranks are distinct and consecutive.  The window runs per metric over one
    row per list.
    """
    rates = member_rates(members)
    long = rates.select("list_id", F.stack(F.lit(2), F.lit("click"), "click_rate", F.lit("open"), "open_rate")
                        .alias("metric", "rate"))
    order = Window.partitionBy("metric").orderBy(F.col("rate").desc_nulls_last(), F.col("list_id").asc_nulls_last())
    return long.select("metric", F.row_number().over(order).cast("int").alias("rank"), "list_id", "rate")


def list_campaign_click_rate(campaigns: DataFrame) -> DataFrame:
    """Mean reported click rate per target list over campaign rows, and distinct campaigns.

    Not weighted by emails sent; a NULL list is its own group.
    """
    return (campaigns.groupBy("recipients_list_id")
            .agg(F.avg("report_summary_click_rate").alias("click_rate"),
                 F.count_distinct("id").alias("campaigns")))


def _status_rows(members: DataFrame) -> DataFrame:
    return members.where(F.col("status").isin(SUBSCRIBED, UNSUBSCRIBED) & F.col("last_changed").isNotNull())


def monthly_status_counts(members: DataFrame) -> DataFrame:
    """Subscribed and unsubscribed member rows per list and month of last change."""
    return (_status_rows(members)
            .groupBy("list_id", "status", year_of("last_changed").alias("year"),
                     month_of("last_changed").alias("month"))
            .agg(F.count(F.lit(1)).alias("members")))


def _signed_status():
    return F.when(F.col("status") == SUBSCRIBED, F.lit(1)).otherwise(F.lit(-1))


def net_by_month(members: DataFrame) -> DataFrame:
    """``(list_id, idx, net)``: subscribed minus unsubscribed rows per list and month index."""
    return (_status_rows(members)
            .groupBy("list_id", month_index("last_changed").alias("idx"))
            .agg(F.sum(_signed_status()).cast("bigint").alias("net")))


def list_net_growth(members: DataFrame) -> DataFrame:
    """Net monthly change of each list by calendar month of the last status change."""
    return net_by_month(members).select("list_id", index_year("idx").alias("year"),
                                        index_month("idx").alias("month"), "net")


def list_growth_calendar(members: DataFrame, first_month: str = "2015-09", last_month: str = "2017-03") -> DataFrame:
    """Every list's net growth for every month from ``first_month`` to ``last_month``, 0 when quiet.

    Months are given as ``YYYY-MM``.  The calendar is generated per list from a
    sequence, not by a cross join.
    """
    def idx(text):
        year, month = (int(x) for x in text.split("-"))
        return year * 12 + month

    start, stop = idx(first_month), idx(last_month)
    lists = members.select("list_id").distinct()
    calendar = lists.select("list_id", F.explode(F.sequence(F.lit(start), F.lit(stop))).alias("idx"))
    net = net_by_month(members).where(F.col("idx").between(start, stop))
    return (calendar.join(net, ["list_id", "idx"], "left")
            .select("list_id", index_year("idx").alias("year"), index_month("idx").alias("month"),
                    F.coalesce("net", F.lit(0)).cast("bigint").alias("net")))


def list_scorecard(members: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per list: member rows, people, statuses, mean rates, campaigns and net growth.

    Member figures are aggregated in two steps, per (list, member) and then per
    list, so the distinct-people count needs no row expansion.
    """
    dated = F.col("last_changed").isNotNull()
    per_member = (members.groupBy("list_id", "id")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("status") == SUBSCRIBED).alias("subscribed"),
                       F.count_if(F.col("status") == UNSUBSCRIBED).alias("unsubscribed"),
                       F.sum("stats_avg_click_rate").alias("click_sum"),
                       F.count("stats_avg_click_rate").alias("click_n"),
                       F.sum("stats_avg_open_rate").alias("open_sum"),
                       F.count("stats_avg_open_rate").alias("open_n"),
                       (F.count_if(dated & (F.col("status") == SUBSCRIBED))
                        - F.count_if(dated & (F.col("status") == UNSUBSCRIBED))).alias("net")))
    per_list = (per_member.groupBy("list_id")
                .agg(F.sum("rows").alias("rows"), F.count("id").alias("people"),
                     F.sum("subscribed").alias("subscribed"), F.sum("unsubscribed").alias("unsubscribed"),
                     F.try_divide(F.sum("click_sum"), F.sum("click_n")).alias("click_rate"),
                     F.try_divide(F.sum("open_sum"), F.sum("open_n")).alias("open_rate"),
                     F.sum("net").alias("net_growth")))
    camp = (campaigns.groupBy(F.col("recipients_list_id").alias("list_id"))
            .agg(F.count_distinct("id").alias("campaigns"),
                 F.avg("report_summary_click_rate").alias("campaign_click_rate")))
    return (per_list.join(camp, "list_id", "left")
            .select("list_id", F.col("rows").cast("bigint"), "people",
                    F.col("subscribed").cast("bigint"), F.col("unsubscribed").cast("bigint"),
                    "click_rate", "open_rate",
                    F.coalesce("campaigns", F.lit(0)).cast("bigint").alias("campaigns"),
                    "campaign_click_rate", F.col("net_growth").cast("bigint")))


def campaign_list_rates(campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """Each campaign with its target list's mean member click and open rates; NULL if unknown."""
    rates = member_rates(members).select(F.col("list_id").alias("recipients_list_id"),
                                         F.col("click_rate").alias("list_click_rate"),
                                         F.col("open_rate").alias("list_open_rate"))
    return (campaigns.dropDuplicates(["id"]).select("id", "recipients_list_id")
            .join(rates, "recipients_list_id", "left")
            .select("id", "recipients_list_id", "list_click_rate", "list_open_rate"))


def attach_list_growth(campaigns: DataFrame, members: DataFrame, offsets=(0, 1, 2),
                       prefix: str = "month") -> DataFrame:
    """Add ``month1``, ``month2``, ... : the list's net growth in the send month and later months.

    Offset ``k`` looks up calendar month ``send month + k`` (crossing year ends);
    a quiet month, a NULL send time or an unknown list gives 0.  The net table
    has one row per list and month, so each lookup is an equi join that adaptive
    execution can broadcast.
    """
    net = net_by_month(members)
    out = campaigns
    for pos, k in enumerate(offsets, start=1):
        name = f"{prefix}{pos}"
        lookup = net.select(F.col("list_id").alias("_l"), F.col("idx").alias("_i"), F.col("net").alias(name))
        out = (out.join(lookup, (out["recipients_list_id"] == lookup["_l"])
                        & (shift_month(out["send_time"], k) == lookup["_i"]), "left")
               .drop("_l", "_i")
               .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")))
    return out


def campaign_list_growth(campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """Each sent campaign's list growth in its send month and the next two months."""
    sent = campaigns.dropDuplicates(["id"]).where(F.col("send_time").isNotNull()) \
        .select("id", "recipients_list_id", "send_time")
    return attach_list_growth(sent, members).select("id", "month1", "month2", "month3")


def member_current_state(members: DataFrame) -> DataFrame:
    """The newest snapshot of each member of each list, with how many snapshots the table holds.

    ``email_lists`` keeps older snapshots of a member beside the newer row.  The
    newest is the row with the latest ``last_changed`` (NULL counts as oldest);
    equal times are broken by the remaining columns in declared order, so the
    choice is deterministic.  One aggregation keyed by (list, member) takes the
    largest struct, so a large list spreads over as many tasks as it has members.
    """
    order = ["last_changed"] + [c for c in MEMBER_COLUMNS if c not in ("last_changed", "list_id", "id")]
    newest = (members.groupBy("list_id", "id")
              .agg(F.max(F.struct(*order)).alias("_row"), F.count(F.lit(1)).alias("snapshots")))
    return newest.select(*[F.col(f"_row.{c}").alias(c) if c not in ("list_id", "id") else F.col(c)
                           for c in MEMBER_COLUMNS], "snapshots")


# DuckDB statements over the raw tables stating what the list reports return.
LIST_MEMBER_RATES_SQL = """
SELECT list_id, avg(stats_avg_click_rate) AS click_rate, avg(stats_avg_open_rate) AS open_rate,
       count(*) AS members
FROM email_lists GROUP BY list_id
"""

LIST_RATE_RANKING_SQL = """
WITH r AS (SELECT list_id, avg(stats_avg_click_rate) AS click_rate,
                  avg(stats_avg_open_rate) AS open_rate
           FROM email_lists GROUP BY list_id),
     l AS (SELECT 'click' AS metric, list_id, click_rate AS rate FROM r
           UNION ALL SELECT 'open', list_id, open_rate FROM r)
SELECT metric,
       CAST(row_number() OVER (PARTITION BY metric ORDER BY rate DESC NULLS LAST,
                                                 list_id ASC NULLS LAST) AS INTEGER) AS rank,
       list_id, rate
FROM l
"""

LIST_CAMPAIGN_CLICK_RATE_SQL = """
SELECT recipients_list_id, avg(report_summary_click_rate) AS click_rate,
       count(DISTINCT id) AS campaigns
FROM email_campaigns GROUP BY recipients_list_id
"""

MONTHLY_STATUS_COUNTS_SQL = """
SELECT list_id, status, CAST(date_part('year', last_changed) AS INTEGER) AS year,
       CAST(date_part('month', last_changed) AS INTEGER) AS month, count(*) AS members
FROM email_lists
WHERE status IN ('subscribed', 'unsubscribed') AND last_changed IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

LIST_NET_GROWTH_SQL = """
WITH s AS (SELECT list_id, date_part('year', last_changed) AS year,
                  date_part('month', last_changed) AS month, count(*) AS n
           FROM email_lists WHERE status = 'subscribed' AND last_changed IS NOT NULL GROUP BY 1, 2, 3),
     u AS (SELECT list_id, date_part('year', last_changed) AS year,
                  date_part('month', last_changed) AS month, count(*) AS n
           FROM email_lists WHERE status = 'unsubscribed' AND last_changed IS NOT NULL GROUP BY 1, 2, 3)
SELECT coalesce(s.list_id, u.list_id) AS list_id,
       CAST(coalesce(s.year, u.year) AS INTEGER) AS year,
       CAST(coalesce(s.month, u.month) AS INTEGER) AS month,
       CAST(coalesce(s.n, 0) - coalesce(u.n, 0) AS BIGINT) AS net
FROM s FULL OUTER JOIN u ON s.list_id = u.list_id AND s.year = u.year AND s.month = u.month
"""

LIST_GROWTH_CALENDAR_SQL = """
WITH months AS (SELECT CAST(date_part('year', d) AS INTEGER) AS year,
                       CAST(date_part('month', d) AS INTEGER) AS month
                FROM range(DATE '2015-09-01', DATE '2017-04-01', INTERVAL 1 MONTH) t(d)),
     lists AS (SELECT DISTINCT list_id FROM email_lists),
     net AS (SELECT list_id, CAST(date_part('year', last_changed) AS INTEGER) AS year,
                    CAST(date_part('month', last_changed) AS INTEGER) AS month,
                    sum(CASE WHEN status = 'subscribed' THEN 1 ELSE -1 END) AS net
             FROM email_lists
             WHERE status IN ('subscribed', 'unsubscribed') AND last_changed IS NOT NULL
             GROUP BY 1, 2, 3)
SELECT lists.list_id, months.year, months.month, CAST(coalesce(net.net, 0) AS BIGINT) AS net
FROM lists CROSS JOIN months
LEFT JOIN net ON net.list_id = lists.list_id AND net.year = months.year AND net.month = months.month
"""

LIST_SCORECARD_SQL = """
WITH m AS (SELECT list_id, count(*) AS rows, count(DISTINCT id) AS people,
                  count(*) FILTER (WHERE status = 'subscribed') AS subscribed,
                  count(*) FILTER (WHERE status = 'unsubscribed') AS unsubscribed,
                  avg(stats_avg_click_rate) AS click_rate, avg(stats_avg_open_rate) AS open_rate,
                  count(*) FILTER (WHERE status = 'subscribed' AND last_changed IS NOT NULL)
                  - count(*) FILTER (WHERE status = 'unsubscribed' AND last_changed IS NOT NULL)
                    AS net_growth
           FROM email_lists GROUP BY list_id),
     c AS (SELECT recipients_list_id, count(DISTINCT id) AS campaigns,
                  avg(report_summary_click_rate) AS campaign_click_rate
           FROM email_campaigns GROUP BY recipients_list_id)
SELECT m.list_id, m.rows, m.people, m.subscribed, m.unsubscribed, m.click_rate, m.open_rate,
       coalesce(c.campaigns, 0) AS campaigns, c.campaign_click_rate, CAST(m.net_growth AS BIGINT) AS net_growth
FROM m LEFT JOIN c ON c.recipients_list_id = m.list_id
"""

CAMPAIGN_LIST_RATES_SQL = """
WITH r AS (SELECT list_id, avg(stats_avg_click_rate) AS click_rate,
                  avg(stats_avg_open_rate) AS open_rate
           FROM email_lists GROUP BY list_id)
SELECT c.id, c.recipients_list_id, r.click_rate AS list_click_rate, r.open_rate AS list_open_rate
FROM (SELECT DISTINCT id, recipients_list_id FROM email_campaigns) c
LEFT JOIN r ON r.list_id = c.recipients_list_id
"""

CAMPAIGN_LIST_GROWTH_SQL = """
WITH net AS (SELECT list_id, 12 * year(last_changed) + month(last_changed) AS idx,
                    sum(CASE WHEN status = 'subscribed' THEN 1 ELSE -1 END) AS net
             FROM email_lists
             WHERE status IN ('subscribed', 'unsubscribed') AND last_changed IS NOT NULL
             GROUP BY 1, 2),
     c AS (SELECT DISTINCT id, recipients_list_id, 12 * year(send_time) + month(send_time) AS idx
           FROM email_campaigns WHERE send_time IS NOT NULL)
SELECT c.id,
       CAST(coalesce(n0.net, 0) AS BIGINT) AS month1,
       CAST(coalesce(n1.net, 0) AS BIGINT) AS month2,
       CAST(coalesce(n2.net, 0) AS BIGINT) AS month3
FROM c
LEFT JOIN net n0 ON n0.list_id = c.recipients_list_id AND n0.idx = c.idx
LEFT JOIN net n1 ON n1.list_id = c.recipients_list_id AND n1.idx = c.idx + 1
LEFT JOIN net n2 ON n2.list_id = c.recipients_list_id AND n2.idx = c.idx + 2
"""

MEMBER_CURRENT_STATE_SQL = """
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY list_id, id) AS snapshots,
         row_number() OVER (PARTITION BY list_id, id
                            ORDER BY last_changed DESC NULLS LAST, email_address DESC NULLS LAST,
                                     email_client DESC NULLS LAST, email_type DESC NULLS LAST,
                                     language DESC NULLS LAST, location_country_code DESC NULLS LAST,
                                     location_timezone DESC NULLS LAST, stats_avg_click_rate DESC NULLS LAST,
                                     stats_avg_open_rate DESC NULLS LAST, status DESC NULLS LAST,
                                     timestamp_signup DESC NULLS LAST) AS rn
  FROM email_lists)
SELECT email_address, email_client, email_type, id, language, last_changed, list_id, location_country_code,
       location_timezone, stats_avg_click_rate, stats_avg_open_rate, status, timestamp_signup, snapshots
FROM ranked WHERE rn = 1
"""
