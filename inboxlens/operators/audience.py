"""Whom to mail and what works: list members, how long people keep clicking, and words of subject lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.dates import index_month, index_year, month_index
from inboxlens.functions.metrics import BOUNCE, CLICK, HARD, OPEN

#: A word of a subject line: letters, combining marks and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def mailing_audience(members: DataFrame, activity: DataFrame, since) -> DataFrame:
    """Members to mail next, with those who did nothing after ``since`` marked as not active.

    A member's newest rows must all be subscribed, and the person must never have
    bounced hard on any list.
    """
    snapshots = members.groupBy("list_id", "id", "last_changed").agg(
        F.min("email_address").alias("email_address"),
        F.bool_and(F.coalesce(F.col("status") == "subscribed", F.lit(False))).alias("subscribed"))
    newest = (snapshots.groupBy("list_id", "id").agg(F.max(F.struct("last_changed", "email_address", "subscribed")).alias("now"))
              .where("now.subscribed"))
    people = activity.groupBy(F.col("email_id").alias("person")).agg(
        F.bool_or((F.col("action") == BOUNCE) & (F.col("type") == HARD)).alias("unreachable"),
        F.bool_or(F.col("timestamp") > F.lit(since).cast("timestamp_ntz")).alias("active"))
    return (newest.join(people, newest.id == people.person, "left").where("not coalesce(unreachable, false)")
            .select("list_id", "id", F.col("now.email_address").alias("email_address"),
                    F.coalesce("active", F.lit(False)).alias("active")))


def member_engagement(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Each member's own opens, clicks, campaigns and last action on the list beside the provider's rates."""
    rates = ("status", "stats_avg_open_rate", "stats_avg_click_rate")
    newest = (members.groupBy("list_id", "id", "last_changed").agg(F.min(F.struct(*rates)).alias("state"))
              .groupBy("list_id", "id").agg(F.max(F.struct("last_changed", "state")).getField("state").alias("state")))
    own = (activity.groupBy(F.col("list_id").alias("on_list"), F.col("email_id").alias("person"), "campaign_id")
           .agg(F.count_if(F.col("action") == OPEN).alias("opens"), F.count_if(F.col("action") == CLICK).alias("clicks"),
                F.max("timestamp").alias("last_action"))
           .groupBy("on_list", "person").agg(F.sum("opens").alias("opens"), F.sum("clicks").alias("clicks"),
                                             F.count("campaign_id").alias("campaigns"), F.max("last_action").alias("last_action")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("opens", "clicks", "campaigns")]
    return (newest.join(own, (newest.list_id == own.on_list) & (newest.id == own.person), "left")
            .select("list_id", "id", "state.status", *counts, "last_action", *[f"state.{c}" for c in rates[1:]]))


def click_retention(activity: DataFrame) -> DataFrame:
    """Share of each first-click month's people who click again in every later month."""
    clicks = (activity.where((F.col("action") == CLICK) & F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())
              .select("email_id", month_index("timestamp").alias("month")).distinct())
    months = clicks.withColumn("cohort", F.min("month").over(Window.partitionBy("email_id")))
    counts = months.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_after")).agg(F.count("*").alias("people"))
    everyone = F.max(F.when(F.col("months_after") == 0, F.col("people"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_people", everyone)
            .select(index_year("cohort").alias("cohort_year"), index_month("cohort").alias("cohort_month"), "months_after",
                    "people", "cohort_people", (F.col("people") / F.col("cohort_people")).alias("share")))


def subject_words(campaigns: DataFrame) -> DataFrame:
    """Mean click rate of the campaigns with each subject word, and of those without it."""
    rated = (campaigns.where("settings_subject_line is not null and report_summary_click_rate is not null")
             .dropDuplicates(["id"]).select("settings_subject_line", F.col("report_summary_click_rate").alias("rate")))
    total = rated.agg(F.count("*").alias("n"), F.sum("rate").alias("rate")).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("settings_subject_line"), F.lit(WORD), F.lit(0)))
    found = (rated.select(F.explode(words).alias("word"), "rate").groupBy("word")
             .agg(F.count("*").alias("campaigns"), F.sum("rate").alias("rate")))
    others = F.lit(total["n"]) - F.col("campaigns")
    return found.select("word", "campaigns", (F.col("rate") / F.col("campaigns")).alias("click_rate"),
                        F.when(others > 0, F.try_divide(F.lit(total["rate"]).cast("double") - F.col("rate"), others))
                        .alias("other_click_rate"))


# DuckDB statements over the raw tables.
_NEWEST = """newest AS (SELECT * FROM email_lists
             QUALIFY rank() OVER (PARTITION BY list_id, id ORDER BY last_changed DESC NULLS LAST) = 1)"""

MAILING_AUDIENCE_SQL = "WITH " + _NEWEST + """
SELECT list_id, id, min(email_address),
       id IN (SELECT email_id FROM email_activity WHERE "timestamp" > TIMESTAMP '2016-10-01 00:00:00' AND email_id IS NOT NULL)
FROM newest
WHERE id NOT IN (SELECT email_id FROM email_activity WHERE action = 'bounce' AND type = 'hard' AND email_id IS NOT NULL)
GROUP BY list_id, id HAVING bool_and(status = 'subscribed')
"""

MEMBER_ENGAGEMENT_SQL = "WITH " + _NEWEST + """,
own AS (SELECT list_id, email_id AS id, count(*) FILTER (WHERE action = 'open') AS opens,
               count(*) FILTER (WHERE action = 'click') AS clicks, count(DISTINCT campaign_id) AS campaigns,
               max("timestamp") AS last_action
        FROM email_activity GROUP BY ALL)
SELECT list_id, id, status, coalesce(opens, 0), coalesce(clicks, 0), coalesce(campaigns, 0), last_action,
       stats_avg_open_rate, stats_avg_click_rate
FROM newest LEFT JOIN own USING (list_id, id)
QUALIFY row_number() OVER (PARTITION BY list_id, id ORDER BY status NULLS FIRST, stats_avg_open_rate NULLS FIRST,
                           stats_avg_click_rate NULLS FIRST) = 1
"""

CLICK_RETENTION_SQL = """
WITH clicks AS (SELECT email_id, date_trunc('month', "timestamp") AS m FROM email_activity
                WHERE action = 'click' AND email_id IS NOT NULL AND "timestamp" IS NOT NULL),
firsts AS (SELECT email_id, min(m) AS first FROM clicks GROUP BY email_id),
sizes AS (SELECT first, count(*) AS size FROM firsts GROUP BY first)
SELECT year(first), month(first), date_diff('month', first, m), count(DISTINCT email_id), size, count(DISTINCT email_id) / size
FROM clicks JOIN firsts USING (email_id) JOIN sizes USING (first) GROUP BY first, m, size
"""

SUBJECT_WORDS_SQL = r"""
WITH rated AS (SELECT DISTINCT ON (id) id, settings_subject_line AS subject, report_summary_click_rate AS rate FROM email_campaigns
               WHERE settings_subject_line IS NOT NULL AND report_summary_click_rate IS NOT NULL),
words AS (SELECT DISTINCT id, rate, unnest(regexp_extract_all(lower(subject), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM rated)
SELECT word, count(*), avg(rate), (SELECT avg(r.rate) FROM rated r WHERE r.id NOT IN (SELECT w.id FROM words w WHERE w.word = words.word))
FROM words GROUP BY word
"""
