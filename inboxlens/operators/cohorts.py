"""The recently active cohort: people with any action after a cutoff.

"Active" means any recorded action strictly after the cutoff, bounces
included.  The cutoff selects people, not events: once someone is in the
cohort their whole history counts, at any date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.dates import month_index, ntz
from inboxlens.functions.metrics import BOUNCE, CLICK, OPEN
from inboxlens.schemas import ACTIVITY_SCHEMA
from inboxlens.session import written


def active_cohort(activity: DataFrame, since) -> DataFrame:
    """Distinct non-NULL ``email_id`` with at least one row strictly after ``since``.

    The filter is pushed into the scan; the distinct is a partial aggregate, so
    even a very active person sends one row per map task through the shuffle.
    """
    return (activity.where((F.col("timestamp") > ntz(since)) & F.col("email_id").isNotNull())
            .select("email_id").distinct())


def cohort_activity(activity: DataFrame, since) -> DataFrame:
    """Every activity row, at any time, of a person in the active cohort.

    A left semi join keeps repeated rows repeated.  The cohort is written first,
    which lets Spark split the partitions of very active people.
    """
    cohort = written(active_cohort(activity, since))
    return activity.join(cohort, "email_id", "left_semi").select(*ACTIVITY_SCHEMA.names)


def person_activity_summary(activity: DataFrame) -> DataFrame:
    """Per person: first and last action, rows by action, campaigns acted on and active months.

    The basis for choosing an activity cutoff or retiring people who stopped
    responding: every person with an ``email_id`` appears once, with all of
    their rows counted as stored.  ``active_months`` counts calendar months with
    a dated row.  Rows are first reduced per (person, campaign, month), which
    keeps a very active person's rows spread over many tasks; the second step
    sees at most one row per campaign and month for each person.
    """
    midx = month_index("timestamp")
    per_cell = (activity.where(F.col("email_id").isNotNull())
                .groupBy("email_id", "campaign_id", midx.alias("midx"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("action") == OPEN).alias("opens"),
                     F.count_if(F.col("action") == CLICK).alias("clicks"),
                     F.count_if(F.col("action") == BOUNCE).alias("bounces"),
                     F.min("timestamp").alias("first_action"),
                     F.max("timestamp").alias("last_action")))
    return (per_cell.groupBy("email_id")
            .agg(F.min("first_action").alias("first_action"),
                 F.max("last_action").alias("last_action"),
                 F.sum("rows").alias("actions"),
                 F.sum("opens").alias("opens"),
                 F.sum("clicks").alias("clicks"),
                 F.sum("bounces").alias("bounces"),
                 F.count_distinct("campaign_id").alias("campaigns"),
                 F.count_distinct("midx").alias("active_months")))


# DuckDB statements over the raw tables stating what the cohort reports return.
ACTIVE_COHORT_SQL = """
SELECT DISTINCT email_id FROM email_activity
WHERE "timestamp" > TIMESTAMP '2016-10-01 00:00:00' AND email_id IS NOT NULL
"""

COHORT_ACTIVITY_SQL = """
SELECT action, campaign_id, email_address, email_id, list_id, "timestamp", type
FROM email_activity
WHERE email_id IN (SELECT email_id FROM email_activity
                   WHERE "timestamp" > TIMESTAMP '2016-10-01 00:00:00')
"""

PERSON_ACTIVITY_SUMMARY_SQL = """
SELECT email_id, min("timestamp") AS first_action, max("timestamp") AS last_action,
       count(*) AS actions,
       count(*) FILTER (WHERE action = 'open') AS opens,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       count(*) FILTER (WHERE action = 'bounce') AS bounces,
       count(DISTINCT campaign_id) AS campaigns,
       count(DISTINCT 12 * year("timestamp") + month("timestamp")) AS active_months
FROM email_activity
WHERE email_id IS NOT NULL
GROUP BY email_id
"""
