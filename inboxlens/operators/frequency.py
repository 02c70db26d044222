"""Do people who act on more campaigns in a month click more?

The unit is the person-month: one person in one calendar month of the action
timestamp.  ``campaigns`` counts distinct campaigns acted on (not received) that
month and ``clicks`` counts click rows, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.dates import month_of, year_of
from inboxlens.functions.metrics import CLICK
from inboxlens.operators.cohorts import active_cohort

PERSON_MONTH = ("email_id", "year", "month")


def _dated(activity: DataFrame) -> DataFrame:
    return (activity.where(F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("email_id", year_of("timestamp").alias("year"), month_of("timestamp").alias("month"),
                    "campaign_id", "action"))


def monthly_clicks(activity: DataFrame) -> DataFrame:
    """Click rows per person and calendar month."""
    return (_dated(activity).where(F.col("action") == CLICK)
            .groupBy(*PERSON_MONTH).agg(F.count(F.lit(1)).alias("clicks")))


def monthly_campaigns(activity: DataFrame) -> DataFrame:
    """Distinct campaigns a person acted on per calendar month of the action."""
    return (_dated(activity).groupBy(*PERSON_MONTH)
            .agg(F.count_distinct("campaign_id").alias("campaigns")))


def recipient_months(activity: DataFrame) -> DataFrame:
    """One row per person-month with ``campaigns`` acted on and ``clicks`` rows.

    Two aggregation steps: per (person-month, campaign) and then per
    person-month.  The first step's map-side partial aggregate shrinks a very
    active person to at most one row per campaign and month before any shuffle.
    """
    per_campaign = (_dated(activity).groupBy(*PERSON_MONTH, "campaign_id")
                    .agg(F.count_if(F.col("action") == CLICK).alias("clicks")))
    return (per_campaign.groupBy(*PERSON_MONTH)
            .agg(F.count("campaign_id").alias("campaigns"),
                 F.sum("clicks").cast("bigint").alias("clicks")))


def frequency_curve(person_months: DataFrame) -> DataFrame:
    """Mean clicks and number of person-months for each ``campaigns`` value; none dropped."""
    return (person_months.groupBy("campaigns")
            .agg(F.avg("clicks").alias("avg_clicks"), F.count(F.lit(1)).alias("n")))


def clicks_by_frequency(activity: DataFrame) -> DataFrame:
    """Mean clicks per person-month by the number of campaigns acted on that month."""
    return frequency_curve(recipient_months(activity))


def active_recipient_months(activity: DataFrame, since) -> DataFrame:
    """Person-months, of every date, of people active after ``since``.

    The cohort is applied to the person-month table, one row per person and
    month, rather than to raw activity.
    """
    return recipient_months(activity).join(active_cohort(activity, since), "email_id", "left_semi")


def active_clicks_by_frequency(activity: DataFrame, since) -> DataFrame:
    """The frequency curve counted only for people active after ``since``."""
    return frequency_curve(active_recipient_months(activity, since))


def compare_frequency(activity: DataFrame, since) -> DataFrame:
    """Both curves side by side: everyone, and people active after ``since``."""
    return compare_curves(recipient_months(activity), activity, since)


def compare_curves(person_months: DataFrame, activity: DataFrame, since) -> DataFrame:
    """The frequency curve of ``person_months`` beside the one of people active after ``since``."""
    cohort = active_cohort(activity, since).withColumn("_active", F.lit(True))
    months = person_months.join(cohort, "email_id", "left")
    active_clicks = F.when(F.col("_active"), F.col("clicks"))
    return (months.groupBy("campaigns")
            .agg(F.avg("clicks").alias("avg_clicks"),
                 F.count(F.lit(1)).alias("n"),
                 F.avg(active_clicks).alias("avg_clicks_active"),
                 F.count(active_clicks).alias("n_active")))


def sort_monthly(df: DataFrame, entity: str = "email_id") -> DataFrame:
    """Order a monthly table by entity, year and month ascending, NULLs last (for presentation only)."""
    return df.orderBy(F.col(entity).asc_nulls_last(), F.col("year").asc_nulls_last(),
                      F.col("month").asc_nulls_last())


# DuckDB statements over the raw tables stating what the frequency reports return,
# written in the unfused shape (clicks and campaigns per month joined by key).
_PERSON_MONTHS = """
cpm AS (SELECT email_id, CAST(year("timestamp") AS INTEGER) AS year,
               CAST(month("timestamp") AS INTEGER) AS month,
               count(DISTINCT campaign_id) AS campaigns
        FROM email_activity WHERE email_id IS NOT NULL AND "timestamp" IS NOT NULL
        GROUP BY 1, 2, 3),
clk AS (SELECT email_id, CAST(year("timestamp") AS INTEGER) AS year,
               CAST(month("timestamp") AS INTEGER) AS month, count(*) AS clicks
        FROM email_activity WHERE action = 'click' AND email_id IS NOT NULL
          AND "timestamp" IS NOT NULL
        GROUP BY 1, 2, 3),
pm AS (SELECT cpm.email_id, cpm.year, cpm.month, cpm.campaigns,
              CAST(coalesce(clk.clicks, 0) AS BIGINT) AS clicks
       FROM cpm LEFT JOIN clk USING (email_id, year, month))
"""

MONTHLY_CLICKS_SQL = """
SELECT email_id, CAST(year("timestamp") AS INTEGER) AS year,
       CAST(month("timestamp") AS INTEGER) AS month, count(*) AS clicks
FROM email_activity
WHERE action = 'click' AND email_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""

MONTHLY_CAMPAIGNS_SQL = """
SELECT email_id, CAST(year("timestamp") AS INTEGER) AS year,
       CAST(month("timestamp") AS INTEGER) AS month, count(DISTINCT campaign_id) AS campaigns
FROM email_activity
WHERE email_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""

RECIPIENT_MONTHS_SQL = "WITH" + _PERSON_MONTHS + "SELECT * FROM pm"

CLICKS_BY_FREQUENCY_SQL = ("WITH" + _PERSON_MONTHS +
                           "SELECT campaigns, avg(clicks) AS avg_clicks, count(*) AS n "
                           "FROM pm GROUP BY campaigns")

_COHORT_0901 = """(SELECT email_id FROM email_activity
                   WHERE "timestamp" > TIMESTAMP '2016-09-01 00:00:00' AND email_id IS NOT NULL)"""

ACTIVE_RECIPIENT_MONTHS_SQL = ("WITH" + _PERSON_MONTHS +
                               "SELECT * FROM pm WHERE email_id IN " + _COHORT_0901)

ACTIVE_CLICKS_BY_FREQUENCY_SQL = ("WITH" + _PERSON_MONTHS +
                                  "SELECT campaigns, avg(clicks) AS avg_clicks, count(*) AS n "
                                  "FROM pm WHERE email_id IN " + _COHORT_0901 + " GROUP BY campaigns")

COMPARE_FREQUENCY_SQL = ("WITH" + _PERSON_MONTHS + """
SELECT campaigns, avg(clicks) AS avg_clicks, count(*) AS n,
       avg(clicks) FILTER (WHERE email_id IN """ + _COHORT_0901 + """) AS avg_clicks_active,
       count(*) FILTER (WHERE email_id IN """ + _COHORT_0901 + """) AS n_active
FROM pm GROUP BY campaigns
""")
