"""Data-quality reports: repeated rows and activity on campaigns nobody knows.

Reports only.  Nothing is removed from the source tables, because later reports
count repeated rows as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.metrics import BOUNCE, CLICK, OPEN
from inboxlens.schemas import ACTIVITY, CAMPAIGNS, DUPLICATE_CHECK_COLUMNS, MEMBERS


def find_duplicates(df: DataFrame, cols: Sequence[str], count_col: str = "dup_count") -> DataFrame:
    """Value combinations of ``cols`` held by two or more rows, with their row count.

    NULL equals NULL and values compare exactly as stored.  Almost every row is a
    combination of its own, so counting before the shuffle would hold a whole input
    split in memory and save nothing: equal rows are brought together first.
    """
    keys = [F.col(f"`{c}`") for c in cols]
    return (df.repartition(*keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def activity_duplicates(activity: DataFrame) -> DataFrame:
    """Repeated rows of the activity table over its seven columns."""
    return find_duplicates(activity, DUPLICATE_CHECK_COLUMNS[ACTIVITY])


def campaign_duplicates(campaigns: DataFrame) -> DataFrame:
    """Repeated rows of the campaign table over its twelve checked columns."""
    return find_duplicates(campaigns, DUPLICATE_CHECK_COLUMNS[CAMPAIGNS])


def member_duplicates(members: DataFrame) -> DataFrame:
    """Repeated rows of the list-member table over its thirteen checked columns."""
    return find_duplicates(members, DUPLICATE_CHECK_COLUMNS[MEMBERS])


def unknown_campaigns(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign ids found in activity but not in the campaign table, with their volume.

    Counting is done in two steps, first per (campaign, person) and then per
    campaign, so the distinct-people count needs no extra expansion.  Known
    campaigns leave last, when each campaign is one row.
    """
    known = campaigns.select(F.col("id").alias("campaign_id")).distinct()
    per_person = (activity.groupBy("campaign_id", "email_id")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("action") == OPEN).alias("opens"),
                       F.count_if(F.col("action") == CLICK).alias("clicks"),
                       F.count_if(F.col("action") == BOUNCE).alias("bounces"),
                       F.min("timestamp").alias("first_seen"),
                       F.max("timestamp").alias("last_seen")))
    return (per_person.groupBy("campaign_id")
            .agg(F.sum("rows").alias("rows"),
                 F.count("email_id").alias("people"),
                 F.sum("opens").alias("opens"),
                 F.sum("clicks").alias("clicks"),
                 F.sum("bounces").alias("bounces"),
                 F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"))
            .join(known, "campaign_id", "left_anti"))


def address_variants(activity: DataFrame) -> DataFrame:
    """People whose activity carries more than one spelling of their address.

    ``spellings`` counts distinct addresses exactly as stored and
    ``normalized_spellings`` after trimming spaces and lower-casing; a value of
    1 there means the variants differ only in case or spaces.  ``first_spelling``
    and ``last_spelling`` are the smallest and largest spellings.  Two
    aggregation steps (per person and address, then per person) keep a very
    active person from landing in one task with all of their rows.
    """
    per_address = (activity.where(F.col("email_id").isNotNull() & F.col("email_address").isNotNull())
                   .groupBy("email_id", "email_address").agg(F.count(F.lit(1)).alias("rows")))
    return (per_address.groupBy("email_id")
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.count_distinct(F.lower(F.trim("email_address"))).alias("normalized_spellings"),
                 F.sum("rows").alias("rows"),
                 F.min("email_address").alias("first_spelling"),
                 F.max("email_address").alias("last_spelling"))
            .where(F.col("spellings") > 1))


# DuckDB statements over the raw tables that state what the reports above return.
ACTIVITY_DUPLICATES_SQL = """
SELECT action, campaign_id, email_address, email_id, list_id, "timestamp", type,
       count(*) AS dup_count
FROM email_activity
GROUP BY action, campaign_id, email_address, email_id, list_id, "timestamp", type
HAVING count(*) > 1
"""

CAMPAIGN_DUPLICATES_SQL = """
SELECT create_time, delivery_status_enabled, emails_sent, id, recipients_list_id,
       recipients_recipient_count, report_summary_click_rate, report_summary_clicks,
       report_summary_open_rate, report_summary_opens, report_summary_unique_opens, send_time,
       count(*) AS dup_count
FROM email_campaigns
GROUP BY ALL
HAVING count(*) > 1
"""

MEMBER_DUPLICATES_SQL = """
SELECT email_address, email_client, email_type, id, language, last_changed, list_id,
       location_country_code, location_timezone, stats_avg_click_rate, stats_avg_open_rate,
       status, timestamp_signup, count(*) AS dup_count
FROM email_lists
GROUP BY ALL
HAVING count(*) > 1
"""

UNKNOWN_CAMPAIGNS_SQL = """
SELECT campaign_id,
       count(*) AS rows,
       count(DISTINCT email_id) AS people,
       count(*) FILTER (WHERE action = 'open') AS opens,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       count(*) FILTER (WHERE action = 'bounce') AS bounces,
       min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM email_activity
WHERE campaign_id NOT IN (SELECT id FROM email_campaigns WHERE id IS NOT NULL)
GROUP BY campaign_id
"""

ADDRESS_VARIANTS_SQL = """
SELECT email_id, count(DISTINCT email_address) AS spellings,
       count(DISTINCT lower(trim(email_address))) AS normalized_spellings,
       count(*) AS rows, min(email_address) AS first_spelling, max(email_address) AS last_spelling
FROM email_activity
WHERE email_id IS NOT NULL AND email_address IS NOT NULL
GROUP BY email_id
HAVING count(DISTINCT email_address) > 1
"""
