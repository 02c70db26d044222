"""Open, click and hard-bounce funnels per campaign or per list.

All funnel counts are exact distinct people.  They are computed in two
aggregation steps: first the distinct (group, step, person) triples, shuffled on
all three keys so that one huge campaign spreads over many tasks, then a plain
count per group with a map-side partial aggregate.  Each activity row belongs to
at most one step, so no row is copied to feed several distinct counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.functions.metrics import BOUNCE, CLICK, HARD, HARD_BOUNCE, OPEN, action_kind, ratio
from inboxlens.operators.cohorts import active_cohort

FUNNEL_STEPS = (OPEN, CLICK, HARD_BOUNCE)


def distinct_actions(activity: DataFrame, by: str = "campaign_id") -> DataFrame:
    """Distinct ``(by, kind, email_id)`` for the funnel steps; NULL ``email_id`` kept once.

    A NULL person is kept so that a group whose only open rows have no person
    still counts as opened.
    """
    return (activity.select(F.col(by), action_kind().alias("kind"), F.col("email_id"))
            .where(F.col("kind").isNotNull())
            .distinct())


def action_rows(activity: DataFrame, by: str = "campaign_id") -> DataFrame:
    """``(by, kind, email_id, rows)``: distinct funnel steps plus other bounces, with their row counts.

    ``kind`` is 'open', 'click', 'hard_bounce' or 'bounce' (a bounce of any
    other type); NULL people are kept as one group per step.
    """
    a, t = F.col("action"), F.col("type")
    kind = (F.when(a == OPEN, F.lit(OPEN)).when(a == CLICK, F.lit(CLICK))
            .when((a == BOUNCE) & (t == HARD), F.lit(HARD_BOUNCE)).when(a == BOUNCE, F.lit(BOUNCE)))
    return (activity.select(F.col(by), kind.alias("kind"), F.col("email_id"))
            .where(F.col("kind").isNotNull())
            .groupBy(by, "kind", "email_id").agg(F.count(F.lit(1)).alias("rows")))


def _people(kind: str):
    return F.count(F.when(F.col("kind") == kind, F.col("email_id")))


def step_people(actions: DataFrame, by: str = "campaign_id") -> DataFrame:
    """Distinct people per group and step, from one row per (group, step, person)."""
    return actions.groupBy(by, "kind").agg(F.count("email_id").alias("people"))


def people_of(kind: str):
    """A group's people of one step, from ``step_people``; NULL when the step never occurs."""
    return F.max(F.when(F.col("kind") == kind, F.col("people")))


def funnel_counts(actions: DataFrame, by: str = "campaign_id") -> DataFrame:
    """Per group with an open row: opens, clicks, hard_bounces and click_to_open."""
    zero = F.lit(0).cast("bigint")
    return (step_people(actions, by).groupBy(by)
            .agg(people_of(OPEN).alias("opens"),
                 F.coalesce(people_of(CLICK), zero).alias("clicks"),
                 F.coalesce(people_of(HARD_BOUNCE), zero).alias("hard_bounces"))
            .where(F.col("opens").isNotNull())
            .select(by, "opens", "clicks", "hard_bounces",
                    ratio("clicks", "opens").alias("click_to_open")))


def campaign_funnel(activity: DataFrame) -> DataFrame:
    """Distinct openers, clickers and hard bouncers per campaign, for campaigns with an open.

    A campaign with clicks but no open row is absent; unknown campaigns stay.
    Clickers need not be openers, so click_to_open can exceed 1.
    """
    return funnel_counts(distinct_actions(activity))


def active_campaign_funnel(activity: DataFrame, since) -> DataFrame:
    """The campaign funnel over the whole history of people active after ``since``.

    The cohort filter is applied after the distinct step, on one row per
    (campaign, step, person) instead of on raw activity.
    """
    actions = distinct_actions(activity).join(active_cohort(activity, since), "email_id", "left_semi")
    return funnel_counts(actions)


def unique_actors(activity: DataFrame) -> DataFrame:
    """Long table ``(campaign_id, kind, people)`` of distinct people per funnel step."""
    return step_people(distinct_actions(activity))


def funnel_cohort_comparison(activity: DataFrame, since) -> DataFrame:
    """Each campaign's funnel over everyone beside its funnel over the active cohort."""
    actions = distinct_actions(activity).where(F.col("kind") != HARD_BOUNCE)
    cohort = active_cohort(activity, since).withColumn("_active", F.lit(True))
    flagged = actions.join(cohort, "email_id", "left")

    def active_people(kind):
        return F.count(F.when((F.col("kind") == kind) & F.col("_active"), F.col("email_id")))

    return (flagged.groupBy("campaign_id")
            .agg(F.max((F.col("kind") == OPEN).cast("int")).alias("_has_open"),
                 _people(OPEN).alias("opens"),
                 _people(CLICK).alias("clicks"),
                 active_people(OPEN).alias("active_opens"),
                 active_people(CLICK).alias("active_clicks"))
            .where(F.col("_has_open") == 1)
            .select("campaign_id", "opens", "clicks",
                    ratio("clicks", "opens").alias("click_to_open"),
                    "active_opens", "active_clicks",
                    ratio("active_clicks", "active_opens").alias("active_click_to_open")))


def bounce_events(activity: DataFrame) -> DataFrame:
    """Bounce rows of any type per campaign, repeated rows counted each time."""
    return (activity.where(F.col("action") == BOUNCE)
            .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("bounces")))


def bounces_vs_click_rate(campaigns: DataFrame, activity: DataFrame) -> DataFrame:
    """Each known campaign's reported click rate beside its bounce rows, both zero-filled."""
    known = campaigns.dropDuplicates(["id"]).select("id", "report_summary_click_rate")
    bounces = bounce_events(activity).withColumnRenamed("campaign_id", "id")
    return (known.join(bounces, "id", "left")
            .select("id",
                    F.coalesce(F.col("report_summary_click_rate"), F.lit(0.0)).alias("click_rate"),
                    F.coalesce(F.col("bounces"), F.lit(0)).cast("bigint").alias("bounces")))


def approx_people(values, lg_config_k: int = 14):
    """Estimated distinct non-NULL values with a DataSketches HLL sketch; 0 when there are none.

    ``lg_config_k=14`` gives a relative standard error near 0.8%.  Partial
    sketches stay small while a group has few values, so the map-side partial
    aggregate shuffles little even with many groups per task.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_config_k)), F.lit(0)).cast("bigint")


def campaign_funnel_approx(activity: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """The campaign funnel with approximate distinct counts, in one pass.

    No distinct triples are shuffled: each task merges HLL sketches per
    campaign.  The set of campaigns is exact.
    """
    kind = action_kind()
    return (activity.groupBy("campaign_id")
            .agg(F.max((F.col("action") == OPEN).cast("int")).alias("_has_open"),
                 approx_people(F.when(kind == OPEN, F.col("email_id")), lg_config_k).alias("opens"),
                 approx_people(F.when(kind == CLICK, F.col("email_id")), lg_config_k).alias("clicks"),
                 approx_people(F.when(kind == HARD_BOUNCE, F.col("email_id")), lg_config_k).alias("hard_bounces"))
            .where(F.col("_has_open") == 1)
            .select("campaign_id", "opens", "clicks", "hard_bounces",
                    ratio("clicks", "opens").alias("click_to_open")))


def list_funnel(activity: DataFrame) -> DataFrame:
    """Funnel per mailing list, with the number of distinct campaigns of the list.

    A person counts once per list however many of its campaigns they acted on.
    """
    steps = funnel_counts(distinct_actions(activity, by="list_id"), by="list_id")
    campaigns = (activity.select("list_id", "campaign_id").distinct()
                 .groupBy("list_id").agg(F.count("campaign_id").alias("campaigns")))
    return (steps.join(campaigns, "list_id", "left")
            .select("list_id", F.coalesce("campaigns", F.lit(0)).alias("campaigns"),
                    "opens", "clicks", "hard_bounces", "click_to_open"))


def list_reach_approx(activity: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct people reached, openers and clickers per list, in one pass."""
    email = F.col("email_id")
    return (activity.groupBy("list_id")
            .agg(approx_people(email, lg_config_k).alias("people"),
                 approx_people(F.when(F.col("action") == OPEN, email), lg_config_k).alias("openers"),
                 approx_people(F.when(F.col("action") == CLICK, email), lg_config_k).alias("clickers")))


def report_reconciliation(campaigns: DataFrame, activity: DataFrame) -> DataFrame:
    """The provider's reported figures beside what the activity table shows, per known campaign.

    ``openers`` and ``clickers`` are distinct people in activity;
    ``open_gap`` is reported unique opens minus openers; ``activity_click_rate``
    is clickers per email sent (NULL when nothing was sent) and
    ``click_rate_gap`` the reported unique click rate minus it.  Large gaps
    point at missing or late activity, or at a report computed differently.
    """
    counts = (distinct_actions(activity).where(F.col("kind").isin(OPEN, CLICK))
              .groupBy(F.col("campaign_id").alias("id"))
              .agg(_people(OPEN).alias("openers"), _people(CLICK).alias("clickers")))
    known = campaigns.dropDuplicates(["id"]).select(
        "id", "emails_sent", F.col("report_summary_unique_opens").alias("reported_unique_opens"),
        F.col("report_summary_click_rate").alias("reported_click_rate"))
    zero = F.lit(0).cast("bigint")
    joined = known.join(counts, "id", "left").select(
        "id", "emails_sent", "reported_unique_opens", F.coalesce("openers", zero).alias("openers"),
        "reported_click_rate", F.coalesce("clickers", zero).alias("clickers"))
    activity_rate = ratio("clickers", F.nullif(F.col("emails_sent"), F.lit(0)))
    return joined.select(
        "id", "emails_sent", "reported_unique_opens", "openers",
        (F.col("reported_unique_opens") - F.col("openers")).alias("open_gap"),
        "reported_click_rate", "clickers", activity_rate.alias("activity_click_rate"),
        (F.col("reported_click_rate") - activity_rate).alias("click_rate_gap"))


# DuckDB statements over the raw tables stating what the funnel reports return,
# written in the unfused shape: one aggregate per step joined back together.
CAMPAIGN_FUNNEL_SQL = """
WITH o AS (SELECT campaign_id, count(DISTINCT email_id) AS n FROM email_activity
           WHERE action = 'open' GROUP BY campaign_id),
     c AS (SELECT campaign_id, count(DISTINCT email_id) AS n FROM email_activity
           WHERE action = 'click' GROUP BY campaign_id),
     b AS (SELECT campaign_id, count(DISTINCT email_id) AS n FROM email_activity
           WHERE action = 'bounce' AND type = 'hard' GROUP BY campaign_id)
SELECT o.campaign_id, o.n AS opens, coalesce(c.n, 0) AS clicks, coalesce(b.n, 0) AS hard_bounces,
       CAST(coalesce(c.n, 0) AS DOUBLE) / nullif(o.n, 0) AS click_to_open
FROM o LEFT JOIN c USING (campaign_id) LEFT JOIN b USING (campaign_id)
"""

ACTIVE_CAMPAIGN_FUNNEL_SQL = """
WITH act AS (SELECT * FROM email_activity
             WHERE email_id IN (SELECT email_id FROM email_activity
                                WHERE "timestamp" > TIMESTAMP '2016-10-01 00:00:00')),
     o AS (SELECT campaign_id, count(DISTINCT email_id) AS n FROM act
           WHERE action = 'open' GROUP BY campaign_id),
     c AS (SELECT campaign_id, count(DISTINCT email_id) AS n FROM act
           WHERE action = 'click' GROUP BY campaign_id),
     b AS (SELECT campaign_id, count(DISTINCT email_id) AS n FROM act
           WHERE action = 'bounce' AND type = 'hard' GROUP BY campaign_id)
SELECT o.campaign_id, o.n AS opens, coalesce(c.n, 0) AS clicks, coalesce(b.n, 0) AS hard_bounces,
       CAST(coalesce(c.n, 0) AS DOUBLE) / nullif(o.n, 0) AS click_to_open
FROM o LEFT JOIN c USING (campaign_id) LEFT JOIN b USING (campaign_id)
"""

UNIQUE_ACTORS_SQL = """
SELECT campaign_id, 'open' AS kind, count(DISTINCT email_id) AS people
FROM email_activity WHERE action = 'open' GROUP BY campaign_id
UNION ALL
SELECT campaign_id, 'click', count(DISTINCT email_id)
FROM email_activity WHERE action = 'click' GROUP BY campaign_id
UNION ALL
SELECT campaign_id, 'hard_bounce', count(DISTINCT email_id)
FROM email_activity WHERE action = 'bounce' AND type = 'hard' GROUP BY campaign_id
"""

FUNNEL_COHORT_COMPARISON_SQL = """
WITH cohort AS (SELECT DISTINCT email_id FROM email_activity
                WHERE "timestamp" > TIMESTAMP '2016-10-01 00:00:00' AND email_id IS NOT NULL),
     t AS (SELECT campaign_id,
                  count(DISTINCT email_id) FILTER (WHERE action = 'open') AS opens,
                  count(DISTINCT email_id) FILTER (WHERE action = 'click') AS clicks,
                  count(DISTINCT email_id) FILTER (WHERE action = 'open'
                        AND email_id IN (SELECT email_id FROM cohort)) AS active_opens,
                  count(DISTINCT email_id) FILTER (WHERE action = 'click'
                        AND email_id IN (SELECT email_id FROM cohort)) AS active_clicks,
                  count(*) FILTER (WHERE action = 'open') AS open_rows
           FROM email_activity GROUP BY campaign_id)
SELECT campaign_id, opens, clicks, CAST(clicks AS DOUBLE) / nullif(opens, 0) AS click_to_open,
       active_opens, active_clicks,
       CAST(active_clicks AS DOUBLE) / nullif(active_opens, 0) AS active_click_to_open
FROM t WHERE open_rows > 0
"""

BOUNCE_EVENTS_SQL = """
SELECT campaign_id, count(*) AS bounces FROM email_activity
WHERE action = 'bounce' GROUP BY campaign_id
"""

BOUNCES_VS_CLICK_RATE_SQL = """
WITH camp AS (SELECT DISTINCT id, report_summary_click_rate FROM email_campaigns),
     b AS (SELECT campaign_id, count(*) AS n FROM email_activity
           WHERE action = 'bounce' GROUP BY campaign_id)
SELECT id, coalesce(report_summary_click_rate, 0.0) AS click_rate, coalesce(b.n, 0) AS bounces
FROM camp LEFT JOIN b ON camp.id = b.campaign_id
"""

LIST_FUNNEL_SQL = """
SELECT list_id,
       count(DISTINCT campaign_id) AS campaigns,
       count(DISTINCT email_id) FILTER (WHERE action = 'open') AS opens,
       count(DISTINCT email_id) FILTER (WHERE action = 'click') AS clicks,
       count(DISTINCT email_id) FILTER (WHERE action = 'bounce' AND type = 'hard') AS hard_bounces,
       CAST(count(DISTINCT email_id) FILTER (WHERE action = 'click') AS DOUBLE)
         / nullif(count(DISTINCT email_id) FILTER (WHERE action = 'open'), 0) AS click_to_open
FROM email_activity
GROUP BY list_id
HAVING count(*) FILTER (WHERE action = 'open') > 0
"""

REPORT_RECONCILIATION_SQL = """
WITH camp AS (SELECT DISTINCT id, emails_sent, report_summary_unique_opens, report_summary_click_rate
              FROM email_campaigns),
     a AS (SELECT campaign_id,
                  count(DISTINCT email_id) FILTER (WHERE action = 'open') AS openers,
                  count(DISTINCT email_id) FILTER (WHERE action = 'click') AS clickers
           FROM email_activity GROUP BY campaign_id)
SELECT id, emails_sent, report_summary_unique_opens AS reported_unique_opens,
       coalesce(openers, 0) AS openers,
       report_summary_unique_opens - coalesce(openers, 0) AS open_gap,
       report_summary_click_rate AS reported_click_rate, coalesce(clickers, 0) AS clickers,
       CAST(coalesce(clickers, 0) AS DOUBLE) / nullif(emails_sent, 0) AS activity_click_rate,
       report_summary_click_rate - CAST(coalesce(clickers, 0) AS DOUBLE) / nullif(emails_sent, 0)
         AS click_rate_gap
FROM camp LEFT JOIN a ON a.campaign_id = camp.id
"""
