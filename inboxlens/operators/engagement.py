"""Per-campaign engagement: who counts as engaged relative to a send month.

A person is engaged for a campaign when the campaign has a send time and the
person has a click, on any campaign, in a calendar month with
``send month index - click month index < months``.  There is no lower bound, so
clicks after the send qualify too.

Comparing every campaign with every click would be a nested-loop join.  Because
the condition is one-sided, a person has *some* qualifying click exactly when
their *latest* click month qualifies.  So each person is reduced to the month
index of their latest click, and the test becomes an equi join on ``email_id``
followed by a filter.  That table grows with the audience and is never forced
into a broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from inboxlens.functions.dates import index_month, index_year, month_index, month_of, year_of
from inboxlens.functions.metrics import BOUNCE, CLICK, HARD_BOUNCE, OPEN, ratio
from inboxlens.operators.funnel import action_rows, distinct_actions, people_of, step_people
from inboxlens.schemas import ACTIVITY_SCHEMA
from inboxlens.session import checkpoint_root, written

ENGAGEMENT_MONTHS = 4
#: Parts into which a campaign's people are dealt where they meet its send time.
SALTS = 32


def known_campaigns(campaigns: DataFrame) -> DataFrame:
    """One row per campaign id; repeated ids are identical copies of one campaign."""
    return campaigns.dropDuplicates(["id"])


def campaign_sends(campaigns: DataFrame) -> DataFrame:
    """``(campaign_id, send_index)`` for every known campaign; NULL index when unsent."""
    return known_campaigns(campaigns).select(F.col("id").alias("campaign_id"),
                                             month_index("send_time").alias("send_index"))


def last_click_months(activity: DataFrame) -> DataFrame:
    """Per person with a dated click: ``last_index`` (month index of the latest click) and ``clicks``."""
    return (activity.where((F.col("action") == CLICK) & F.col("email_id").isNotNull()
                           & F.col("timestamp").isNotNull())
            .groupBy("email_id")
            .agg(F.max(month_index("timestamp")).alias("last_index"),
                 F.count(F.lit(1)).alias("clicks")))


def person_last_click_month(activity: DataFrame) -> DataFrame:
    """Each person's latest calendar month with a click, and their number of click rows."""
    return last_click_months(activity).select(
        "email_id",
        index_year("last_index").alias("last_click_year"),
        index_month("last_index").alias("last_click_month"),
        F.col("last_index").alias("month_index"),
        "clicks")


def is_engaged(months: int = ENGAGEMENT_MONTHS):
    """Engagement test on joined ``send_index`` and ``last_index`` columns."""
    return (F.col("send_index") - F.col("last_index")) < F.lit(months)


def campaign_activity(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Activity rows of known campaigns with the campaign's send time and target list attached.

    The campaigns are written first, which lets Spark split the rows of a hot campaign.
    """
    known = written(known_campaigns(campaigns).select(F.col("id").alias("campaign_id"), "send_time",
                                                      "recipients_list_id"))
    return activity.join(known, "campaign_id", "inner").select(*ACTIVITY_SCHEMA.names, "send_time",
                                                              "recipients_list_id")


def engaged_activity(activity: DataFrame, campaigns: DataFrame, months: int = ENGAGEMENT_MONTHS) -> DataFrame:
    """Activity rows on known campaigns by people engaged for that campaign."""
    sends = written(campaign_sends(campaigns).where(F.col("send_index").isNotNull()))
    last = written(last_click_months(activity).select("email_id", "last_index"))
    return (activity.join(sends, "campaign_id", "inner").join(last, "email_id", "inner")
            .where(is_engaged(months)).select(*ACTIVITY_SCHEMA.names))


def engaged_audience_size(activity: DataFrame, campaigns: DataFrame,
                          months: int = ENGAGEMENT_MONTHS) -> DataFrame:
    """Per known sent campaign, the number of people engaged for it, acted on it or not.

    People are reduced to a histogram over their latest click month, which is
    as small as the calendar.  Its suffix sums give, for any threshold month,
    how many people clicked in or after it; each campaign then reads the suffix
    at ``send index - months + 1`` through an equi join.  The calendar spans
    every click month and every threshold, so each threshold finds its row.
    """
    hist = (last_click_months(activity).groupBy(F.col("last_index").alias("idx"))
            .agg(F.count(F.lit(1)).alias("people")))
    sends = (campaign_sends(campaigns).where(F.col("send_index").isNotNull())
             .select(F.col("campaign_id").alias("id"), (F.col("send_index") - months + 1).alias("idx")))
    span = hist.select("idx").unionByName(sends.select("idx"))
    calendar = (span.agg(F.sequence(F.min("idx"), F.max("idx") + 1).alias("idx"))
                .select(F.explode("idx").alias("idx")))
    # One row per month of the span, so this window's single partition stays as small
    # as the calendar.
    suffix = (calendar.join(hist, "idx", "left")
              .select("idx", F.sum(F.coalesce("people", F.lit(0)))
                      .over(Window.orderBy(F.col("idx").desc())
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
                      .alias("engaged_people")))
    return (sends.join(suffix, "idx", "left")
            .select("id", F.coalesce("engaged_people", F.lit(0)).cast("bigint").alias("engaged_people")))


def campaign_people(activity: DataFrame, campaigns: DataFrame, months: int = ENGAGEMENT_MONTHS) -> DataFrame:
    """Per known campaign with any funnel or bounce row: distinct people per step, overall and engaged.

    Columns: campaign_id, has_open, has_click, opens, clicks, hard_bounces,
    bounce_rows, engaged_opens, engaged_clicks.  Counts are 0 where nobody
    qualifies.  Bounce rows of every type ride along as row counts of the
    distinct (campaign, step, person) aggregation, so one scan of activity
    feeds all of them.
    """
    engaged = F.coalesce(is_engaged(months), F.lit(False))

    def count_step(kind, only_engaged=False):
        cond = F.col("kind") == kind
        if only_engaged:
            cond = cond & engaged
        return F.coalesce(F.sum(F.when(cond, F.col("people"))), F.lit(0))

    return (_counts_by_last_click(action_rows(activity), activity)
            .join(campaign_sends(campaigns), "campaign_id", "inner")
            .groupBy("campaign_id")
            .agg(F.max((F.col("kind") == OPEN).cast("int")).cast("boolean").alias("has_open"),
                 F.max((F.col("kind") == CLICK).cast("int")).cast("boolean").alias("has_click"),
                 count_step(OPEN).alias("opens"),
                 count_step(CLICK).alias("clicks"),
                 count_step(HARD_BOUNCE).alias("hard_bounces"),
                 F.sum(F.when(F.col("kind").isin(HARD_BOUNCE, BOUNCE), F.col("rows"))).alias("bounce_rows"),
                 count_step(OPEN, True).alias("engaged_opens"),
                 count_step(CLICK, True).alias("engaged_clicks")))


def _counts_by_last_click(steps: DataFrame, activity: DataFrame) -> DataFrame:
    """People and rows per (campaign, step, month of the person's last click).

    ``steps`` has one row per (campaign, step, person).  A campaign keeps one row per
    step and calendar month, so joining the campaigns afterwards has no hot key.
    """
    last = last_click_months(activity).select("email_id", "last_index")
    rows = F.col("rows") if "rows" in steps.columns else F.lit(1)
    return (steps.join(last, "email_id", "left").groupBy("campaign_id", "kind", "last_index")
            .agg(F.count("email_id").alias("people"), F.sum(rows).alias("rows")))


def response_latency(activity: DataFrame, campaigns: DataFrame, late_hours: float = 24 * 30,
                     accuracy: int = 10000) -> DataFrame:
    """How long after the send people first open and first click each known sent campaign.

    Per (campaign, action) for opens and clicks: ``people`` with a dated action,
    approximate median and 90th percentile of the hours from the send to each
    person's first such action (negative when it came before the send time),
    and ``late_people`` whose first action came more than ``late_hours`` after.
    First actions are found per (campaign, action, person), so each campaign's
    percentile sketch only sees one value per person.
    """
    sends = (known_campaigns(campaigns).where(F.col("send_time").isNotNull())
             .select(F.col("id").alias("campaign_id"), "send_time"))
    first = (activity.where(F.col("action").isin(OPEN, CLICK) & F.col("email_id").isNotNull()
                            & F.col("timestamp").isNotNull())
             .groupBy("campaign_id", "action", "email_id").agg(F.min("timestamp").alias("first_at")))
    # The salt spreads a hot campaign over tasks; its people are then aggregated before they meet.
    salted = first.withColumn("salt", F.expr(f"pmod(xxhash64(email_id), {SALTS})"))
    sends = sends.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    hours = F.expr("cast(cast(cast(first_at - send_time as interval second) as decimal(18, 6)) as double) / 3600")
    timed = salted.join(sends, ["campaign_id", "salt"], "inner").select("campaign_id", "action", hours.alias("hours"))
    return (timed.groupBy(F.col("campaign_id").alias("id"), "action")
            .agg(F.count(F.lit(1)).alias("people"),
                 F.percentile_approx("hours", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("_p"),
                 F.count_if(F.col("hours") > late_hours).alias("late_people"))
            .select("id", "action", "people", F.col("_p")[0].alias("median_hours"),
                    F.col("_p")[1].alias("p90_hours"), "late_people"))


def known_campaign_reach(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct clickers and openers per known campaign; NULL where the action never occurs."""
    reach = (step_people(distinct_actions(activity)).where(F.col("kind").isin(OPEN, CLICK))
             .groupBy(F.col("campaign_id").alias("id"))
             .agg(people_of(CLICK).alias("clicks"), people_of(OPEN).alias("opens")))
    return reach.join(known_campaigns(campaigns).select("id"), "id").select("id", "clicks", "opens")


def reach_counts(steps: DataFrame, last: DataFrame) -> DataFrame:
    """People per (campaign, click or open, month of their last click), from one row per (campaign, step, person)."""
    return (steps.join(last, "email_id", "inner").groupBy("campaign_id", "kind", "last_index")
            .agg(F.count(F.lit(1)).alias("people")))


def _sent_reach(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``reach_counts`` of sent known campaigns, with the month of the send."""
    steps = distinct_actions(activity).where(F.col("kind").isin(OPEN, CLICK) & F.col("email_id").isNotNull())
    counts = reach_counts(steps, last_click_months(activity).select("email_id", "last_index"))
    return counts.join(campaign_sends(campaigns).where(F.col("send_index").isNotNull()), "campaign_id", "inner")


def engaged_totals(reach: DataFrame, months: int) -> DataFrame:
    """Engaged clickers and openers per campaign from counts that have ``send_index``; NULL where there are none."""
    return (reach.where(is_engaged(months)).groupBy(F.col("campaign_id").alias("id"))
            .agg(F.sum(F.when(F.col("kind") == CLICK, F.col("people"))).alias("clicks"),
                 F.sum(F.when(F.col("kind") == OPEN, F.col("people"))).alias("opens")))


def engaged_campaign_reach(activity: DataFrame, campaigns: DataFrame,
                           months: int = ENGAGEMENT_MONTHS) -> DataFrame:
    """Distinct engaged clickers and openers per known campaign; NULL where there are none."""
    return engaged_totals(_sent_reach(activity, campaigns), months)


def engaged_reach_sweep(activity: DataFrame, campaigns: DataFrame, max_months: int = 12) -> DataFrame:
    """Engaged reach per known campaign for every window from 1 to ``max_months`` months.

    Each (campaign, person) pair is engaged from window ``send - last + 1`` on, so
    the pairs are counted once by that first window and the per-window totals
    are running sums over a per-campaign array of at most ``max_months`` entries.
    """
    first_window = F.greatest(F.col("send_index") - F.col("last_index") + 1, F.lit(1))
    per_window = (_sent_reach(activity, campaigns)
                  .select("campaign_id", "kind", "people", first_window.alias("w"))
                  .where(F.col("w") <= max_months)
                  .groupBy("campaign_id", "w")
                  .agg(F.sum(F.when(F.col("kind") == CLICK, F.col("people")).otherwise(0)).alias("c"),
                       F.sum(F.when(F.col("kind") == OPEN, F.col("people")).otherwise(0)).alias("o")))
    hist = per_window.groupBy("campaign_id").agg(F.collect_list(F.struct("w", "c", "o")).alias("h"))

    def running(field):
        return lambda m: F.aggregate(F.filter("h", lambda x: x["w"] <= m), F.lit(0).cast("bigint"),
                                     lambda acc, x: acc + x[field])

    windows = F.transform(F.sequence(F.lit(1), F.lit(max_months)),
                          lambda m: F.struct(m.alias("months"), running("c")(m).alias("clicks"),
                                             running("o")(m).alias("opens")))
    return (hist.select(F.col("campaign_id").alias("id"), F.explode(windows).alias("r"))
            .select("id", F.col("r.months").cast("int").alias("months"),
                    F.nullif(F.col("r.clicks"), F.lit(0)).alias("clicks"),
                    F.nullif(F.col("r.opens"), F.lit(0)).alias("opens"))
            .where(F.col("clicks").isNotNull() | F.col("opens").isNotNull()))


def engagement_gap(activity: DataFrame, campaigns: DataFrame, months: int = ENGAGEMENT_MONTHS) -> DataFrame:
    """Overall click-to-open minus engaged click-to-open per known campaign.

    A count is missing when its rows do not exist (no click row, or nobody
    engaged); the gap is NULL when any count is missing or a denominator is 0.
    """
    counts = campaign_people(activity, campaigns, months).where(F.col("has_click") | F.col("has_open"))
    clicks = F.when(F.col("has_click"), F.col("clicks"))
    opens = F.when(F.col("has_open"), F.col("opens"))
    e_clicks = F.nullif(F.col("engaged_clicks"), F.lit(0))
    e_opens = F.nullif(F.col("engaged_opens"), F.lit(0))
    return counts.select(F.col("campaign_id").alias("id"),
                         (ratio(clicks, opens) - ratio(e_clicks, e_opens)).alias("gap"))


def campaign_scorecard(activity: DataFrame, campaigns: DataFrame, months: int = ENGAGEMENT_MONTHS) -> DataFrame:
    """One row per known campaign: reach, bounces, engaged reach, gap and the reported rate."""
    known = known_campaigns(campaigns).select("id", F.col("report_summary_click_rate").alias("report_click_rate"))
    people = campaign_people(activity, campaigns, months).withColumnRenamed("campaign_id", "id")
    zero = F.lit(0).cast("bigint")
    counts = ["opens", "clicks", "hard_bounces", "bounce_rows", "engaged_opens", "engaged_clicks"]
    joined = known.join(people, "id", "left")
    filled = joined.select("id", *[F.coalesce(F.col(c), zero).alias(c) for c in counts], "report_click_rate")

    def positive(c):
        return F.nullif(F.col(c), F.lit(0))

    gap = ratio(positive("clicks"), positive("opens")) - ratio(positive("engaged_clicks"),
                                                               positive("engaged_opens"))
    return filled.select("id", *counts, gap.alias("gap"), "report_click_rate")


def campaign_cadence(activity: DataFrame, campaigns: DataFrame, months: int = ENGAGEMENT_MONTHS) -> DataFrame:
    """Per target list and send month: campaigns sent and engaged clickers per campaign.

    Relates how often a list is mailed to how many engaged people click each
    mailing.  Every sent known campaign counts, with 0 engaged clickers when
    nobody engaged clicked it; a NULL list is its own group.  The heavy part is
    the per-campaign engaged reach; the grouping afterwards runs over one row
    per campaign.
    """
    sends = (known_campaigns(campaigns).where(F.col("send_time").isNotNull())
             .select("id", F.col("recipients_list_id").alias("list_id"),
                     year_of("send_time").alias("year"), month_of("send_time").alias("month")))
    reach = engaged_campaign_reach(activity, campaigns, months).select("id", "clicks")
    engaged = F.coalesce(F.col("clicks"), F.lit(0).cast("bigint"))
    return (sends.join(reach, "id", "left")
            .groupBy("list_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("campaigns"),
                 F.sum(engaged).alias("engaged_clickers"),
                 F.avg(engaged).alias("mean_engaged_clickers")))


def histogram_range(lo, hi) -> tuple[float, float]:
    """Histogram bounds for observed minimum and maximum: widened by 0.5 when equal, 0 to 1 when empty."""
    if lo is None or hi is None:
        return 0.0, 1.0
    if lo == hi:
        return float(lo) - 0.5, float(hi) + 0.5
    return float(lo), float(hi)


def gap_histogram(gaps: DataFrame, bins: int = 10, value: str = "gap") -> DataFrame:
    """Equal-width histogram of the non-NULL values from their minimum to their maximum.

    Bin ``i`` covers ``[lower, upper)``; the last bin also holds the maximum.
    Equal bounds widen to value +/- 0.5 and no values give the range 0 to 1.
    Every bin appears, with count 0 when empty.  The values (one per campaign)
    are checkpointed so the plan that produces them runs once; the bounds are
    two numbers read back to the driver, and values are binned in place so only
    per-bin counts are shuffled.
    """
    spark = gaps.sparkSession
    checkpoint_root(spark)
    values = (gaps.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
              .checkpoint(eager=True))
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = histogram_range(bounds["lo"], bounds["hi"])
    step = (hi - lo) / bins
    edges = [lo + i * step for i in range(bins)] + [hi]
    edge = F.array(*[F.lit(e) for e in edges])
    scaled = (F.col("v") - F.lit(lo)) * F.lit(bins / (hi - lo))
    first = F.least(F.greatest(F.floor(scaled).cast("int"), F.lit(0)), F.lit(bins - 1))
    # Floating-point rounding can put a value next to its bin; move it across the exact edge.
    lowered = F.when(F.col("v") < F.element_at(edge, F.col("b") + 1), F.col("b") - 1).otherwise(F.col("b"))
    raised = F.when((F.col("v") >= F.element_at(edge, F.col("b") + 2)) & (F.col("b") < bins - 1),
                    F.col("b") + 1).otherwise(F.col("b"))
    counts = (values.select("v", first.alias("b")).select("v", lowered.alias("b")).select(raised.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    frame = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(bins)],
                                  "bin int, lower double, upper double")
    return (frame.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def gap_quantiles_approx(gaps: DataFrame, probabilities=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9),
                         accuracy: int = 10000, value: str = "gap") -> DataFrame:
    """Approximate quantiles of the non-NULL values, aiming at the nearest rank to ``q * N``.

    ``percentile_approx`` returns the value at rank ``ceil(p * N)`` up to a rank
    error of ``N / accuracy``; asking for ``p = (round(q * N) - 0.5) / N``
    makes that the nearest rank, which matters when N is small.  The values
    (one per campaign) are checkpointed so their plan runs once; N is a count
    read back to the driver.
    """
    spark = gaps.sparkSession
    probs = [float(p) for p in probabilities]
    checkpoint_root(spark)
    values = (gaps.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
              .checkpoint(eager=True))
    n = values.count()
    if n == 0:
        return spark.createDataFrame([(q, None) for q in probs], "q double, value double")
    targets = [min(n, max(1, math.floor(q * n + 0.5))) for q in probs]
    asked = F.array(*[F.lit((t - 0.5) / n) for t in targets])
    est = values.agg(F.percentile_approx("v", asked, accuracy).alias("p"))
    qs = F.array(*[F.lit(q) for q in probs])
    return (est.select(F.posexplode("p").alias("i", "value"))
            .select(F.element_at(qs, F.col("i") + 1).alias("q"), "value"))


# DuckDB statements over the raw tables stating what the engagement reports return.
# They keep the correlated shape (every campaign against every click) on purpose,
# so they check the latest-click rewrite independently.
_ENGAGED_SUBQUERY = """
EXISTS (SELECT 1 FROM email_activity a1
        WHERE a1.action = 'click' AND a1.email_id = act.email_id AND a1."timestamp" IS NOT NULL
          AND (12 * year(camp.send_time) + month(camp.send_time))
              - (12 * year(a1."timestamp") + month(a1."timestamp")) < {months})
"""

CAMPAIGN_ACTIVITY_SQL = """
SELECT act.action, act.campaign_id, act.email_address, act.email_id, act.list_id, act."timestamp",
       act.type, camp.send_time, camp.recipients_list_id
FROM email_activity act
JOIN (SELECT DISTINCT id, send_time, recipients_list_id FROM email_campaigns) camp
  ON camp.id = act.campaign_id
"""

ENGAGED_ACTIVITY_SQL = """
SELECT act.action, act.campaign_id, act.email_address, act.email_id, act.list_id, act."timestamp",
       act.type
FROM email_activity act
JOIN (SELECT DISTINCT id, send_time FROM email_campaigns) camp ON camp.id = act.campaign_id
WHERE act.email_id IS NOT NULL AND camp.send_time IS NOT NULL AND """ + _ENGAGED_SUBQUERY.format(months=4)

ENGAGED_AUDIENCE_SIZE_SQL = """
WITH camp AS (SELECT DISTINCT id, send_time FROM email_campaigns WHERE send_time IS NOT NULL),
     clicks AS (SELECT DISTINCT email_id, 12 * year("timestamp") + month("timestamp") AS idx
                FROM email_activity
                WHERE action = 'click' AND email_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT camp.id, count(DISTINCT clicks.email_id) AS engaged_people
FROM camp LEFT JOIN clicks
  ON (12 * year(camp.send_time) + month(camp.send_time)) - clicks.idx < 4
GROUP BY camp.id
"""

# Clickers and openers of each known campaign, all of them and the engaged ones.
KNOWN_CAMPAIGN_REACH_SQL = """
SELECT campaign_id AS id,
       CASE WHEN bool_or(action = 'click') THEN count(DISTINCT email_id) FILTER (action = 'click') END AS clicks,
       CASE WHEN bool_or(action = 'open') THEN count(DISTINCT email_id) FILTER (action = 'open') END AS opens
FROM email_activity
WHERE action IN ('click', 'open') AND campaign_id IN (SELECT id FROM email_campaigns)
GROUP BY campaign_id
"""

ENGAGED_CAMPAIGN_REACH_SQL = """
WITH camp AS (SELECT DISTINCT id, send_time FROM email_campaigns WHERE send_time IS NOT NULL)
SELECT camp.id,
       nullif(count(DISTINCT act.email_id) FILTER (act.action = 'click'), 0) AS clicks,
       nullif(count(DISTINCT act.email_id) FILTER (act.action = 'open'), 0) AS opens
FROM camp, email_activity act
WHERE act.campaign_id = camp.id AND act.action IN ('click', 'open') AND """ + _ENGAGED_SUBQUERY.format(months=4) + """
GROUP BY camp.id
"""

ENGAGEMENT_GAP_SQL = "WITH everyone AS (" + KNOWN_CAMPAIGN_REACH_SQL + "), engaged AS (" + ENGAGED_CAMPAIGN_REACH_SQL + """)
SELECT everyone.id, CAST(everyone.clicks AS DOUBLE) / nullif(everyone.opens, 0)
                    - CAST(engaged.clicks AS DOUBLE) / engaged.opens AS gap
FROM everyone LEFT JOIN engaged USING (id)
"""

PERSON_LAST_CLICK_MONTH_SQL = """
SELECT email_id,
       CAST(year(max("timestamp")) AS INTEGER) AS last_click_year,
       CAST(month(max("timestamp")) AS INTEGER) AS last_click_month,
       CAST(12 * year(max("timestamp")) + month(max("timestamp")) AS INTEGER) AS month_index,
       count(*) AS clicks
FROM email_activity
WHERE action = 'click' AND email_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY email_id
"""

CAMPAIGN_SCORECARD_SQL = """
WITH camp AS (SELECT DISTINCT id, send_time, report_summary_click_rate FROM email_campaigns),
     pc AS (SELECT email_id, max(12 * year("timestamp") + month("timestamp")) AS last_idx
            FROM email_activity
            WHERE action = 'click' AND email_id IS NOT NULL AND "timestamp" IS NOT NULL
            GROUP BY email_id),
     a AS (SELECT act.campaign_id, act.action, act.type, act.email_id,
                  (camp.send_time IS NOT NULL AND
                   (12 * year(camp.send_time) + month(camp.send_time)) - pc.last_idx < 4) AS engaged
           FROM email_activity act JOIN camp ON camp.id = act.campaign_id
           LEFT JOIN pc ON pc.email_id = act.email_id),
     s AS (SELECT campaign_id,
                  count(DISTINCT email_id) FILTER (WHERE action = 'open') AS opens,
                  count(DISTINCT email_id) FILTER (WHERE action = 'click') AS clicks,
                  count(DISTINCT email_id) FILTER (WHERE action = 'bounce' AND type = 'hard') AS hard_bounces,
                  count(*) FILTER (WHERE action = 'bounce') AS bounce_rows,
                  count(DISTINCT email_id) FILTER (WHERE action = 'open' AND engaged) AS engaged_opens,
                  count(DISTINCT email_id) FILTER (WHERE action = 'click' AND engaged) AS engaged_clicks
           FROM a GROUP BY campaign_id)
SELECT camp.id, coalesce(opens, 0) AS opens, coalesce(clicks, 0) AS clicks,
       coalesce(hard_bounces, 0) AS hard_bounces, coalesce(bounce_rows, 0) AS bounce_rows,
       coalesce(engaged_opens, 0) AS engaged_opens, coalesce(engaged_clicks, 0) AS engaged_clicks,
       CAST(nullif(clicks, 0) AS DOUBLE) / nullif(opens, 0)
         - CAST(nullif(engaged_clicks, 0) AS DOUBLE) / nullif(engaged_opens, 0) AS gap,
       report_summary_click_rate AS report_click_rate
FROM camp LEFT JOIN s ON s.campaign_id = camp.id
"""

CAMPAIGN_CADENCE_SQL = (
    """WITH sends AS (SELECT DISTINCT id, recipients_list_id, send_time FROM email_campaigns
                   WHERE send_time IS NOT NULL),
     ec AS (SELECT id, clicks AS n FROM (""" + ENGAGED_CAMPAIGN_REACH_SQL + """))
SELECT sends.recipients_list_id AS list_id,
       CAST(year(sends.send_time) AS INTEGER) AS year,
       CAST(month(sends.send_time) AS INTEGER) AS month,
       count(*) AS campaigns,
       sum(coalesce(ec.n, 0)) AS engaged_clickers,
       avg(coalesce(ec.n, 0)) AS mean_engaged_clickers
FROM sends LEFT JOIN ec ON ec.id = sends.id
GROUP BY 1, 2, 3""")
