"""Reports that start from delivered mail, so people who never react are counted too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.dates import index_month, index_year, month_index
from inboxlens.functions.metrics import BOUNCE, CLICK, HARD, OPEN, ratio
from inboxlens.operators.frequency import compare_curves


def delivered_campaign_rates(sends: DataFrame, activity: DataFrame) -> DataFrame:
    """Delivery, open and click rates of each delivered campaign over the people it reached.

    Deliveries and actions are reduced together to one row per campaign and
    person, so no campaign's rows meet in one task and nothing is joined.
    """
    never = F.lit(False)
    reached = sends.select("campaign_id", "email_id", F.lit(True).alias("got"), never.alias("opened"),
                           never.alias("clicked"), never.alias("bounced"))
    acted = activity.select("campaign_id", "email_id", never.alias("got"), (F.col("action") == OPEN).alias("opened"),
                            (F.col("action") == CLICK).alias("clicked"), (F.col("action") == BOUNCE).alias("bounced"))
    people = (reached.unionByName(acted).groupBy("campaign_id", "email_id")
              .agg(*[F.bool_or(c).alias(c) for c in ("got", "opened", "clicked", "bounced")]))
    known, got, reacted = F.col("email_id").isNotNull(), F.col("got"), F.col("opened") | F.col("clicked")
    counts = people.groupBy("campaign_id").agg(
        F.bool_or("got").alias("sent"),
        F.count_if(known & got).alias("delivered"),
        F.count_if(known & ~got & F.col("bounced")).alias("bounced"),
        F.count_if(known & got & F.col("opened")).alias("opened"),
        F.count_if(known & got & F.col("clicked")).alias("clicked"),
        F.count_if(known & got & ~reacted).alias("silent"),
        F.count_if(known & ~got & reacted).alias("forwarded"))
    return counts.where("sent").drop("sent").select(
        "*", ratio("delivered", F.col("delivered") + F.col("bounced")).alias("delivery_rate"),
        ratio("opened", "delivered").alias("open_rate"), ratio("clicked", "delivered").alias("click_rate"))


def clicks_by_campaigns_received(sends: DataFrame, activity: DataFrame, since) -> DataFrame:
    """Mean clicks of a person-month by the number of campaigns delivered in it, for everyone and the recently active."""
    received = sends.where("delivered_at is not null").select(
        "email_id", month_index("delivered_at").alias("month"), "campaign_id", F.lit(0).alias("click"))
    clicked = activity.where((F.col("action") == CLICK) & F.col("timestamp").isNotNull()).select(
        "email_id", month_index("timestamp").alias("month"), F.lit(None).cast("string").alias("campaign_id"), F.lit(1).alias("click"))
    months = (received.unionByName(clicked).groupBy("email_id", "month", "campaign_id").agg(F.sum("click").alias("clicks"))
              .groupBy("email_id", "month").agg(F.count("campaign_id").alias("campaigns"), F.sum("clicks").alias("clicks")))
    return compare_curves(months.where("campaigns > 0"), activity, since)


def unanswered_campaigns(sends: DataFrame, activity: DataFrame) -> DataFrame:
    """Per recipient, campaigns received in all and since the last open or click."""
    latest = (sends.where("delivered_at is not null").groupBy("email_id", "campaign_id")
              .agg(F.max("delivered_at").alias("delivered_at")))
    responses = (activity.where(F.col("action").isin(OPEN, CLICK)).groupBy(F.col("email_id").alias("person"))
                 .agg(F.max("timestamp").alias("last_response")))
    since = F.col("last_response").isNull() | (F.col("delivered_at") > F.col("last_response"))
    return (latest.join(responses, latest.email_id == responses.person, "left").groupBy("email_id")
            .agg(F.count("campaign_id").alias("received"), F.count(F.when(since, F.col("campaign_id"))).alias("unanswered"),
                 F.max("last_response").alias("last_response"), F.max("delivered_at").alias("last_delivery")))


def provider_bounces(sends: DataFrame, activity: DataFrame, members: DataFrame) -> DataFrame:
    """Mails and bounces by mailbox provider and month.

    A person's providers are the domains of all their addresses.  A mail is one
    campaign to one person; it counts in the months of its deliveries and bounces.
    """
    addresses = (activity.select("email_id", "email_address").unionByName(members.select(F.col("id").alias("email_id"), "email_address"))
                 .where("email_address like '%@%'"))
    domain = F.lower(F.regexp_replace(F.substring_index("email_address", "@", -1), r"(?U)^\s+|\s+$", ""))
    domains = addresses.select(F.col("email_id").alias("person"), domain.alias("domain")).where("domain != ''").distinct()
    bounced = F.col("action") == BOUNCE
    mails = (sends.select("email_id", "campaign_id", month_index("delivered_at").alias("at"), F.lit(False).alias("bounced"), F.lit(False).alias("hard"))
             .unionByName(activity.where(bounced).select("email_id", "campaign_id", month_index("timestamp").alias("at"), F.lit(True).alias("bounced"),
                                                         F.coalesce(F.col("type") == HARD, F.lit(False)).alias("hard")))
             .where("email_id is not null and at is not null").groupBy("email_id", "campaign_id", "at")
             .agg(F.bool_or("bounced").alias("bounced"), F.bool_or("hard").alias("hard"))
             .groupBy("email_id", "at").agg(F.count(F.lit(1)).alias("mails"), F.count_if("bounced").alias("bounced"), F.count_if("hard").alias("hard_bounced")))
    return (mails.join(domains, mails.email_id == domains.person, "left").groupBy("domain", "at")
            .agg(*[F.sum(c).alias(c) for c in ("mails", "bounced", "hard_bounced")])
            .select("domain", index_year("at").alias("year"), index_month("at").alias("month"), "mails", "bounced", "hard_bounced",
                    ratio("bounced", "mails").alias("bounce_rate")))


def mailing_frequency_effect(sends: DataFrame, activity: DataFrame) -> DataFrame:
    """Campaigns clicked for each further campaign received in a month, comparing every person with themselves.

    A regression within persons, per list: each person is reduced to the sums over
    their months, and people with equal sums to one row, so no list's person-months
    meet in one task.  Standard errors allow for a person's months being alike.
    """
    clicked = activity.where(F.col("action") == CLICK).select(F.col("email_id").alias("person"), F.col("campaign_id").alias("campaign")).distinct()
    # Repeats are dropped in the order and place that the join needs, so they take no shuffle or hash table of their own.
    mail = Window.partitionBy("email_id", "campaign_id", "list_id", "at").orderBy("at")
    received = (sends.where("delivered_at is not null").select("list_id", "email_id", "campaign_id", month_index("delivered_at").alias("at"))
                .repartition("email_id", "campaign_id").withColumn("copy", F.row_number().over(mail)).where("copy = 1"))
    months = (received.join(clicked, (F.col("email_id") == F.col("person")) & (F.col("campaign_id") == F.col("campaign")), "left")
              .groupBy("list_id", "email_id", "at").agg(F.count(F.lit(1)).alias("r"), F.count("campaign").alias("c")))
    sums = months.groupBy("list_id", "email_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("r").alias("r"), F.sum("c").alias("c"), F.sum(F.col("r") * F.col("r")).alias("rr"),
        F.sum(F.col("r") * F.col("c")).alias("rc"))
    # Every sum is a key and the join below keeps NULL lists: both uses of ``alike`` are then the same plan, which runs once.
    alike = (sums.groupBy("list_id", "n", "r", "c", "rr", "rc").agg(F.count(F.lit(1)).alias("people"))
             .withColumn("xx", (F.col("n") * F.col("rr") - F.col("r") * F.col("r")) / F.col("n"))
             .withColumn("xy", (F.col("n") * F.col("rc") - F.col("r") * F.col("c")) / F.col("n")))

    def total(value):
        return F.sum(F.col("people") * value)

    xx, xy = F.col("xx"), F.col("xy")
    lists = alike.groupBy(F.col("list_id").alias("list")).agg(
        total(F.col("n")).alias("person_months"), ratio(total(F.col("c")), total(F.col("r"))).alias("click_rate"),
        total(xx).alias("spread"), F.try_divide(total(xy), total(xx)).alias("effect"), total((xx > 0).cast("int")).alias("varied"))
    errors = (alike.join(lists, F.col("list_id").eqNullSafe(F.col("list")))
              .groupBy("list_id", "person_months", "click_rate", "effect", "spread", "varied")
              .agg(F.sqrt(total(F.pow(xy - F.col("effect") * xx, 2))).alias("error")))
    known = F.col("list_id").isNotNull() & (F.col("varied") > 1)
    return errors.select("list_id", "person_months", "click_rate", "effect", F.when(known, F.col("error") / F.col("spread")).alias("std_err"))


# DuckDB statements over the raw tables, one plain subquery per figure.
DELIVERED_CAMPAIGN_RATES_SQL = """
WITH got AS (SELECT DISTINCT campaign_id, email_id FROM email_sends WHERE email_id IS NOT NULL),
did AS (SELECT DISTINCT campaign_id, email_id, action FROM email_activity WHERE email_id IS NOT NULL),
reached AS (SELECT campaign_id, count(*) AS delivered,
       count(*) FILTER (WHERE (campaign_id, email_id) IN (SELECT (campaign_id, email_id) FROM did WHERE action = 'open')) AS opened,
       count(*) FILTER (WHERE (campaign_id, email_id) IN (SELECT (campaign_id, email_id) FROM did WHERE action = 'click')) AS clicked,
       count(*) FILTER (WHERE (campaign_id, email_id) NOT IN
                        (SELECT (campaign_id, email_id) FROM did WHERE action IN ('open', 'click'))) AS silent
FROM got GROUP BY campaign_id),
missed AS (SELECT campaign_id, count(DISTINCT email_id) FILTER (WHERE action = 'bounce') AS bounced,
                  count(DISTINCT email_id) FILTER (WHERE action IN ('open', 'click')) AS forwarded
           FROM did ANTI JOIN got USING (campaign_id, email_id) GROUP BY campaign_id)
SELECT campaign_id, coalesce(delivered, 0), coalesce(bounced, 0), coalesce(opened, 0), coalesce(clicked, 0),
       coalesce(silent, 0), coalesce(forwarded, 0), delivered / (delivered + coalesce(bounced, 0)),
       opened / delivered, clicked / delivered
FROM (SELECT DISTINCT campaign_id FROM email_sends) LEFT JOIN reached USING (campaign_id) LEFT JOIN missed USING (campaign_id)
"""

CLICKS_BY_CAMPAIGNS_RECEIVED_SQL = """
WITH months AS (SELECT email_id, date_trunc('month', delivered_at) AS m, count(DISTINCT campaign_id) AS campaigns
                FROM email_sends WHERE delivered_at IS NOT NULL GROUP BY ALL),
clicks AS (SELECT email_id, date_trunc('month', "timestamp") AS m, count(*) AS c
           FROM email_activity WHERE action = 'click' GROUP BY ALL),
active AS (SELECT DISTINCT email_id FROM email_activity WHERE "timestamp" > TIMESTAMP '2016-09-01 00:00:00' AND email_id IS NOT NULL)
SELECT campaigns, avg(coalesce(c, 0)), count(*), avg(coalesce(c, 0)) FILTER (WHERE email_id IN (FROM active)),
       count(*) FILTER (WHERE email_id IN (FROM active))
FROM months LEFT JOIN clicks USING (email_id, m) GROUP BY campaigns
"""

UNANSWERED_CAMPAIGNS_SQL = """
WITH answers AS (SELECT email_id, max("timestamp") AS last_response FROM email_activity
                 WHERE action IN ('open', 'click') GROUP BY email_id)
SELECT email_id, count(DISTINCT campaign_id),
       count(DISTINCT campaign_id) FILTER (WHERE last_response IS NULL OR delivered_at > last_response),
       any_value(last_response), max(delivered_at)
FROM email_sends LEFT JOIN answers USING (email_id) WHERE delivered_at IS NOT NULL GROUP BY email_id
"""

PROVIDER_BOUNCES_SQL = r"""
WITH known AS (SELECT email_id, email_address AS a FROM email_activity UNION SELECT id, email_address FROM email_lists),
domains AS (SELECT DISTINCT email_id, lower(trim(split_part(a, '@', -1), e' \t\n\r')) AS domain FROM known
            WHERE contains(a, '@') AND trim(split_part(a, '@', -1), e' \t\n\r') <> ''),
bounces AS (SELECT email_id, campaign_id, date_trunc('month', "timestamp") AS m, bool_or(coalesce(type = 'hard', false)) AS hard
            FROM email_activity WHERE action = 'bounce' GROUP BY ALL),
mails AS (SELECT email_id, campaign_id, date_trunc('month', delivered_at) AS m FROM email_sends
          UNION SELECT email_id, campaign_id, m FROM bounces)
SELECT domain, year(m)::INT, month(m)::INT, count(*), count(hard), count(*) FILTER (hard), count(hard) / count(*)
FROM mails LEFT JOIN bounces USING (email_id, campaign_id, m) LEFT JOIN domains USING (email_id)
WHERE email_id IS NOT NULL AND m IS NOT NULL GROUP BY domain, m
"""

MAILING_FREQUENCY_EFFECT_SQL = """
WITH mails AS (SELECT DISTINCT list_id, email_id, campaign_id, date_trunc('month', delivered_at) AS m FROM email_sends WHERE delivered_at IS NOT NULL),
clicks AS (SELECT DISTINCT email_id, campaign_id, 1 AS hit FROM email_activity WHERE action = 'click'),
months AS (SELECT list_id, email_id, m, count(*) AS r, count(hit) AS c FROM mails LEFT JOIN clicks USING (email_id, campaign_id) GROUP BY ALL),
apart AS (SELECT *, r - avg(r) OVER w AS x, c - avg(c) OVER w AS y FROM months WINDOW w AS (PARTITION BY list_id, email_id)),
lists AS (SELECT list_id, count(*) AS n, sum(c) / sum(r) AS rate, CASE WHEN sum(x * x) > 1e-9 THEN sum(x * y) / sum(x * x) END AS effect, sum(x * x) AS xx
          FROM apart GROUP BY list_id),
people AS (SELECT list_id, sum(x * (y - effect * x)) AS e, sum(x * x) > 1e-9 AS varied FROM apart JOIN lists USING (list_id) GROUP BY list_id, email_id)
SELECT list_id, any_value(n), any_value(rate), any_value(effect), CASE WHEN count(*) FILTER (varied) > 1 THEN sqrt(sum(e * e)) / any_value(xx) END
FROM lists JOIN people USING (list_id) GROUP BY list_id
"""
