"""How long members stay, and how much the audiences of two lists overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.functions.metrics import ratio

STAYED, LEFT, CLEANED = "subscribed", "unsubscribed", "cleaned"
#: Binary logarithm of a sketch's entries; at 14 one standard error is 0.8%.
SKETCH_ENTRIES = 14
#: Lists are compared in so many groups against as many.
LIST_GROUPS = 8


def unsubscribe_survival(members: DataFrame) -> DataFrame:
    """Share of each list's members who stay longer than a number of days (Kaplan-Meier).

    Members still there, or removed for another reason, count as observed until the
    end of their membership.  They are counted per list and length first, so the
    running totals go over days, not members.
    """
    rank = F.struct(F.col("last_changed").isNull().alias("undated"), (F.lit("9999-12-31").cast("timestamp_ntz") - F.col("last_changed")).alias("age"),
                    "status", F.col("timestamp_signup").isNotNull().alias("signed"), "timestamp_signup")
    newest = members.groupBy("list_id", "id").agg(F.min(rank).alias("m")).select("list_id", "m.status", "m.timestamp_signup", F.col("m.age").alias("age"))
    until = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("age")
    table_end = members.agg(F.max("last_changed")).scalar()
    length = F.when(F.col("status") == STAYED, table_end).otherwise(until) - F.col("timestamp_signup")
    spans = (newest.where(F.col("status").isin(STAYED, LEFT, CLEANED) & F.col("age").isNotNull()).withColumn("length", length)
             .where("length >= interval '0' day").withColumn("days", F.expr("extract(day from length)").cast("int")))
    per_day = spans.groupBy("list_id", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == LEFT).alias("unsubscribed"))
    longest_first = Window.partitionBy("list_id").orderBy(F.desc("days"))
    by_day = Window.partitionBy("list_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (per_day.withColumn("at_risk", F.sum("n").over(longest_first)).where("unsubscribed > 0")
            .select("list_id", "days", "at_risk", "unsubscribed",
                    F.product(1 - F.col("unsubscribed") / F.col("at_risk")).over(by_day).alias("staying")))


def list_audience_overlap(sends: DataFrame) -> DataFrame:
    """Estimated people that each pair of lists shares, from one Theta sketch per list.

    The estimates of ``shared`` and ``either`` err by about 1% of the people in either
    list.  Sketches have a fixed size, so deliveries are read once whatever the
    number of pairs.
    """
    sketches = sends.groupBy("list_id").agg(F.theta_sketch_agg("email_id", SKETCH_ENTRIES).alias("people"))
    group, others = F.expr(f"pmod(xxhash64(list_id), {LIST_GROUPS})"), F.sequence(F.lit(0), F.lit(LIST_GROUPS - 1))
    # Two lists meet under the pair of their groups, which is an equi join.
    a = sketches.select(F.col("list_id").alias("list_a"), F.col("people").alias("a"), group.alias("ga"), F.explode(others).alias("gb"))
    b = sketches.select(F.col("list_id").alias("list_b"), F.col("people").alias("b"), F.explode(others).alias("hb"), group.alias("ha"))
    pairs = a.join(b, (F.col("ga") == F.col("hb")) & (F.col("gb") == F.col("ha")) & (F.col("list_a") < F.col("list_b")))
    either = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_ENTRIES))
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (pairs.select("list_a", "list_b", F.least(shared, either).alias("shared"), either.alias("either"))
            .withColumn("overlap", ratio("shared", "either")))


# DuckDB statements over the raw tables; the second counts people exactly.
UNSUBSCRIBE_SURVIVAL_SQL = """
WITH newest AS (SELECT * FROM email_lists QUALIFY row_number() OVER (PARTITION BY list_id, id
                ORDER BY last_changed DESC NULLS LAST, status, timestamp_signup NULLS FIRST) = 1),
spans AS (SELECT list_id, status, CASE WHEN status = 'subscribed' THEN (SELECT max(last_changed) FROM email_lists) ELSE last_changed END
          - timestamp_signup AS length FROM newest WHERE status IN ('subscribed', 'unsubscribed', 'cleaned') AND last_changed IS NOT NULL),
days AS (SELECT list_id, status, (epoch_us(length) // 86400000000)::INT AS days FROM spans WHERE epoch_us(length) >= 0),
steps AS (SELECT list_id, days, (SELECT count(*) FROM days AS o WHERE o.list_id = days.list_id AND o.days >= days.days) AS at_risk,
          count(*) AS unsubscribed FROM days WHERE status = 'unsubscribed' GROUP BY ALL)
SELECT *, (SELECT product(1 - o.unsubscribed / o.at_risk) FROM steps AS o WHERE o.list_id = steps.list_id AND o.days <= steps.days) FROM steps
"""

LIST_AUDIENCE_OVERLAP_SQL = """
WITH people AS (SELECT DISTINCT list_id, email_id FROM email_sends), sizes AS (SELECT list_id, count(*) AS n FROM people GROUP BY ALL),
common AS (SELECT p.list_id AS a, q.list_id AS b, count(*) AS shared FROM people AS p JOIN people AS q USING (email_id) GROUP BY ALL),
pairs AS (SELECT a.list_id AS a, b.list_id AS b, coalesce(shared, 0) AS shared, a.n + b.n - coalesce(shared, 0) AS either
          FROM sizes AS a JOIN sizes AS b ON a.list_id < b.list_id LEFT JOIN common ON common.a = a.list_id AND common.b = b.list_id)
SELECT *, shared / either FROM pairs
"""
