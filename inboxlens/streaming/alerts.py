"""Alerts from streams: mail that nobody answered, and people who stopped clicking.

An alert holds until a row that arrives late disproves it.  Neither stream has a
watermark, so the order of arrival does not matter; the state is one entry per
person and campaign, or per person and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType, TimestampNTZType

from inboxlens.functions.dates import month_index
from inboxlens.functions.metrics import CLICK, OPEN
from inboxlens.streaming.changelog import read_latest
from inboxlens.streaming.reports import _changelog

#: A delivery may be answered for so many hours.
ANSWER_HOURS = 168
#: A click keeps a person engaged for so many calendar months, its own included.
ENGAGED_MONTHS = 4

_NEWEST = StructType().add("source", StringType()).add("newest", TimestampNTZType())
_WAITING = StructType().add("email_id", StringType()).add("campaign_id", StringType()).add("waiting", ArrayType(TimestampNTZType()))
_CLICKS = StructType().add("email_id", StringType()).add("clicked", IntegerType()).add("last_click", TimestampNTZType())


def _start_clock(activity: DataFrame, out_dir: str, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Keep the newest time of any action: what tells that a deadline has passed."""
    newest = activity.groupBy(F.lit("activity").alias("source")).agg(F.max("timestamp").alias("newest"))
    return _changelog(newest, f"{out_dir}/clock", f"{checkpoint}/clock", available_now, processing_time, "activity_clock")


def _now(spark: SparkSession, out_dir: str):
    return read_latest(spark, f"{out_dir}/clock", ["source"], _NEWEST).agg(F.max("newest")).scalar()


def start_unanswered_deliveries(sends: DataFrame, activity: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                                processing_time: str | None = None) -> list[StreamingQuery]:
    """Keep the deliveries without an open or click in the ``ANSWER_HOURS`` after them, per person and campaign.

    A late answer writes the person's and campaign's deliveries again without the one it answers.
    """
    none = F.lit(None).cast("timestamp_ntz")
    got = sends.where("delivered_at is not null").select("email_id", "campaign_id", F.col("delivered_at").alias("delivery"), none.alias("answer"))
    did = (activity.where(F.col("action").isin(OPEN, CLICK) & F.col("timestamp").isNotNull())
           .select("email_id", "campaign_id", none.alias("delivery"), F.col("timestamp").alias("answer")))
    pairs = got.unionByName(did).groupBy("email_id", "campaign_id").agg(
        F.collect_set("delivery").alias("deliveries"), F.collect_set("answer").alias("answers"))
    in_time = f"exists(answers, a -> a between d and d + interval '{ANSWER_HOURS}' hour)"
    waiting = pairs.where("size(deliveries) > 0").select("email_id", "campaign_id", F.expr(f"filter(deliveries, d -> not {in_time})").alias("waiting"))
    return [_changelog(waiting, f"{out_dir}/waiting", f"{checkpoint}/waiting", available_now, processing_time, "unanswered_deliveries"),
            _start_clock(activity, out_dir, checkpoint, available_now, processing_time)]


def read_unanswered_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Deliveries whose time for an answer has passed without one."""
    waiting = read_latest(spark, f"{out_dir}/waiting", ["email_id", "campaign_id"], _WAITING)
    return (waiting.select("email_id", "campaign_id", F.explode("waiting").alias("delivered_at"))
            .where(F.col("delivered_at") + F.expr(f"interval '{ANSWER_HOURS}' hour") < _now(spark, out_dir)))


def start_silences(activity: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                   processing_time: str | None = None) -> list[StreamingQuery]:
    """Keep every person's latest click in each month."""
    clicks = (activity.where((F.col("action") == CLICK) & F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy("email_id", month_index("timestamp").alias("clicked")).agg(F.max("timestamp").alias("last_click")))
    return [_changelog(clicks, f"{out_dir}/clicks", f"{checkpoint}/clicks", available_now, processing_time, "click_months"),
            _start_clock(activity, out_dir, checkpoint, available_now, processing_time)]


def read_silences(spark: SparkSession, out_dir: str, months: int = ENGAGED_MONTHS) -> DataFrame:
    """Each silence so far: the last click before it, and the month from which the person no longer counted as engaged."""
    clicks = read_latest(spark, f"{out_dir}/clicks", ["email_id", "clicked"], _CLICKS)
    following = F.lead("clicked").over(Window.partitionBy("email_id").orderBy("clicked"))
    silent_from = F.add_months(F.trunc("last_click", "month"), months).cast("timestamp_ntz")
    return (clicks.withColumn("following", following).where(F.col("following").isNull() | (F.col("following") >= F.col("clicked") + months))
            .select("email_id", "last_click", silent_from.alias("silent_from")).where(F.col("silent_from") <= _now(spark, out_dir)))


# DuckDB statements over the raw tables, as if everything had arrived.
UNANSWERED_DELIVERIES_SQL = """
SELECT DISTINCT email_id, campaign_id, delivered_at FROM email_sends AS s
WHERE delivered_at + INTERVAL 7 DAY < (SELECT max("timestamp") FROM email_activity)
  AND NOT EXISTS (SELECT 1 FROM email_activity AS a WHERE a.email_id = s.email_id AND a.campaign_id = s.campaign_id
                  AND action IN ('open', 'click') AND "timestamp" BETWEEN delivered_at AND delivered_at + INTERVAL 7 DAY)
"""

SILENCES_SQL = """
WITH clicks AS (SELECT DISTINCT email_id, "timestamp" AS ts FROM email_activity
                WHERE action = 'click' AND email_id IS NOT NULL AND "timestamp" IS NOT NULL),
spans AS (SELECT email_id, ts, lead(ts) OVER (PARTITION BY email_id ORDER BY ts) AS following,
          date_trunc('month', ts)::TIMESTAMP + INTERVAL 4 MONTH AS silent FROM clicks)
SELECT email_id, ts, silent FROM spans
WHERE (following IS NULL OR following >= silent) AND silent <= (SELECT max("timestamp") FROM email_activity)
"""
