"""Streaming reports over activity: start the query, then read its current result.

``start_*`` functions return a running ``StreamingQuery``; pass
``available_now=True`` to drain what has arrived and stop, or a
``processing_time`` such as ``"1 minute"`` to keep running.  ``read_*``
functions return the report as a batch DataFrame from what the query wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructType, TimestampNTZType

from inboxlens.functions.dates import month_index, month_of, ntz, year_of
from inboxlens.functions.metrics import CLICK, HARD_BOUNCE, OPEN, action_kind, ratio
from inboxlens.operators.engagement import campaign_sends, engaged_totals, reach_counts
from inboxlens.operators.frequency import frequency_curve
from inboxlens.schemas import ACTIVITY, ACTIVITY_SCHEMA, DUPLICATE_CHECK_COLUMNS
from inboxlens.streaming.changelog import batch_writer, make_folder, read_latest


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _changelog(df: DataFrame, out_dir: str, checkpoint: str, available_now: bool,
               processing_time: str | None, name: str) -> StreamingQuery:
    make_folder(df.sparkSession, out_dir)
    writer = df.writeStream.queryName(name).outputMode("update").foreachBatch(batch_writer(out_dir))
    return _start(writer, checkpoint, available_now, processing_time)


# --- typed landing table --------------------------------------------------------------------

def start_ingest(stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append every activity row, unchanged, to a Parquet table.

    The file sink commits each batch's files in its own log, so readers of
    ``table_dir`` never see a partial or repeated batch.
    """
    writer = stream.writeStream.queryName("activity_ingest").format("parquet").outputMode("append") \
        .option("path", table_dir)
    return _start(writer, checkpoint, available_now, processing_time)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The landed activity table."""
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(table_dir)


# --- campaign funnel ------------------------------------------------------------------------

_FUNNEL_STATE = (StructType().add("campaign_id", StringType()).add("has_open", IntegerType())
                 .add("opens", LongType()).add("clicks", LongType()).add("hard_bounces", LongType()))


def start_campaign_funnel(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Keep distinct openers, clickers and hard bouncers per campaign current.

    Deduplicating (campaign, step, person) first makes each later count a plain
    count; the state holds each triple once.
    """
    triples = (stream.select("campaign_id", action_kind().alias("kind"), "email_id")
               .where(F.col("kind").isNotNull())
               .dropDuplicates(["campaign_id", "kind", "email_id"]))
    counts = (triples.groupBy("campaign_id")
              .agg(F.max((F.col("kind") == OPEN).cast("int")).alias("has_open"),
                   F.count(F.when(F.col("kind") == OPEN, F.col("email_id"))).alias("opens"),
                   F.count(F.when(F.col("kind") == CLICK, F.col("email_id"))).alias("clicks"),
                   F.count(F.when(F.col("kind") == HARD_BOUNCE, F.col("email_id"))).alias("hard_bounces")))
    return _changelog(counts, out_dir, checkpoint, available_now, processing_time, "campaign_funnel")


def read_campaign_funnel(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current funnel: campaigns with an open row."""
    latest = read_latest(spark, out_dir, ["campaign_id"], _FUNNEL_STATE)
    return (latest.where(F.col("has_open") == 1)
            .select("campaign_id", "opens", "clicks", "hard_bounces",
                    ratio("clicks", "opens").alias("click_to_open")))


# --- person-months and the frequency curve --------------------------------------------------

_CAMPAIGNS_STATE = (StructType().add("email_id", StringType()).add("year", IntegerType())
                    .add("month", IntegerType()).add("campaigns", LongType()))
_CLICKS_STATE = (StructType().add("email_id", StringType()).add("year", IntegerType())
                 .add("month", IntegerType()).add("clicks", LongType()))


def start_recipient_months(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                           processing_time: str | None = None) -> list[StreamingQuery]:
    """Keep campaigns acted on and click rows per person-month current.

    A late row updates the month of its own timestamp.  Two queries share the
    source: distinct (person-month, campaign) pairs counted per person-month,
    and click rows counted per person-month.  State is one entry per pair or
    person-month, never a growing collection inside one entry.
    """
    dated = (stream.where(F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())
             .select("email_id", year_of("timestamp").alias("year"), month_of("timestamp").alias("month"),
                     "campaign_id", "action"))
    campaigns = (dated.dropDuplicates(["email_id", "year", "month", "campaign_id"])
                 .groupBy("email_id", "year", "month").agg(F.count("campaign_id").alias("campaigns")))
    clicks = (dated.where(F.col("action") == CLICK)
              .groupBy("email_id", "year", "month").agg(F.count(F.lit(1)).alias("clicks")))
    return [
        _changelog(campaigns, f"{out_dir}/campaigns", f"{checkpoint}/campaigns", available_now, processing_time,
                   "recipient_months_campaigns"),
        _changelog(clicks, f"{out_dir}/clicks", f"{checkpoint}/clicks", available_now, processing_time,
                   "recipient_months_clicks"),
    ]


def read_recipient_months(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current person-months: every person-month with a row, clicks 0 when it has none."""
    keys = ["email_id", "year", "month"]
    campaigns = read_latest(spark, f"{out_dir}/campaigns", keys, _CAMPAIGNS_STATE)
    clicks = read_latest(spark, f"{out_dir}/clicks", keys, _CLICKS_STATE)
    return (campaigns.join(clicks, keys, "left")
            .select(*keys, "campaigns", F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks")))


def read_frequency_curve(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clicks-by-frequency curve over the current person-months.

    A late row that moves a person-month to another ``campaigns`` value moves
    it in the curve too, because the curve is aggregated from the newest
    version of each person-month.
    """
    return frequency_curve(read_recipient_months(spark, out_dir))


# --- active cohort --------------------------------------------------------------------------

_COHORT_STATE = StructType().add("email_id", StringType()).add("first_active", TimestampNTZType())


def start_active_cohort(stream: DataFrame, out_dir: str, checkpoint: str, since, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Grow the cohort of people with an action after ``since``, with their earliest such time."""
    cohort = (stream.where((F.col("timestamp") > ntz(since)) & F.col("email_id").isNotNull())
              .groupBy("email_id").agg(F.min("timestamp").alias("first_active")))
    return _changelog(cohort, out_dir, checkpoint, available_now, processing_time, "active_cohort")


def read_active_cohort(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current cohort."""
    return read_latest(spark, out_dir, ["email_id"], _COHORT_STATE)


# --- repeated rows --------------------------------------------------------------------------

_DUP_COLUMNS = DUPLICATE_CHECK_COLUMNS[ACTIVITY]


def start_activity_duplicates(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                              processing_time: str | None = None) -> StreamingQuery:
    """Count copies of activity rows as they arrive, however far apart; only repeated rows are written.

    Few rows have copies, so they are brought together before they are counted: no
    task holds the rows of a whole input split.
    """
    counts = (stream.repartition(*_DUP_COLUMNS).groupBy(*_DUP_COLUMNS)
              .agg(F.count(F.lit(1)).alias("dup_count")).where("dup_count > 1"))
    return _changelog(counts, out_dir, checkpoint, available_now, processing_time, "activity_duplicates")


def read_activity_duplicates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows currently held two or more times, with their count."""
    state = StructType(list(ACTIVITY_SCHEMA.fields)).add("dup_count", LongType())
    return (read_latest(spark, out_dir, _DUP_COLUMNS, state).where(F.col("dup_count") > 1)
            .select(*_DUP_COLUMNS, "dup_count"))


# --- engaged reach --------------------------------------------------------------------------

_LAST_CLICK_STATE = StructType().add("email_id", StringType()).add("last_index", IntegerType())


def start_engaged_reach(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> list[StreamingQuery]:
    """Keep the two inputs of engaged reach current: last click month per person, and who acted where.

    Two queries share the source: an update-mode aggregate of each person's
    latest click month, and the distinct (campaign, click/open, person) triples
    appended once each.  ``read_engaged_reach`` joins them with the campaigns,
    so a late click re-qualifies its person for every campaign it touches.
    """
    last = (stream.where((F.col("action") == CLICK) & F.col("email_id").isNotNull()
                         & F.col("timestamp").isNotNull())
            .groupBy("email_id").agg(F.max(month_index("timestamp")).alias("last_index")))
    q1 = _changelog(last, f"{out_dir}/last_click", f"{checkpoint}/last_click", available_now, processing_time,
                    "engaged_last_click")
    triples = (stream.where(F.col("action").isin(OPEN, CLICK) & F.col("email_id").isNotNull())
               .select("campaign_id", F.col("action").alias("kind"), "email_id")
               .dropDuplicates(["campaign_id", "kind", "email_id"]))
    writer = triples.writeStream.queryName("engaged_triples").format("parquet").outputMode("append") \
        .option("path", f"{out_dir}/triples")
    q2 = _start(writer, f"{checkpoint}/triples", available_now, processing_time)
    return [q1, q2]


def read_engaged_reach(spark: SparkSession, out_dir: str, campaigns: DataFrame, months: int = 4) -> DataFrame:
    """Engaged clickers and openers per known sent campaign from the current stream state."""
    last = read_latest(spark, f"{out_dir}/last_click", ["email_id"], _LAST_CLICK_STATE)
    triples = spark.read.schema("campaign_id string, kind string, email_id string").parquet(f"{out_dir}/triples")
    sends = campaign_sends(campaigns).where(F.col("send_index").isNotNull())
    return engaged_totals(reach_counts(triples, last).join(sends, "campaign_id"), months)


__all__ = [
    "read_active_cohort", "read_activity_duplicates", "read_campaign_funnel", "read_engaged_reach",
    "read_frequency_curve", "read_ingested", "read_recipient_months",
    "start_active_cohort", "start_activity_duplicates", "start_campaign_funnel", "start_engaged_reach",
    "start_ingest", "start_recipient_months",
]
