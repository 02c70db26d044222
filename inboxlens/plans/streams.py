"""Streaming jobs over ``email_activity``: drain what has arrived, then return the report.

Each job starts its streaming query with an ``availableNow`` trigger over the
activity files in ``data_dir``, waits for it to finish, and reads the result.
Progress and results live in ``work_dir``: a job called again with the same folder
goes on where it stopped.  Without it, each call takes a fresh folder below
``spark.checkpoint.dir``.  A micro-batch reads at most ``max_files`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxlens.schemas import ACTIVITY, SENDS, SENDS_SCHEMA
from inboxlens.session import fresh_work_dir
from inboxlens.sources import read_email_tables, table_path
from inboxlens.streaming import alerts, reports
from inboxlens.streaming.source import activity_stream, table_stream

COHORT_SINCE = "2016-10-01 00:00:00"
#: Files of one micro-batch.
MAX_FILES = 256


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def _stream(spark: SparkSession, data_dir: str, max_files: int) -> DataFrame:
    return activity_stream(spark, table_path(data_dir, ACTIVITY), max_files)


def activity_stream_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files: int = MAX_FILES) -> DataFrame:
    """Land activity into a typed table exactly once; returns the landed table."""
    work = work_dir or fresh_work_dir(spark, "activity-ingest")
    _run(reports.start_ingest(_stream(spark, data_dir, max_files), f"{work}/table", f"{work}/checkpoint"))
    return reports.read_ingested(spark, f"{work}/table")


def campaign_funnel_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files: int = MAX_FILES) -> DataFrame:
    """The campaign funnel maintained from streaming activity, late rows included."""
    work = work_dir or fresh_work_dir(spark, "campaign-funnel-stream")
    _run(reports.start_campaign_funnel(_stream(spark, data_dir, max_files), f"{work}/out", f"{work}/checkpoint"))
    return reports.read_campaign_funnel(spark, f"{work}/out")


def recipient_months_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            max_files: int = MAX_FILES) -> DataFrame:
    """Person-months maintained from streaming activity."""
    work = work_dir or fresh_work_dir(spark, "recipient-months-stream")
    _run(reports.start_recipient_months(_stream(spark, data_dir, max_files), f"{work}/out", f"{work}/checkpoint"))
    return reports.read_recipient_months(spark, f"{work}/out")


def clicks_by_frequency_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               max_files: int = MAX_FILES) -> DataFrame:
    """The clicks-by-frequency curve over streamed person-months."""
    work = work_dir or fresh_work_dir(spark, "clicks-by-frequency-stream")
    _run(reports.start_recipient_months(_stream(spark, data_dir, max_files), f"{work}/out", f"{work}/checkpoint"))
    return reports.read_frequency_curve(spark, f"{work}/out")


def active_cohort_stream(spark: SparkSession, data_dir: str, since=COHORT_SINCE, work_dir: str | None = None,
                         max_files: int = MAX_FILES) -> DataFrame:
    """The active cohort grown from streaming activity, with each person's first qualifying time."""
    work = work_dir or fresh_work_dir(spark, "active-cohort-stream")
    _run(reports.start_active_cohort(_stream(spark, data_dir, max_files), f"{work}/out", f"{work}/checkpoint", since))
    return reports.read_active_cohort(spark, f"{work}/out")


def activity_duplicates_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               max_files: int = MAX_FILES) -> DataFrame:
    """Repeated activity rows reported from the stream."""
    work = work_dir or fresh_work_dir(spark, "activity-duplicates-stream")
    _run(reports.start_activity_duplicates(_stream(spark, data_dir, max_files), f"{work}/out", f"{work}/checkpoint"))
    return reports.read_activity_duplicates(spark, f"{work}/out")


def engaged_reach_stream(spark: SparkSession, data_dir: str, months: int = 4, work_dir: str | None = None,
                         max_files: int = MAX_FILES) -> DataFrame:
    """Engaged clickers and openers per known campaign from streaming activity."""
    work = work_dir or fresh_work_dir(spark, "engaged-reach-stream")
    _run(reports.start_engaged_reach(_stream(spark, data_dir, max_files), f"{work}/out", f"{work}/checkpoint"))
    return reports.read_engaged_reach(spark, f"{work}/out", read_email_tables(spark, data_dir).campaigns, months)


def unanswered_deliveries_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """Deliveries that nobody opened or clicked within a week, from streamed deliveries and activity."""
    work = work_dir or fresh_work_dir(spark, "unanswered-deliveries-stream")
    sends = table_stream(spark, table_path(data_dir, SENDS), SENDS_SCHEMA, max_files)
    _run(alerts.start_unanswered_deliveries(sends, _stream(spark, data_dir, max_files), f"{work}/out", f"{work}/checkpoint"))
    return alerts.read_unanswered_deliveries(spark, f"{work}/out")


def silence_alerts_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """People who stopped clicking for so long that they no longer count as engaged, from streamed activity."""
    work = work_dir or fresh_work_dir(spark, "silence-alerts-stream")
    _run(alerts.start_silences(_stream(spark, data_dir, max_files), f"{work}/out", f"{work}/checkpoint"))
    return alerts.read_silences(spark, f"{work}/out")
