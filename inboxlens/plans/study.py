"""The nightly refresh: every report table of the campaign study, written in one job."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.operators import funnel, lists
from inboxlens.plans import jobs
from inboxlens.session import checkpoint_root
from inboxlens.sources import read_email_tables

#: Report tables, and the figure whose sum over a table shows at a glance whether it changed.
REPORTS = {
    "activity_duplicates": (jobs.activity_duplicates, "dup_count"),
    "campaign_funnel": (jobs.campaign_funnel, "opens"),
    "bounces_vs_click_rate": (jobs.bounces_vs_click_rate, "bounces"),
    "clicks_by_frequency": (jobs.clicks_by_frequency, "n"),
    "known_campaign_reach": (jobs.known_campaign_reach, "clicks"),
    "list_member_rates": (jobs.list_member_rates, "members"),
    "list_net_growth": (jobs.list_net_growth, "net"),
    "campaign_features": (jobs.campaign_features, "success"),
}


SUMMARY = "summary.parquet"


def shared_steps(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Small results that several reports build on: people per campaign and step, and the lists' rates and growth."""
    t = read_email_tables(spark, data_dir)
    return [funnel.unique_actors(t.activity), lists.member_rates(t.members), lists.net_by_month(t.members)]


def run_campaign_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each report to ``out_dir/<run>/<report>.parquet``; return its rows and the total of its main figure.

    ``run`` is the time at which the job began, so it can be called every night, or again
    after a failure, with the same ``out_dir``.  Once all reports are written, the run
    joins the table ``summary.parquet`` there, where ``latest_study`` finds it.  Campaigns
    that nobody opened or clicked are left out of the reach table.  ``out_dir`` is
    ``inboxlens/campaign-study`` below ``spark.checkpoint.dir`` unless given.
    """
    out_dir = (out_dir or f"{checkpoint_root(spark)}/inboxlens/campaign-study").rstrip("/")
    run = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    summary = None
    # Spark recognises these steps in the reports' plans, so the first report that has one computes it for all.
    shared = [step.persist() for step in shared_steps(spark, data_dir)]
    try:
        for name, (job, figure) in REPORTS.items():
            report = job(spark, data_dir)
            if name == "known_campaign_reach":
                report = report.where("clicks is not null or opens is not null")
            path = f"{out_dir}/{run}/{name}.parquet"
            report.write.parquet(path)
            row = spark.read.schema(report.schema).parquet(path).agg(
                F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"),
                F.coalesce(F.sum(figure), F.lit(0)).cast("bigint").alias("total"))
            summary = row if summary is None else summary.unionByName(row)
    finally:
        for step in shared:
            step.unpersist()
    summary = spark.createDataFrame(summary.collect(), summary.schema)  # one row per report, read once
    summary.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{out_dir}/{SUMMARY}")
    return summary


def latest_study(spark: SparkSession, out_dir: str) -> str:
    """The folder of the newest run of which every report was written."""
    newest = spark.read.parquet(f"{out_dir.rstrip('/')}/{SUMMARY}").agg(F.max("run")).first()[0]
    return f"{out_dir.rstrip('/')}/{newest}"


CAMPAIGN_STUDY_SQL = """
WITH known AS (SELECT DISTINCT id, send_time, recipients_list_id, report_summary_click_rate FROM email_campaigns),
repeated AS (SELECT count(*) AS n FROM email_activity
             GROUP BY email_id, campaign_id, list_id, action, type, timestamp, email_address HAVING count(*) > 1),
opened AS (SELECT count(DISTINCT email_id) AS n FROM email_activity WHERE action = 'open' GROUP BY campaign_id),
bounced AS (SELECT count(*) AS n FROM email_activity WHERE action = 'bounce' AND campaign_id IN (SELECT id FROM known)),
person_months AS (SELECT count(DISTINCT campaign_id) AS campaigns FROM email_activity
                  WHERE email_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY email_id, date_trunc('month', timestamp)),
reached AS (SELECT count(DISTINCT email_id) FILTER (WHERE action = 'click') AS n FROM email_activity
            WHERE action IN ('click', 'open') AND campaign_id IN (SELECT id FROM known) GROUP BY campaign_id),
changes AS (SELECT sum(CASE status WHEN 'subscribed' THEN 1 ELSE -1 END) AS n FROM email_lists
            WHERE status IN ('subscribed', 'unsubscribed') AND last_changed IS NOT NULL
            GROUP BY list_id, date_trunc('month', last_changed)),
old AS (SELECT * FROM known WHERE send_time < TIMESTAMP '2016-12-01'
        AND recipients_list_id IS DISTINCT FROM 'd4e73a4b06')
SELECT 'activity_duplicates' AS report, count(*) AS row_count, coalesce(sum(n), 0)::BIGINT AS total FROM repeated
UNION ALL SELECT 'campaign_funnel', count(*), coalesce(sum(n), 0) FROM opened
UNION ALL SELECT 'bounces_vs_click_rate', (SELECT count(DISTINCT id) FROM known), n FROM bounced
UNION ALL SELECT 'clicks_by_frequency', count(DISTINCT campaigns), count(*) FROM person_months
UNION ALL SELECT 'known_campaign_reach', count(*), coalesce(sum(n), 0) FROM reached
UNION ALL SELECT 'list_member_rates', count(DISTINCT list_id), count(*) FROM email_lists
UNION ALL SELECT 'list_net_growth', count(*), coalesce(sum(n), 0) FROM changes
UNION ALL SELECT 'campaign_features', count(*), count_if(report_summary_click_rate > 0.07) FROM old
"""
