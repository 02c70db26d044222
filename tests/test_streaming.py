"""Streaming reports equal their batch versions, across stops and restarts.

The activity table is cut into several Parquet files that arrive one per
micro-batch.  Each query first drains only some of them and stops, then is
restarted from its checkpoint after the rest arrive; the final report must
equal the batch report over all rows.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inboxlens.operators import cohorts, engagement, frequency, funnel, quality
from inboxlens.sources import read_email_tables
from inboxlens.streaming import reports
from inboxlens.streaming.changelog import batch_writer, read_latest
from inboxlens.streaming.source import activity_stream
from tests.compare import assert_same_rows
from tests.conftest import data_root

PARTS = 4


@pytest.fixture(scope="module")
def tables(spark):
    return read_email_tables(spark, os.path.join(data_root(), "odd"))


@pytest.fixture(scope="module")
def arrival(spark, tables):
    """Activity split into parts in a shuffled arrival order, written one file per part."""
    folder = tempfile.mkdtemp(prefix="inboxlens-arrival-")
    ordered = tables.activity.withColumn("_part", F.pmod(F.xxhash64(*tables.activity.columns, F.rand(7)), F.lit(PARTS)))
    for p in range(PARTS):
        (ordered.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.parquet(os.path.join(folder, f"part{p}")))
    return folder


def _feed(arrival_dir: str, source_dir: str, parts) -> None:
    """Move the chosen parts into the watched folder, as a loader would land them."""
    for p in parts:
        src = os.path.join(arrival_dir, f"part{p}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(source_dir, f"part{p}-{name}"))


def _run_in_two_goes(spark, arrival_dir, start):
    """Run ``start(stream, out, checkpoint)`` over half of the parts, stop, land the rest, restart."""
    work = tempfile.mkdtemp(prefix="inboxlens-stream-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _feed(arrival_dir, source, range(PARTS // 2))
    for q in _as_list(start(activity_stream(spark, source, max_files_per_trigger=1), out, ckpt)):
        q.awaitTermination()
    _feed(arrival_dir, source, range(PARTS // 2, PARTS))
    for q in _as_list(start(activity_stream(spark, source, max_files_per_trigger=1), out, ckpt)):
        q.awaitTermination()
    return out


def _as_list(q):
    return q if isinstance(q, list) else [q]


def test_ingest_lands_every_row_once(spark, tables, arrival):
    out = _run_in_two_goes(spark, arrival, reports.start_ingest)
    assert_same_rows(reports.read_ingested(spark, out).collect(), tables.activity.collect(), "ingest")


def test_campaign_funnel_stream(spark, tables, arrival):
    out = _run_in_two_goes(spark, arrival, reports.start_campaign_funnel)
    assert_same_rows(reports.read_campaign_funnel(spark, out).collect(),
                     funnel.campaign_funnel(tables.activity).collect(), "funnel")


def test_recipient_months_and_curve_stream(spark, tables, arrival):
    out = _run_in_two_goes(spark, arrival, reports.start_recipient_months)
    assert_same_rows(reports.read_recipient_months(spark, out).collect(),
                     frequency.recipient_months(tables.activity).collect(), "months")
    assert_same_rows(reports.read_frequency_curve(spark, out).collect(),
                     frequency.clicks_by_frequency(tables.activity).collect(), "curve")


def test_active_cohort_stream(spark, tables, arrival):
    since = "2016-10-01 00:00:00"
    out = _run_in_two_goes(spark, arrival, lambda s, o, c: reports.start_active_cohort(s, o, c, since))
    expected = (tables.activity.where((F.col("timestamp") > F.lit(since).cast("timestamp_ntz"))
                                      & F.col("email_id").isNotNull())
                .groupBy("email_id").agg(F.min("timestamp")))
    got = reports.read_active_cohort(spark, out)
    assert_same_rows(got.collect(), expected.collect(), "cohort")
    assert got.count() == cohorts.active_cohort(tables.activity, since).count()


def test_activity_duplicates_stream(spark, tables, arrival):
    out = _run_in_two_goes(spark, arrival, reports.start_activity_duplicates)
    assert_same_rows(reports.read_activity_duplicates(spark, out).collect(),
                     quality.activity_duplicates(tables.activity).collect(), "duplicates")


def test_engaged_reach_stream(spark, tables, arrival):
    out = _run_in_two_goes(spark, arrival, reports.start_engaged_reach)
    assert_same_rows(reports.read_engaged_reach(spark, out, tables.campaigns).collect(),
                     engagement.engaged_campaign_reach(tables.activity, tables.campaigns).collect(), "engaged")


def test_changelog_gives_newest_rows(spark, tmp_path):
    out = str(tmp_path / "log")
    write, schema = batch_writer(out), StructType().add("k", "string").add("v", "long")
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2), ("c", 1)], [("b", 5)]]):
        write(spark.createDataFrame(rows, schema), batch)
    assert_same_rows(read_latest(spark, out, ["k"], schema).collect(), [("a", 2), ("b", 5), ("c", 1)])
    # A batch run again after a failure rewrites the same rows.
    write(spark.createDataFrame([("b", 5)], schema), 2)
    assert_same_rows(read_latest(spark, out, ["k"], schema).collect(), [("a", 2), ("b", 5), ("c", 1)])
