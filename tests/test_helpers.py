"""Small building blocks: aligned arithmetic, ordering, caller-given list codes and ad hoc SQL."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from inboxlens.operators import align, frequency, lists
from inboxlens.plans import jobs
from inboxlens.sources import read_email_tables
from tests.compare import assert_same_rows
from tests.conftest import data_root


def test_aligned_difference_and_ratio(spark):
    a = spark.createDataFrame([("x", 5), ("y", 2)], "k string, v long")
    b = spark.createDataFrame([("y", 3), ("z", 4)], "k string, v long")
    assert_same_rows(align.aligned_difference(a, b, ["k"], "v").collect(), [("x", None), ("y", -1), ("z", None)])
    assert_same_rows(align.aligned_difference(a, b, ["k"], "v", fill=0).collect(), [("x", 5), ("y", -1), ("z", -4)])
    c = spark.createDataFrame([("x", 0), ("y", 4)], "k string, v long")
    assert_same_rows(align.aligned_ratio(a, c, ["k"], "v").collect(), [("x", None), ("y", 0.5)])


def test_net_growth_is_filled_difference_of_status_counts(spark):
    members = read_email_tables(spark, os.path.join(data_root(), "odd")).members
    counts = lists.monthly_status_counts(members)
    keys = ["list_id", "year", "month"]
    sub = counts.where(F.col("status") == "subscribed")
    unsub = counts.where(F.col("status") == "unsubscribed")
    diff = align.aligned_difference(sub, unsub, keys, "members", fill=0, name="net")
    assert_same_rows(lists.list_net_growth(members).collect(), diff.collect())


def test_sort_monthly_orders_nulls_last(spark):
    df = spark.createDataFrame([("b", 2016, 2), (None, 2016, 1), ("a", 2017, 1), ("a", 2016, 12)],
                               "email_id string, year int, month int")
    rows = [tuple(r) for r in frequency.sort_monthly(df).collect()]
    assert rows == [("a", 2016, 12), ("a", 2017, 1), ("b", 2016, 2), (None, 2016, 1)]


def test_run_sql_binds_named_parameters(spark):
    d = os.path.join(data_root(), "sf0.001")
    since = dt.datetime(2016, 10, 1)
    got = jobs.run_sql(spark, d, "SELECT DISTINCT email_id FROM email_activity "
                                 "WHERE timestamp > :since AND email_id IS NOT NULL", {"since": since})
    assert_same_rows(got.collect(), jobs.active_cohort(spark, d).collect())


def test_input_bytes_and_shuffle_sizing(spark, sf_dir):
    from inboxlens.session import input_bytes, size_shuffle_partitions

    expected = sum(os.path.getsize(os.path.join(root, f))
                   for root, _, files in os.walk(sf_dir) for f in files)
    assert input_bytes(spark, sf_dir) == expected
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_shuffle_partitions(spark, sf_dir) == int(before)
        wanted = -(-expected // 1000)
        assert size_shuffle_partitions(spark, sf_dir, partition_bytes=1000) == max(int(before), wanted)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(max(int(before), wanted))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
