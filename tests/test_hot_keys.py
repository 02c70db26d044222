"""A hot campaign or person does not end up in one task when nothing can be broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from inboxlens.operators import cohorts, engagement
from inboxlens.schemas import ACTIVITY_SCHEMA, CAMPAIGNS_SCHEMA

SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def strict(spark):
    old = {k: spark.conf.get(k, None) for k in SMALL_LIMITS}
    for key, value in SMALL_LIMITS.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in old.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def tables(spark):
    """Activity of which one campaign and one person hold half, with a column that reports do not know."""
    hot = lambda name, n: F.when(F.col("id") % 2 == 0, F.lit(f"{name}0")).otherwise(F.concat(F.lit(name), F.col("id") % n))
    rows = spark.range(0, 60_000, 1, 6).select(
        F.lit("click").alias("action"), hot("c", 97).alias("campaign_id"), F.md5(F.col("id").cast("string")).alias("email_address"),
        hot("p", 89).alias("email_id"), F.lit("l").alias("list_id"),
        F.expr("timestamp_ntz'2016-11-05 00:00:00'").alias("timestamp"), F.lit(None).cast("string").alias("type"), F.lit(1).alias("extra"))
    sends = {"send_time": F.expr("timestamp_ntz'2016-11-01 00:00:00'"), "id": F.concat(F.lit("c"), F.col("id"))}
    campaigns = spark.range(97).select(*[sends.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in CAMPAIGNS_SCHEMA])
    return rows, campaigns


@pytest.mark.parametrize("job", [
    lambda a, c: engagement.campaign_activity(a, c),
    lambda a, c: engagement.engaged_activity(a, c),
    lambda a, c: cohorts.cohort_activity(a, "2016-10-01"),
])
def test_row_level_joins_split_hot_keys(strict, job):
    activity, campaigns = tables(strict)
    result = job(activity, campaigns)
    assert len(result.collect()) == 60_000
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    assert result.columns[:7] == ACTIVITY_SCHEMA.names and "extra" not in result.columns


def test_campaigns_meet_counts_not_people(spark):
    activity, campaigns = tables(spark)
    people = activity.withColumn("email_id", F.col("email_address"))
    reach = engagement._sent_reach(people, campaigns)
    assert reach.groupBy("campaign_id").count().agg(F.max("count")).first()[0] == 1
    assert reach.agg(F.sum("people")).first()[0] == 60_000


def test_latency_is_the_same_in_every_time_zone(spark):
    activity, campaigns = tables(spark)
    old = spark.conf.get("spark.sql.session.timeZone")
    found = []
    for zone in ("UTC", "America/New_York"):  # clocks changed there on 2016-11-06
        spark.conf.set("spark.sql.session.timeZone", zone)
        late = activity.withColumn("timestamp", F.expr("timestamp_ntz'2016-11-07 12:00:00'"))
        found.append({r["median_hours"] for r in engagement.response_latency(late, campaigns).collect()})
    spark.conf.set("spark.sql.session.timeZone", old)
    assert found == [{156.0}, {156.0}]
