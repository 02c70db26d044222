"""Jobs that write tables: monthly refresh, the nightly study and the erasure of people."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inboxlens.plans import jobs, study
from inboxlens.plans.refresh import MONTHLY_ENGAGEMENT_SQL, refresh_monthly_engagement
from inboxlens.schemas import ACTIVITY, SCHEMAS, SENDS
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_connection


def files(folder: str) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_only_changed_months_are_written(spark, tmp_path):
    table = str(tmp_path / "table")

    def refreshed(source: str) -> dict[str, int]:
        assert_same_rows(refresh_monthly_engagement(spark, source, table).collect(), duck_connection(source).execute(MONTHLY_ENGAGEMENT_SQL).fetchall())
        return files(table)

    old, new = os.path.join(data_root(), "sf0.001"), tmp_path / "new"
    first = refreshed(old)
    assert refreshed(old) == first
    # A late click in one month; another month loses all its rows.
    new.mkdir()
    rows = {name: spark.read.parquet(f"{old}/{name}.parquet") for name in (*SCHEMAS, SENDS)}
    click = {"timestamp": F.lit("2016-05-09").cast("timestamp_ntz"), "action": F.lit("click"), "email_id": F.lit("new")}
    kept = rows[ACTIVITY].where("timestamp is null or date_trunc('month', timestamp) != '2016-03-01'")
    rows[ACTIVITY] = kept.unionByName(rows[ACTIVITY].limit(1).withColumns(click))
    rows[SENDS] = rows[SENDS].where("delivered_at is null or date_trunc('month', delivered_at) != '2016-03-01'")
    for name, df in rows.items():
        pq.write_table(df.toArrow(), new / f"{name}.parquet")
    second = refreshed(str(new))
    touched = {os.path.relpath(os.path.dirname(f), table) for f, t in (first.items() ^ second.items())}
    assert touched == {"year=2016/month=3", "year=2016/month=5"}


def test_study_runs_again_with_the_same_folder(spark, tmp_path):
    folder, out = os.path.join(data_root(), "sf0.001"), str(tmp_path)
    first = study.run_campaign_study(spark, folder, out).collect()
    before = study.latest_study(spark, out)
    assert_same_rows(study.run_campaign_study(spark, folder, out).collect(), first)
    after = study.latest_study(spark, out)
    assert before != after and sorted(os.listdir(before)) == sorted(os.listdir(after)) == sorted(f"{name}.parquet" for name in study.REPORTS)


def test_study_computes_shared_steps_once(spark, tmp_path, monkeypatch):
    plans = {}

    def seen(name, job):
        def run(*args):
            report = job(*args)
            plans[name] = report._jdf.queryExecution().optimizedPlan().toString()
            return report
        return run

    for name, (job, figure) in study.REPORTS.items():
        monkeypatch.setitem(study.REPORTS, name, (seen(name, job), figure))
    folder = os.path.join(data_root(), "odd")
    totals = study.run_campaign_study(spark, folder, str(tmp_path))
    assert "parquet" not in totals._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(totals.collect(), duck_connection(folder).execute(study.CAMPAIGN_STUDY_SQL).fetchall())
    shared = {"campaign_funnel", "known_campaign_reach", "list_member_rates", "list_net_growth", "campaign_features"}
    assert {name for name, plan in plans.items() if "InMemoryRelation" in plan} == shared
    assert not any("InMemoryRelation" in step._jdf.queryExecution().optimizedPlan().toString() for step in study.shared_steps(spark, folder))


@pytest.fixture
def people(spark, tmp_path):
    """Invented people; some rows carry only an address, in other spellings."""
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    save([("1", " A@x.org", "subscribed"), ("2", "b@x.org", "unsubscribed"), ("3", " ", "unsubscribed")], "id string, email_address string, status string", "email_lists")
    save([("1", "a@x.org"), ("2", None), (None, "\tB@X.org "), (None, None), ("", ""), ("4", "b@x.örg"), ("4", "b@x.örg")], "email_id string, email_address string", "email_activity")
    save([("1",), ("2",), ("3",), ("4",)], "email_id string", "email_sends")
    return str(tmp_path)


def test_erased_people_leave_every_table(spark, people, tmp_path):
    out = str(tmp_path / "out")
    got = {r[0]: tuple(r)[1:] for r in jobs.erase_people(spark, people, out_dir=out).collect()}
    assert got == {"email_lists": (3, 2, 1), "email_activity": (7, 2, 5), "email_sends": (4, 2, 2)}
    gone = spark.read.parquet(f"{people}/email_lists.parquet").where("status = 'unsubscribed'")
    again = jobs.erase_people(spark, out, gone.select("id"), gone.select("email_address"), str(tmp_path / "again"))
    assert [r["rows_erased"] for r in again.collect()] == [0, 0, 0]
    own = jobs.erase_people(spark, people, addresses=spark.createDataFrame([("a@X.ORG ",)], "who string"), out_dir=str(tmp_path / "own"))
    assert {r[0]: r["rows_erased"] for r in own.collect()} == {"email_lists": 1, "email_activity": 1, "email_sends": 0}
