"""Repeated rows are brought together before they are grouped, so no task holds the groups of a whole input split."""

from __future__ import annotations

from datetime import datetime

import pytest

from inboxlens.operators import cleaning, quality
from inboxlens.schemas import ACTIVITY, ACTIVITY_SCHEMA
from inboxlens.streaming import reports
from inboxlens.streaming.source import activity_stream


@pytest.fixture
def activity_path(spark, tmp_path):
    row = ("open", "c1", "ann@example.org", "p1", "l1", datetime(2016, 5, 1), None)
    rows = [row, row, row, ("click", *row[1:]), (None,) * 7, (None,) * 7]
    path = str(tmp_path / "email_activity.parquet")
    spark.createDataFrame(rows, ACTIVITY_SCHEMA).write.parquet(path)
    return path


def groups_after_shuffle(plan: str) -> bool:
    """Whether the rows of the scan, the last line of a plan, are shuffled before they are first aggregated."""
    return plan.rindex("Exchange hashpartitioning") > plan.rindex("Aggregate(")


def test_duplicates(spark, activity_path, capsys):
    found = quality.activity_duplicates(spark.read.parquet(activity_path))
    assert sorted((r.action or "", r.dup_count) for r in found.collect()) == [("", 2), ("open", 3)]
    capsys.readouterr()
    found.explain()
    assert groups_after_shuffle(capsys.readouterr().out.partition("== Initial Plan ==")[0])


def test_cleaning(spark, activity_path, capsys):
    kept = cleaning.sort_out(spark.read.parquet(activity_path), ACTIVITY)
    assert sorted((r.action or "", r[cleaning.FATE]) for r in kept.collect()) == [("", "quarantined"), ("click", "kept"), ("open", "kept")]
    capsys.readouterr()
    kept.explain()
    assert groups_after_shuffle(capsys.readouterr().out.partition("== Initial Plan ==")[0])


def test_stream(spark, activity_path, tmp_path, capsys):
    query = reports.start_activity_duplicates(activity_stream(spark, activity_path), str(tmp_path / "out"), str(tmp_path / "progress"))
    query.awaitTermination()
    found = reports.read_activity_duplicates(spark, str(tmp_path / "out")).collect()
    assert sorted((r.action or "", r.dup_count) for r in found) == [("", 2), ("open", 3)]
    capsys.readouterr()
    query.explain()
    assert groups_after_shuffle(capsys.readouterr().out)
