"""Loading: declared types, NaN to NULL, extra columns kept, missing columns fail, nothing dropped."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from inboxlens.schemas import CAMPAIGNS_SCHEMA, MEMBERS_SCHEMA, SCHEMAS
from inboxlens.sources import MissingColumnsError, read_table, write_typed_tables
from inboxlens.sources.tables import conform_frame
from tests.conftest import data_root


def test_nan_becomes_null_and_types_are_cast(spark):
    raw = spark.createDataFrame(
        [("l1", "m1", float("nan"), "0.5", 3)],
        "list_id string, id string, stats_avg_click_rate double, stats_avg_open_rate string, extra int")
    for f in MEMBERS_SCHEMA:
        if f.name not in raw.columns:
            raw = raw.withColumn(f.name, F.lit(None).cast("string"))
    row = conform_frame(raw, MEMBERS_SCHEMA).first()
    assert row["stats_avg_click_rate"] is None
    assert row["stats_avg_open_rate"] == 0.5
    assert row["extra"] == 3


def test_missing_declared_column_fails(spark):
    raw = spark.createDataFrame([("c1",)], "id string")
    with pytest.raises(MissingColumnsError):
        conform_frame(raw, CAMPAIGNS_SCHEMA)


def test_read_keeps_every_row_and_extra_columns(spark):
    path = os.path.join(data_root(), "odd", "email_campaigns.parquet")
    raw = spark.read.parquet(path)
    typed = read_table(spark, path, CAMPAIGNS_SCHEMA)
    assert typed.count() == raw.count()
    assert [f.name for f in typed.schema][:len(CAMPAIGNS_SCHEMA)] == [f.name for f in CAMPAIGNS_SCHEMA]
    assert "settings_subject_line" in typed.columns
    assert typed.schema["send_time"].dataType.simpleString() == "timestamp_ntz"


def test_write_typed_tables_counts(spark):
    out = tempfile.mkdtemp(prefix="inboxlens-typed-")
    src = os.path.join(data_root(), "odd")
    rows = {r["table_name"]: r for r in write_typed_tables(spark, src, os.path.join(out, "t")).collect()}
    assert set(rows) == set(SCHEMAS)
    for name, r in rows.items():
        assert r["rows_read"] == r["rows_written"] == spark.read.parquet(os.path.join(src, f"{name}.parquet")).count()
        written = spark.read.parquet(os.path.join(out, "t", f"{name}.parquet"))
        for f in SCHEMAS[name]:
            assert written.schema[f.name].dataType == f.dataType
