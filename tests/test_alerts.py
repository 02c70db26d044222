"""Alert streams, stopped and called again with their work folder while late rows arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from inboxlens.plans import streams
from inboxlens.schemas import ACTIVITY, SENDS
from inboxlens.sources import read_email_tables, read_sends
from inboxlens.streaming import alerts
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_connection


@pytest.mark.parametrize("job, sql", [(streams.unanswered_deliveries_stream, alerts.UNANSWERED_DELIVERIES_SQL),
                                      (streams.silence_alerts_stream, alerts.SILENCES_SQL)])
def test_alerts_after_a_stop(spark, tmp_path, job, sql):
    folder = os.path.join(data_root(), "sf0.001")
    tables = {ACTIVITY: read_email_tables(spark, folder).activity, SENDS: read_sends(spark, folder)}
    found = []
    for go in range(3):
        for name, df in tables.items():
            df.where(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == go).coalesce(2).write.mode("append").parquet(f"{tmp_path}/source/{name}.parquet")
        found.append({tuple(r) for r in job(spark, f"{tmp_path}/source", work_dir=f"{tmp_path}/work", max_files=1).collect()})
    assert found[0] - found[2], "no alert was taken back"
    assert_same_rows(found[2], duck_connection(folder).execute(sql).fetchall())
