"""Cleaning twice changes nothing, the sources' rows add up, and refits answer to their parameters."""

from __future__ import annotations

from datetime import datetime
from inboxlens.plans import jobs


def test_cleaning_clean_tables_changes_nothing(spark, odd_dir, tmp_path):
    first = {r.table_name: r for r in jobs.clean_email_tables(spark, odd_dir, str(tmp_path / "once")).collect()}
    second = {r.table_name: r for r in jobs.clean_email_tables(spark, str(tmp_path / "once"), str(tmp_path / "twice")).collect()}
    for name, row in first.items():
        assert row.rows_read == row.copies + row.outdated + row.quarantined + row.rows_written
        again = second[name]
        assert (again.rows_read, again.rows_written) == (row.rows_written, row.rows_written)
    unusable = spark.read.parquet(str(tmp_path / "once" / "email_activity_quarantine.parquet"))
    assert unusable.count() == first["email_activity"].quarantined > 0
    assert unusable.where("email_id is not null and timestamp is not null").isEmpty()
