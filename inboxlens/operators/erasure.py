"""Erasure of people from every table that holds personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that name a person, and those that hold an address, by table.
PERSON_COLUMNS = {"email_lists": "id", "email_activity": "email_id", "email_sends": "email_id"}
ADDRESS_COLUMN = "email_address"


def _bare(address: Column) -> Column:
    """An address without surrounding white space and regardless of case."""
    return F.lower(F.regexp_replace(address, r"(?U)^\s+|\s+$", ""))


def without_people(df: DataFrame, person: str, ids: DataFrame, addresses: DataFrame) -> DataFrame:
    """``df`` without rows whose ``person`` is in ``ids`` or whose address is in ``addresses`` (one column each).

    Missing and blank values match nothing.  The requests are reduced to one row per
    value, so Spark can split the partitions of a frequent id or address.
    """
    wanted = ids.select(F.col(ids.columns[0]).alias("_id")).where(r"_id rlike '(?U)\\S'").distinct()
    kept = df.join(wanted, df[person] == wanted["_id"], "left_anti")
    if ADDRESS_COLUMN not in df.columns:
        return kept
    known = addresses.select(_bare(F.col(addresses.columns[0])).alias("_address")).where("_address != ''").distinct()
    return kept.join(known, _bare(F.col(ADDRESS_COLUMN)) == known["_address"], "left_anti")


# DuckDB statement over the raw tables, for the requests of everyone who unsubscribed.
ERASE_PEOPLE_SQL = r"""
WITH gone AS (SELECT DISTINCT id, lower(trim(email_address, e' \t\n\r')) AS a FROM email_lists WHERE status = 'unsubscribed'),
fates AS (SELECT 'email_lists' AS t, coalesce(id IN (SELECT id FROM gone) OR lower(trim(email_address, e' \t\n\r')) IN (SELECT a FROM gone WHERE a <> ''), false) AS hit FROM email_lists
UNION ALL SELECT 'email_activity', coalesce(email_id IN (SELECT id FROM gone), false)
          OR coalesce(lower(trim(email_address, e' \t\n\r')) IN (SELECT a FROM gone WHERE a <> ''), false) FROM email_activity
UNION ALL SELECT 'email_sends', coalesce(email_id IN (SELECT id FROM gone), false) FROM email_sends)
SELECT t, count(*), count(*) FILTER (hit), count(*) FILTER (NOT hit) FROM fates GROUP BY t
"""
