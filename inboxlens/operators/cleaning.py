"""Clean copies of the email tables, so that replayed rows and old snapshots no longer inflate counts and means."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlens.schemas import ACTIVITY, CAMPAIGNS, MEMBERS
from inboxlens.session import written

FATE = "_fate"
KEPT, OUTDATED, QUARANTINED = "kept", "outdated", "quarantined"


def sort_out(df: DataFrame, table: str) -> DataFrame:
    """The distinct rows of a table, each with what becomes of it in ``_fate``.

    Activity without a person or a time is quarantined.  Of a member's snapshots on
    one list all but the latest are outdated; a NULL ``last_changed`` is the earliest,
    and rows tied for the latest all stay.  Few rows have copies, so they are brought
    together before any are dropped: no task holds the rows of a whole input split.
    """
    rows = df.repartition(*[F.col(f"`{c}`") for c in df.columns]).distinct()
    if table == ACTIVITY:
        bad = F.col("email_id").isNull() | F.col("timestamp").isNull()
        return rows.withColumn(FATE, F.when(bad, QUARANTINED).otherwise(KEPT))
    if table == MEMBERS:
        latest = F.max("last_changed").over(Window.partitionBy("list_id", "id"))
        return rows.withColumn(FATE, F.when(F.col("last_changed").eqNullSafe(latest), KEPT).otherwise(OUTDATED))
    return rows.withColumn(FATE, F.lit(KEPT))


def clean_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write ``<table>.parquet`` for each table, and ``email_activity_quarantine.parquet``, to ``out_dir``.

    Returns per table ``rows_read``, ``copies``, ``outdated``, ``quarantined`` and
    ``rows_written``; the first is the sum of the others.
    """
    report = []
    for name, df in tables.items():
        sorted_out = written(sort_out(df, name))
        fates = {r[FATE]: r["count"] for r in sorted_out.groupBy(FATE).count().collect()}
        sorted_out.where(F.col(FATE) == KEPT).drop(FATE).write.parquet(f"{out_dir}/{name}.parquet")
        if name == ACTIVITY:
            sorted_out.where(F.col(FATE) == QUARANTINED).drop(FATE).write.parquet(f"{out_dir}/{name}_quarantine.parquet")
        read = df.count()
        report.append((name, read, read - sum(fates.values()), fates.get(OUTDATED, 0), fates.get(QUARANTINED, 0), fates.get(KEPT, 0)))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(report, "table_name string, rows_read bigint, copies bigint, outdated bigint, "
                                         "quarantined bigint, rows_written bigint")


_CLEANED_SQL = """
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read,
       (SELECT count(*) FROM {table}) - count(*) AS copies,
       count(*) FILTER (WHERE {outdated}) AS outdated, count(*) FILTER (WHERE {bad}) AS quarantined,
       count(*) FILTER (WHERE NOT ({outdated}) AND NOT ({bad})) AS rows_written
FROM (SELECT DISTINCT * FROM {table}) AS t"""
_NEWER = ("EXISTS (SELECT 1 FROM email_lists AS n WHERE n.list_id = t.list_id AND n.id = t.id "
          "AND n.last_changed > coalesce(t.last_changed, TIMESTAMP '0001-01-01'))")

CLEAN_EMAIL_TABLES_SQL = " UNION ALL ".join([
    _CLEANED_SQL.format(table=ACTIVITY, outdated="false", bad="email_id IS NULL OR timestamp IS NULL"),
    _CLEANED_SQL.format(table=CAMPAIGNS, outdated="false", bad="false"),
    _CLEANED_SQL.format(table=MEMBERS, outdated=_NEWER, bad="false"),
])
