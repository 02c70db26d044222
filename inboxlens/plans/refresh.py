"""Monthly engagement by list, kept current by computing only the months whose rows changed."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.functions.dates import index_month, index_year, month_index, ntz
from inboxlens.functions.metrics import CLICK, HARD_BOUNCE, OPEN, action_kind
from inboxlens.session import checkpoint_root
from inboxlens.sources import read_email_tables, read_sends

MAIL = "mail"
#: Figures of the table and the kind of row that each counts people of.
FIGURES = {"recipients": MAIL, "openers": OPEN, "clickers": CLICK, "hard_bouncers": HARD_BOUNCE}
TABLE = "list_id string, recipients bigint, openers bigint, clickers bigint, hard_bouncers bigint, source_rows string, year int, month int"


def monthly_rows(sends: DataFrame, activity: DataFrame) -> DataFrame:
    """Dated deliveries and actions in one table: ``list_id``, ``at`` (the time), ``kind`` and ``email_id``."""
    mails = sends.select("list_id", F.col("delivered_at").alias("at"), F.lit(MAIL).alias("kind"), "email_id")
    return mails.unionByName(activity.select("list_id", F.col("timestamp").alias("at"), action_kind().alias("kind"), "email_id")).where("at is not null")


def source_state(rows: DataFrame) -> dict[int, str]:
    """For each month a text that changes when its rows do, whatever their order."""
    row = F.xxhash64("list_id", "at", "kind", "email_id")
    months = rows.groupBy(month_index("at").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("x"), F.sum(F.pmod(row, F.lit(2**31 - 1))).alias("s"))
    return {r["m"]: f"{r['n']}-{r['x']}-{r['s']}" for r in months.collect()}


def monthly_engagement(rows: DataFrame) -> DataFrame:
    """People reached, opening, clicking and bouncing hard, per list and month."""
    people = rows.select("list_id", month_index("at").alias("m"), "kind", "email_id").distinct()
    return people.groupBy("list_id", "m").agg(*[
        F.count(F.when(F.col("kind") == kind, F.col("email_id"))).alias(name) for name, kind in FIGURES.items()])


def _in_months(at: str, months: list[int]) -> Column:
    """Time ranges rather than month numbers, which the scans can skip by."""
    start = lambda m: ntz(f"{(m - 1) // 12:04d}-{(m - 1) % 12 + 1:02d}-01 00:00:00")
    return reduce(or_, [(F.col(at) >= start(m)) & (F.col(at) < start(m + 1)) for m in months])


def refresh_monthly_engagement(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the table in ``table_dir`` up to date and return it.

    The table has a folder for each month, with the state of the rows that it was computed
    from.  Only months whose state differs are computed and replaced; the files of all
    others stay.  A month left without rows gets an empty file.  A run that was stopped
    can be called again.  ``table_dir`` is ``inboxlens/monthly-engagement`` below
    ``spark.checkpoint.dir`` unless given.
    """
    table_dir = (table_dir or f"{checkpoint_root(spark)}/inboxlens/monthly-engagement").rstrip("/")
    folder = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    table = lambda: spark.read.schema(TABLE).parquet(table_dir)
    rows = monthly_rows(read_sends(spark, data_dir), read_email_tables(spark, data_dir).activity)
    before = {12 * r["year"] + r["month"]: r["source_rows"] for r in table().select("year", "month", "source_rows").distinct().collect()}
    now = source_state(rows)
    changed = sorted(m for m in now if now[m] != before.get(m))
    if changed:
        state = F.create_map(*[F.lit(x) for m in changed for x in (m, now[m])])
        fresh = monthly_engagement(rows.where(_in_months("at", changed))).select(
            "list_id", *FIGURES, state[F.col("m")].alias("source_rows"), index_year("m").alias("year"), index_month("m").alias("month"))
        (fresh.repartition("year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month").parquet(table_dir))
    for m in before.keys() - now.keys():
        nothing = spark.createDataFrame([], TABLE).drop("year", "month")
        nothing.write.mode("overwrite").parquet(f"{table_dir}/year={(m - 1) // 12}/month={(m - 1) % 12 + 1}")
    return table().select("list_id", "year", "month", *FIGURES)


# DuckDB statement over the raw tables: everything from nothing.
MONTHLY_ENGAGEMENT_SQL = """
WITH r AS (SELECT list_id, date_trunc('month', delivered_at) AS m, 'mail' AS kind, email_id FROM email_sends
UNION ALL SELECT list_id, date_trunc('month', "timestamp"), CASE WHEN action = 'bounce' THEN type ELSE action END, email_id FROM email_activity)
SELECT list_id, year(m)::INT, month(m)::INT, count(DISTINCT email_id) FILTER (kind = 'mail'), count(DISTINCT email_id) FILTER (kind = 'open'),
       count(DISTINCT email_id) FILTER (kind = 'click'), count(DISTINCT email_id) FILTER (kind = 'hard')
FROM r WHERE m IS NOT NULL GROUP BY list_id, m
"""
