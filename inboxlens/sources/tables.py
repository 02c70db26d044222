"""Load the three email tables and cast them to their declared types.

Loading never trims, case-folds, deduplicates or drops rows: the reports count
repeated rows as they are, so the loader only fixes types.  A floating NaN
becomes NULL, the one missing-value marker the reports understand.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from inboxlens.schemas import ACTIVITY, CAMPAIGNS, MEMBERS, SCHEMAS, SENDS, SENDS_SCHEMA


class MissingColumnsError(ValueError):
    """A declared column is absent from the source table."""


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(column: Column, dtype) -> Column:
    """Cast a column to its declared type, turning NaN into NULL for floats."""
    cast = column.cast(dtype)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.nanvl(cast, F.lit(None).cast(dtype))
    return cast


def conform_frame(df: DataFrame, schema: StructType, keep_extra: bool = True) -> DataFrame:
    """Select the declared columns with their declared types; fail if one is missing.

    Extra source columns are kept after the declared ones when ``keep_extra``.
    Column pruning still reaches the scan: later projections drop unused columns.
    """
    present = set(df.columns)
    missing = [f.name for f in schema if f.name not in present]
    if missing:
        raise MissingColumnsError(f"declared columns missing from source: {', '.join(missing)}")
    declared = {f.name for f in schema}
    cols = [conform(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema]
    if keep_extra:
        cols += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: StructType, keep_extra: bool = True,
               fmt: str = "parquet") -> DataFrame:
    """Read one table and conform it to ``schema``."""
    return conform_frame(spark.read.format(fmt).load(path), schema, keep_extra)


def read_jdbc_table(spark: SparkSession, url: str, name: str, schema: StructType,
                    properties: dict | None = None, partition_column: str | None = None,
                    lower_bound=None, upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """Read a table from a relational database and conform it to ``schema``.

    Give ``partition_column`` with its bounds and ``num_partitions`` so the read
    is split into parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return conform_frame(reader.load(), schema)


@dataclass(frozen=True)
class EmailTables:
    """The three typed input tables."""

    activity: DataFrame
    campaigns: DataFrame
    members: DataFrame


def read_email_tables(spark: SparkSession, data_dir: str) -> EmailTables:
    """Read ``email_activity``, ``email_campaigns`` and ``email_lists`` from a folder."""
    return EmailTables(
        activity=read_table(spark, table_path(data_dir, ACTIVITY), SCHEMAS[ACTIVITY]),
        campaigns=read_table(spark, table_path(data_dir, CAMPAIGNS), SCHEMAS[CAMPAIGNS]),
        members=read_table(spark, table_path(data_dir, MEMBERS), SCHEMAS[MEMBERS]),
    )


def read_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``email_sends``, the deliveries, from a folder."""
    return read_table(spark, table_path(data_dir, SENDS), SENDS_SCHEMA)


def register_views(tables: EmailTables) -> None:
    """Expose the typed tables as temporary views named after the tables."""
    tables.activity.createOrReplaceTempView(ACTIVITY)
    tables.campaigns.createOrReplaceTempView(CAMPAIGNS)
    tables.members.createOrReplaceTempView(MEMBERS)


def write_typed_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read the three tables with their declared schemas and write them as typed Parquet tables.

    Each table lands in ``out_dir/<table>.parquet``.  Returns one row per table
    with the rows read from the source and the rows found in the written table.
    """
    counts = []
    for name, schema in SCHEMAS.items():
        source = spark.read.parquet(table_path(data_dir, name))
        typed = conform_frame(source, schema)
        target = table_path(out_dir, name)
        typed.write.mode("errorifexists").parquet(target)
        rows_read = source.count()
        rows_written = spark.read.parquet(target).count()
        counts.append((name, rows_read, rows_written))
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")
