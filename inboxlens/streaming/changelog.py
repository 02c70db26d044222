"""An exactly-once changelog sink for update-mode streaming aggregates.

``foreachBatch`` hands each micro-batch's changed rows to ``write_batch``, which
overwrites the folder ``batch=<id>``.  Spark re-runs a batch after a failure
with the same id and the same input, so the rewrite produces the same folder.
``read_latest`` keeps the row of the highest batch for each key.

A long-running stream adds one folder per micro-batch.  To keep reads short, write
what ``read_latest`` returns to a report table with an ordinary batch job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch"


def batch_writer(out_dir: str):
    """A ``foreachBatch`` function appending each micro-batch as its own idempotent folder."""
    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{BATCH}={batch_id}")
    return write_batch


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a changelog's folder when its stream starts: from then on a missing one is an error."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def read_latest(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The newest version of every key in a changelog folder: empty before the first batch, an error if it is missing."""
    log = spark.read.schema(StructType(list(schema.fields)).add(BATCH, "long")).parquet(out_dir)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    newest = (log.groupBy(*[F.col(k) for k in keys])
              .agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
