"""Intermediate tables in the cluster's shared folder, and column names that cannot clash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxlens.session import fresh_work_dir


class Scratch:
    """Intermediate tables of one run, below the folder that ``spark.checkpoint.dir`` names.

    A kept table cuts the lineage: a lost executor costs only the tasks that
    read it.  ``drop`` removes a table of this run once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = fresh_work_dir(spark, job)
        self._made: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._made:
                target = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
                self._made.remove(name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
