"""Streams of the email tables: Parquet files read with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inboxlens.schemas import ACTIVITY_SCHEMA
from inboxlens.sources.tables import conform_frame


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    A folder is watched as it is.  A single file is named through a glob that
    matches only that file name, since the source requires a folder or a glob.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        head, name = os.path.split(path.rstrip("/"))
        return f"{head}/[{name[0]}]{name[1:]}"
    return path


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of one table from Parquet files, cast to their declared types."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_frame(reader.parquet(stream_path(path)), schema, keep_extra=False)


def activity_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``email_activity`` rows."""
    return table_stream(spark, path, ACTIVITY_SCHEMA, max_files_per_trigger)
