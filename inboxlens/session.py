"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import math
import tempfile
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "inboxlens", data_dir: str | None = None,
                  **conf) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the web UI off.

    Extra keyword arguments are Spark settings with dots written as
    underscores, e.g. ``spark_sql_shuffle_partitions=64``.  With ``data_dir``
    the shuffle partition count is sized from that folder's input volume
    (see ``size_shuffle_partitions``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    for key, value in conf.items():
        defaults[key.replace("_", ".")] = str(value)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if data_dir:
        size_shuffle_partitions(spark, data_dir)
    return spark


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files below ``path``, from file listings only.

    The binary-file source yields each file's ``length`` without reading its
    content when the content column is not selected, so this is one cheap,
    distributed listing job.
    """
    sizes = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .agg(F.coalesce(F.sum("length"), F.lit(0)).alias("n")))
    return int(sizes.first()["n"])


def size_shuffle_partitions(spark: SparkSession, data_dir: str,
                            partition_bytes: int = 256 * 1024 * 1024) -> int:
    """Raise the shuffle partition count so one partition holds about ``partition_bytes``.

    The count is sized from the input, an upper bound on what any job here
    shuffles (scans keep few columns and aggregate map-side first).  Adaptive
    execution merges small partitions after each map stage but never splits a
    large one, so the count has to start high enough for the biggest table.  It
    is only ever raised, never lowered below the session's setting.
    """
    wanted = math.ceil(input_bytes(spark, data_dir) / partition_bytes)
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = max(current, wanted)
    spark.conf.set("spark.sql.shuffle.partitions", str(count))
    return count


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, stream progress and saved models
    below it, so every executor must be able to reach it.  When the setting is
    missing on a local master (one machine is the whole cluster) a fresh
    temporary folder is used; on a real cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="inboxlens-")
            spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
        return _LOCAL_FALLBACK[key]
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can reach "
        "(HDFS, S3, a shared mount) before running jobs that save state."
    )


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new folder ``inboxlens/<name>-<UTC time>-<random>`` below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/inboxlens/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed below ``spark.checkpoint.dir``.

    A join can split the partitions of a hot key only where both sides are plain
    shuffles of their rows.  An aggregated side is not, until it is written.  Spark
    deletes the files once nothing refers to them any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
