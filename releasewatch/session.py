"""Session construction and the shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


ROW_CHECKS = {"parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1}
"""Parquet looks at the size of its buffers after 100 rows at first, which is too late for rows of many megabytes."""

LARGE_ROWS = ROW_CHECKS | {"parquet.block.size": 1 << 20}
"""Options to write a table of such rows.

Readers unpack up to 4,096 rows of a row group at once, so each large row gets a group of its own.
"""


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "releasewatch") -> SparkSession:
    """A session configured the way the jobs expect.

    UTC session time zone (capture times are UTC instants), adaptive query
    execution with skew-join splitting and partition coalescing, and no web UI.
    On a cluster pass the cluster master and a shuffle partition count sized
    to the data (roughly input bytes / 128 MB).
    """
    return (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that stage tables, keep streaming checkpoints or cut lineage write
    below it.  A local session without the setting gets a fresh local folder;
    on a cluster the setting is required, because executors do not share disks.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) \
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0]
    base = tempfile.mkdtemp(prefix="releasewatch-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/releasewatch/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/releasewatch/rdd")


def staged(df: DataFrame, purpose: str, **options) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back: cuts lineage, survives lost executors."""
    path = run_dir(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def expect_large_rows(spark: SparkSession) -> None:
    """Let whoever stores a result with rows of many megabytes do so in bounded memory.

    Sets ``ROW_CHECKS`` for the session, except what it has set itself.
    """
    for name, rows in ROW_CHECKS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(rows))
