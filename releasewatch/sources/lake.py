"""A raw lake whose many small files can be merged while nothing stored is ever deleted or overwritten."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from releasewatch.operators.ingest import with_release_parts
from releasewatch.session import staged
from releasewatch.sources.schemas import RAW_LAKE, RAW_RELEASE
from releasewatch.sources.tables import is_missing

DAY = ["store_name", "year", "month", "day"]
FILE_BYTES = 128 * 1024 * 1024


class ReleaseLake:
    """Raw releases below ``path``, partitioned by store and release year, month and day.

    Every write goes to a folder of its own, ``rows/write=...``, and counts only
    once the log names its partitions.  A merge writes a partition's rows to
    a new folder and its log entry replaces all older folders of that
    partition.  So a run that stops at any point loses and repeats nothing,
    and readers never see a half-written state.  Replaced folders stay on disk
    until their owner deletes them.  One job writes at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.rows, self.log = spark, f"{path.rstrip('/')}/rows", f"{path.rstrip('/')}/log"

    def _entries(self) -> DataFrame:
        """One entry for each partition that a finished write holds; later writes have greater numbers."""
        schema = "number long, write string, merged boolean, store_name string, year int, month int, day int"
        try:
            return self.spark.read.schema(schema).parquet(self.log)
        except AnalysisException as err:
            if not is_missing(err):
                raise
            return self.spark.createDataFrame([], schema)

    def live(self) -> DataFrame:
        """The log entries whose rows make up the lake: of each partition the last merge and all later writes."""
        entries = self._entries()
        last = entries.filter("merged").groupBy(*DAY).agg(F.max("number").alias("last"))
        return entries.join(last, DAY, "left").filter("last is null or number >= last").drop("last")

    def _scan(self, live: DataFrame) -> DataFrame | None:
        """The rows of the partition folders that ``live`` names; None without any."""
        # The driver lists the same folders to read a plain partitioned table.
        folders = [f"{self.rows}/write={e.write}/store_name={e.store_name}/year={e.year}/month={e.month}/day={e.day}"
                   for e in live.collect()]
        schema = StructType([*RAW_LAKE.fields, StructField("write", StringType())])
        return self.spark.read.schema(schema).option("basePath", self.rows).parquet(*folders) if folders else None

    def read(self) -> DataFrame:
        """All rows of the lake with their release year, month and day."""
        rows = self._scan(self.live())
        return self.spark.createDataFrame([], RAW_LAKE) if rows is None else rows.select(*RAW_LAKE.names)

    def _write(self, rows: DataFrame, merged: bool) -> None:
        write = uuid.uuid4().hex
        folder = f"{self.rows}/write={write}"
        rows.write.partitionBy(*DAY).parquet(folder)
        number = 1 + (self._entries().agg(F.max("number")).first()[0] or 0)
        held = self.spark.read.schema(RAW_LAKE).parquet(folder).select(*DAY).distinct()
        held.select(F.lit(number).cast("long").alias("number"), F.lit(write).alias("write"), F.lit(merged).alias("merged"),
                    *DAY).coalesce(1).write.mode("append").parquet(self.log)

    def append(self, releases: DataFrame) -> None:
        """Add raw releases; those with an unreadable release date go to 1900-12-31."""
        rows = with_release_parts(releases.select(*RAW_RELEASE.names))
        if not rows.isEmpty():
            self._write(rows.hint("rebalance", *[F.col(c) for c in DAY]), merged=False)

    def files(self) -> DataFrame:
        """Data files and bytes of each partition, and whether one merge wrote all of them."""
        live = staged(self.live(), "lake-folders")
        merged = live.groupBy(*DAY).agg(F.min("merged").alias("merged"))
        rows = self._scan(live)
        if rows is None:
            return merged.withColumns({"files": F.lit(0).cast("long"), "bytes": F.lit(0).cast("long")})
        each = rows.select(*DAY, "_metadata.file_path", "_metadata.file_size").distinct()
        return merged.join(each.groupBy(*DAY).agg(F.count("file_path").alias("files"), F.sum("file_size").alias("bytes")), DAY)

    def merge_files(self, file_bytes: int = FILE_BYTES) -> None:
        """Rewrite partitions whose rows fit in fewer files of about ``file_bytes``; others aren't read.

        A large partition is dealt to as many tasks as it gets files.
        """
        wanted = F.ceil(F.col("bytes") / file_bytes)
        todo = staged(self.files().filter(~F.col("merged") & (wanted < F.col("files")))
                      .select(*DAY, wanted.alias("_files")), "lake-merges")
        rows = self._scan(self.live().join(todo, DAY, "left_semi"))
        if rows is not None:
            dealt = rows.join(todo, DAY).withColumn("_file", F.expr("pmod(xxhash64(app_id, url, fetched_at, pos), _files)"))
            self._write(dealt.repartition(*DAY, "_file").select(*RAW_LAKE.names), merged=True)


def partition_report(before: DataFrame, lake: ReleaseLake) -> DataFrame:
    """Rows, apps and latest capture of each partition, with its data files now and ``before`` (as files() gave them)."""
    held = lake.read().groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("app_id").alias("apps"), F.max("fetched_at").alias("last_fetched_at"))
    return (held.join(before.select(*DAY, F.col("files").alias("files_before")), DAY)
            .join(lake.files().select(*DAY, F.col("files").alias("files_after")), DAY)
            .select(*DAY, "rows", "apps", "last_fetched_at", "files_before", "files_after"))
