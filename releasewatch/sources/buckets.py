"""Parquet tables stored in buckets of one column, so that joins on it don't move them."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewatch.sources.tables import is_missing

ROWS = 4_000_000
"""Rows for which a bucket is planned."""


class BucketedTable:
    """A growing table below ``path``, bucketed and sorted by ``key``.

    The number of buckets is chosen when rows are first added, from how many
    there are, and stored beside the table: any later session that opens the
    path goes on with it.  Stored rows are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, key: str):
        self.spark, self.path, self.columns, self.key = spark, path.rstrip("/"), columns, key
        self.name = f"bucketed_{hashlib.md5(self.path.encode()).hexdigest()}"
        self.buckets = self._stored_buckets()
        if self.buckets:
            self._register()

    def _stored_buckets(self) -> int | None:
        try:
            return self.spark.read.schema("buckets int").parquet(f"{self.path}/layout").first().buckets
        except AnalysisException as err:
            if not is_missing(err):
                raise
            return None

    def _register(self) -> None:
        folder = f"{self.path}/rows".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.columns}) USING parquet CLUSTERED BY ({self.key}) "
                       f"SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{folder}'")

    def create(self, rows: int, least: int = 8) -> None:
        """Lay the table out for ``rows`` rows in ``least`` buckets or more, unless it exists."""
        if not self.buckets:
            buckets = max(least, -(-rows // ROWS))
            self.spark.range(1).selectExpr(f"{buckets} AS buckets").write.parquet(f"{self.path}/layout")
            self.buckets = buckets
            self._register()

    def read(self) -> DataFrame:
        return self.spark.table(self.name) if self.buckets else self.spark.createDataFrame([], self.columns)

    def append(self, rows: DataFrame) -> None:
        """Add rows to a table that create() has laid out.

        They are dealt by bucket number, so that each bucket gets one file
        even where Spark uses another number of partitions.
        """
        (rows.repartition(self.buckets, F.expr(f"pmod(hash({self.key}), {self.buckets})")).write.mode("append").format("parquet")
         .bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(self.name))
