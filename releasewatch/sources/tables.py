"""Reading tables with declared schemas, and a catalog that grows by appends.

A table lives either as one Parquet file ``<root>/<name>.parquet`` or as a
Parquet folder ``<root>/<name>``.  The catalog store layers an append folder
over a read-only base snapshot, so a load never rewrites what it reads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from releasewatch.sources.schemas import TABLES


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLES[name])


def is_missing(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; column pruning and filters reach Parquet.

    Takes ``<root>/<name>.parquet`` or else ``<root>/<name>``, in whatever store
    Spark can read; fails where there is neither.
    """
    reader = spark.read.schema(TABLES[name])
    plain = f"{root.rstrip('/')}/{name}"
    try:
        return reader.parquet(f"{plain}.parquet")
    except AnalysisException as err:
        if not is_missing(err):
            raise
        return reader.parquet(plain)


def read_appended(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Rows appended to a folder so far; none where nothing was written yet."""
    try:
        return spark.read.schema(TABLES[name]).parquet(path)
    except AnalysisException as err:
        if not is_missing(err):
            raise
        return empty(spark, name)


class CatalogStore:
    """The ten catalog tables: a read-only base snapshot plus an append folder.

    ``read(name)`` returns the union of both layers; ``append(name, df)`` adds
    files to the append folder only.  Re-reading after an append sees the new
    rows, which is what makes every load step an idempotent anti join.
    """

    def __init__(self, spark: SparkSession, base: str | None, appends: str):
        self.spark = spark
        self.base = base
        self.appends = appends.rstrip("/")

    def read(self, name: str) -> DataFrame:
        added = read_appended(self.spark, f"{self.appends}/{name}", name)
        return read_table(self.spark, self.base, name).unionByName(added) if self.base else added

    def append(self, name: str, df: DataFrame) -> None:
        cols = [f.name for f in TABLES[name].fields]
        df.select(*cols).write.mode("append").parquet(f"{self.appends}/{name}")
