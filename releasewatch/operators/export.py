"""Exporting the catalog to the relational database that serves the dashboard.

Tables are written parents first (store, dimensions, games, bridges,
subscribers, links) so foreign keys resolve, ids are written as stored, and
an export is refused while the catalog breaks a constraint of the target
schema: ``constraint_violations`` names the rows to repair first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewatch import STORES
from releasewatch.operators.catalog import constraint_violations
from releasewatch.sources.schemas import TABLES

EXPORT_ORDER = ("store", "genre", "publisher", "developer", "game", "genre_assignment",
                "publisher_assignment", "developer_assignment", "subscriber",
                "subscriber_genre_assignment")


def store_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(sorted(STORES.items()), TABLES["store"])


def export_manifest(tables: dict) -> DataFrame:
    """Rows and constraint violations per table, one row per exported table."""
    spark = next(iter(tables.values())).sparkSession
    bad = constraint_violations(tables).groupBy("table_name").agg(
        F.sum("rows").cast("long").alias("violations"))
    counts = None
    for name in EXPORT_ORDER:
        df = tables[name] if name in tables else store_table(spark)
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return (counts.join(bad, "table_name", "left")
            .select("table_name", "rows", F.coalesce("violations", F.lit(0)).cast("long")
                    .alias("violations")))


def export_jdbc(tables: dict, url: str, properties: dict, mode: str = "append",
                batch_size: int = 10000, connections: int = 8) -> None:
    """Write every table to ``url`` in foreign-key order; refuse a catalog with violations.

    ``connections`` caps the number of concurrent JDBC writers so a large
    cluster does not overwhelm the database; rows are inserted in batches.
    """
    if constraint_violations(tables).take(1):
        raise ValueError("the catalog breaks constraints; repair the rows that "
                         "constraint_violations reports before exporting")
    spark = next(iter(tables.values())).sparkSession
    props = dict(properties, batchsize=str(batch_size), numPartitions=str(connections))
    for name in EXPORT_ORDER:
        df = tables[name] if name in tables else store_table(spark)
        cols = [f.name for f in TABLES[name].fields]
        df.select(*cols).write.jdbc(url, name, mode=mode, properties=props)


def export_parquet(tables: dict, path: str) -> None:
    """Write every table, ids unchanged, plus the constraint report, below ``path``."""
    spark = next(iter(tables.values())).sparkSession
    for name in EXPORT_ORDER:
        df = tables[name] if name in tables else store_table(spark)
        df.select(*[f.name for f in TABLES[name].fields]).write.mode("errorifexists") \
            .parquet(f"{path}/{name}")
    constraint_violations(tables).write.mode("errorifexists").parquet(f"{path}/_constraint_violations")
