"""The capture log: saved store documents, and its current state per key.

One app may be polled constantly and hold a large share of all captures, so
"latest capture per key" is a grouped ``max`` over a struct, not a window:
the aggregate combines map-side and a hot key reaches the shuffle as one row
per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewatch.sources.tables import read_table

KEY = ["store_name", "kind", "key"]


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """Scan ``captures`` with its declared schema."""
    return read_table(spark, root, "captures")


def latest_captures(captures: DataFrame) -> DataFrame:
    """The current document per (store_name, kind, key).

    Greatest ``fetched_at`` wins; ties go to the greatest status, then the
    greatest body (nulls lowest), so repeated rows collapse to one.
    """
    best = F.max(F.struct("fetched_at", "status", "body", "url", "error")).alias("m")
    return (captures.groupBy(*KEY).agg(best)
            .select(*KEY, "m.url", "m.status", "m.error", "m.body", "m.fetched_at"))


def latest_of(captures: DataFrame, store: str, kind: str) -> DataFrame:
    """Latest capture of every key of one store and document kind (filter pushed to the scan)."""
    return latest_captures(captures.filter((F.col("store_name") == store) & (F.col("kind") == kind)))


def failed(status, error):
    """A capture failed when its status is missing or not 200, or it carries an error."""
    return status.isNull() | (status != 200) | error.isNotNull()
