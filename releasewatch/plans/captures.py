"""Capture-log jobs: current documents, capture health and player counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from releasewatch.operators import captures as ops
from releasewatch.sources import captures as src


def latest_captures(spark: SparkSession, root: str) -> DataFrame:
    return src.latest_captures(src.read_captures(spark, root))


def capture_failures(spark: SparkSession, root: str) -> DataFrame:
    return ops.capture_failures(src.read_captures(spark, root))


def player_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.player_counts(src.read_captures(spark, root))
