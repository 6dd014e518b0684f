"""Analytics jobs: genre trends, price statistics, studio networks, sketches and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from releasewatch.operators import dashboard as d
from releasewatch.operators import insights as ins
from releasewatch.sources.captures import read_captures
from releasewatch.sources.tables import read_table


def _gg(spark: SparkSession, root: str) -> DataFrame:
    return d.game_genres(read_table(spark, root, "game"), read_table(spark, root, "genre"),
                         read_table(spark, root, "genre_assignment"))


def genre_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    return ins.genre_weekly_trend(read_table(spark, root, "game"), _gg(spark, root))


def price_stats_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return ins.price_stats_by_genre(_gg(spark, root))


def publisher_release_summary(spark: SparkSession, root: str) -> DataFrame:
    return ins.publisher_release_summary(read_table(spark, root, "game"),
                                         read_table(spark, root, "publisher"),
                                         read_table(spark, root, "publisher_assignment"),
                                         _gg(spark, root))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    return ins.price_changes(read_table(spark, root, "raw_release"))


def cross_store_titles(spark: SparkSession, root: str) -> DataFrame:
    return ins.cross_store_titles(read_table(spark, root, "game"))


def studio_components(spark: SparkSession, root: str) -> DataFrame:
    return ins.studio_components(read_table(spark, root, "game"),
                                 read_table(spark, root, "publisher_assignment"),
                                 read_table(spark, root, "developer_assignment"))


def player_count_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return ins.player_count_percentiles(ins.valid_player_polls(read_captures(spark, root)))


def approx_median_price_by_store(spark: SparkSession, root: str) -> DataFrame:
    return ins.approx_median_price_by_store(read_table(spark, root, "game"))


def approx_publishers_per_genre(spark: SparkSession, root: str) -> DataFrame:
    return ins.approx_publishers_per_genre(_gg(spark, root),
                                           read_table(spark, root, "publisher_assignment"))


def genre_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return ins.genre_suggestions(read_table(spark, root, "game"), _gg(spark, root))
