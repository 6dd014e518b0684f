"""Dashboard and weekly-report jobs over a catalog stored below ``root``.

Each job takes ``(spark, root)``, scans only the tables and columns it needs,
and returns a lazy DataFrame.  Parameters default to the dashboard's and the
weekly report's fixed settings.  ``stores`` (ids) and ``genres`` (names) narrow a
dashboard figure down to games of those stores that carry any of those genres.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from releasewatch import AS_OF, STORES
from releasewatch.operators import dashboard as d
from releasewatch.operators import weekly as w
from releasewatch.operators.captures import player_counts as _player_counts
from releasewatch.session import run_dir, staged
from releasewatch.sources.captures import read_captures
from releasewatch.sources.tables import read_table


def _gg(spark: SparkSession, root: str, game: DataFrame | None = None) -> DataFrame:
    game = read_table(spark, root, "game") if game is None else game
    return d.game_genres(game, read_table(spark, root, "genre"),
                         read_table(spark, root, "genre_assignment"))


def game_genres(spark: SparkSession, root: str) -> DataFrame:
    return _gg(spark, root)


def filter_games(spark: SparkSession, root: str, stores=(1, 3), genres=("RPG", "Puzzle")) -> DataFrame:
    return d.filter_games(read_table(spark, root, "game"), read_table(spark, root, "genre"),
                          read_table(spark, root, "genre_assignment"), stores, genres)


def _selection(spark: SparkSession, root: str, stores, genres) -> DataFrame:
    """Games of a dashboard selection; without stores and genres, the whole catalog."""
    if stores is None and genres is d.ALL:
        return read_table(spark, root, "game")
    return filter_games(spark, root, STORES if stores is None else stores, genres)


def paid_prices(spark: SparkSession, root: str, stores=None, genres=d.ALL) -> DataFrame:
    return d.paid_prices(_selection(spark, root, stores, genres))


def mean_price(spark: SparkSession, root: str, stores=None, genres=d.ALL) -> DataFrame:
    return d.mean_price(_selection(spark, root, stores, genres))


def release_count(spark: SparkSession, root: str, as_of: datetime = AS_OF, stores=None,
                  genres=d.ALL) -> DataFrame:
    return d.release_count(_selection(spark, root, stores, genres), as_of)


def free_count(spark: SparkSession, root: str, stores=None, genres=d.ALL) -> DataFrame:
    return d.free_count(_selection(spark, root, stores, genres))


def releases_by_day(spark: SparkSession, root: str, since: date = date(2025, 7, 31),
                    as_of: datetime = AS_OF, stores=None, genres=d.ALL) -> DataFrame:
    return d.releases_by_day(_selection(spark, root, stores, genres), since, as_of)


def price_bucket_shares(spark: SparkSession, root: str, stores=None, genres=d.ALL) -> DataFrame:
    return d.price_bucket_shares(_selection(spark, root, stores, genres))


def releases_by_weekday(spark: SparkSession, root: str, stores=None, genres=d.ALL) -> DataFrame:
    return d.releases_by_weekday(_selection(spark, root, stores, genres))


def releases_by_store(spark: SparkSession, root: str, stores=None, genres=d.ALL) -> DataFrame:
    return d.releases_by_store(_selection(spark, root, stores, genres))


def mean_price_by_store(spark: SparkSession, root: str, stores=None, genres=d.ALL) -> DataFrame:
    return d.mean_price_by_store(_selection(spark, root, stores, genres))


def genre_pairs(spark: SparkSession, root: str, stores=None, genres=d.ALL) -> DataFrame:
    return d.genre_pairs(_gg(spark, root, _selection(spark, root, stores, genres)))


def top_genres(spark: SparkSession, root: str, stores=(1, 2, 3), genres=("Indie",), k: int = 5) -> DataFrame:
    games = filter_games(spark, root, stores, genres)
    return d.top_genres(_gg(spark, root, games), exclude=genres or (), k=k)


def genre_options(spark: SparkSession, root: str) -> DataFrame:
    return d.genre_options(_gg(spark, root))


def rank_game_genres(spark: SparkSession, root: str) -> DataFrame:
    return d.rank_game_genres(_gg(spark, root))


def most_played(spark: SparkSession, root: str) -> DataFrame:
    return d.most_played(read_table(spark, root, "game"), _player_counts(read_captures(spark, root)))


def dashboard_summary(spark: SparkSession, root: str, stores=(1, 2), genres=d.ALL,
                      as_of: datetime = AS_OF) -> DataFrame:
    games = filter_games(spark, root, stores, genres)
    return d.dashboard_summary(games, read_table(spark, root, "game"),
                               _player_counts(read_captures(spark, root)), as_of)


def dashboard_genre_summary(spark: SparkSession, root: str, stores=(1, 3), genres=("RPG", "Puzzle"),
                            as_of: datetime = AS_OF) -> DataFrame:
    """The headline figures of a dashboard narrowed down to some genres."""
    return dashboard_summary(spark, root, stores, genres, as_of)


def dashboard_charts(spark: SparkSession, root: str, stores=(1, 3), genres=("RPG", "Puzzle"),
                     since: date = date(2025, 7, 31), as_of: datetime = AS_OF) -> DataFrame:
    """The marks of every dashboard chart for one selection, so that a page needs one query."""
    # Every chart reads the selection, so it is stored once.
    games = staged(filter_games(spark, root, stores, genres), "dashboard-games")
    return d.dashboard_charts(games, staged(_gg(spark, root, games), "dashboard-genres"), genres or (), since, as_of)


def weekly_games(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return w.weekly_games(read_table(spark, root, "game"), as_of)


def weekly_mean_price(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return w.weekly_mean_price(weekly_games(spark, root, as_of))


def weekly_release_count(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return w.weekly_release_count(weekly_games(spark, root, as_of))


def weekly_free_count(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return w.weekly_free_count(weekly_games(spark, root, as_of))


def weekly_releases_by_day(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return w.weekly_releases_by_day(weekly_games(spark, root, as_of))


def weekly_top_genres(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """The five genres with the most releases this week (the headline weekly question)."""
    return w.weekly_top_genres(weekly_games(spark, root, as_of), read_table(spark, root, "genre"),
                               read_table(spark, root, "genre_assignment"))


def weekly_price_histogram(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return w.weekly_price_histogram(weekly_games(spark, root, as_of))


def weekly_report(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return w.weekly_report(read_table(spark, root, "game"), read_table(spark, root, "genre"),
                           read_table(spark, root, "genre_assignment"), as_of)


def summary_recipients(spark: SparkSession, root: str) -> DataFrame:
    return w.summary_recipients(read_table(spark, root, "subscriber"))


def weekly_report_outbox(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                         outbox: str | None = None) -> DataFrame:
    """Render the weekly report for every summary subscriber and write the outbox table.

    The outbox is written below ``outbox`` (default: a new folder in the
    shared working folder) and read back; nothing is sent.
    """
    out = w.weekly_report_outbox(weekly_report(spark, root, as_of),
                                 summary_recipients(spark, root))
    path = outbox or run_dir(spark, "weekly-outbox")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def weekly_report_backfill(spark: SparkSession, root: str, first: date = date(2025, 6, 6),
                           last: date = date(2025, 8, 8)) -> DataFrame:
    return w.weekly_report_backfill(read_table(spark, root, "game"), first, last)
