"""Extraction and ingest jobs over the saved captures below ``root``.

Ingest jobs treat ``raw_release`` below ``root`` as the existing lake (read
only), append the newly landed rows to a lake folder of their own (default:
a new folder in the shared working folder), quarantine rejects next to it,
and return the landed rows as read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from releasewatch.operators import extract as ex
from releasewatch.operators import ingest as ing
from releasewatch.operators.conform import known_app_ids
from releasewatch.session import run_dir
from releasewatch.sources.captures import read_captures
from releasewatch.sources.landed_keys import KEY, LandedKeys
from releasewatch.sources.schemas import RAW_LAKE
from releasewatch.sources.tables import read_table


def steam_listings(spark: SparkSession, root: str) -> DataFrame:
    return ex.steam_listings(read_captures(spark, root))


def steam_details(spark: SparkSession, root: str) -> DataFrame:
    return ex.steam_details(read_captures(spark, root))


def gog_listings(spark: SparkSession, root: str) -> DataFrame:
    return ex.gog_listings(read_captures(spark, root))


def gog_attributes(spark: SparkSession, root: str) -> DataFrame:
    return ex.gog_attributes(read_captures(spark, root))


def gog_details(spark: SparkSession, root: str) -> DataFrame:
    return ex.gog_details(read_captures(spark, root))


def epic_listings(spark: SparkSession, root: str) -> DataFrame:
    return ex.epic_listings(read_captures(spark, root))


def epic_details(spark: SparkSession, root: str) -> DataFrame:
    return ex.epic_details(read_captures(spark, root))


def epic_namespace(spark: SparkSession, root: str) -> DataFrame:
    captures = read_captures(spark, root)
    return ex.epic_namespace(ex.epic_listings(captures), ex.epic_product_map(captures))


def new_listings(spark: SparkSession, root: str) -> DataFrame:
    return ex.new_listings(read_captures(spark, root), known_app_ids(read_table(spark, root, "raw_release")))


def capture_rejects(spark: SparkSession, root: str) -> DataFrame:
    """New releases that can't land because their details are missing or failed, to watch and retry."""
    return ing.capture_rejects(read_captures(spark, root), read_table(spark, root, "raw_release"))


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Rows landed below ``path`` (empty when nothing was written)."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(RAW_LAKE).parquet(path).select(*ing.LAKE_COLUMNS)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], RAW_LAKE).select(*ing.LAKE_COLUMNS)


def landed_keys(spark: SparkSession, root: str, lake: str) -> LandedKeys:
    """Keys of all releases stored below ``root`` or landed in ``lake``, kept beside ``lake`` from run to run.

    The lake itself is only read for the first run, and after one that stopped midway.
    """
    keys = LandedKeys(spark, f"{lake.rstrip('/')}-keys")
    if not keys.is_complete():
        keys.catch_up(read_table(spark, root, "raw_release").select(*KEY).unionByName(read_lake(spark, lake).select(*KEY)))
    return keys


def land(spark: SparkSession, landed: DataFrame, rejects: DataFrame | None, lake: str | None,
         purpose: str, keys: LandedKeys | None = None) -> DataFrame:
    """Quarantine rejects, append landed rows to the lake, and their keys to ``keys``, and read them back.

    The landed rows are written first to a staging folder so that the lake
    append and the returned rows come from one computation; nothing is written
    to the lake when no release is new.
    """
    work = run_dir(spark, purpose)
    lake = lake or f"{work}/lake"
    if rejects is not None:
        rejects.write.mode("append").parquet(f"{work}/rejects")
    staged = f"{work}/landed"
    landed.write.mode("overwrite").parquet(staged)
    rows = spark.read.schema(RAW_LAKE).parquet(staged).select(*ing.LAKE_COLUMNS)
    if not rows.take(1):
        return rows
    run = keys.begin() if keys else None
    ing.append_lake(rows, lake)
    if keys:
        keys.add(rows)
        keys.end(run)
    return rows


def land_new(spark: SparkSession, root: str, lake: str | None, purpose: str,
             find: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame | None]]) -> DataFrame:
    """Land what ``find`` (captures, known releases) gives as new rows and rejects.

    Without a ``lake``, releases below ``root`` are known and rows land in a new folder.
    """
    keys = landed_keys(spark, root, lake) if lake else None
    before = keys.read() if keys else read_table(spark, root, "raw_release").select(*KEY)
    return land(spark, *find(read_captures(spark, root), before), lake, purpose, keys)


def land_all(spark: SparkSession, root: str, lake: str, first: date = date(2025, 7, 1),
             last: date = date(2025, 8, 8)) -> None:
    """Land the releases of all three stores that ``lake`` lacks, and quarantine those without usable details.

    Epic releases are those of the days ``first`` to ``last``.
    """
    captures, before = read_captures(spark, root), read_lake(spark, lake)
    land(spark, *ing.steam_ingest(captures, before), lake, "steam-ingest")
    land(spark, *ing.gog_ingest(captures, before), lake, "gog-ingest")
    land(spark, ing.epic_backfill(captures, before, first, last),
         ing.capture_rejects(captures, before).filter("store_name = 'epic'"), lake, "epic-ingest")


def steam_ingest(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    return land_new(spark, root, lake, "steam-ingest", ing.steam_ingest)


def gog_ingest(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    return land_new(spark, root, lake, "gog-ingest", ing.gog_ingest)


def epic_ingest(spark: SparkSession, root: str, day: date = date(2025, 8, 8),
                lake: str | None = None) -> DataFrame:
    return land_new(spark, root, lake, "epic-ingest", lambda captures, before: (ing.epic_ingest(captures, before, day), None))


def epic_backfill(spark: SparkSession, root: str, first: date = date(2025, 7, 1),
                  last: date = date(2025, 8, 8), lake: str | None = None) -> DataFrame:
    return land_new(spark, root, lake, "epic-backfill",
                    lambda captures, before: (ing.epic_backfill(captures, before, first, last), None))
