"""Conforming raw release records of the three stores to the catalog's game shape.

Every rule is a column expression, so conforming is one projection fused
into the scan of the raw lake (whole-stage code generation, no Python).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewatch.functions.dates import SENTINEL, iso_day, parse_release, release_or_sentinel
from releasewatch.functions.ids import canonical_app_id

LISTS = ("publishers", "developers", "genres")


def steam_storage(minimum: Column) -> Column:
    """Text between '<strong>Storage:</strong> ' and the next ' available space', else null."""
    return F.nullif(F.regexp_extract(minimum, r"<strong>Storage:</strong> ([^\n]+?) available space", 1),
                    F.lit(""))


def text_or_empty(minimum: Column) -> Column:
    return F.coalesce(minimum, F.lit(""))


def epic_storage(minimum: Column) -> Column:
    return F.lit("")


@dataclass(frozen=True)
class StoreSpec:
    """Per-store conforming rules: id, and how storage requirements are read."""
    store_id: int
    storage: Callable[[Column], Column]


STORE_SPECS = {
    "steam": StoreSpec(1, steam_storage),
    "epic": StoreSpec(2, epic_storage),
    "gog": StoreSpec(3, text_or_empty),
}


def store_id_of(store_name: Column) -> Column:
    out = None
    for name, spec in STORE_SPECS.items():
        lit = F.lit(spec.store_id)
        out = F.when(store_name == name, lit) if out is None else out.when(store_name == name, lit)
    return out


def storage_requirements(store_name: Column, minimum: Column) -> Column:
    out = None
    for name, spec in STORE_SPECS.items():
        v = spec.storage(minimum)
        out = F.when(store_name == name, v) if out is None else out.when(store_name == name, v)
    return out


def conform_games(raw: DataFrame, defaults: bool = True) -> DataFrame:
    """One catalog-shaped row per raw row (repeats kept); lists default to [].

    Without ``defaults``, an unreadable release date and a missing price or
    currency stay null.
    """
    def given(value: Column, default) -> Column:
        return F.coalesce(value, F.lit(default)) if defaults else value

    s = F.col("store_name")
    empty = F.array().cast("array<string>")
    return raw.select(
        F.col("title").alias("game_name"),
        F.col("url").alias("game_url"),
        canonical_app_id(s, F.col("app_id")).alias("app_id"),
        store_id_of(s).cast("int").alias("store_id"),
        given(parse_release(F.col("release")), SENTINEL).alias("release_date"),
        F.col("description").alias("game_description"),
        storage_requirements(s, F.col("requirements.minimum")).alias("storage_requirements"),
        given(F.col("price"), 0).cast("long").alias("price"),
        given(F.col("currency"), "GBP").alias("currency"),
        F.col("image").alias("image_url"),
        *[F.coalesce(F.col(c), empty).alias(c) for c in LISTS],
        "fetched_at", "pos",
    )


GAME_COLUMNS = ["game_id", "game_name", "game_url", "app_id", "store_id", "release_date",
                "game_description", "storage_requirements", "price", "currency", "image_url"]


def keyed(raw: DataFrame, defaults: bool = True) -> DataFrame:
    """Conformed rows that have a canonical app id."""
    return conform_games(raw, defaults).filter(F.col("app_id").isNotNull())


def normalise_app_ids(raw: DataFrame) -> DataFrame:
    """Canonical decimal id of every distinct (store_name, app_id)."""
    pairs = raw.filter(F.col("app_id").isNotNull()).select("store_name", "app_id").distinct()
    return pairs.select("store_name", "app_id",
                        canonical_app_id(F.col("store_name"), F.col("app_id")).alias("canonical"))


def known_app_ids(raw: DataFrame) -> DataFrame:
    """App ids already in the lake, per store, as exact text."""
    return raw.filter(F.col("app_id").isNotNull()).select("store_name", "app_id").distinct()


def release_partitions(raw: DataFrame) -> DataFrame:
    """Release date (1900-12-31 when unreadable) and its year, month and day partition values."""
    d = release_or_sentinel(F.col("release"))
    return raw.select("store_name", "app_id", "release", d.alias("release_date"),
                      F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"),
                      F.dayofmonth(d).cast("int").alias("day"))



def released_on_day(raw: DataFrame, day: date = date(2025, 8, 7)) -> DataFrame:
    """Epic records whose release text names ``day`` in its first ten characters."""
    return (raw.filter((F.col("store_name") == "epic") & (iso_day(F.col("release")) == F.lit(day)))
            .select("store_name", "app_id", "url", "title", "release", "fetched_at"))


def new_games(raw: DataFrame, game: DataFrame) -> DataFrame:
    """Conformed raw rows whose (store_id, canonical app_id) is not in the catalog yet."""
    rows = keyed(raw)
    return rows.join(game.select("store_id", "app_id"), ["store_id", "app_id"], "left_anti") \
        .select(*rows.columns)


def first_per_key(df: DataFrame, key: list, order: list) -> DataFrame:
    """The first row of each key in ``order`` (ascending), as a map-side combined ``min``.

    A key holding a large share of the rows is reduced within each input
    partition before the shuffle, unlike a per-key window.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.min(F.struct(*order, *rest)).alias("_w")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


def store_union(raw: DataFrame) -> DataFrame:
    """One game per canonical app id across stores: steam, then epic, then gog wins."""
    rows = keyed(raw).drop(*LISTS)
    win = first_per_key(rows, ["app_id"], ["store_id", "fetched_at", "pos", "game_url"])
    return win.select("app_id", "store_id", "game_name", "game_url", "release_date",
                      "game_description", "storage_requirements", "price", "currency",
                      "image_url", "fetched_at", "pos")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

KNOWN_APP_IDS_SQL = """
SELECT DISTINCT store_name, app_id FROM raw_release WHERE app_id IS NOT NULL
"""

RELEASED_ON_DAY_SQL = """
SELECT store_name, app_id, url, title, release, fetched_at FROM raw_release
WHERE store_name = 'epic' AND regexp_matches(substr(release, 1, 10), '^\\d{4}-\\d{2}-\\d{2}$')
  AND TRY_CAST(substr(release, 1, 10) AS DATE) = DATE '2025-08-07'
"""

NORMALISE_APP_IDS_SQL = """
WITH p AS (SELECT DISTINCT store_name, app_id, trim(app_id, ' \t\n\r') AS t FROM raw_release
           WHERE app_id IS NOT NULL)
SELECT store_name, app_id,
  CASE WHEN store_name = 'epic' THEN
         CASE WHEN regexp_matches(t, '^[0-9a-fA-F]{1,32}$')
              THEN CAST(CAST(('0x' || lower(t)) AS UHUGEINT) AS VARCHAR) END
       ELSE CASE WHEN regexp_matches(t, '^[0-9]+$')
                 THEN CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END END
  END AS canonical
FROM p
"""
