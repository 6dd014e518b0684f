"""Repairing a stored catalog so that it meets the constraints of the source database.

Stored files enforce no constraints, so loads that stopped midway and old
faults leave repeated keys and links that lead nowhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewatch.operators.catalog import VALID_STORES
from releasewatch.sources.schemas import DIMENSIONS


def without_repeats(rows: DataFrame, id_col: str, key: str, keep: Callable[[Column], Column] = F.min) -> DataFrame:
    """``rows`` with ``kept_id``, the id that stays for their ``key``, and a ``reason`` where that is another row's.

    Rows without a key are left alone.
    """
    kept = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(keep(F.col(id_col)).alias("kept_id"))
    return (rows.join(kept, key, "left").withColumn("kept_id", F.coalesce("kept_id", id_col))
            .withColumn("reason", F.when(F.col("kept_id") != F.col(id_col), "repeated"))
            .select(*rows.columns, "kept_id", "reason"))


def repaired_links(links: DataFrame, names: DataFrame, name_id: str, owners: DataFrame, owner_id: str,
                   nullable: bool = False) -> DataFrame:
    """``links`` led to the names that stay, with a ``reason``: ``moved``, or ``orphan`` where an end is gone.

    ``names`` and ``owners`` are what without_repeats() gives.  An owner that
    doesn't stay takes its links along.  With ``nullable`` a null id is no fault.
    """
    found = (links.join(names.select(F.col(name_id), F.col("kept_id").alias("_name")), name_id, "left")
             .join(owners.filter("reason is null").select(F.col(owner_id), F.lit(True).alias("_owned")), owner_id, "left"))

    def gone(match: str, end: str) -> Column:
        return F.col(match).isNull() & (F.col(end).isNotNull() if nullable else F.lit(True))

    orphan = gone("_name", name_id) | gone("_owned", owner_id)
    reason = F.when(orphan, "orphan").when(F.col("_name") != F.col(name_id), "moved")
    led = F.when(orphan, F.col(name_id)).otherwise(F.col("_name")).alias(name_id)
    return found.select(*[led if c == name_id else F.col(c) for c in links.columns], reason.alias("reason"))


def repaired_catalog(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All rows of the nine catalog tables with a ``reason`` where a row is taken out or moved, else null.

    * ``store``: a game of an unknown store.
    * ``repeated``: a game that shares its app id with a smaller game id, a
      name that has a smaller id too, or a subscriber who signed up again
      under a larger id.
    * ``orphan``: a link to something taken out or never stored.
    * ``moved``: a link that now leads to the name that stays; such rows stay.

    Text is compared exactly.  Subscribers' genre links may hold null ids.
    """
    game = tables["game"]
    known = F.coalesce(F.col("store_id").isin(list(VALID_STORES)), F.lit(False))
    games = without_repeats(game.filter(known), "game_id", "app_id").unionByName(
        game.filter(~known).withColumns({"kept_id": F.col("game_id"), "reason": F.lit("store")}))
    subscribers = without_repeats(tables["subscriber"], "subscriber_id", "subscriber_email", F.max)
    out = {"game": games, "subscriber": subscribers}
    for dim, id_col, name_col, bridge, _, _ in DIMENSIONS:
        out[dim] = without_repeats(tables[dim], id_col, name_col)
        out[bridge] = repaired_links(tables[bridge], out[dim], id_col, games, "game_id")
    out["subscriber_genre_assignment"] = repaired_links(
        tables["subscriber_genre_assignment"], out["genre"], "genre_id", subscribers, "subscriber_id", nullable=True)
    return {name: rows.select(*tables[name].columns, "reason") for name, rows in out.items()}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

CATALOG_REPAIR_SQL = """
WITH g AS (SELECT game_id, CASE WHEN store_id NOT IN (1, 2, 3) THEN 'store'
             WHEN game_id > MIN(game_id) FILTER (WHERE store_id IN (1, 2, 3)) OVER (PARTITION BY app_id) THEN 'repeated' END AS reason
           FROM game),
s AS (SELECT subscriber_id, CASE WHEN subscriber_id < MAX(subscriber_id) OVER (PARTITION BY subscriber_email)
        THEN 'repeated' END AS reason FROM subscriber),
n AS (SELECT 'genre' AS dim, genre_id AS id, genre_id > MIN(genre_id) OVER (PARTITION BY genre_name) AS again FROM genre
      UNION ALL SELECT 'publisher', publisher_id, publisher_id > MIN(publisher_id) OVER (PARTITION BY publisher_name) FROM publisher
      UNION ALL SELECT 'developer', developer_id, developer_id > MIN(developer_id) OVER (PARTITION BY developer_name) FROM developer),
l AS (SELECT 'genre' AS dim, genre_assignment_id AS link, genre_id AS id, game_id FROM genre_assignment
      UNION ALL SELECT 'publisher', publisher_assignment_id, publisher_id, game_id FROM publisher_assignment
      UNION ALL SELECT 'developer', developer_assignment_id, developer_id, game_id FROM developer_assignment),
r AS (
  SELECT 'game' AS table_name, game_id AS id, reason FROM g
  UNION ALL SELECT 'subscriber', subscriber_id, reason FROM s
  UNION ALL SELECT dim, id, 'repeated' FROM n WHERE again
  UNION ALL SELECT l.dim || '_assignment', link,
      CASE WHEN n.id IS NULL OR g.game_id IS NULL OR g.reason IS NOT NULL THEN 'orphan' WHEN again THEN 'moved' END
    FROM l LEFT JOIN n ON n.dim = l.dim AND n.id = l.id LEFT JOIN g ON g.game_id = l.game_id
  UNION ALL SELECT 'subscriber_genre_assignment', subscriber_genre_assignment_id,
      CASE WHEN (genre_id IS NOT NULL AND n.id IS NULL) OR (a.subscriber_id IS NOT NULL AND s.subscriber_id IS NULL)
             OR s.reason IS NOT NULL THEN 'orphan' WHEN again THEN 'moved' END
    FROM subscriber_genre_assignment a LEFT JOIN n ON n.dim = 'genre' AND n.id = a.genre_id
      LEFT JOIN s ON s.subscriber_id = a.subscriber_id)
SELECT table_name, id, reason FROM r WHERE reason IS NOT NULL
"""
