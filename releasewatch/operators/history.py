"""Every version of each release over time, kept in tables that only grow."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasewatch.functions.dates import SENTINEL, parse_release
from releasewatch.functions.ids import canonical_app_id
from releasewatch.operators.conform import first_per_key, store_id_of
from releasewatch.sources.tables import is_missing

GAME = ["store_id", "app_id"]
RECORD = "store_id int, app_id string, fetched_at timestamp, pos int, url string, title string, release string, price long, " \
         "currency string"
VERSION = "store_id int, app_id string, version int, valid_from timestamp, valid_to timestamp, game_name string, " \
          "release_date date, price long, currency string"
DEFAULTS = {"game_name": "", "release_date": SENTINEL, "price": 0, "currency": "GBP"}
"""Tracked values, and what a first record takes where it has none."""


def release_records(raw: DataFrame) -> DataFrame:
    """One record for each game and capture time: the first by position, link and values, nulls first."""
    rows = raw.select(store_id_of(F.col("store_name")).cast("int").alias("store_id"),
                      canonical_app_id(F.col("store_name"), F.col("app_id")).alias("app_id"),
                      "fetched_at", "pos", "url", "title", "release", "price", "currency")
    return one_record(rows.filter(F.col("app_id").isNotNull()))


def one_record(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, [*GAME, "fetched_at"], ["pos", "url", "title", "release", "price", "currency"])


def versions(records: DataFrame) -> DataFrame:
    """The versions of each game: a new one starts with the first record and wherever a value changes.

    A record without a value (empty title or currency, unreadable date, no
    price) keeps that of the record before.  A game's records are compared day
    by day, each day starting from the last values of the days before it, so
    that a game captured all the time is spread over many tasks.
    """
    given = {"game_name": F.nullif("title", F.lit("")), "release_date": parse_release(F.col("release")),
             "price": F.col("price"), "currency": F.nullif("currency", F.lit(""))}
    rows = records.select(*GAME, "fetched_at", F.to_date("fetched_at").alias("_day"), *[v.alias(c) for c, v in given.items()])

    def last_value(c: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct("fetched_at", c)))[c].alias(c)

    earlier = Window.partitionBy(*GAME).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*GAME, "_day").agg(*[last_value(c) for c in DEFAULTS])
    before = days.select(*GAME, "_day", (F.count("_day").over(earlier) > 0).alias("_known"), *[
        F.coalesce(F.last(c, ignorenulls=True).over(earlier), F.lit(default)).alias(f"_{c}") for c, default in DEFAULTS.items()])
    today = Window.partitionBy(*GAME, "_day").orderBy("fetched_at")
    so_far = today.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.join(before, [*GAME, "_day"]).select(*GAME, "_day", "fetched_at", "_known", *[f"_{c}" for c in DEFAULTS], *[
        F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"_{c}")).alias(c) for c in DEFAULTS])
    first = ~F.col("_known") & (F.row_number().over(today) == 1)
    changed = reduce(or_, [F.col(c) != F.coalesce(F.lag(c).over(today), F.col(f"_{c}")) for c in DEFAULTS])
    starts = filled.withColumn("_starts", first | changed).filter("_starts")
    # Only changes are left, few for each game.
    order = Window.partitionBy(*GAME).orderBy("fetched_at")
    return starts.select(*GAME, F.row_number().over(order).alias("version"), F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(order).alias("valid_to"), *DEFAULTS)


class ReleaseHistory:
    """The history of all releases below ``path``, brought up to date batch by batch, in any order.

    ``records`` keeps what each capture said, as a late one can split a
    version.  An update works out all versions of the games it names and
    appends them under a new revision; a game's last revision counts.  An
    update that stopped is finished by running it again with the same rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _stored(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as err:
            if not is_missing(err):
                raise
            return self.spark.createDataFrame([], schema)

    def update(self, raw: DataFrame) -> None:
        """Add raw rows, also older ones than those stored, and rows stored before."""
        batch = release_records(raw)
        batch.write.mode("append").parquet(f"{self.path}/records")
        named = batch.select(*GAME).distinct()
        records = one_record(self._stored("records", RECORD).join(named, GAME, "left_semi"))
        revision = 1 + (self._stored("versions", "revision long").agg(F.max("revision")).first()[0] or 0)
        versions(records).withColumn("revision", F.lit(revision).cast("long")).write.mode("append").parquet(f"{self.path}/versions")

    def read(self) -> DataFrame:
        stored = self._stored("versions", f"{VERSION}, revision long")
        last = stored.groupBy(*GAME).agg(F.max("revision").alias("revision"))
        return stored.join(last, [*GAME, "revision"], "left_semi").drop("revision")

    def at(self, moment: Column) -> DataFrame:
        """The catalog as it stood at a moment: the version of each game that was valid then."""
        return self.read().filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.  ``canonical`` is NORMALISE_APP_IDS_SQL.

def history_sql(canonical: str) -> str:
    """SQL over raw_release, for sources whose release texts are in the forms of the stored tables."""
    return f"""
WITH c AS ({canonical}),
r AS (SELECT CASE store_name WHEN 'steam' THEN 1 WHEN 'epic' THEN 2 ELSE 3 END AS store_id, canonical AS app_id, fetched_at,
        NULLIF(title, '') AS game_name, price, NULLIF(currency, '') AS currency, trim(release, ' \t\n\r') AS t,
        ROW_NUMBER() OVER (PARTITION BY store_name, canonical, fetched_at ORDER BY pos NULLS FIRST, url NULLS FIRST,
          title NULLS FIRST, release NULLS FIRST, price NULLS FIRST, currency NULLS FIRST) AS n
      FROM raw_release JOIN c USING (store_name, app_id) WHERE canonical IS NOT NULL),
d AS (SELECT *, CAST(COALESCE(TRY_STRPTIME(t, '%d %b, %Y'), TRY_STRPTIME(t, '%b %d, %Y'), TRY_STRPTIME(t, '%B %d, %Y'),
        CASE WHEN regexp_matches(t, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ].*)?$') THEN TRY_STRPTIME(t[:10], '%Y-%m-%d') END) AS DATE)
        AS release_date FROM r WHERE n = 1),
f AS (SELECT store_id, app_id, fetched_at,
        COALESCE(LAST_VALUE(game_name IGNORE NULLS) OVER w, '') AS game_name,
        COALESCE(LAST_VALUE(release_date IGNORE NULLS) OVER w, DATE '1900-12-31') AS release_date,
        COALESCE(LAST_VALUE(price IGNORE NULLS) OVER w, 0) AS price,
        COALESCE(LAST_VALUE(currency IGNORE NULLS) OVER w, 'GBP') AS currency
      FROM d WINDOW w AS (PARTITION BY store_id, app_id ORDER BY fetched_at ROWS UNBOUNDED PRECEDING)),
s AS (SELECT *, (game_name, release_date, price, currency) IS DISTINCT FROM
        LAG((game_name, release_date, price, currency)) OVER (PARTITION BY store_id, app_id ORDER BY fetched_at) AS starts FROM f)
SELECT store_id, app_id, CAST(ROW_NUMBER() OVER w AS INT) AS version, fetched_at AS valid_from,
       LEAD(fetched_at) OVER w AS valid_to, game_name, release_date, price, currency
FROM s WHERE starts WINDOW w AS (PARTITION BY store_id, app_id ORDER BY fetched_at)
"""
