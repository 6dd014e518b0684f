"""Dashboard metrics over the catalog.

Every metric takes the game selection from ``filter_games`` (or the whole
``game`` table) and returns a small DataFrame.  Aggregations are hash
aggregations with map-side partial results; the only windows run over
already-aggregated rows (at most one row per genre or bucket).
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releasewatch import AS_OF, STORES
from releasewatch.functions.dates import clock_date, in_trailing_days
from releasewatch.functions.money import (
    DASHBOARD_RATES, converted_pence, is_paid, mean_pounds, pound_label,
)

ALL = None
"""Genre selection meaning "every game, with or without genres"."""


def store_name(store_id: Column) -> Column:
    """Store name from its fixed id; null for unknown ids."""
    out = None
    for sid, name in STORES.items():
        out = F.when(store_id == sid, F.lit(name)) if out is None else out.when(
            store_id == sid, F.lit(name))
    return out


def game_genres(game: DataFrame, genre: DataFrame, genre_assignment: DataFrame) -> DataFrame:
    """One row per assignment whose game and genre both exist (repeats kept, orphans dropped).

    The genre dimension is tiny and is broadcast by the planner's size check;
    game and assignments join on ``game_id`` (sort-merge at scale, or
    broadcast when the game side has been filtered down first).
    """
    g = game.select("game_id", "game_name", "store_id", "release_date", "price", "currency")
    return (genre_assignment.select("game_id", "genre_id")
            .join(g, "game_id")
            .join(genre.select("genre_id", "genre_name"), "genre_id")
            .select("game_id", "game_name", "store_id", "release_date", "price", "currency",
                    "genre_id", "genre_name"))


def filter_games(game: DataFrame, genre: DataFrame, genre_assignment: DataFrame,
                 stores, genres=ALL) -> DataFrame:
    """Games of the chosen stores carrying any chosen genre (exact names), once each.

    ``genres=ALL`` switches the genre test off and keeps games without genres.
    Empty selections give no rows.  The genre test is a semi join, so a game
    with several matching assignments still appears once.
    """
    stores = [int(s) for s in stores]
    g = game.filter(F.col("store_id").isin(stores)) if stores else game.limit(0)
    g = g.select("game_id", "game_name", "price", "currency", "store_id", "release_date")
    if genres is ALL:
        return g
    names = list(genres)
    if not names:
        return g.limit(0)
    chosen = genre.filter(F.col("genre_name").isin(names)).select("genre_id")
    carrying = genre_assignment.select("game_id", "genre_id").join(chosen, "genre_id", "left_semi")
    return g.join(carrying, "game_id", "left_semi")


def paid_prices(games: DataFrame, rates: dict = DASHBOARD_RATES) -> DataFrame:
    """Paid games (price > 0, currency listed in ``rates``) with their price in pounds."""
    pence = converted_pence(F.col("price"), F.col("currency"), rates)
    return (games.filter(is_paid(F.col("price"), F.col("currency"), rates))
            .select("game_id", "store_id", "currency", "price",
                    (pence.cast("double") / 100.0).alias("price_pounds")))


def _paid_sum(games: DataFrame, rates: dict):
    paid = is_paid(F.col("price"), F.col("currency"), rates)
    pence = converted_pence(F.col("price"), F.col("currency"), rates)
    return (F.sum(F.when(paid, pence)).alias("_pence"),
            F.count_if(F.coalesce(paid, F.lit(False))).alias("_paid"))


def mean_price(games: DataFrame, rates: dict = DASHBOARD_RATES) -> DataFrame:
    """Mean converted paid price in pounds with its '£x.yy' label ('N/A' without paid games)."""
    s, n = _paid_sum(games, rates)
    return (games.agg(s, n)
            .select(mean_pounds(F.col("_pence"), F.col("_paid")).alias("mean_price"),
                    pound_label(F.col("_pence"), F.col("_paid")).alias("label")))


def release_count(games: DataFrame, as_of: datetime = AS_OF, days=(7, 30)) -> DataFrame:
    """Games released in each trailing window, one row per window length, in one scan."""
    counts = [F.count_if(in_trailing_days(F.col("release_date"), as_of, d)).alias(f"_d{d}")
              for d in days]
    rows = F.array(*[F.struct(F.lit(int(d)).alias("days"), F.col(f"_d{d}").alias("releases"))
                     for d in days])
    return games.agg(*counts).select(F.inline(rows))


def free_count(games: DataFrame) -> DataFrame:
    """Games with price 0, whatever their date; null prices are not free."""
    return games.agg(F.count_if(F.col("price") == 0).alias("free_games"))


def releases_by_day(games: DataFrame, since: date = date(2025, 7, 31),
                    as_of: datetime = AS_OF) -> DataFrame:
    """Count per release date from ``since`` to the clock's date; empty dates absent."""
    return (games.filter(F.col("release_date").between(F.lit(since), F.lit(clock_date(as_of))))
            .groupBy("release_date").agg(F.count(F.lit(1)).alias("releases")))


BUCKETS = ((1, "£0-£10", 0, 10), (2, "£10-£20", 10, 20), (3, "£20-£30", 20, 30),
           (4, "£30-£40", 30, 40), (5, "£40+", 40, None))
"""Price buckets in pounds: order, label, open lower bound, open upper bound."""


def price_bucket_shares(games: DataFrame, rates: dict = DASHBOARD_RATES) -> DataFrame:
    """Percentage of bucketed paid games per ten-pound bucket (bounds excluded)."""
    p = converted_pence(F.col("price"), F.col("currency"), rates)
    order = None
    for o, _, lo, hi in BUCKETS:
        cond = p > F.lit(lo * 100) if hi is None else (p > F.lit(lo * 100)) & (p < F.lit(hi * 100))
        order = F.when(cond, F.lit(o)) if order is None else order.when(cond, F.lit(o))
    labels = F.create_map(*[x for o, lbl, _, _ in BUCKETS for x in (F.lit(o), F.lit(lbl))])
    counted = (games.filter(is_paid(F.col("price"), F.col("currency"), rates))
               .select(order.alias("bucket_order")).filter(F.col("bucket_order").isNotNull())
               .groupBy("bucket_order").agg(F.count(F.lit(1)).alias("_n")))
    # At most five rows remain, so the unpartitioned total is cheap.
    total = F.sum("_n").over(Window.partitionBy())
    return counted.select(labels[F.col("bucket_order")].alias("bucket"),
                          F.col("bucket_order").cast("int").alias("bucket_order"),
                          (F.col("_n") * 100.0 / total).alias("share"))


def releases_by_weekday(games: DataFrame) -> DataFrame:
    """Releases per full weekday name, Monday = 1; the 1900-12-31 sentinel counts."""
    d = F.col("release_date")
    return (games.filter(d.isNotNull())
            .groupBy((F.weekday(d) + 1).alias("weekday_order"))
            .agg(F.count(F.lit(1)).alias("releases"))
            .select(F.element_at(F.array(*[F.lit(n) for n in (
                "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")]),
                F.col("weekday_order")).alias("weekday"),
                F.col("weekday_order").cast("int").alias("weekday_order"), "releases"))


def releases_by_store(games: DataFrame) -> DataFrame:
    """Games per known store name."""
    return (games.filter(F.col("store_id").isin(list(STORES)))
            .groupBy("store_id").agg(F.count(F.lit(1)).alias("games"))
            .select(store_name(F.col("store_id")).alias("store_name"), "games"))


def mean_price_by_store(games: DataFrame, rates: dict = DASHBOARD_RATES) -> DataFrame:
    """Mean converted paid price in pounds per store that has paid games."""
    pence = converted_pence(F.col("price"), F.col("currency"), rates)
    return (games.filter(is_paid(F.col("price"), F.col("currency"), rates)
                         & F.col("store_id").isin(list(STORES)))
            .groupBy("store_id").agg(F.sum(pence).alias("_s"), F.count(F.lit(1)).alias("_n"))
            .select(store_name(F.col("store_id")).alias("store_name"),
                    mean_pounds(F.col("_s"), F.col("_n")).alias("mean_price")))


def genre_frequency(gg: DataFrame) -> DataFrame:
    """Rows of game_genres per genre (genre_id, genre_name, frequency); map-side combined."""
    return gg.groupBy("genre_id", "genre_name").agg(F.count(F.lit(1)).alias("frequency"))


def top_k(counts: DataFrame, count_col: str, k: int, name_col: str = "genre_name") -> DataFrame:
    """First k rows by count descending, then name; rank 1..k.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject); the rank
    window then runs over at most k rows.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(name_col).asc()).limit(k)
    w = Window.orderBy(F.col(count_col).desc(), F.col(name_col).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), name_col, count_col)


def genre_counts(gg: DataFrame, name: str) -> DataFrame:
    return gg.groupBy("genre_name").agg(F.count(F.lit(1)).alias(name))


def top_genres(gg: DataFrame, exclude=(), k: int = 5) -> DataFrame:
    """Most common genres in the genre rows of the selected games, leaving out ``exclude`` (secondary genres)."""
    rows = gg.filter(~F.col("genre_name").isin(list(exclude))) if exclude else gg
    return top_k(genre_counts(rows, "games"), "games", k)


def genre_options(gg: DataFrame, k: int = 15) -> DataFrame:
    """The k most assigned genres of the whole catalog."""
    return top_k(genre_counts(gg, "assignments"), "assignments", k)


def rank_game_genres(gg: DataFrame) -> DataFrame:
    """Each game's distinct genres ordered by catalog-wide frequency, most common first.

    Pairs are made distinct before the per-game window, so a game's window
    holds at most one row per genre however often assignments repeat.
    """
    freq = genre_frequency(gg)
    pairs = gg.select("game_id", "genre_id", "genre_name").distinct().join(
        freq, ["genre_id", "genre_name"])
    w = Window.partitionBy("game_id").orderBy(F.col("frequency").desc(), F.col("genre_name"),
                                              F.col("genre_id"))
    return pairs.select("game_id", "genre_id", "genre_name", "frequency",
                        F.row_number().over(w).cast("int").alias("genre_rank"))


def genre_pairs(gg: DataFrame, top: int = 11) -> DataFrame:
    """Games per unordered pair among the ``top`` most frequent genres.

    Each game's distinct top genres are collected (at most ``top`` values, so
    at most top*(top-1)/2 pairs per game) and the pairs counted; no self join.
    """
    ranked = (genre_frequency(gg)
              .orderBy(F.col("frequency").desc(), F.col("genre_name")).limit(top))
    ranked = ranked.select("genre_id", "genre_name", F.row_number().over(
        Window.orderBy(F.col("frequency").desc(), F.col("genre_name"))).alias("r"))
    per_game = (gg.select("game_id", "genre_id").join(F.broadcast(ranked), "genre_id")
                .groupBy("game_id").agg(F.array_sort(F.collect_set(
                    F.struct("r", "genre_name"))).alias("gs")))
    pairs = per_game.select(F.explode(F.flatten(F.transform(
        "gs", lambda x: F.transform(F.filter("gs", lambda y: y["r"] > x["r"]),
                                    lambda y: F.struct(x["genre_name"].alias("genre_x"),
                                                       y["genre_name"].alias("genre_y"))))))
        .alias("p"))
    return pairs.groupBy(F.col("p.genre_x").alias("genre_x"), F.col("p.genre_y").alias("genre_y")) \
        .agg(F.count(F.lit(1)).alias("games"))


def most_played(game: DataFrame, counts: DataFrame) -> DataFrame:
    """The Steam game with most current players (ties: smaller numeric app id); no Steam games, no row."""
    steam = game.filter(F.col("store_id") == 1).select("game_name", "app_id")
    joined = steam.join(counts.select("app_id", "player_count"), "app_id", "left")
    players = F.coalesce(F.col("player_count"), F.lit(0)).cast("long")
    # Canonical decimal text compares as a number by (length, text).
    top = (joined.select("game_name", "app_id", players.alias("players"))
           .orderBy(F.col("players").desc(), F.length("app_id"), F.col("app_id")).limit(1))
    return top.select("game_name", "app_id", "players",
                      F.format_number("players", 0).alias("players_label"))


def dashboard_summary(games: DataFrame, game: DataFrame, counts: DataFrame,
                      as_of: datetime = AS_OF, rates: dict = DASHBOARD_RATES) -> DataFrame:
    """Every headline figure of one selection in one row, from one scan of the selection.

    The selection's figures and the most-played game are two one-row results;
    they are combined by a union and a final aggregate, not a join.
    """
    s, n = _paid_sum(games, rates)
    figures = games.agg(
        s, n,
        F.count_if(in_trailing_days(F.col("release_date"), as_of, 7)).alias("releases_7d"),
        F.count_if(in_trailing_days(F.col("release_date"), as_of, 30)).alias("releases_30d"),
        F.count_if(F.col("price") == 0).alias("free_games"))
    top = most_played(game, counts).select(
        F.col("game_name").alias("most_played_name"),
        F.col("players").alias("most_played_players"), "players_label")
    both = figures.unionByName(top, allowMissingColumns=True)
    cols = ["_pence", "_paid", "releases_7d", "releases_30d", "free_games",
            "most_played_name", "most_played_players", "players_label"]
    one = both.agg(*[F.max(c).alias(c) for c in cols])
    return one.select(
        mean_pounds(F.col("_pence"), F.col("_paid")).alias("mean_price"),
        pound_label(F.col("_pence"), F.col("_paid")).alias("mean_price_label"),
        "releases_7d", "releases_30d", "free_games",
        "most_played_name", "most_played_players", "players_label")


def dashboard_charts(games: DataFrame, gg: DataFrame, chosen=(), since: date = date(2025, 7, 31),
                     as_of: datetime = AS_OF) -> DataFrame:
    """One row (chart, label, label_2, value) per mark of each chart of a selection.

    ``gg`` holds the genre rows of ``games``; ``chosen`` are the genres that
    were selected by, which the chart of secondary genres leaves out.
    """
    def marks(chart: str, rows: DataFrame, label, value: str, label_2=F.lit("")) -> DataFrame:
        return rows.select(F.lit(chart).alias("chart"), label.alias("label"), label_2.alias("label_2"),
                           F.col(value).cast("double").alias("value"))

    charts = [
        marks("day", releases_by_day(games, since, as_of), F.date_format("release_date", "yyyy-MM-dd"), "releases"),
        marks("secondary_genre", top_genres(gg, chosen), F.col("genre_name"), "games"),
        marks("price", price_bucket_shares(games), F.col("bucket"), "share"),
        marks("weekday", releases_by_weekday(games), F.col("weekday"), "releases"),
        marks("store", releases_by_store(games), F.col("store_name"), "games"),
        marks("store_price", mean_price_by_store(games), F.col("store_name"), "mean_price"),
        marks("genre_pair", genre_pairs(gg), F.col("genre_x"), "games", F.col("genre_y"))]
    return reduce(DataFrame.unionByName, charts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names), used by the
# tests to check the Spark plans above on the stored tables.

GAME_GENRES_SQL = """
SELECT g.game_id, g.game_name, g.store_id, g.release_date, g.price, g.currency,
       ge.genre_id, ge.genre_name
FROM genre_assignment ga JOIN game g ON g.game_id = ga.game_id
JOIN genre ge ON ge.genre_id = ga.genre_id
"""

FILTER_GAMES_RPG_PUZZLE_SQL = """
SELECT game_id, game_name, price, currency, store_id, release_date FROM game g
WHERE store_id IN (1, 3) AND EXISTS (
  SELECT 1 FROM genre_assignment ga JOIN genre ge ON ge.genre_id = ga.genre_id
  WHERE ga.game_id = g.game_id AND ge.genre_name IN ('RPG', 'Puzzle'))
"""

PAID_PRICES_SQL = """
SELECT game_id, store_id, currency, price,
       CAST(price * CASE currency WHEN 'GBP' THEN 1.0 ELSE 0.75 END / 100 AS DOUBLE) AS price_pounds
FROM game WHERE price > 0 AND currency IN ('GBP', 'USD')
"""

MEAN_PRICE_SQL = """
WITH p AS (SELECT SUM(price * CASE currency WHEN 'GBP' THEN 1.0 ELSE 0.75 END) s, COUNT(*) n
           FROM game WHERE price > 0 AND currency IN ('GBP', 'USD'))
SELECT CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n / 100 END AS mean_price,
       CASE WHEN n > 0 THEN '£' || printf('%.2f', FLOOR((2 * s + n) / (2 * n)) / 100) ELSE 'N/A' END AS label
FROM p
"""

RELEASE_COUNT_SQL = """
SELECT 7 AS days, COUNT(*) FILTER (WHERE release_date BETWEEN DATE '2025-08-02' AND DATE '2025-08-08') AS releases FROM game
UNION ALL
SELECT 30, COUNT(*) FILTER (WHERE release_date BETWEEN DATE '2025-07-10' AND DATE '2025-08-08') FROM game
"""

FREE_COUNT_SQL = "SELECT COUNT(*) FILTER (WHERE price = 0) AS free_games FROM game"

RELEASES_BY_DAY_SQL = """
SELECT release_date, COUNT(*) AS releases FROM game
WHERE release_date BETWEEN DATE '2025-07-31' AND DATE '2025-08-08' GROUP BY release_date
"""

PRICE_BUCKET_SHARES_SQL = """
WITH p AS (SELECT price * CASE currency WHEN 'GBP' THEN 1.0 ELSE 0.75 END / 100 AS v
           FROM game WHERE price > 0 AND currency IN ('GBP', 'USD')),
b AS (SELECT CASE WHEN v > 0 AND v < 10 THEN 1 WHEN v > 10 AND v < 20 THEN 2
                  WHEN v > 20 AND v < 30 THEN 3 WHEN v > 30 AND v < 40 THEN 4
                  WHEN v > 40 THEN 5 END AS o FROM p),
c AS (SELECT o, COUNT(*) n FROM b WHERE o IS NOT NULL GROUP BY o)
SELECT ['£0-£10', '£10-£20', '£20-£30', '£30-£40', '£40+'][o] AS bucket, CAST(o AS INTEGER) AS bucket_order,
       100.0 * n / SUM(n) OVER () AS share FROM c
"""

RELEASES_BY_WEEKDAY_SQL = """
SELECT dayname(release_date) AS weekday, CAST(isodow(release_date) AS INTEGER) AS weekday_order,
       COUNT(*) AS releases
FROM game WHERE release_date IS NOT NULL GROUP BY 1, 2
"""

RELEASES_BY_STORE_SQL = """
SELECT CASE store_id WHEN 1 THEN 'steam' WHEN 2 THEN 'epic' ELSE 'gog' END AS store_name, COUNT(*) AS games
FROM game WHERE store_id IN (1, 2, 3) GROUP BY store_id
"""

MEAN_PRICE_BY_STORE_SQL = """
SELECT CASE store_id WHEN 1 THEN 'steam' WHEN 2 THEN 'epic' ELSE 'gog' END AS store_name,
       AVG(price * CASE currency WHEN 'GBP' THEN 1.0 ELSE 0.75 END) / 100 AS mean_price
FROM game WHERE price > 0 AND currency IN ('GBP', 'USD') AND store_id IN (1, 2, 3) GROUP BY store_id
"""

GENRE_PAIRS_SQL = """
WITH gg AS (""" + GAME_GENRES_SQL + """),
f AS (SELECT genre_id, genre_name, COUNT(*) n FROM gg GROUP BY ALL),
t AS (SELECT genre_id, genre_name, ROW_NUMBER() OVER (ORDER BY n DESC, genre_name) r
      FROM f ORDER BY n DESC, genre_name LIMIT 11),
d AS (SELECT DISTINCT gg.game_id, t.r, t.genre_name FROM gg JOIN t USING (genre_id))
SELECT x.genre_name AS genre_x, y.genre_name AS genre_y, COUNT(*) AS games
FROM d x JOIN d y ON x.game_id = y.game_id AND x.r < y.r GROUP BY ALL
"""

TOP_GENRES_INDIE_SQL = """
WITH gg AS (""" + GAME_GENRES_SQL + """),
sel AS (SELECT DISTINCT ga.game_id FROM genre_assignment ga JOIN genre ge USING (genre_id)
        JOIN game g ON g.game_id = ga.game_id
        WHERE ge.genre_name = 'Indie' AND g.store_id IN (1, 2, 3)),
c AS (SELECT genre_name, COUNT(*) games FROM gg WHERE game_id IN (SELECT game_id FROM sel)
      AND genre_name <> 'Indie' GROUP BY genre_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY games DESC, genre_name) AS INTEGER) AS rank, genre_name, games
FROM c ORDER BY games DESC, genre_name LIMIT 5
"""

GENRE_OPTIONS_SQL = """
WITH gg AS (""" + GAME_GENRES_SQL + """),
c AS (SELECT genre_name, COUNT(*) assignments FROM gg GROUP BY genre_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY assignments DESC, genre_name) AS INTEGER) AS rank,
       genre_name, assignments FROM c ORDER BY assignments DESC, genre_name LIMIT 15
"""

RANK_GAME_GENRES_SQL = """
WITH gg AS (""" + GAME_GENRES_SQL + """),
f AS (SELECT genre_id, genre_name, COUNT(*) frequency FROM gg GROUP BY ALL),
p AS (SELECT DISTINCT game_id, genre_id, genre_name FROM gg)
SELECT p.game_id, p.genre_id, p.genre_name, f.frequency,
       CAST(ROW_NUMBER() OVER (PARTITION BY p.game_id ORDER BY f.frequency DESC, p.genre_name, p.genre_id)
            AS INTEGER) AS genre_rank
FROM p JOIN f USING (genre_id, genre_name)
"""
