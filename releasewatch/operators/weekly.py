"""The weekly summary: this week's figures, series, the rendered report and its history.

"This week" is the seven dates up to the clock's date.  The window bounds are
date literals, so the predicate is pushed into the Parquet scan of ``game``
and every weekly figure reads only that week's row groups.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasewatch import AS_OF
from releasewatch.functions.dates import clock_date, in_trailing_days, window_start
from releasewatch.functions.html import escape
from releasewatch.functions.money import POUNDS_ONLY, converted_pence, is_paid, mean_pounds, pound_label
from releasewatch.operators.dashboard import free_count, game_genres, genre_counts, top_k

WEEK = 7
MAX_BINS = 10


def weekly_games(game: DataFrame, as_of: datetime = AS_OF, days: int = WEEK) -> DataFrame:
    """Games released in the ``days`` dates up to the clock's date (all columns)."""
    return game.filter(in_trailing_days(F.col("release_date"), as_of, days))


def weekly_mean_price(week: DataFrame) -> DataFrame:
    """Mean pound price of this week's paid pound-priced games; dollars are ignored."""
    paid = is_paid(F.col("price"), F.col("currency"), POUNDS_ONLY)
    agg = week.agg(F.sum(F.when(paid, F.col("price").cast("decimal(20,0)"))).alias("_s"),
                   F.count_if(F.coalesce(paid, F.lit(False))).alias("_n"))
    return agg.select(mean_pounds(F.col("_s"), F.col("_n")).alias("mean_price"),
                      pound_label(F.col("_s"), F.col("_n")).alias("label"))


def weekly_release_count(week: DataFrame) -> DataFrame:
    return week.agg(F.count(F.lit(1)).alias("releases"))


def weekly_free_count(week: DataFrame) -> DataFrame:
    return free_count(week)


def weekly_releases_by_day(week: DataFrame) -> DataFrame:
    return week.groupBy("release_date").agg(F.count(F.lit(1)).alias("releases"))


def weekly_top_genres(week: DataFrame, genre: DataFrame, genre_assignment: DataFrame,
                      k: int = 5) -> DataFrame:
    """The k genres with most assignment rows among this week's games.

    The assignments are joined to the week's games only (never the whole
    catalog); that side is small, so the join becomes a broadcast once the
    planner or adaptive execution sees its size.
    """
    rows = game_genres(week, genre, genre_assignment)
    return top_k(genre_counts(rows, "games"), "games", k)


def histogram_step(lo: int, hi: int, max_bins: int = MAX_BINS) -> int:
    """Smallest step m * 10**j pence (m in 1, 2, 5) giving at most ``max_bins`` aligned bins."""
    j = 0
    while True:
        for m in (1, 2, 5):
            step = m * 10 ** j
            if hi // step - lo // step + 1 <= max_bins:
                return step
        j += 1


def weekly_paid_pounds(week: DataFrame) -> DataFrame:
    return week.filter(is_paid(F.col("price"), F.col("currency"), POUNDS_ONLY)).select("price")


def weekly_price_histogram(week: DataFrame, max_bins: int = MAX_BINS) -> DataFrame:
    """Counts of this week's paid pound prices in at most ``max_bins`` equal aligned bins.

    The bin width depends only on the minimum and maximum price: one global
    aggregate whose single row is read back as a scalar, then the prices are
    grouped by bin.  No prices, no rows.
    """
    prices = weekly_paid_pounds(week)
    lo_hi = prices.agg(F.min("price").alias("lo"), F.max("price").alias("hi")).first()
    if lo_hi is None or lo_hi["lo"] is None:
        return prices.limit(0).select(F.lit(0).cast("long").alias("bin_start"),
                                      F.lit(0).cast("long").alias("bin_end"),
                                      F.lit(0).cast("long").alias("games"))
    step = histogram_step(int(lo_hi["lo"]), int(lo_hi["hi"]), max_bins)
    start = (F.floor(F.col("price") / F.lit(step)) * F.lit(step)).cast("long")
    return (prices.groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("games"))
            .select("bin_start", (F.col("bin_start") + F.lit(step)).cast("long").alias("bin_end"),
                    "games"))


def weekly_report(game: DataFrame, genre: DataFrame, genre_assignment: DataFrame,
                  as_of: datetime = AS_OF) -> DataFrame:
    """The whole weekly summary as one row: date, headline figures and three series.

    Each part is a one-row aggregate; the parts are stacked with a union and
    folded with ``first(ignorenulls)`` so no join of single rows is needed.
    Series are bounded (7 dates, 5 genres, 10 bins), so collecting each into
    an array is safe.  Empty series give empty arrays.
    """
    week = weekly_games(game, as_of)
    paid = is_paid(F.col("price"), F.col("currency"), POUNDS_ONLY)
    figures = week.agg(
        F.sum(F.when(paid, F.col("price").cast("decimal(20,0)"))).alias("_s"),
        F.count_if(F.coalesce(paid, F.lit(False))).alias("_n"),
        F.count(F.lit(1)).alias("releases"),
        F.count_if(F.col("price") == 0).alias("free_games"))
    by_day = weekly_releases_by_day(week).agg(F.sort_array(F.collect_list(
        F.struct("release_date", "releases"))).alias("by_day"))
    top = weekly_top_genres(week, genre, genre_assignment).agg(F.sort_array(F.collect_list(
        F.struct("rank", "genre_name", "games"))).alias("top_genres"))
    bins = weekly_price_histogram(week).agg(F.sort_array(F.collect_list(
        F.struct("bin_start", "bin_end", "games"))).alias("price_bins"))
    parts = figures
    for p in (by_day, top, bins):
        parts = parts.unionByName(p, allowMissingColumns=True)
    cols = ["_s", "_n", "releases", "free_games", "by_day", "top_genres", "price_bins"]
    one = parts.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
    return one.select(
        F.lit(clock_date(as_of).strftime("%d-%m-%Y")).alias("report_date"),
        pound_label(F.col("_s"), F.col("_n")).alias("mean_price_label"),
        "releases", "free_games",
        F.coalesce("by_day", F.array().cast(
            "array<struct<release_date:date,releases:bigint>>")).alias("by_day"),
        F.coalesce("top_genres", F.array().cast(
            "array<struct<rank:int,genre_name:string,games:bigint>>")).alias("top_genres"),
        F.coalesce("price_bins", F.array().cast(
            "array<struct<bin_start:bigint,bin_end:bigint,games:bigint>>")).alias("price_bins"))


def _html_table(arr: str, headers: list, fields: list):
    head = "".join(f"<th>{h}</th>" for h in headers)

    def row(x):
        cells = [F.concat(F.lit("<td>"), escape(x[f].cast("string")), F.lit("</td>"))
                 for f in fields]
        return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))

    return F.when(F.size(arr) > 0, F.concat(
        F.lit(f"<table><tr>{head}</tr>"), F.array_join(F.transform(arr, row), ""),
        F.lit("</table>"))).otherwise(F.lit(""))


def render_weekly_report(report: DataFrame) -> DataFrame:
    """The report row rendered as (subject, html); every inserted value is HTML-escaped."""
    html = F.concat(
        F.lit("<html><body><h1>Weekly game releases: "), escape(F.col("report_date")),
        F.lit("</h1><p>Mean price: "), escape(F.col("mean_price_label")),
        F.lit("</p><p>New releases: "), escape(F.col("releases").cast("string")),
        F.lit("</p><p>Free games: "), escape(F.col("free_games").cast("string")), F.lit("</p>"),
        _html_table("by_day", ["Date", "Releases"], ["release_date", "releases"]),
        _html_table("top_genres", ["Rank", "Genre", "Games"], ["rank", "genre_name", "games"]),
        _html_table("price_bins", ["From (p)", "To (p)", "Games"],
                    ["bin_start", "bin_end", "games"]),
        F.lit("</body></html>"))
    return report.select(F.concat(F.lit("Weekly release report "), F.col("report_date"))
                         .alias("subject"), html.alias("html"))


def weekly_report_outbox(report: DataFrame, recipients: DataFrame) -> DataFrame:
    """Address the rendered report to every recipient; no recipients, no rows.

    The report is one bounded document, rendered once by Spark and read back
    as a single value, then attached to each recipient row as a literal.
    """
    rendered = render_weekly_report(report).first()
    return recipients.select(F.col("subscriber_email").alias("recipient"),
                             F.lit(rendered["subject"]).alias("subject"),
                             F.lit(rendered["html"]).alias("html"))


def summary_recipients(subscriber: DataFrame) -> DataFrame:
    """Distinct addresses of subscribers who asked for the weekly summary."""
    return subscriber.filter(F.col("summary")).select("subscriber_email").distinct()


def report_fridays(first: date, last: date, weekday: int = 4) -> list:
    d = first + timedelta(days=(weekday - first.weekday()) % 7)
    out = []
    while d <= last:
        out.append(d)
        d += timedelta(days=7)
    return out


def weekly_report_backfill(game: DataFrame, first: date = date(2025, 6, 6),
                           last: date = date(2025, 8, 8)) -> DataFrame:
    """Headline weekly figures for every Friday report date in ``[first, last]``.

    A release date r belongs to exactly one report: the first Friday on or
    after r.  One scan of ``game`` assigns each game its report date and one
    aggregation computes every week; weeks without games come from a left join
    with the list of report dates (one row per week in the range).
    """
    spark = game.sparkSession
    fridays = report_fridays(first, last)
    if not fridays:
        return spark.createDataFrame([], "report_date date, releases bigint, free_games bigint, "
                                         "mean_price_label string")
    lo = window_start(datetime.combine(fridays[0], AS_OF.timetz()), WEEK)
    hi = fridays[-1]
    r = F.col("release_date")
    paid = is_paid(F.col("price"), F.col("currency"), POUNDS_ONLY)
    weeks = (game.filter(r.between(F.lit(lo), F.lit(hi)))
             .select(F.next_day(F.date_sub(r, 1), "Fri").alias("report_date"), "price", "currency")
             .groupBy("report_date").agg(
                 F.count(F.lit(1)).alias("releases"),
                 F.count_if(F.col("price") == 0).alias("free_games"),
                 F.sum(F.when(paid, F.col("price").cast("decimal(20,0)"))).alias("_s"),
                 F.count_if(F.coalesce(paid, F.lit(False))).alias("_n")))
    dates = spark.createDataFrame([(d,) for d in fridays], "report_date date")
    out = dates.join(weeks, "report_date", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return out.select("report_date",
                      F.coalesce("releases", F.lit(0)).cast("long").alias("releases"),
                      F.coalesce("free_games", F.lit(0)).cast("long").alias("free_games"),
                      pound_label(F.col("_s"), n).alias("mean_price_label"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

WEEKLY_GAMES_SQL = """
SELECT * FROM game WHERE release_date BETWEEN DATE '2025-08-02' AND DATE '2025-08-08'
"""

WEEKLY_MEAN_PRICE_SQL = """
WITH p AS (SELECT SUM(price) s, COUNT(*) n FROM (""" + WEEKLY_GAMES_SQL + """)
           WHERE price > 0 AND currency = 'GBP')
SELECT CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n / 100 END AS mean_price,
       CASE WHEN n > 0 THEN '£' || printf('%.2f', FLOOR((2 * s + n) / (2 * n)) / 100) ELSE 'N/A' END AS label
FROM p
"""

WEEKLY_RELEASE_COUNT_SQL = "SELECT COUNT(*) AS releases FROM (" + WEEKLY_GAMES_SQL + ")"

WEEKLY_FREE_COUNT_SQL = ("SELECT COUNT(*) FILTER (WHERE price = 0) AS free_games FROM ("
                         + WEEKLY_GAMES_SQL + ")")

WEEKLY_RELEASES_BY_DAY_SQL = ("SELECT release_date, COUNT(*) AS releases FROM ("
                              + WEEKLY_GAMES_SQL + ") GROUP BY release_date")

WEEKLY_TOP_GENRES_SQL = """
WITH w AS (""" + WEEKLY_GAMES_SQL + """),
c AS (SELECT ge.genre_name, COUNT(*) AS games FROM genre_assignment ga
      JOIN w ON w.game_id = ga.game_id JOIN genre ge ON ge.genre_id = ga.genre_id
      GROUP BY ge.genre_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY games DESC, genre_name) AS INTEGER) AS rank, genre_name, games
FROM c ORDER BY games DESC, genre_name LIMIT 5
"""

WEEKLY_PRICE_HISTOGRAM_SQL = """
WITH p AS (SELECT price FROM (""" + WEEKLY_GAMES_SQL + """) WHERE price > 0 AND currency = 'GBP'),
mm AS (SELECT MIN(price) lo, MAX(price) hi FROM p),
steps AS (SELECT m * CAST(10 ** j AS BIGINT) AS step FROM (VALUES (1), (2), (5)) a(m),
          range(0, 18) b(j)),
s AS (SELECT MIN(step) step FROM steps, mm WHERE hi // step - lo // step + 1 <= 10)
SELECT CAST(price // step * step AS BIGINT) AS bin_start, CAST(price // step * step + step AS BIGINT) AS bin_end,
       COUNT(*) AS games FROM p, s GROUP BY ALL
"""

SUMMARY_RECIPIENTS_SQL = "SELECT DISTINCT subscriber_email FROM subscriber WHERE summary"

WEEKLY_REPORT_BACKFILL_SQL = """
WITH d AS (SELECT CAST(x AS DATE) AS report_date FROM range(DATE '2025-06-06', DATE '2025-08-09', INTERVAL 7 DAY) t(x)),
w AS (SELECT d.report_date, COUNT(g.game_id) AS releases,
             COUNT(*) FILTER (WHERE g.price = 0) AS free_games,
             SUM(g.price) FILTER (WHERE g.price > 0 AND g.currency = 'GBP') AS s,
             COUNT(*) FILTER (WHERE g.price > 0 AND g.currency = 'GBP') AS n
      FROM d LEFT JOIN game g ON g.release_date BETWEEN d.report_date - 6 AND d.report_date
      GROUP BY d.report_date)
SELECT report_date, releases, free_games,
       CASE WHEN n > 0 THEN '£' || printf('%.2f', FLOOR((2 * s + n) / (2 * n)) / 100) ELSE 'N/A' END AS mean_price_label
FROM w
"""
