"""Updating stored games, merging spellings, charts of a selection, and releases without usable details.

All games, names and pages below are made up for the test.
"""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from compare import assert_same, duck
from releasewatch.operators import dashboard, ingest
from releasewatch.plans import catalog as catalog_jobs
from releasewatch.plans import reports
from releasewatch.sources.schemas import CAPTURES


def raw(app_id, day, pos=0, title="New", release="2025-08-08", price=500, currency="GBP", store="steam"):
    return (store, app_id, f"u{pos}", title, release, None, None, None, "", (None,), None, price, currency, None,
            datetime(2025, 8, day), pos)


SECONDARY_GENRES_SQL = f"""
SELECT genre_name, COUNT(*) AS games FROM ({dashboard.GAME_GENRES_SQL})
WHERE genre_name NOT IN ('RPG', 'Puzzle') GROUP BY genre_name ORDER BY games DESC, genre_name LIMIT 5
"""
CHARTS = [("day", dashboard.RELEASES_BY_DAY_SQL, "strftime(release_date, '%Y-%m-%d')", "''", "releases"),
          ("secondary_genre", SECONDARY_GENRES_SQL, "genre_name", "''", "games"),
          ("price", dashboard.PRICE_BUCKET_SHARES_SQL, "bucket", "''", "share"),
          ("weekday", dashboard.RELEASES_BY_WEEKDAY_SQL, "weekday", "''", "releases"),
          ("store", dashboard.RELEASES_BY_STORE_SQL, "store_name", "''", "games"),
          ("store_price", dashboard.MEAN_PRICE_BY_STORE_SQL, "store_name", "''", "mean_price"),
          ("genre_pair", dashboard.GENRE_PAIRS_SQL, "genre_x", "genre_y", "games")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_charts_show_the_selected_games_only(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    con = duck(root)
    con.execute(f"CREATE TABLE selected AS {dashboard.FILTER_GAMES_RPG_PUZZLE_SQL}")
    con.execute("CREATE OR REPLACE VIEW game AS SELECT * FROM selected")
    sql = " UNION ALL ".join(
        f"SELECT '{chart}' AS chart, {label} AS label, {label_2} AS label_2, CAST({value} AS DOUBLE) AS value FROM ({rows})"
        for chart, rows, label, label_2, value in CHARTS)
    assert_same(reports.dashboard_charts(spark, root), con, sql)


def test_rejects_name_the_reason(spark):
    apps = {"1": None, "2": (503, "HTTP error 503", None), "3": (200, None, '{"3": {"success": false}}'),
            "4": (200, None, json.dumps({"4": {"success": True, "data": {}}})), "5": None}
    page = "".join(f'<a href="https://store.steam.example/app/{a}" data-ds-appid="{a}"></a>' for a in [*apps, "1"])
    at = datetime(2025, 8, 1)
    rows = [("steam", "listing", "p", "u", 200, None, page, at)] + [
        ("steam", "detail", app, "u", *answer, at) for app, answer in apps.items() if answer]
    lake = spark.createDataFrame([("steam", "5")], "store_name string, app_id string")
    found = ingest.capture_rejects(spark.createDataFrame(rows, CAPTURES), lake)
    assert sorted((r.app_id, r.reason, r.status, r.error) for r in found.collect()) == [
        ("1", "missing", None, None), ("2", "request", 503, "HTTP error 503"), ("3", "content", 200, None)]


def test_catalog_from_captures_inserts_once(spark, sf001, scratch):
    first = catalog_jobs.catalog_from_captures(spark, sf001, f"{scratch}/lake", f"{scratch}/catalog")
    assert first.count() == first.select("store_id", "app_id").distinct().count() > 0
    lists = spark.read.parquet(f"{scratch}/lake").selectExpr(
        "app_id", "title", "array_sort(array_distinct(filter(genres, g -> g is not null))) AS landed")
    both = first.filter("store_id = 1").join(lists, ["app_id"])
    assert both.count() > 0 and both.filter("genres <> landed").count() == 0
    assert catalog_jobs.catalog_from_captures(spark, sf001, f"{scratch}/lake", f"{scratch}/catalog").count() == 0
