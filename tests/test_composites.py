"""Composite results agree with the queries they are built from."""

from __future__ import annotations

import html

from pyspark.sql import functions as F

from releasewatch.operators import dashboard as d
from releasewatch.operators import weekly as w
from releasewatch.plans import captures, reports
from releasewatch.sources.tables import read_table


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_weekly_report_is_made_of_its_parts(spark, odd):
    r = reports.weekly_report(spark, odd).first()
    assert r.report_date == "08-08-2025"
    assert r.mean_price_label == reports.weekly_mean_price(spark, odd).first().label
    assert r.releases == reports.weekly_release_count(spark, odd).first().releases
    assert r.free_games == reports.weekly_free_count(spark, odd).first().free_games
    assert [tuple(x) for x in r.by_day] == sorted(rows(reports.weekly_releases_by_day(spark, odd)))
    assert [tuple(x) for x in r.top_genres] == sorted(rows(reports.weekly_top_genres(spark, odd)))
    assert [tuple(x) for x in r.price_bins] == sorted(rows(reports.weekly_price_histogram(spark, odd)))


def test_empty_week_gives_na_and_empty_series(spark, sf001):
    game = read_table(spark, sf001, "game").limit(0)
    r = w.weekly_report(game, read_table(spark, sf001, "genre"),
                        read_table(spark, sf001, "genre_assignment")).first()
    assert (r.mean_price_label, r.releases, r.free_games, r.by_day, r.top_genres, r.price_bins) == \
        ("N/A", 0, 0, [], [], [])


def test_weekly_outbox_escapes_and_addresses_every_recipient(spark, sf001, scratch):
    # made-up titles with markup, to check escaping
    genre = spark.createDataFrame([(1, "Rock & <Roll>")], "genre_id long, genre_name string")
    game = read_table(spark, sf001, "game")
    report = w.weekly_report(game, genre, read_table(spark, sf001, "genre_assignment"))
    out = w.weekly_report_outbox(report, reports.summary_recipients(spark, sf001))
    got = out.collect()
    assert sorted(r.recipient for r in got) == sorted(
        r.subscriber_email for r in reports.summary_recipients(spark, sf001).collect())
    body = got[0].html
    assert html.escape("Rock & <Roll>") in body and "<Roll>" not in body
    assert len({r.html for r in got}) == 1 and "08-08-2025" in got[0].subject


def test_dashboard_summary_matches_single_figures(spark, odd):
    s = reports.dashboard_summary(spark, odd).first()
    games = reports.filter_games(spark, odd, stores=(1, 2), genres=d.ALL)
    m = d.mean_price(games).first()
    counts = dict(rows(d.release_count(games)))
    top = reports.most_played(spark, odd).first()
    assert (s.mean_price_label, s.releases_7d, s.releases_30d, s.free_games) == (
        m.label, counts[7], counts[30], d.free_count(games).first().free_games)
    assert (s.most_played_name, s.most_played_players, s.players_label) == (
        top.game_name, top.players, top.players_label)


def test_most_played_brute_force(spark, odd):
    counts = {r.app_id: r.player_count for r in captures.player_counts(spark, odd).collect()}
    steam = [r for r in read_table(spark, odd, "game").filter(F.col("store_id") == 1).collect()]
    best = min(steam, key=lambda r: (-counts.get(r.app_id, 0), int(r.app_id)))
    got = reports.most_played(spark, odd).first()
    assert (got.game_name, got.app_id, got.players) == (best.game_name, best.app_id,
                                                         counts.get(best.app_id, 0))
    assert got.players_label == f"{got.players:,}"
