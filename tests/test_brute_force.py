"""Analytics, listings and merged records compared with plain Python over the same tables."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict

import pytest

from releasewatch.operators import dashboard as d
from releasewatch.plans import catalog, ingest, insights, reports
from releasewatch.sources.captures import read_captures
from releasewatch.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def table(spark, root, name):
    return read_table(spark, root, name).collect()


def test_cross_store_titles(spark, odd):
    found = defaultdict(list)
    for g in table(spark, odd, "game"):
        if g.game_name is not None:
            title = " ".join(unicodedata.normalize("NFKC", g.game_name).casefold().split())
            found[title].append((g.store_id, g.game_id))
    want = {}
    for title, games in found.items():
        stores = sorted({s for s, _ in games if s is not None})
        if len(stores) > 1:
            want[title] = (stores, len(games), sorted(i for _, i in games))
    assert {r.title: (r.stores, r.games, r.game_ids) for r in insights.cross_store_titles(spark, odd).collect()} == want


def within(value, ordered, share, slack):
    """Whether ``value`` stands in ``ordered`` within ``slack`` ranks of the given share."""
    ranks = [i for i, v in enumerate(ordered, 1) if v == value]
    exact = math.ceil(share * len(ordered))
    return bool(ranks) and ranks[0] - slack <= exact <= ranks[-1] + slack


def test_player_count_percentiles(spark, odd):
    polls = defaultdict(list)
    for r in insights.ins.valid_player_polls(read_captures(spark, odd)).collect():
        polls[r.app_id].append(r.players)
    got = insights.player_count_percentiles(spark, odd).collect()
    assert {r.app_id: r.polls for r in got} == {k: len(v) for k, v in polls.items()}
    for r in got:
        ordered = sorted(polls[r.app_id])
        assert within(r.p50, ordered, 0.5, 0.01 * len(ordered)) and within(r.p95, ordered, 0.95, 0.01 * len(ordered))


def test_approximate_figures_stay_close_to_exact_ones(spark, sf001):
    paid = defaultdict(list)
    for r in reports.paid_prices(spark, sf001).collect():
        paid[d.STORES.get(r.store_id)].append(r.price_pounds * 100)
    for r in insights.approx_median_price_by_store(spark, sf001).collect():
        ordered = sorted(paid[r.store_name])
        assert r.paid_games == len(ordered)
        for value, share in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            near = min(ordered, key=lambda v: abs(v - value))
            assert near == pytest.approx(value) and within(near, ordered, share, 0.01 * len(ordered) + 1)

    publishers, genres = defaultdict(set), defaultdict(set)
    for a in table(spark, sf001, "publisher_assignment"):
        publishers[a.game_id].add(a.publisher_id)
    for g in reports.game_genres(spark, sf001).collect():
        genres[g.genre_name].add(g.game_id)
    for r in insights.approx_publishers_per_genre(spark, sf001).collect():
        exact = set().union(*(publishers[g] for g in genres[r.genre_name]))
        assert r.games == len(genres[r.genre_name])
        assert r.publishers == pytest.approx(len(exact), rel=0.1, abs=1)


def test_store_union_takes_the_first_store(spark, odd):
    conformed = catalog.conform_games(spark, odd).collect()
    assert len(conformed) == read_table(spark, odd, "raw_release").count()
    best = {}
    for r in conformed:
        order = (r.store_id, r.fetched_at is not None, r.fetched_at, r.pos is not None, r.pos or 0,
                 r.game_url is not None, r.game_url or "")
        if r.app_id is not None and (r.app_id not in best or order < best[r.app_id]):
            best[r.app_id] = order
    got = {r.app_id: (r.store_id, r.fetched_at, r.pos, r.game_url) for r in catalog.store_union(spark, odd).collect()}
    assert got == {k: (o[0], o[2], o[4] if o[3] else None, o[6] if o[5] else None) for k, o in best.items()}


def test_new_listings_keep_repeats_and_drop_stored_apps(spark, odd):
    stored = {(r.store_name, r.app_id) for r in table(spark, odd, "raw_release")}
    want = [("steam", r.key, r.pos, r.url, r.app_id) for r in ingest.steam_listings(spark, odd).collect() if r.app_id]
    want += [("gog", r.key, r.pos, r.url, r.app_id) for r in ingest.gog_listings(spark, odd).collect() if r.url]
    want += [("epic", r.slug, None, r.url, r.app_id) for r in ingest.epic_listings(spark, odd).collect() if r.app_id]
    assert rows(ingest.new_listings(spark, odd)) == sorted(
        (r for r in want if (r[0], r[4]) not in stored), key=str)


def test_export_writes_every_table_with_its_ids(spark, sf001):
    manifest = {r.table_name: r.rows for r in catalog.catalog_export(spark, sf001).collect()}
    for name in ("game", "genre", "publisher", "developer", "genre_assignment", "subscriber"):
        assert manifest[name] == read_table(spark, sf001, name).count()


def test_every_figure_follows_the_selection(spark, odd):
    stores, genres = (1, 3), ("RPG", "Puzzle")
    games = reports.filter_games(spark, odd, stores, genres)
    for name in ("paid_prices", "mean_price", "release_count", "free_count", "releases_by_day", "price_bucket_shares",
                 "releases_by_weekday", "releases_by_store", "mean_price_by_store"):
        got = getattr(reports, name)(spark, odd, stores=stores, genres=genres)
        assert rows(got) == rows(getattr(d, name)(games)), name
    assert reports.free_count(spark, odd, stores=()).first()[0] == 0
    picked = {r.game_id for r in games.collect()}
    pairs = reports.genre_pairs(spark, odd, stores=stores, genres=genres).collect()
    assert pairs and all(r.games <= len(picked) for r in pairs)
