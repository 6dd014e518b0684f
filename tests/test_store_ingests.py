"""Landing of new releases, with every landed value and reject written out.

All pages, ids and names are made up for the test.
"""

from __future__ import annotations

import json
from datetime import date

from releasewatch.operators import ingest as ing
from test_extract import ROWS, T0, T1, captures, offer, product, tile


def anchor(app, title, release):
    return (f'<a href="https://store.steam.example/app/{app}/x" data-ds-appid="{app}"><span class="title">{title}</span>'
            f'<div class="col search_released responsive_secondrow">{release}</div></a>')


def known(spark, *keys):
    return spark.createDataFrame(keys, "store_name string, app_id string")


def test_steam_lands_new_apps_with_usable_details(spark):
    full = {"publishers": ["P"], "developers": ["D"], "short_description": "S", "pc_requirements": {"minimum": "M"},
            "price_overview": {"currency": "GBP", "final": 719}, "genres": [{"id": "1", "description": "Action"}],
            "header_image": "img"}
    older = anchor(20, "Old title", "Soon") + anchor(21, "Bare", "Coming soon")
    newer = "".join(anchor(a, f"App {a}", "7 Aug, 2025") for a in (10, 20, 22, 23, 24))
    rows = [("steam", "listing", "p1", 200, None, older, T0), ("steam", "listing", "p2", 200, None, newer, T1),
            ("steam", "detail", "10", 200, None, json.dumps({"10": {"success": True, "data": full}}), T0),
            ("steam", "detail", "20", 200, None, json.dumps({"20": {"success": True, "data": full}}), T0),
            ("steam", "detail", "21", 200, None, json.dumps({"21": {"success": True, "data": {}}}), T0),
            ("steam", "detail", "22", 200, None, json.dumps({"22": {"success": False}}), T0),
            ("steam", "detail", "24", None, None, None, T0)]
    landed, rejects = ing.steam_ingest(captures(spark, rows), known(spark, ("steam", "10"), ("gog", "20")))
    url = "https://store.steam.example/app/{}/x"
    assert sorted(map(tuple, landed.collect())) == [
        ("steam", "20", url.format(20), "App 20", "7 Aug, 2025", ["P"], ["D"], ["Action"], "S", ("M",), False, 719, "GBP",
         "img", T1, 1, 2025, 8, 7),
        ("steam", "21", url.format(21), "Bare", "Coming soon", [], [], [], None, (None,), False, 0, None, None, T0, 1,
         1900, 12, 31)]
    assert sorted(map(tuple, rejects.collect())) == [
        ("steam", "22", "Data not found or incomplete"), ("steam", "23", "no details"), ("steam", "24", "request failed")]


def test_gog_lands_new_tiles_with_readable_pages(spark):
    page = "<div>" + "".join(map(tile, (1, 2, 3, 4))) + "</div>"
    rows = [("gog", "listing", "new", 200, None, page, T1), ("gog", "product", "1", 200, None, product(ROWS), T0),
            ("gog", "product", "2", 200, None, product(ROWS), T0),
            ("gog", "product", "3", 200, None, product(ROWS, company="A / B / C"), T0)]
    landed, rejects = ing.gog_ingest(captures(spark, rows), known(spark, ("gog", "1"), ("steam", "2")))
    assert [tuple(r) for r in landed.collect()] == [
        ("gog", "2", "https://gog.example/g/2", "Game & Co", "2023-03-19", ["Pub Co"], ["Dev Co"], ["Racing", "Puzzle"],
         "First paragraph.", ("41 GB",), False, 2390, "GBP", "https://img.example/a_2x.webp", T1, 1, 2023, 3, 19)]
    assert sorted(map(tuple, rejects.collect())) == [("gog", "3", "unreadable company"), ("gog", "4", "no product page")]


def test_epic_lands_mapped_offers_of_the_day_ranked_by_slug(spark):
    ids = {"a-known": "aa", "b-new": "bb", "c-new": "cc", "d-later": "dd", "e-unmapped": "ee"}
    rows = [("epic", "product_map", "m", 200, None, json.dumps({f"ns-{s}": s for s in ids if s != "e-unmapped"}), T0)]
    rows += [("epic", "product", s, 200, None, json.dumps({"pages": [{"offer": {"id": i}}]}), T0) for s, i in ids.items()]
    rows += [("epic", "detail", i, 200, None, offer(id=i, releaseDate="2025-08-09T00:00:00.000Z" if i == "dd" else ""), T1)
             for i in ids.values()]
    landed = ing.epic_ingest(captures(spark, rows), known(spark, ("epic", "aa")), date(2025, 8, 8)).collect()
    assert sorted((r.app_id, r.url, r.release, r.publishers, r.developers, r.genres, r.price, r.currency, r.fetched_at, r.pos,
                   r.year, r.month, r.day) for r in landed) == [
        (i, f"https://store.epic.example/en-US/p/{s}", "2025-08-08T00:00:00.000Z", ["Pub"], ["New"], ["Indie", "RPG"], 0, "EUR",
         T1, n, 2025, 8, 8) for n, (s, i) in enumerate([("b-new", "bb"), ("c-new", "cc")])]
