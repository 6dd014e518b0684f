"""Extraction of saved store documents built by the test, including broken ones.

All pages, ids and names below are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime

from releasewatch.operators import extract as ex
from releasewatch.sources.schemas import CAPTURES

T0 = datetime(2025, 8, 1, 10, 0)
T1 = datetime(2025, 8, 2, 10, 0)


def captures(spark, rows):
    full = [(s, k, key, f"https://x.example/{key}", st, err, body, t)
            for s, k, key, st, err, body, t in rows]
    return spark.createDataFrame(full, CAPTURES)


STEAM_PAGE = """<html><body><a href="https://help.steam.example/faq"><span>Help</span></a>
<a href="https://store.steam.example/app/10/ten/?x=1" data-ds-appid="10">
<div class="col search_name"><span class="title">Tom &amp; Jerry&#39;s</span></div>
<div class="col search_released responsive_secondrow">
   28 Jul, 2025  </div></a>
<a href="https://store.steam.example/app/11/eleven/"><span>Eleven</span>
<div class="col search_released">ignored</div></a></body></html>"""


def test_steam_listing_anchors(spark):
    df = captures(spark, [("steam", "listing", "p1", 200, None, STEAM_PAGE, T0),
                          ("steam", "listing", "p2", 200, None, "", T0)])
    rows = sorted(tuple(r) for r in ex.steam_listings(df).select(
        "key", "pos", "url", "app_id", "title", "release").collect())
    assert rows == [("p1", 0, "https://store.steam.example/app/10/ten/?x=1", "10", "Tom & Jerry's",
                     "28 Jul, 2025"),
                    ("p1", 1, "https://store.steam.example/app/11/eleven/", None, "Eleven", None)]


def test_steam_details_success_and_failures(spark):
    ok = {"20": {"success": True, "data": {
        "publishers": ["P"], "developers": ["D"], "short_description": "S",
        "pc_requirements": {"minimum": "<strong>Storage:</strong> 2 GB available space"},
        "price_overview": {"currency": "GBP", "final": 719}, "genres": [{"id": "1", "description": "Action"}],
        "header_image": "img", "extra": [1, 2, 3]}}}
    bare = {"21": {"success": True, "data": {"pc_requirements": []}}}
    rows = [("steam", "detail", "20", 200, None, json.dumps(ok), T0),
            ("steam", "detail", "21", 200, None, json.dumps(bare), T0),
            ("steam", "detail", "22", 200, None, json.dumps({"22": {"success": False}}), T0),
            ("steam", "detail", "23", None, "Request failed: timed out", None, T0),
            ("steam", "detail", "24", 200, None, '{"24": {"success": tr', T0),
            ("steam", "detail", "25", 503, "HTTP error 503", "", T1),
            ("steam", "detail", "25", 200, None, json.dumps({"25": {"success": True, "data": {}}}), T0)]
    got = {r.app_id: r for r in ex.steam_details(captures(spark, rows)).collect()}
    a = got["20"]
    assert (a.error, a.price, a.currency, a.genres, a.is_free, a.publishers) == (
        None, 719, "GBP", ["Action"], False, ["P"])
    assert a.requirements.minimum == "<strong>Storage:</strong> 2 GB available space"
    b = got["21"]
    assert (b.error, b.publishers, b.genres, b.is_free, b.price, b.requirements.minimum) == (
        None, [], [], False, None, None)
    assert got["22"].error == "Data not found or incomplete"
    assert got["23"].error == "Request failed: timed out"
    assert got["24"].error == "Data not found or incomplete"
    assert got["25"].error == "HTTP error 503" and got["25"].price is None


def tile(pid, picture=True):
    pic = ('<picture><source srcset="https://img.example/a.webp 1x, https://img.example/a_2x.webp 2x">'
           '</picture>') if picture else ""
    return f'<product-tile><a href="https://gog.example/g/{pid}" data-product-id="{pid}">{pic}</a></product-tile>'


def test_gog_tiles_first_twelve_then_complete(spark):
    page = "<div>" + "".join(tile(i, picture=(i != 3)) for i in range(14)) + "</div>"
    df = captures(spark, [("gog", "listing", "n1", 200, None, page, T0)])
    rows = sorted((r.pos, r.app_id, r.image) for r in ex.gog_listings(df).collect())
    assert [p for p, _, _ in rows] == [0, 1, 2, 4, 5, 6, 7, 8, 9, 10, 11]
    assert rows[0][2] == "https://img.example/a_2x.webp"


def product(rows_html, company="Dev Co / Pub Co", price="23.90", description=None):
    description = description or '<div class="description"><p>\nFirst paragraph.</p><p>Other</p></div>'
    details = "".join(
        f'<div class="table__row details__row"><div class="details__category">{k}</div>'
        f'<div class="details__content">\n  {v}\n</div></div>' for k, v in rows_html)
    return (f'<html><body><h1 class="productcard-basics__title">\n  Game &amp; Co\n</h1>'
            f'<span class="product-actions-price__final-amount">{price}</span>{description}'
            f'<div class="details table"><div class="table__row"><div class="details__category">Nested:'
            f'</div><div class="details__content">no</div></div>{details}</div></body></html>') \
        .replace("Dev Co / Pub Co", company)


ROWS = [("Genre:", "Racing - Puzzle"), ("Release date:", "2023-03-19T09:30:00+00:00"),
        ("Company:", "Dev Co / Pub Co"), ("Size:", "41 GB")]


def test_gog_product_fields(spark):
    rows = [("gog", "product", "1", 200, None, product(ROWS), T0),
            ("gog", "product", "2", 200, None, product(ROWS, company="A / B / C"), T0),
            ("gog", "product", "3", 200, None, product([r for r in ROWS if r[0] != "Release date:"]
                                                        + [("Release date:", "March 19, 2023")],
                                                        description='<div class="description">Up to '
                                                                    'here<br>not this</div>'), T0),
            ("gog", "product", "4", 404, "HTTP error 404", "", T0)]
    got = {r.app_id: r for r in ex.gog_details(captures(spark, rows)).collect()}
    a = got["1"]
    assert (a.error, a.title, a.price, a.developers, a.publishers, a.genres, str(a.release),
            a.requirements.minimum, a.description) == (
        None, "Game & Co", 2390, ["Dev Co"], ["Pub Co"], ["Racing", "Puzzle"], "2023-03-19",
        "41 GB", "First paragraph.")
    assert got["2"].error == "unreadable company" and got["2"].title is None
    assert (got["3"].error, str(got["3"].release), got["3"].description) == (None, "2023-03-19", "Up to here")
    assert "4" not in got
    attrs = {r.key: r.attributes for r in ex.gog_attributes(captures(spark, rows[:1])).collect()}
    assert attrs["1"]["Nested:"] == "no" and attrs["1"]["Size:"] == "41 GB"


def test_gog_attributes_keep_seven_direct_rows(spark):
    many = [(f"L{i}:", f"v{i}") for i in range(9)] + [("L0:", "last")]
    body = product(many)
    got = ex.gog_attributes(captures(spark, [("gog", "product", "9", 200, None, body, T0)])).first()
    assert set(got.attributes) == {"Nested:", "L0:", "L1:", "L2:", "L3:", "L4:", "L5:"}


def offer(**kw):
    base = {"id": "ab", "description": "D", "publisherName": "Pub", "releaseDate": "",
            "effectiveDate": "2025-08-08T00:00:00.000Z",
            "customAttributes": [{"key": "developerName", "value": "Old"},
                                 {"key": "developerName", "value": "New"}],
            "price": {"totalPrice": {"discountPrice": 0, "currencyCode": "EUR"}},
            "tags": [{"name": "Indie"}, {"name": ""}, {"name": "RPG"}], "keyImages": []}
    base.update(kw)
    return json.dumps([{"data": {"Catalog": {"catalogOffer": base}}}])


def test_epic_details_and_default_record(spark):
    rows = [("epic", "detail", "ab", 200, None, offer(), T0),
            ("epic", "detail", "cd", 200, None, json.dumps([{"data": {"Catalog": {"catalogOffer": None}}}]), T0),
            ("epic", "detail", "ef", 200, None, offer(price=None, publisherName=""), T0)]
    got = {r.app_id: r for r in ex.epic_details(captures(spark, rows)).collect()}
    a = got["ab"]
    assert (a.error, a.publishers, a.developers, a.genres, a.release, a.is_free, a.price, a.currency,
            a.image) == (None, ["Pub"], ["New"], ["Indie", "RPG"], "2025-08-08T00:00:00.000Z", True, 0,
                         "EUR", "")
    d = got["cd"]
    assert d.error is not None and (d.publishers, d.description, d.is_free, d.price, d.currency,
                                    d.release) == ([], "", True, 0, "USD", None)
    e = got["ef"]
    assert (e.publishers, e.price, e.is_free, e.currency) == ([], 0, False, "USD")


def test_epic_listings_and_namespace(spark):
    prod = json.dumps({"pages": [{"offer": {"id": "aa"}}, {"offer": {"id": ""}}, {"_type": "x"},
                                 {"offer": {"id": "aa"}}]})
    rows = [("epic", "product", "slug-1", 200, None, prod, T0),
            ("epic", "product", "slug-2", 404, "HTTP error 404", None, T0),
            ("epic", "product", "slug-3", 200, None, '{"pages": [', T0),
            ("epic", "product_map", "m2", 200, None, json.dumps({"ns9": "slug-1"}), T0),
            ("epic", "product_map", "m1", 200, None, json.dumps({"ns5": "other", "ns7": "slug-1",
                                                                  "ns1": "slug-1"}), T0)]
    df = captures(spark, rows)
    listings = ex.epic_listings(df)
    assert [tuple(r) for r in listings.collect()] == [
        ("slug-1", "aa", "https://store.epic.example/en-US/p/slug-1", "slug-1")]
    ns = ex.epic_namespace(listings, ex.epic_product_map(df)).collect()
    assert [tuple(r) for r in ns] == [("slug-1", "aa", "ns7")]


def test_pages_reach_python_in_small_batches(spark, capsys):
    saved = captures(spark, [])
    for read in (ex.gog_product_pages, ex.gog_listings, ex.steam_listings):
        read(saved).explain("simple")
        plan = capsys.readouterr().out
        assert "BatchEvalPython" in plan and "InPandas" not in plan and "ArrowEval" not in plan


def test_each_response_is_parsed_once(spark):
    docs = captures(spark, [("steam", "detail", "20", 200, None, "{}", T0)])
    for details in (ex.steam_details(docs), ex.epic_details(docs)):
        plan = details._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1
