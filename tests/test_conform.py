"""Conforming raw records and finding new games, with every expected value written out."""

from __future__ import annotations

from datetime import date, datetime

from releasewatch.operators.conform import conform_games, new_games
from releasewatch.sources.schemas import RAW_RELEASE

AT = datetime(2025, 8, 1, 12)

# Records made up for the test.
RAW = [
    ("steam", "00730", "u1", "One", "7 Aug, 2025", ["P"], None, ["RPG", " rpg"], "d1",
     ("<ul><strong>Storage:</strong> 12 GB available space</ul>",), False, 999, "GBP", "i1", AT, 0),
    ("steam", "731", "u2", "Two", "Coming soon", None, [], None, None, ("<ul>none</ul>",), None, None, None, None, AT, 1),
    ("gog", "730", "u3", "Three", "2025-08-06", [], ["D"], ["A"], "", ("14 GB",), False, 0, "GBP", "i3", AT, 2),
    ("gog", "9", "u4", "Four", None, None, None, None, "d4", (None,), True, 5, "EUR", "", AT, 3),
    ("epic", "000000000000000000000000000000fF", "u5", "five", "2025-08-08T15:00:00.000Z", ["P"], ["D"], [], "d5",
     (None,), False, 1, "USD", "i5", AT, 4),
    ("epic", "F" * 32, "u6", "six", "", None, None, None, "d6", (None,), False, 2, "USD", "i6", AT, 5),
    ("steam", "", "u7", "No id", "", None, None, None, None, (None,), None, None, None, None, AT, 6),
]

UNKNOWN = date(1900, 12, 31)
CONFORMED = [
    ("One", "u1", "730", 1, date(2025, 8, 7), "d1", "12 GB", 999, "GBP", "i1", ["P"], [], ["RPG", " rpg"], AT, 0),
    ("Two", "u2", "731", 1, UNKNOWN, None, None, 0, "GBP", None, [], [], [], AT, 1),
    ("Three", "u3", "730", 3, date(2025, 8, 6), "", "14 GB", 0, "GBP", "i3", [], ["D"], ["A"], AT, 2),
    ("Four", "u4", "9", 3, UNKNOWN, "d4", "", 5, "EUR", "", [], [], [], AT, 3),
    ("five", "u5", "255", 2, date(2025, 8, 8), "d5", "", 1, "USD", "i5", ["P"], ["D"], [], AT, 4),
    ("six", "u6", "340282366920938463463374607431768211455", 2, UNKNOWN, "d6", "", 2, "USD", "i6", [], [], [], AT, 5),
    ("No id", "u7", None, 1, UNKNOWN, None, None, 0, "GBP", None, [], [], [], AT, 6),
]


def test_every_rule_of_each_store(spark):
    found = conform_games(spark.createDataFrame(RAW, RAW_RELEASE)).orderBy("pos").collect()
    assert list(map(tuple, found)) == CONFORMED


def test_new_games_are_matched_by_store_and_canonical_id(spark):
    raw = spark.createDataFrame([*RAW, RAW[1]], RAW_RELEASE)
    game = spark.createDataFrame([(1, "730"), (2, "255"), (2, "9")], "store_id int, app_id string")
    found = new_games(raw, game).select("store_id", "app_id", "game_name", "pos").orderBy("pos").collect()
    assert [tuple(r) for r in found] == [(1, "731", "Two", 1), (1, "731", "Two", 1), (3, "730", "Three", 2), (3, "9", "Four", 3),
                                         (2, CONFORMED[5][2], "six", 5)]
