"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import random
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from releasewatch.functions.dates import parse_release, release_or_sentinel, window_start
from releasewatch.functions.ids import canonical_app_id, number_rows
from releasewatch.operators.conform import steam_storage
from releasewatch.operators.weekly import histogram_step


def test_hex_ids_up_to_128_bits_match_python(spark):
    rng = random.Random(7)
    values = ["0", "f", "FFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFF", "00000000000000010000000000000000",
              " 1A2b ", "ffffffffffffffff", "10000000000000000"]
    values += ["".join(rng.choice("0123456789abcdefABCDEF") for _ in range(rng.randint(1, 32)))
               for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(canonical_app_id(F.lit("epic"), F.col("v"))).collect()]
    assert got == [str(int(v.strip(), 16)) for v in values]


def test_invalid_ids_give_null(spark):
    rows = [("epic", ""), ("epic", "xyz"), ("epic", "1" * 33), ("steam", "12a"), ("steam", ""),
            ("gog", " 007 "), ("steam", "000"), ("steam", None)]
    df = spark.createDataFrame(rows, "s string, v string")
    got = [r[0] for r in df.select(canonical_app_id(F.col("s"), F.col("v"))).collect()]
    assert got == [None, None, None, None, None, "7", "0", None]


def test_release_forms_and_sentinel(spark):
    rows = ["28 Jul, 2025", "Jul 4, 2025", "july 4, 2025", "August 14, 2025", "2025-08-01",
            "2025-08-01T23:30:00-05:00", "2025-08-01T00:00:00.000Z", "  \n 3 Aug, 2025 \n",
            "Coming soon", "2025", "Q3 2025", "", None, "31 Feb, 2025"]
    df = spark.createDataFrame([(r,) for r in rows], "r string")
    got = [x[0] for x in df.select(release_or_sentinel(F.col("r"))).collect()]
    s = date(1900, 12, 31)
    assert got == [date(2025, 7, 28), date(2025, 7, 4), date(2025, 7, 4), date(2025, 8, 14),
                   date(2025, 8, 1), date(2025, 8, 1), date(2025, 8, 1), date(2025, 8, 3),
                   s, s, s, s, s, s]
    assert df.select(parse_release(F.lit("Coming soon"))).first()[0] is None


def test_window_start_rounds_up_except_at_midnight():
    assert window_start(datetime(2025, 8, 8, 11, tzinfo=timezone.utc), 7) == date(2025, 8, 2)
    assert window_start(datetime(2025, 8, 8, 0, tzinfo=timezone.utc), 7) == date(2025, 8, 1)


def test_steam_storage_text(spark):
    html = "<p><strong>Memory:</strong> 8 GB</p>\n<p><strong>Storage:</strong> 350 MB available space<br></p>"
    df = spark.createDataFrame([(html,), ("<ul></ul>",), (None,)], "m string")
    assert [r[0] for r in df.select(steam_storage(F.col("m"))).collect()] == ["350 MB", None, None]


def test_number_rows_is_dense_and_ordered(spark):
    names = [f"n{i:04d}" for i in range(500)]
    random.Random(1).shuffle(names)
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    out = number_rows(df, ["name"], "id", start=spark.createDataFrame([(40,)], "start long"))
    got = sorted((r.name, r.id) for r in out.collect())
    assert got == [(f"n{i:04d}", 41 + i) for i in range(500)]


def test_number_rows_restarts_per_group(spark):
    rows = [(d, f"s{i}") for d in (1, 2) for i in range(50)]
    out = number_rows(spark.createDataFrame(rows, "d int, s string"), ["s"], "r", group_cols=("d",))
    got = sorted((r.d, r.s, r.r) for r in out.collect())
    exp = sorted((d, s, sorted(x for dd, x in rows if dd == d).index(s) + 1) for d, s in rows)
    assert got == exp


def test_histogram_step_matches_brute_force():
    for lo, hi in [(1, 1), (1, 10), (1, 11), (99, 4999), (0, 123456), (500, 519)]:
        step = histogram_step(lo, hi)
        candidates = sorted(m * 10 ** j for m in (1, 2, 5) for j in range(12))
        assert step == next(s for s in candidates if hi // s - lo // s + 1 <= 10)
