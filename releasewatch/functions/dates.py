"""Date handling: trailing windows relative to an explicit clock, and release-text parsing."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL = date(1900, 12, 31)
"""Date given to release text that cannot be read."""

# Displayed release forms, tried in this order (English month names, any case).
RELEASE_FORMATS = ("d MMM, yyyy", "MMM d, yyyy", "MMMM d, yyyy", "yyyy-MM-dd")

ISO_TIMESTAMP = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
                 r"(Z|[+-]\d{2}(:?\d{2})?)?$")


def utc(ts: datetime) -> datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def first_date_from(ts: datetime) -> date:
    """The first whole date at or after an instant (UTC)."""
    lo = utc(ts).astimezone(timezone.utc)
    midnight = lo.hour == 0 and lo.minute == 0 and lo.second == 0 and lo.microsecond == 0
    return lo.date() if midnight else lo.date() + timedelta(days=1)


def window_start(as_of: datetime, days: int) -> date:
    """First date of a trailing window: ``as_of - days`` rounded up to a whole date."""
    return first_date_from(utc(as_of) - timedelta(days=days))


def clock_date(as_of: datetime) -> date:
    return utc(as_of).astimezone(timezone.utc).date()


def in_trailing_days(release_date: Column, as_of: datetime, days: int) -> Column:
    """Released in the ``days`` dates up to the clock's date (null dates are out).

    The bounds are date literals, so the predicate reaches the Parquet scan.
    """
    return release_date.between(F.lit(window_start(as_of, days)), F.lit(clock_date(as_of)))


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space, newlines and no-break spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_release(text: Column) -> Column:
    """Release text as a date, or null when no supported form matches.

    Forms: ``d MMM, yyyy``, ``MMM d, yyyy``, ``MMMM d, yyyy``, ``yyyy-MM-dd`` and
    an ISO-8601 timestamp, whose date is taken as written (no zone shift).
    """
    t = strip_ws(text)
    tries = [F.try_to_date(t, fmt) for fmt in RELEASE_FORMATS]
    iso = F.when(t.rlike(ISO_TIMESTAMP), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    return F.coalesce(*tries, iso)


def release_or_sentinel(text: Column) -> Column:
    return F.coalesce(parse_release(text), F.lit(SENTINEL))


def iso_day(text: Column) -> Column:
    """The ``yyyy-MM-dd`` date written in the first ten characters, else null."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
