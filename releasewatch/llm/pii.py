"""Personal data: find it by anchors, expand each anchor with a small parser, mask it.

One pass of an Aho-Corasick automaton over the text finds the places where
personal data can begin or has its middle: at-signs, plus signs, digits, URL
schemes and cue words such as ``password``.  A parser for each kind expands the
anchor to the left and right and checks the result.  Texts are never cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = ("email", "ip", "card", "phone", "url", "account")
"""Kinds in the order in which spans are listed; the last two never overlap the first four."""

CUES = ("account", "acct", "iban", "login", "passport", "passwd", "password", "secret", "token", "user", "api_key")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
ADDRESS = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL_REST = re.compile(r"://[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++(?:[/:?#][^\s<>\"']*+)?")
ACCOUNT = re.compile(r" ?[:=#] ?(?=[A-Za-z_-]*[0-9])([A-Za-z0-9_-]{6,})")
KEY_ID = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in "@+":
        found.add_word(mark, (mark, 1))
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for scheme in ("http", "https", "ftp"):
        found.add_word(f"{scheme}://", ("scheme", len(scheme) + 3))
    for cue in CUES:
        for word in (cue, cue.capitalize(), cue.upper()):
            found.add_word(word, ("cue", len(word)))
    found.add_word("AKIA", ("key", 4))
    found.make_automaton()
    return found


ANCHORS = _automaton()


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, by kind, then start; ends are exclusive.

    Matches of one kind never overlap: a parser goes on where its last match
    ended, whether or not that match passed its check.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    email_from = ip_from = card_from = phone_from = url_from = 0
    for last, (anchor, width) in ANCHORS.iter(text):
        at = last - width + 1
        if anchor == "digit":
            if at >= card_from:
                card_from = CARD.match(text, at).end()
                digits = text[at:card_from].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans["card"].append((at, card_from))
            if at >= ip_from:
                match = ADDRESS.match(text, at)
                ip_from = match.end() if match else DIGITS.match(text, at).end()
                if match and all(map(is_byte, match[0].split("."))):
                    spans["ip"].append(match.span())
        elif anchor == "@":
            start = at
            while start > email_from and text[start - 1] in LOCAL:
                start -= 1
            match = DOMAIN.match(text, at) if start < at else None
            if match:
                email_from = match.end()
                spans["email"].append((start, email_from))
        elif anchor == "+":
            match = PHONE.match(text, at) if at >= phone_from else None
            if match:
                phone_from = match.end()
                if 8 <= sum(map(len, DIGITS.findall(match[0]))) <= 15:
                    spans["phone"].append(match.span())
        elif anchor == "scheme":
            match = URL_REST.match(text, last - 2) if at >= url_from else None
            if match:
                url_from = match.end()
                spans["url"].append((at, url_from))
        else:
            match = KEY_ID.match(text, at) if anchor == "key" else ACCOUNT.match(text, last + 1)
            if match:
                spans["account"].append(match.span(match.lastindex or 0))
    taken = sorted(span for kind in KINDS[:4] for span in spans[kind])
    for kind in KINDS[4:]:
        spans[kind] = _free(sorted(set(spans[kind])), taken)
        taken = sorted(taken + spans[kind])
    return [(kind, start, end) for kind in KINDS for start, end in spans[kind]]


def _free(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``spans`` that overlap neither each other nor ``taken``; both sorted."""
    out, k, end = [], 0, 0
    for span in spans:
        while k < len(taken) and taken[k][1] <= span[0]:
            k += 1
        if span[0] >= end and (k == len(taken) or taken[k][0] >= span[1]):
            out.append(span)
            end = span[1]
    return out


def mask(text: str) -> str:
    """``text`` with each stretch of personal data replaced by its kind, such as ``[EMAIL]``.

    Spans of different kinds can overlap, such as a card number inside a
    phone number; what they cover together is replaced once, by the first kind.
    """
    out, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in find_spans(text)):
        if start >= done:
            out += text[done:start], f"[{kind.upper()}]"
        done = max(done, end)
    return "".join([*out, text[done:]])


@F.pandas_udf(StringType())
def _listed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(lambda t: ",".join(f"{k}:{a}:{b}" for k, a, b in find_spans(t or "")))


@F.pandas_udf(StringType())
def _masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(lambda t: None if t is None else mask(t))


def span_list(text: Column) -> Column:
    """All spans of a text as ``kind:start:end``, comma-joined; empty for null and for clean texts."""
    return _listed(text)


def with_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """Add an array of (kind, start, end) with all personal data of each whole text.

    Null and empty texts get an empty array.  ``out_col`` replaces a column of
    that name; all others stay.  Offsets count code points.
    """
    parts = F.filter(F.split(span_list(F.col(text_col)), ","), lambda s: s != "")
    return docs.withColumn(out_col, F.transform(parts, lambda s: F.struct(
        F.split_part(s, F.lit(":"), F.lit(1)).alias("kind"),
        F.split_part(s, F.lit(":"), F.lit(2)).cast("int").alias("start"),
        F.split_part(s, F.lit(":"), F.lit(3)).cast("int").alias("end"))))


def masked(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the personal data in ``text_col`` by placeholders; null texts stay null."""
    return docs.withColumn(text_col, _masked(F.col(text_col)))
