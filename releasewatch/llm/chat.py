"""Chat formatting: turns to marked text and back, checked by a round trip.

A turn is written as ``<|im_start|>role``, a line end, the text and
``<|im_end|>`` with a line end.  Each written turn is read again by the parser
below.  Where that does not give back the same role and text, because the
text holds control strings or what looks like an escape, it is written once
more with escapes, which the parser always takes back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
CONTROL = re.compile(r"<\|[A-Za-z0-9_]*\|>")
ROLE_MARKS = {"\\": "\\\\", "\n": "\\n", "<|": "\\p"}
TRAINED_ROLES = ("assistant",)


def escape(text: str) -> str:
    """Put one more backslash between each ``<`` and ``|``, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "<\\" in text else text


def escape_role(role: str) -> str:
    return re.sub(r"\\|\n|<\|", lambda m: ROLE_MARKS[m[0]], role)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(\\|n|p)", lambda m: {"\\": "\\", "n": "\n", "p": "<|"}[m[1]], role)


def read_turn(formatted: str) -> tuple[str, str] | None:
    """The role and text of one formatted turn; None where it breaks the grammar."""
    head, line_end, rest = formatted.partition("\n")
    body = rest.removesuffix(END + "\n")
    if not head.startswith(START) or not line_end or body == rest or CONTROL.search(body):
        return None
    role = head.removeprefix(START)
    return None if "<|" in role else (unescape_role(role), unescape(body))


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and from where to where its text lies (code points)."""
    for head, body in ((role, text), (escape_role(role), escape(text))):
        formatted = f"{START}{head}\n{body}{END}\n"
        if read_turn(formatted) == (role, text):
            return formatted, len(START) + len(head) + 1, len(formatted) - len(END) - 1
    raise ValueError("a turn does not survive its round trip")


def format_turns(rows: DataFrame, trained_roles: tuple[str, ...] = TRAINED_ROLES) -> DataFrame:
    """Add ``formatted``, ``loss_start`` and ``loss_end`` to each row of ``role`` and ``text``.

    The formatted turns of a conversation, one after the other, are its
    training text.  The loss counts from ``loss_start`` up to ``loss_end``
    within the turn: the text of trained roles, nothing of others (both 0).
    Null roles and texts count as empty.  No row moves: a conversation of any
    length is formatted in parallel.
    """

    @F.pandas_udf("formatted string, loss_start int, loss_end int")
    def written(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        out = []
        for role, text in zip(roles, texts, strict=True):
            formatted, start, end = format_turn(role or "", text or "")
            out.append((formatted, start, end) if role in trained_roles else (formatted, 0, 0))
        return pd.DataFrame(out, columns=["formatted", "loss_start", "loss_end"])

    return rows.withColumn("__turn", written("role", "text")).select(
        *[c for c in rows.columns if c not in ("formatted", "loss_start", "loss_end")], "__turn.*")


DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from sorted turns; holds one batch and two running digests."""
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                        for name, kind in (part.split() for part in DIGESTS.split(", "))])
    current, state = object(), None

    def row() -> tuple:
        return state["id"], state["n"], state["turns"].hexdigest(), state["loss_n"], state["loss"].hexdigest(), \
            state["chars"]

    for batch in batches:
        done = []
        for conv, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if state is None or conv != current:
                if state is not None:
                    done.append(row())
                current = conv
                state = {"id": conv, "n": 0, "turns": hashlib.sha256(), "loss_n": 0, "loss": hashlib.sha256(),
                         "chars": 0}
            role, text = read_turn(formatted)
            state["n"] += 1
            state["chars"] += len(formatted)
            state["turns"].update(f"{role}\n{text}\n".encode())
            trained = unescape(formatted[start:end])
            state["loss_n"] += len(trained)
            state["loss"].update(trained.encode())
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*done), strict=True)), schema)
    if state is not None:
        yield pa.RecordBatch.from_pydict({k: [v] for k, v in zip(schema.names, row(), strict=True)}, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of what the parser recovers from its formatted turns.

    Turns are streamed in order through one task per conversation, as a digest
    over a whole conversation needs; memory does not grow with its length.
    Turns with the same number follow each other in the order of their text.
    """
    turns = (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
             .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").drop("turn"))
    return turns.mapInArrow(_digests, DIGESTS)
