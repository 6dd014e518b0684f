"""SentencePiece encoding and decoding over a table of distinct chunks.

A chunk is a run of white-space marks with the characters up to the next mark.
In models whose pieces hold marks at their start only, no piece crosses from
one chunk into the next, so each distinct chunk is segmented once and its ids
are put back wherever the chunk stands.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
CHUNKS = re.compile(" +[^ ]*")
MAX_CHUNKS = 300_000
"""Chunks that a Python worker remembers; when there are more it starts the table anew."""


@functools.lru_cache(maxsize=2)
def processor(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


class ChunkTable(dict):
    """Ids by chunk, as bytes of 32-bit integers; chunks are segmented on first sight."""

    def __init__(self, model_file: str):
        super().__init__()
        self.model = processor(model_file)
        if any(MARK in self.model.id_to_piece(i).lstrip(MARK) for i in range(self.model.get_piece_size())):
            raise ValueError("this model has pieces that cross white space")
        if self.model.encode(" ", out_type=str) != [MARK * 2]:
            raise ValueError("this model removes white space or adds no mark at the start")

    def __missing__(self, chunk: str) -> bytes:
        # The model puts one mark before whatever it encodes: the chunk's first.
        ids = np.array(self.model.encode(chunk[1:]), "<i4").tobytes() if len(chunk) > 1 else self.alone
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    @functools.cached_property
    def alone(self) -> bytes:
        """Ids of a single mark with nothing after it."""
        return np.array([self.model.piece_to_id(MARK)], "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        if len(self) > MAX_CHUNKS:
            self.clear()
        if not text:
            return np.empty(0, "<i4")
        marked = " " + text.replace(MARK, " ")
        return np.frombuffer(b"".join(map(self.__getitem__, CHUNKS.findall(marked))), "<i4")


@functools.lru_cache(maxsize=2)
def chunk_table(model_file: str) -> ChunkTable:
    return ChunkTable(model_file)


def encoded(text: Column, model_file: str, end: bool = True) -> Column:
    """Ids of a whole text, as the model's own encoder gives them, with its end id last.

    Null counts as empty.  ``model_file`` is a path that all executors can
    read, or the name of a file given to ``SparkContext.addFile``.
    """

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = chunk_table(local_file(model_file))
        last = np.array([table.model.eos_id()] * end, "<i4")
        for batch in texts:
            yield batch.map(lambda t: np.append(table.encode(t or ""), last))

    return encode(text)


def decoded(ids: Column, model_file: str) -> Column:
    """The text that the model's own decoder makes of an array of ids; null counts as empty."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = processor(local_file(model_file))
        for batch in batches:
            yield batch.map(lambda i: model.decode([] if i is None else i.tolist()))

    return decode(ids)


def round_trip(text: Column, model_file: str) -> Column:
    """A struct of a whole text's ``ids``, end id included, and the ``text`` decoded from them.

    Does the work of ``encoded`` and ``decoded`` in one Python worker.
    """

    @F.pandas_udf("ids array<int>, text string")
    def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = chunk_table(local_file(model_file))
        last = np.array([table.model.eos_id()], "<i4")
        for batch in texts:
            # Ids take more room than their text, so they leave in small groups.
            for start in range(0, len(batch), 500):
                ids = [np.append(table.encode(t or ""), last) for t in batch.iloc[start:start + 500]]
                yield pd.DataFrame({"ids": ids, "text": [table.model.decode(i.tolist()) for i in ids]})

    return both(text)


def local_file(name: str) -> str:
    return name if "/" in name else SparkFiles.get(name)
