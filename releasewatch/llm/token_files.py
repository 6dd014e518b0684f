"""Token ids of whole documents in files of word-aligned blocks (Simple-8b).

``write`` stores a folder of Parquet files, which any store that Spark reaches
can hold.  Documents stand in ascending order of ``doc_id`` over all files, and
each row is a block of whole documents:

* ``part``, ``start``: number of the file, and ids in it before this block;
* ``doc_ids``, ``lengths``: the block's documents and how many ids each has;
* ``words``: unsigned 64-bit little-endian words.  The top four bits of a word
  select how many ids it holds; they share its lower 60 bits evenly, the first
  id lowest;
* ``offsets``: for every RUN ids, the number of their first word (32-bit).  No
  word crosses from one run into the next, so all runs decode at once;
* ``escaped``: ids of more than 60 bits (64-bit).  A word with selector 15
  stands for one of them and holds its place in this list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasewatch.llm.byte_bpe import byte_bpe
from releasewatch.llm.pieces import local_file

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
"""Ids in a word by selector; 14 is unused and 15 an escape."""

ESCAPE, RUN, BLOCK = 15, 128, 65_536
"""Selector of an escape, ids between two offsets, and ids that fill a block."""

NARROWEST = np.searchsorted(60 // COUNTS[:14], np.arange(66)).astype(np.uint8)
"""The selector with the most ids in a word that has room for ids of so many bits; 14 where none has."""

ROW = 60 + RUN
SCHEMA = ("part int, start long, doc_ids array<long>, lengths array<long>, words binary, offsets binary, "
          "escaped binary")


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``words``, ``offsets`` and ``escaped`` for unsigned 64-bit ids."""
    runs = -(-len(ids) // RUN)
    grid, widest = np.zeros((runs, ROW), np.uint64), np.zeros((runs, ROW), np.uint8)
    rest = (0, runs * RUN - len(ids))
    grid[:, :RUN] = np.pad(ids, rest).reshape(runs, RUN)
    # The exponent of a float is its number of bits, or one more where a long id is rounded up.
    widest[:, :RUN] = np.pad(NARROWEST[np.frexp(ids.astype(np.float64))[1]], rest).reshape(runs, RUN)
    # For each place, the selector that takes most ids from there on: a window
    # of n ids fits if the widest of them does.  Windows grow from their halves.
    choice, size = np.full((runs, RUN + 1), ESCAPE, np.uint8), 1
    for selector in range(13, -1, -1):
        count = int(COUNTS[selector])
        widest = np.maximum(widest[:, :widest.shape[1] - count + size], widest[:, count - size:])
        size = count
        np.copyto(choice[:, :RUN], selector, where=widest[:, :RUN] <= selector)
    choice[:, RUN] = 14
    # All runs choose their next word at the same time.
    at, steps = np.zeros(runs, np.int64), []
    while (at < RUN).any():
        steps.append(at)
        at = np.minimum(at + COUNTS[choice[np.arange(runs), at]], RUN)
    starts = np.stack(steps, 1) if steps else np.empty((0, 0), np.int64)
    run, step = np.nonzero(starts < RUN)
    place = starts[run, step]
    selectors, first = choice[run, place], run * ROW + place
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            words[own] |= np.arange(len(own), dtype=np.uint64)
            continue
        for k in range(COUNTS[selector]):
            words[own] |= grid.ravel()[first[own] + k] << np.uint64(k * (60 // COUNTS[selector]))
    offsets = np.searchsorted(run, np.arange(runs))
    return (words.astype("<u8").tobytes(), offsets.astype("<u4").tobytes(),
            grid.ravel()[first[selectors == ESCAPE]].astype("<u8").tobytes())


def unpack(n: int, words: bytes, offsets: bytes, escaped: bytes) -> np.ndarray:
    """The ``n`` ids that were packed."""
    words, offsets, escaped = np.frombuffer(words, "<u8"), np.frombuffer(offsets, "<u4"), np.frombuffer(escaped, "<u8")
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    ends = np.cumsum(COUNTS[selectors])
    starts = ends - COUNTS[selectors]
    run = np.repeat(np.arange(len(offsets)), np.diff(offsets, append=len(words)))
    first = run * ROW + starts - starts[offsets][run] if len(words) else starts
    grid = np.zeros(len(offsets) * ROW, np.uint64)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            grid[first[own]] = escaped
            continue
        bits = 60 // int(COUNTS[selector])
        for k in range(COUNTS[selector]):
            grid[first[own] + k] = words[own] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
    return grid.reshape(-1, ROW)[:, :RUN].reshape(-1)[:n]


def write(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Tokenize whole texts, end each with ``end_id``, and write them below ``path`` in order of ``doc_id``.

    Null texts count as empty: the end id alone.  A null doc_id comes first, and
    rows that repeat a doc_id follow each other in order of their texts.  Other
    columns are left out.  An empty table gives files without rows.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(local_file(tokenizer_file)).encode
        part, start, held = TaskContext.get().partitionId(), 0, []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([i for _, i in held], dtype=np.uint64)
            row = [part, start, [d for d, _ in held], [len(i) for _, i in held], *pack(ids)]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)],
                                              ["part", "start", "doc_ids", "lengths", "words", "offsets", "escaped"])

        size = 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append((doc_id, np.append(encode(text or ""), np.uint32(end_id))))
                size += len(held[-1][1])
                if size >= BLOCK:
                    yield block()
                    start, size, held = start + size, 0, []
        if held:
            yield block()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(blocks, SCHEMA).write.parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and tokens (unsigned 32-bit little-endian) of each document."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["lengths"])
                ids = unpack(int(ends[-1]), row["words"], row["offsets"], row["escaped"]).astype("<u4")
                starts = ends - row["lengths"]
                tokens = [ids[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array(tokens, pa.binary())],
                    ["doc_id", "start", "n_tokens", "tokens"])

    stored = spark.read.schema(SCHEMA).parquet(path)
    # One row for each file, so neither the window nor the broadcast grows with the ids.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")).alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (stored.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))
            .drop("part", "before")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, tokens binary"))
