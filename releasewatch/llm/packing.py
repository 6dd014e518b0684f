"""Best-fit packing: few token sequences, by local search over underfull bins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasewatch.llm.byte_bpe import byte_bpe
from releasewatch.llm.pieces import local_file
from releasewatch.session import staged

GROUP = 20_000
"""Pieces that are packed together; each group leaves about one bin underfull."""


def cut(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id``, and cut those longer than ``capacity``.

    Returns doc_id, piece (from 0), start (tokens of the document before it),
    length and tokens (unsigned 32-bit little-endian ids).  All pieces of a cut
    document are full but the first, which takes what is left over.  Null texts
    count as empty: one piece with the end id alone.
    """
    names = ["doc_id", "piece", "start", "length", "tokens"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(local_file(tokenizer_file)).encode
        for batch in batches:
            out = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
                    out.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, tokens binary")


class Bins:
    """Bins of pieces; a bit for each amount of free space says whether a bin has just that."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.held: list[set[int]] = []
        self.free: list[int] = []
        self.by_free: list[dict[int, None]] = [{} for _ in range(capacity + 1)]
        self.some = 0

    def _resize(self, at: int, free: int) -> None:
        old = self.free[at]
        self.by_free[old].pop(at, None)
        if not self.by_free[old]:
            self.some &= ~(1 << old)
        self.free[at] = free
        if self.held[at]:
            self.by_free[free][at] = None
            self.some |= 1 << free

    def put(self, piece: int, at: int | None) -> None:
        if at is None:
            at = len(self.held)
            self.held.append(set())
            self.free.append(self.capacity)
        self.held[at].add(piece)
        self._resize(at, self.free[at] - self.lengths[piece])

    def take(self, piece: int, at: int) -> None:
        self.held[at].remove(piece)
        self._resize(at, self.free[at] + self.lengths[piece])

    def tightest(self, size: int) -> int | None:
        """The bin with the least free space that has room for ``size``."""
        fits = self.some >> size
        return next(iter(self.by_free[size + (fits & -fits).bit_length() - 1])) if fits else None

    def emptiest(self) -> int:
        return next(iter(self.by_free[self.some.bit_length() - 1]))

    def exchange(self, piece: int, source: int) -> tuple[int, list[int]] | None:
        """A bin that gets fuller by taking ``piece`` for none, one or two shorter ones of its own.

        Of all such bins, the one that takes most off the source.
        """
        size, best, found = self.lengths[piece], 0, None
        for free in range(self.capacity, 0, -1):
            for at in self.by_free[free] if self.some >> free & 1 else ():
                if at == source or free > self.free[source]:
                    continue
                if free >= size:
                    return at, []
                for out in self._shorter(at, size - free, size):
                    gain = size - sum(self.lengths[p] for p in out)
                    if gain > best:
                        best, found = gain, (at, out)
            if best >= free - 1:
                break
        return found

    def _shorter(self, at: int, least: int, size: int) -> Iterator[list[int]]:
        """One piece, and two, of a bin with the smallest total from ``least`` up to below ``size``."""
        own = sorted(self.held[at], key=self.lengths.__getitem__)
        one = next((p for p in own if self.lengths[p] >= least), None)
        if one is not None and self.lengths[one] < size:
            yield [one]
        low, high, best = 0, len(own) - 1, None
        while low < high:
            total = self.lengths[own[low]] + self.lengths[own[high]]
            if total < least:
                low += 1
            else:
                if total < size and (best is None or total < best[0]):
                    best = total, [own[low], own[high]]
                high -= 1
        if best:
            yield best[1]


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put pieces into few bins; returns the numbers of the pieces in each.

    Longest pieces go first, each into the tightest bin.  Then the emptiest bin
    is worked on: its pieces move to other bins, alone or for one or two
    shorter ones, so that fuller bins get fuller.  Each step raises the sum of
    the squared fills, so the search ends; it stops early when no bin could go.
    """
    bins = Bins(lengths, capacity)
    for piece in sorted(range(len(lengths)), key=lambda p: -lengths[p]):
        bins.put(piece, bins.tightest(lengths[piece]))
    count = sum(map(bool, bins.held))
    least = max(-(-sum(lengths) // capacity), sum(2 * n > capacity for n in lengths))
    while count > least:
        source = bins.emptiest()
        for piece in sorted(bins.held[source], key=lambda p: -lengths[p]):
            if found := bins.exchange(piece, source):
                break
        else:
            break
        at, out = found
        bins.take(piece, source)
        for other in out:
            bins.take(other, at)
            bins.put(other, source)
        bins.put(piece, at)
        count -= not bins.held[source]
    return [sorted(held) for held in bins.held if held]


def with_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to rows of doc_id, piece and ``length``.

    Lengths lie from 1 to ``capacity``.  Rows are dealt into groups by a hash
    and packed group by group, so memory doesn't grow with the data.  Rows that
    repeat are packed as often as they stand there.  Keep other columns small,
    as all move.
    """
    rows = staged(pieces.drop("sequence_id", "offset"), "packing")
    mixed = F.xxhash64("doc_id", "piece")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serial = (TaskContext.get().partitionId() << 36) - 1

        def done(group: pa.Table) -> Iterator[pa.RecordBatch]:
            nonlocal serial
            lengths = group["length"].to_pylist()
            sequences, offsets = [0] * len(lengths), [0] * len(lengths)
            for held in pack(lengths, capacity):
                serial, offset = serial + 1, 0
                for piece in held:
                    sequences[piece], offsets[piece] = serial, offset
                    offset += lengths[piece]
            yield from (group.append_column("sequence_id", pa.array(sequences, pa.int64()))
                        .append_column("offset", pa.array(offsets, pa.int64())).combine_chunks().to_batches())

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            while sum(map(len, waiting)) >= 2 * GROUP:
                table = pa.Table.from_batches(waiting)
                yield from done(table.slice(0, GROUP))
                waiting = table.slice(GROUP).to_batches()
        if sum(map(len, waiting)):
            yield from done(pa.Table.from_batches(waiting))

    return (rows.repartition(max(1, rows.count() // GROUP), mixed)
            .sortWithinPartitions(mixed, "doc_id", "piece", "length").mapInArrow(
                packed, rows.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
                .schema))
