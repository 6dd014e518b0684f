"""Alignment of two tokenizers over a corpus: where their tokens end together, and how common each link is.

Token A and token B are linked where their byte ranges end together.  Each pair
of ids has an inverted list of the documents that hold it, as compressed
bitmaps over blocks of documents.  A bitmap stands for one binary digit of how
often a document holds the pair, so the bitmaps of all digits, OR-merged, give
the documents, and their weighted sizes the links.  Blocks share no document:
merging them adds up these sizes.  The lists then carry each pair's score back
to its documents, so tokens are never counted one by one across the corpus.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasewatch.llm.byte_bpe import byte_bpe
from releasewatch.llm.pieces import MARK, chunk_table, local_file
from releasewatch.session import staged

DOCUMENTS, LINKS = 65_536, 2_000_000
"""Documents that a block holds at most, and links that end one early, which bounds memory."""

ALIGNED = pa.schema([("block", pa.int64()), ("slot", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
                     ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                     ("a", pa.int32()), ("b", pa.int32()), ("documents", pa.int64()), ("links", pa.int64()),
                     ("planes", pa.list_(pa.binary()))])
ALIGNED_SQL = ("block long, slot int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "a int, b int, documents long, links long, planes array<binary>")
N_OWN = 8
"""Columns that rows of documents fill; rows of pairs fill ``block`` and the others."""


class Vocabulary:
    """Bytes of each id, and its decimal text with what can follow it."""

    def __init__(self, tokens: list[bytes], last: str):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.texts = [f"{i}{mark}" for i in range(len(tokens)) for mark in (",", last)]


@functools.lru_cache(maxsize=2)
def vocabularies(file_a: str, file_b: str) -> tuple[Vocabulary, Vocabulary]:
    ranks, model = byte_bpe(file_a).ranks, chunk_table(file_b).model
    first = [b""] * (1 + max(ranks.values()))
    for token, i in ranks.items():
        first[i] = token
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    second = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
    return Vocabulary(first, "|"), Vocabulary(second, ";")


def align(a: np.ndarray, b: np.ndarray, va: Vocabulary, vb: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the tokens that end together, and all tokens group by group.

    The latter are numbers of texts in both vocabularies' lists.
    """
    ends_a, ends_b = np.cumsum(va.sizes[a]), np.cumsum(vb.sizes[b])
    marks = np.zeros((2, ends_a[-1] + 1), bool)
    marks[0, ends_a] = marks[1, ends_b] = True
    both_a, both_b = marks[1, ends_a], marks[0, ends_b]
    at_a, at_b = np.flatnonzero(both_a), np.flatnonzero(both_b)
    # A group's tokens of A stand before those of B, and after all of earlier groups.
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, at_b + 1)[np.cumsum(both_a) - both_a]] = 2 * a + both_a
    order[np.arange(len(b)) + (at_a + 1)[np.cumsum(both_b) - both_b]] = 2 * (b + len(va.tokens)) + both_b
    return at_a, at_b, order


def container(slots: np.ndarray) -> bytes:
    """A compressed bitmap: sorted 16-bit numbers, or one bit for each slot of a block where that is shorter."""
    if len(slots) < DOCUMENTS // 16:
        return slots.astype("<u2").tobytes()
    bits = np.zeros(DOCUMENTS, np.uint8)
    bits[slots] = 1
    return np.packbits(bits).tobytes()


def members(bitmap: bytes) -> np.ndarray:
    if len(bitmap) == DOCUMENTS // 8:
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
    return np.frombuffer(bitmap, "<u2")


def postings(keys: np.ndarray, slots: np.ndarray, width: int) -> list[tuple]:
    """(a, b, documents, links, planes) of each pair in a block.  ``keys`` are a * ``width`` + b, one for each link."""
    held, times = np.unique(keys * DOCUMENTS + slots, return_counts=True)
    pairs, slots = np.divmod(held, DOCUMENTS)
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    links, most = np.add.reduceat(times, starts), np.maximum.reduceat(times, starts)
    out = []
    for start, end, pair, total, top in zip(*(x.tolist() for x in (
            starts, np.append(starts[1:], len(pairs)), pairs[starts], links, most)), strict=True):
        own, n = slots[start:end], times[start:end]
        planes = [container(own[(n >> k & 1) > 0]) for k in range(top.bit_length())] if top > 1 else [container(own)]
        out.append((pair // width, pair % width, end - start, total, planes))
    return out


def blocks(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """A row for each document, and one for each pair of ids in each block of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = local_file(file_a), local_file(file_b)
        first, second, (va, vb) = byte_bpe(paths[0]), chunk_table(paths[1]), vocabularies(*paths)
        texts = va.texts + vb.texts
        block, rows, keys, slots, links = TaskContext.get().partitionId() << 32, [], [], [], 0

        def done() -> Iterator[pa.RecordBatch]:
            def batch(values: list[tuple], fields: range) -> pa.RecordBatch:
                columns = dict(zip(fields, zip(*values, strict=True), strict=True))
                return pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(values) if k == 0 else columns.get(k, [None] * len(values)), kind.type)
                     for k, kind in enumerate(ALIGNED)], schema=ALIGNED)

            if rows:
                yield batch(rows, range(1, N_OWN))
            if links:
                found = postings(np.concatenate(keys), np.repeat(slots, [len(k) for k in keys]), len(vb.tokens))
                for start in range(0, len(found), 20_000):
                    yield batch(found[start:start + 20_000], range(N_OWN, len(ALIGNED)))

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n_a = n_b = n = 0
                digest = ""
                if text:
                    a, b = first.encode(" " + text, special=False).astype(np.int64), second.encode(text)
                    # Byte-level tokens always keep all bytes; the others may not.
                    if b"".join(map(vb.tokens.__getitem__, b.tolist())) == (" " + text).encode():
                        at_a, at_b, order = align(a, b, va, vb)
                        joined = "".join(map(texts.__getitem__, order.tolist()))[:-1]
                        n_a, n_b, n, digest = len(a), len(b), len(at_a), hashlib.sha256(joined.encode()).hexdigest()
                        keys.append(a[at_a] * len(vb.tokens) + b[at_b])
                        slots.append(len(rows))
                rows.append((len(rows), doc_id, n_a, n_b, n, n, digest))
                links += n
                if len(rows) == DOCUMENTS or links >= LINKS:
                    yield from done()
                    block, rows, keys, slots, links = block + 1, [], [], [], 0
        yield from done()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED_SQL)


def pair_scores(lists: DataFrame) -> DataFrame:
    """documents and links of each pair (a, b) in all blocks, and whether no other pair of the same b has more links."""
    pairs = lists.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    most = pairs.groupBy("b").agg(F.max("links").alias("most"))
    return pairs.join(most, "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def with_sums(rows: DataFrame) -> DataFrame:
    """Documents with ``n_best`` and ``count_sum``, from rows of documents and of scored pairs of the same blocks."""
    kept = rows.drop("block", "slot", "planes", "links", "best")
    columns = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, np.zeros((DOCUMENTS, 2), np.int64)
        for batch in batches:
            found = []
            for block, slot, planes, links, best in zip(
                    *(batch[c].to_pylist() for c in ("block", "slot", "planes", "links", "best")), strict=True):
                if block != current:
                    current, sums[:] = block, 0
                if slot is None:
                    for k, plane in enumerate(planes):
                        sums[members(plane)] += (best << k, links << k)
                else:
                    found.append(sums[slot].copy())
            documents = batch.filter(batch["slot"].is_valid()).select(columns)
            for k, name in enumerate(("n_best", "count_sum")):
                documents = documents.append_column(name, pa.array([s[k] for s in found], pa.int64()))
            yield documents

    # Pairs, which have no slot, come before the documents of their block.
    return rows.repartition("block").sortWithinPartitions("block", "slot").mapInArrow(
        run, kept.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema)


def aligned(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """How tokens A (byte-level BPE of a space and the text) and B (SentencePiece) line up in each document.

    Returns doc_id, the numbers of tokens (n_a, n_b), of groups that the common
    ends cut them into (n_groups) and of links (n_links); ``groups_sha256``, a
    digest of the groups' ids as ``a1,a2|b1;a3|b2,b3``; ``n_best``, the links
    whose pair is the most common one of its B id; and ``count_sum``, the
    corpus-wide numbers of their pairs' links, added up.  Texts that are null or
    empty, or that B changes, have no tokens.  Repeated rows
    count as often as they stand there; other columns are left out.
    """
    stored = staged(blocks(docs, file_a, file_b), "aligned-blocks")
    lists = stored.filter("slot IS NULL").select("block", "a", "b", "documents", "links", "planes")
    scored = lists.select("block", "a", "b", "planes").join(
        pair_scores(lists).select("a", "b", "links", "best"), ["a", "b"]).drop("a", "b")
    documents = stored.filter("slot IS NOT NULL").drop("a", "b", "documents", "links", "planes")
    return with_sums(documents.unionByName(scored, allowMissingColumns=True))
