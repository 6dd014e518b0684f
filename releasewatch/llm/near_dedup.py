"""Near duplicates: groups of documents that share most of their word shingles.

An LSH forest proposes links, and whole texts confirm them:

1. Each distinct shingle set gets a MinHash signature.  Copies with the same
   set are one class and never compared.
2. Every tree of the forest is one order of the signature's values.  Classes
   that agree on the first values of an order form a region.  A region is
   sorted by all values in that order, so that classes with the longest common
   prefix are neighbours, and blocks of neighbours are compared first.
3. The likeliest links that join a block together are confirmed on the full
   shingle sets.  So a large group costs a few comparisons for each member,
   not one for each pair.
4. Then whole regions of any size are compared, each class with all those of
   other groups.  A finer sketch of both sets settles most pairs below the
   bound without their texts.  Passes confirm the likeliest partners of each
   class and then more of them, until no likely link between two groups is left
   untested.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from releasewatch.operators.graph import connected_components
from releasewatch.session import staged

TREES, DEPTH, VALUES = 16, 3, 128
"""Orders of the signature, values that a region shares at least, values in a signature.

Two sets with similarity s meet in some region with probability 1 - (1 - s**DEPTH)**TREES:
0.99999 at 0.8.
"""

FIRST = 4
"""Trees whose blocks are compared at first; near copies that miss each other there meet in whole regions."""

LIKELY, POSSIBLE = 0.69, 0.66
"""How far signatures agree where blocks propose links, and where whole regions do; three and four standard errors below 0.8."""

BINS, CLOSE = 1024, 0.75
"""Values in a sketch, and how far sketches agree where texts are compared; four standard errors below 0.8."""

BLOCK, PART = 512, 16_384
"""Classes that are compared with each other at once, and those that one task compares a block with."""

MULTIPLIERS, OFFSETS = np.random.default_rng(11).integers(1, 2 ** 32, (2, VALUES, 1), dtype=np.uint32) | np.uint32(1)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words in a UTF-8 text.

    Words are lower-cased (A-Z only) and parted by ASCII white space.  A text
    with fewer words has its whole sequence as its one shingle, and a text
    without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_array(np.array(words, object), categorize=False)
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return mixed[np.diff(mixed, prepend=~mixed[:1]) != 0]


def signature(found: np.ndarray) -> np.ndarray:
    """For each of VALUES hash functions, 16 bits of the set's smallest value."""
    found = (found >> np.uint64(32)).astype(np.uint32)
    low = np.full(VALUES, np.iinfo(np.uint32).max)
    for start in range(0, len(found), 2048):
        mixed = found[start:start + 2048] * MULTIPLIERS
        mixed += OFFSETS
        low = np.minimum(low, mixed.min(axis=1))
    return low.astype(np.uint16)


def sketch(found: np.ndarray) -> np.ndarray:
    """The smallest value in each of BINS equal ranges of hashes, as 1 to 255; 0 for an empty range."""
    bins = (found >> np.uint64(54)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    out = np.zeros(BINS, np.uint8)
    out[bins[first]] = 1 + found[first] % np.uint64(255)
    return out


def likeness(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The similarity of sets that each row of two matrices of sketches tells."""
    return ((first == second) & (first > 0)).sum(axis=1) / np.maximum(1, ((first | second) > 0).sum(axis=1))


def with_signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text_key, n_shingles, set_key (128-bit digest of the shingle set), signature and sketch of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures, sketches = [], [], [], []
            for text in batch.column(2).to_pylist():
                found = shingles(text or b"", size)
                counts.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(signature(found).tobytes() if len(found) else None)
                sketches.append(sketch(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
                 *(pa.array(c, pa.binary()) for c in (keys, signatures, sketches))],
                ["doc_id", "text_key", "n_shingles", "set_key", "signature", "sketch"])

    return named(docs).mapInArrow(
        sign, "doc_id long, text_key long, n_shingles long, set_key binary, signature binary, sketch binary")


def named(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and text in UTF-8; the first two name a text even where a doc_id repeats."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))


def regions(classes: DataFrame) -> DataFrame:
    """(tree, region, id, path) for each class in each tree, where a region has two classes or more.

    ``path`` is the signature in the tree's order, which starts at a value of
    its own and goes round.
    """
    step = 2 * VALUES // TREES
    keys = classes.select("id", F.posexplode(F.array(*[
        F.xxhash64(F.lit(t), F.substring("signature", t * step + 1, 2 * DEPTH)) for t in range(TREES)]))
        .alias("tree", "region"))
    shared = keys.groupBy("region").count().filter("count > 1").select("region")
    path = f"concat(substring(signature, tree * {step} + 1), substring(signature, 1, tree * {step}))"
    return (keys.join(shared, "region").join(classes.select("id", "signature"), "id")
            .select("tree", "region", "id", F.expr(path).alias("path")))


class Groups:
    """Union-find over the rows of one block."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y


def agreement(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many values each signature of ``first`` has in common with each of ``second``."""
    if len(first) * len(second) < 1024:
        return (first[:, None] == second[None, :]).sum(axis=2, dtype=np.uint8)
    agree = np.zeros((len(first), len(second)), np.uint8)
    for a, b in zip(first.T.copy(), second.T.copy(), strict=True):
        agree += a[:, None] == b[None, :]
    return agree


def spanning(paths: np.ndarray) -> list[tuple[int, int]]:
    """The likeliest pairs of rows that hold a block together, where signatures agree in LIKELY of their values."""
    agree = agreement(paths, paths)
    first, second = np.nonzero(np.triu(agree >= LIKELY * VALUES, 1))
    order = np.argsort(-agree[first, second].astype(int), kind="stable")
    groups = Groups(len(paths))
    return [(a, b) for a, b in zip(first[order].tolist(), second[order].tolist(), strict=True) if groups.join(a, b)]


def neighbour_pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of class ids, a < b, that hold blocks of neighbours together.  ``rows``: region, id, path."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, ids, paths, overlap = None, [], [], 0

        def pairs() -> list[tuple[int, int]]:
            if len(ids) < 2 or len(ids) == overlap:
                return []
            matrix = np.frombuffer(b"".join(paths), np.uint16).reshape(len(ids), VALUES)
            return [(min(ids[a], ids[b]), max(ids[a], ids[b])) for a, b in spanning(matrix)]

        def batch_of(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)],
                                              ["a", "b"])

        for batch in batches:
            found = []
            for at, own, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != region or len(ids) == BLOCK:
                    found += pairs()
                    # A region larger than a block goes on with the last half, so neighbours always meet.
                    overlap = BLOCK // 2 if at == region else 0
                    ids, paths = (x[len(x) - overlap:] for x in (ids, paths))
                    region = at
                ids.append(own)
                paths.append(path)
            yield batch_of(found)
        yield batch_of(pairs())

    ordered = rows.select("region", "id", "path").repartition("region").sortWithinPartitions("region", "path", "id")
    return ordered.mapInArrow(propose, "a long, b long").distinct()


def cells(members: DataFrame, components: DataFrame, within: DataFrame | None) -> DataFrame:
    """Regions that hold several groups, dealt into cells in which rows that ask meet rows that are held.

    All rows ask but those of a region's largest group, and every row that asks
    meets each row of its region in one cell.  ``members`` has tree, region and id;
    ``within`` names the regions to take, or all.
    """
    labelled = members.join(components, "id").select("tree", "region", "id", F.col("component").alias("label"))
    sizes = (labelled.groupBy("region", "label").count().groupBy("region")
             .agg(F.sum("count").alias("total"), F.max("count").alias("most"), F.max_by("label", "count").alias("main"))
             .filter("total > most"))
    if within is not None:
        sizes = sizes.join(within, "region", "left_semi")
    sizes = sizes.select("region", "main", F.ceil((F.col("total") - F.col("most")) / BLOCK).alias("strips"),
                         F.ceil(F.col("total") / PART).alias("parts"))
    return (labelled.join(sizes, "region")
            .withColumns({"strip": F.expr("pmod(xxhash64(id), strips)"), "part": F.expr("pmod(xxhash64(id, 1), parts)")})
            .withColumn("cell", F.explode(F.expr(
                "filter(sequence(0L, strips * parts - 1), c -> c % parts = part OR label <> main AND c div parts = strip)")))
            .select("tree", "region", "cell", F.expr("label <> main AND cell div parts = strip").alias("asks"),
                    F.expr("cell % parts = part").alias("held"), "id", "label"))


class Cell:
    """The likeliest partners in other groups for the rows of one cell that ask, at most ``most`` for each.

    Rows can meet in several trees; only the first of these proposes them.
    """

    def __init__(self, tree: int | None, most: int):
        self.tree, self.most, self.cut = tree, most, False
        self.asking: list[tuple[int, int, bytes, bytes]] = []
        self.held: list[tuple[int, int, bytes, bytes]] = []
        self.best = np.empty((3, 0), np.int64)

    def compare(self) -> None:
        """Compare the rows that ask with those held so far, and let these go."""
        if self.asking and self.held:
            (_, own, first, fine), (ids, labels, second, other) = (
                (*np.array([r[:2] for r in rows]).T, *(np.frombuffer(b"".join(r[k] for r in rows), kind)
                 .reshape(len(rows), -1) for k, kind in ((2, np.uint16), (3, np.uint8))))
                for rows in (self.asking, self.held))
            agree = agreement(first, second)
            a, b = np.nonzero((agree >= POSSIBLE * VALUES) & (own[:, None] != labels))
            kept = []
            for x, y in ((a[k:k + BLOCK], b[k:k + BLOCK]) for k in range(0, len(a), BLOCK)):
                shared = (first[x] == second[y]).reshape(len(x), TREES, -1)[:, :, :DEPTH].all(axis=2)
                kept.append((shared.argmax(axis=1) == self.tree) & (likeness(fine[x], other[y]) >= CLOSE))
            if kept:
                a, b = a[np.concatenate(kept)], b[np.concatenate(kept)]
            if len(a):
                a, less, b = found = np.hstack([self.best, [a, -agree[a, b].astype(int), ids[b]]])
                found = found[:, np.lexsort((b, less, a))]
                place = np.arange(len(a)) - np.searchsorted(found[0], found[0])
                self.best = found[:, place < self.most]
                self.cut |= self.best.shape[1] < len(a)
        self.held = []

    def pairs(self) -> list[tuple[int, int]]:
        self.compare()
        both = ((self.asking[a][0], b) for a, _, b in self.best.T.tolist())
        return [(min(p), max(p)) for p in both]


def partners(rows: DataFrame, most: int) -> DataFrame:
    """Distinct pairs (a, b) of class ids, a < b, in different groups: the ``most`` likeliest for each row that asks.

    Where a row has more, a row without a and b names its ``region``.  ``rows``
    has what cells() gives, signature and sketch.
    """

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, cell = (None, None), Cell(None, most)

        def done() -> list[tuple[int | None, int | None, int | None]]:
            return [(None, *p) for p in cell.pairs()] + [(key[0], None, None)] * cell.cut

        def batch_of(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in range(3)],
                                              ["region", "a", "b"])

        for batch in batches:
            found = []
            for tree, region, at, asks, held, own, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (region, at) != key:
                    found += done()
                    key, cell = (region, at), Cell(tree, most)
                if asks:
                    cell.asking.append((own, *row))
                elif len(cell.held) >= BLOCK:
                    cell.compare()
                if held:
                    cell.held.append((own, *row))
            yield batch_of(found)
        yield batch_of(done())

    ordered = rows.select("tree", "region", "cell", "asks", "held", "id", "label", "signature", "sketch") \
        .repartition("region", "cell").sortWithinPartitions("region", "cell", F.desc("asks"), "id")
    return ordered.mapInArrow(propose, "region long, a long, b long").distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs of ids whose texts' full shingle sets reach the similarity."""

    @F.pandas_udf("boolean")
    def similar(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for first, second in parts:
            out = []
            for a, b in zip(first, second, strict=True):
                a, b = shingles(a, size), shingles(b, size)
                both = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pd.Series(out, dtype="bool")

    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .filter(similar("text_a", "text_b")).select("a", "b"))


def merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component) of all classes when ``links`` (a, b) join their components.  Only components are searched."""
    def label(side: str) -> DataFrame:
        return components.toDF(side, f"of_{side}")

    between = links.join(label("a"), "a").join(label("b"), "b").filter("of_a <> of_b") \
        .select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct()
    moved = connected_components(between).toDF("component", "now")
    return staged(components.join(moved, "component", "left").select("id", F.coalesce("now", "component").alias("component")),
                  "near-components")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_key (a hash of the text), n_shingles, component_id and kept for each row of ``docs``.

    Documents are linked where their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100, and a component holds
    all that links reach.  ``component_id`` is its smallest doc_id, and that
    document is kept.  Null texts and texts without words have no shingles and
    are linked with nothing.  Rows that repeat a doc_id each get the result of
    their own text.  Other columns are ignored.
    """
    signed = staged(with_signatures(docs, size), "signatures")
    # A class has an id of its own, as a doc_id can stand for several texts.
    classes = staged(signed.filter("set_key is not null").groupBy("set_key")
                     .agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_key")).alias("text"),
                          F.first("signature").alias("signature"), F.first("sketch").alias("sketch"))
                     .withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    rows = staged(regions(classes), "forest-regions")
    pairs = staged(neighbour_pairs(rows.filter(F.col("tree") < FIRST)), "near-pairs")

    def texts_of(pairs: DataFrame, known: DataFrame | None = None) -> DataFrame:
        """``known`` texts by class, and those of all other classes that ``pairs`` name."""
        wanted = pairs.select("a").unionByName(pairs.select(F.col("b").alias("a"))).distinct()
        if known is not None:
            wanted = staged(wanted.join(known, "a", "left_anti"), "near-names")
            if wanted.isEmpty():
                return known
        wanted = wanted.join(classes.select(F.col("id").alias("a"), "text.*"), "a")
        key = [F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text_key"]
        found = named(docs).filter("text is not null").select(*key, "text") \
            .join(wanted.select(*key, "a").hint("merge"), ["doc_id", "text_key"])
        # Rows that repeat both give their text once.
        new = staged(found.groupBy("doc_id", "text_key").agg(F.first("a").alias("a"), F.first("text").alias("text"))
                     .select("a", "text"), "near-texts")
        return new if known is None else known.unionByName(new)

    texts = texts_of(pairs)
    links = staged(confirmed(pairs, texts, size, percent), "near-links")
    components, within, most = merged(classes.select("id", F.col("id").alias("component")), links), None, 1
    while True:
        met = cells(rows.drop("path"), components, within).join(classes.select("id", "signature", "sketch"), "id")
        found = staged(partners(met, most), "near-partners")
        more = staged(found.filter("a is not null").select("a", "b").join(pairs, ["a", "b"], "left_anti"), "near-pairs")
        if not more.isEmpty():
            texts = texts_of(more, texts)
            new = staged(confirmed(more, texts, size, percent), "near-links")
            pairs = pairs.unionByName(more)
            if not new.isEmpty():
                components = merged(components, new)
        within, most = found.filter("a is null").select("region"), 8 * most
        if within.isEmpty():
            break
    labelled = staged(classes.select("set_key", "doc_id", "id").join(components, "id")
                      .select("set_key", "doc_id", F.col("component").alias("label")), "near-groups")
    smallest = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (signed.join(labelled.join(smallest, "label").select("set_key", "component_id"), "set_key", "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each component does."""
    dropped = near_duplicates(docs, size, percent).filter("not kept") \
        .select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key")), "left_anti")
