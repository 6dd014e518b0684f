"""Nearest vectors by inner product, found through a few random projections and kd-trees.

Vectors are put on a sphere (one more coordinate makes up for shorter norms), so
that the largest inner product is the smallest distance.  A projection onto a
few Gaussian directions keeps distances in a known way: the squared projected
distance over the squared distance is chi-square distributed.  A search takes
stored vectors in the order of their projected distance, verifies each by its
true inner product, and stops once the chi-square test says that no nearer one
is likely to follow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from releasewatch.session import staged

DIRECTIONS = 8
MISS = 0.03
"""How likely a true neighbour may lie beyond the radius at which a search stops."""

LEAF = 128
SAMPLE = 20_000
"""Most vectors from which the cells, the top of the tree, are learned; every vector is indexed."""

CELL = 8192
"""Distinct vectors that a cell should hold."""


def chi_square_bound(freedom: int, tail: float) -> float:
    """The value that a chi-square variable of even ``freedom`` exceeds with probability ``tail``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        beyond = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))
        low, high = (x, high) if beyond > tail else (low, x)
    return high


def directions(size: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((size + 1, DIRECTIONS))


def on_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Vectors with the coordinate that brings them to the norm ``radius``."""
    rest = np.sqrt(np.maximum(radius ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def as_queries(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Vectors scaled to the norm ``radius``; the order of their neighbours stays."""
    scaled = vectors * (radius / np.linalg.norm(vectors, axis=1, keepdims=True))
    return np.column_stack([scaled, np.zeros(len(vectors))])


class Tree:
    """A kd-tree: leaves of points with a box each, split at the median of the widest side.

    The boxes are as tight as the points allow.  With ``whole`` they fill the
    whole space, so that every other point lies in one of them too.
    """

    def __init__(self, points: np.ndarray, leaf: int, whole: bool = False):
        self.leaves, low, high = [], [], []
        sides = np.full(points.shape[1], np.inf)
        waiting = [(np.arange(len(points)), -sides, sides)]
        while waiting:
            own, lower, upper = waiting.pop()
            side = np.ptp(points[own], axis=0).argmax() if len(own) > leaf else None
            if side is None or not np.ptp(points[own, side]):
                self.leaves.append(own)
                low.append(lower if whole else points[own].min(axis=0))
                high.append(upper if whole else points[own].max(axis=0))
                continue
            own = own[np.argsort(points[own, side], kind="stable")]
            middle = len(own) // 2
            left, right = upper.copy(), lower.copy()
            left[side] = right[side] = points[own[middle], side]
            waiting += [(own[:middle], lower, left), (own[middle:], right, upper)]
        self.low, self.high = np.array(low), np.array(high)

    def squared_distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from a projected point to the box of each leaf."""
        return (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)


def search(stored: np.ndarray, queries: np.ndarray, reach: np.ndarray, radius: float, k: int):
    """Rows and inner products of the ``k`` nearest stored vectors found, a line for each query.

    Lines with fewer vectors are filled with row -1.  Each query verifies leaves
    in the order of their projected distance, in rounds that double in length.
    It stops where that distance exceeds what a nearer neighbour would show by
    chance: ``reach`` bounds the squared distance of neighbours still of
    interest.  Within a round, queries that verify the same leaf do so together.
    """
    frame, bound = directions(stored.shape[1]), chi_square_bound(DIRECTIONS, MISS)
    tree = Tree(on_sphere(stored, radius) @ frame, LEAF)
    scale = 2 * radius / np.linalg.norm(queries, axis=1)
    away = np.array([tree.squared_distances(point) for point in as_queries(queries, radius) @ frame])
    turn = np.argsort(np.argsort(away, axis=1, kind="stable"), axis=1)
    rows, products = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
    first, end = 0, 4
    while (due := (turn >= first) & (turn < end) & (away <= bound * reach[:, None])).any():
        for leaf in np.flatnonzero(due.any(axis=0)):
            own, members = np.flatnonzero(due[:, leaf]), tree.leaves[leaf]
            both = np.hstack([products[own], queries[own] @ stored[members].T])
            named = np.hstack([rows[own], np.tile(members, (len(own), 1))])
            best = np.argpartition(-both, k - 1, axis=1)[:, :k]
            products[own], rows[own] = np.take_along_axis(both, best, 1), np.take_along_axis(named, best, 1)
        reach = np.minimum(reach, np.maximum(0.0, 2 * radius ** 2 - scale * products.min(axis=1)))
        first, end = end, 3 * end - 2 * first
    return rows, products


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and not all zero."""
    sound = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: each query's ``k`` nearest other rows.

    ``vectors`` has vec_id and ``embedding``; other columns are ignored.  The
    score is the inner product in double precision; ties go to the smaller
    vec_id.  Queries with fewer other rows get them all.  Null vectors, those
    without components, with null or non-finite ones, or all zero take no part,
    nor do vectors of another length than most have (of equally frequent ones,
    the longest).  Equal vectors are stored and searched once, with the ``k`` + 1
    smallest ids, which are all that a result can hold.
    """
    sound = vectors.select("vec_id", "embedding", is_query.alias("asks")).filter(usable(F.col("embedding")))
    lengths = sound.groupBy(F.size("embedding").alias("size")).count()
    size = (lengths.orderBy(F.desc("count"), F.desc("size")).first() or [0])[0]
    sound = sound.filter(F.size("embedding") == size)
    same = Window.partitionBy("embedding")
    members = staged(sound.select("vec_id", "embedding")
                     .withColumn("place", F.row_number().over(same.orderBy("vec_id"))).filter(F.col("place") <= k + 1)
                     .withColumn("stored", F.min("vec_id").over(same)), "vector-members")
    points = members.filter("place = 1").select("stored", "embedding")
    asking = staged(sound.filter("asks").join(points, "embedding").select(F.col("vec_id").alias("query_id"), "stored"),
                    "vector-queries")
    total, norm = points.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        "embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()
    radius, frame = float(norm or 1.0), directions(size)
    sample = points.orderBy(F.xxhash64("stored"), "stored").limit(SAMPLE).select("embedding").collect()
    drawn = np.array([r.embedding for r in sample] or [[0.0] * size], np.float64)
    cells = min(max(1, total // CELL), 1024)
    top = Tree(on_sphere(drawn, radius) @ frame, -(-len(drawn) // cells), whole=True)
    bound = chi_square_bound(DIRECTIONS, MISS)

    @F.pandas_udf("int")
    def cell_of(stored: pd.Series) -> pd.Series:
        return pd.Series([top.squared_distances(p).argmin() for p in on_sphere(_matrix(stored), radius) @ frame])

    @F.pandas_udf("array<int>")
    def cells_of(queries: pd.Series, reach: pd.Series) -> pd.Series:
        """The nearest cell for a first search; afterwards all others within reach."""
        out = []
        for point, limit in zip(as_queries(_matrix(queries), radius) @ frame, reach, strict=True):
            away = top.squared_distances(point)
            home = away.argmin()
            out.append([home] if np.isnan(limit) else
                       [c for c in np.flatnonzero(away <= bound * limit) if c != home])
        return pd.Series(out)

    placed = staged(points.withColumn("cell", cell_of("embedding")), "vector-cells")
    queries = points.join(asking.select("stored").distinct(), "stored", "left_semi")
    # Queries meet a cell in blocks of about a cell's size.
    blocks = max(1, asking.count() // CELL)

    def found(asked: DataFrame) -> DataFrame:
        def look(cell: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
            if not len(cell) or not len(own):
                return pd.DataFrame({"query": [], "stored": [], "score": []})
            reach = own["reach"].fillna(np.inf).to_numpy()
            rows, products = search(_matrix(cell["embedding"]), _matrix(own["embedding"]), reach, radius, k + 1)
            found = rows >= 0
            return pd.DataFrame({"query": np.repeat(own["stored"].to_numpy(), found.sum(axis=1)),
                                 "stored": cell["stored"].to_numpy()[rows[found]], "score": products[found]})

        asked = asked.withColumn("cell", F.explode(cells_of("embedding", "reach"))) \
            .withColumn("block", F.pmod(F.xxhash64("stored"), F.lit(blocks)))
        held = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
        return held.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block")).applyInPandas(
            look, "query long, stored long, score double")

    near = staged(found(queries.withColumn("reach", F.lit(float("nan")))), "vector-near")
    # Squared distance on the sphere of the worst result so far; unbounded while there are too few.
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    worst = near.groupBy(F.col("query").alias("stored")).agg(F.min("score").alias("low"), F.count("score").alias("n"))
    wider = queries.join(worst, "stored", "left").withColumn(
        "reach", F.when(F.col("n") > k, F.greatest(F.lit(0.0), 2 * radius ** 2 - 2 * radius * F.col("low") / length))
        .otherwise(F.lit(float("inf")))).select("stored", "embedding", "reach")
    both = near.unionByName(found(wider))
    best = both.withColumn("place", F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "stored"))).filter(F.col("place") <= k + 1).drop("place")
    rows = (asking.withColumnRenamed("stored", "query").join(best, "query")
            .join(members.select("stored", "vec_id"), "stored").filter("vec_id <> query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
