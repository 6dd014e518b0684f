"""A Merkle manifest of a dataset: a digest for each row, one for each tree of rows, and one for all.

Every level of a tree is a table of numbered nodes, and ``arity`` consecutive
ones form a run.  A node finds the others of its run by joining the level with
itself on their computed numbers, and the first node of each run emits the
parent.  Going back down, each node takes over its parent's path to the root.
All steps are DataFrame operations, and levels are stored, so nothing is hashed
twice.

H is SHA-256 over concatenated inputs; digests enter it as lowercase hex text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewatch.functions.ids import number_rows
from releasewatch.session import staged

PATH = "array<struct<left:binary,right:binary>>"
"""What stands beside a node on its way to the root: at each level, the run's digests before it and after it."""

ALONE = "place = 0 AND octet_length(left) + octet_length(right) = 0"
"""Holds for the last node that remains of a tree."""


def hashed(*digests: Column) -> Column:
    """H of binary digests, as a binary digest."""
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(*digests))), 256))


def leaf(*fields: Column) -> Column:
    """H of the fields, each as its length in UTF-8 bytes, ``:`` and its text, or ``-`` where it is null."""
    texts = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``left`` and ``right``: the joined digests of the run before and after each node."""
    slot, out, left, right = F.col("place") % arity, nodes, [], []
    for shift in range(1, arity):
        own, other = f"_digest{shift}", F.col("place") - slot + (slot + shift) % arity
        shifted = nodes.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(own))
        out = out.join(shifted, (F.col("tree") == F.col("_tree")) & (other == F.col("_place")), "left") \
            .drop("_tree", "_place")
        # A shift past the end of the run goes on at its start; both sides ascend.
        left.append(F.when(slot + shift >= arity, F.col(own)))
        right.append(F.when(slot + shift < arity, F.col(own)))
    sides = [F.concat(*[F.coalesce(d, F.unhex(F.lit(""))) for d in digests]) for digests in (left, right)]
    return out.select(*nodes.columns, sides[0].alias("left"), sides[1].alias("right"))


def levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels from the leaves (tree, place from 0, digest) up, until one node of each tree remains."""
    out = [staged(with_siblings(leaves, arity), "manifest-level")]
    while True:
        parents = out[-1].filter(f"place % {arity} = 0 AND NOT ({ALONE})").select(
            "tree", F.expr(f"place div {arity}").alias("place"), hashed(F.col("digest"), F.col("right")).alias("digest"))
        if parents.isEmpty():
            return out
        out.append(staged(with_siblings(parents, arity), "manifest-level"))


def with_paths(stored: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The leaves' level with each node's ``path``.

    ``tops`` has a row for the last node of each tree: tree, height (number of
    its level), path and further columns, which all leaves of the tree get.
    """
    given = [c for c in tops.columns if c not in ("tree", "height")]
    above = None
    for height, level in reversed([*enumerate(stored)]):
        own = [c for c in level.columns if c not in ("digest", "left", "right")] if height else \
            [c for c in level.columns if c not in ("left", "right")]
        found = tops.filter(F.col("height") == height).drop("height")
        found = found.withColumn("place", F.lit(0).cast("long")) if height else level.filter(ALONE).join(found, "tree")
        found = found.select(*own, *given)
        if above is not None:
            parents = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), *given)
            steps = F.concat(F.array(F.struct("left", "right")), "path")
            found = found.unionByName(
                level.filter(f"NOT ({ALONE})")
                .join(parents, (F.col("tree") == F.col("_tree")) & (F.expr(f"place div {arity}") == F.col("_place")))
                .withColumn("path", steps).select(*own, *given))
        above = found
    return above


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest gives with the digests on its path."""
    return F.aggregate(path, digest, lambda node, run: hashed(run["left"], node, run["right"]))


def proof(path: Column) -> Column:
    """H, as text, of all digests on a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.lower(F.hex(F.concat(run["left"], run["right"])))), ""), 256)


def manifest(rows: DataFrame, tree: str, order: str, digest: str, arity: int = 3) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, where rows with one value of ``tree`` form a tree.

    Leaves ascend by ``order``, nulls first and equal ones by their digest.
    The trees' last nodes, ordered by ``tree`` (null first, then by UTF-8
    bytes), form one more tree, whose last node is the root.  All columns of
    ``rows`` move with the leaves, so keep them small: texts belong into the
    digest only.  An empty table gives no rows.
    """
    rows = rows.drop("subroot", "root", "path")
    # Null sorts before all texts, the empty one included.
    leaves = rows.select(F.struct("*").alias("row"), F.col(order).alias("_order"), F.col(digest).alias("digest"),
                         F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"))
    leaves = number_rows(staged(leaves, "manifest-leaves"), ["_order", "digest"], "place", group_cols=("tree",))
    trees = levels(staged(leaves.select("tree", F.expr("place - 1").alias("place"), "digest", "row"), "manifest-leaves"),
                   arity)
    subroots = reduce(DataFrame.unionByName, [level.filter(ALONE).select(
        "digest", F.struct("tree", F.lit(height).alias("height")).alias("of")) for height, level in enumerate(trees)])
    subroots = number_rows(subroots, ["of.tree"], "place").select(
        F.lit("").alias("tree"), F.expr("place - 1").alias("place"), "digest", "of")
    upper = levels(subroots, arity)
    last = upper[-1].filter(ALONE).select("tree", F.lit(len(upper) - 1).alias("height"), F.col("digest").alias("root"),
                                          F.array().cast(PATH).alias("path"))
    tops = with_paths(upper, last, arity).select("of.*", F.col("digest").alias("subroot"), "root", "path")
    return with_paths(trees, staged(tops, "manifest-trees"), arity).select("row.*", "subroot", "root", "path")
