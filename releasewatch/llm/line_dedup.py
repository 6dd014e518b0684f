"""Boilerplate lines: those that many sites share, found by HyperLogLog sketches of their sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from releasewatch.session import staged

MIN_SITES = 10
"""A line seen on so many distinct sites is boilerplate."""

SKETCH_BITS = 8
"""Log2 of a sketch's registers; the relative error is about 1.04 / sqrt(2 ** SKETCH_BITS)."""


def line_key(line: Column) -> Column:
    """Hash of a line without outer white space; null for blank lines."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of lines that stand on at least ``min_sites`` distinct sites, from (key, site) rows.

    Each task sketches the sites of its lines, and sketches of one line merge
    in the shuffle.  An estimate more than four standard errors (and at least
    two sites) from the bound decides; nearer lines get an exact distinct count.
    """
    margin = max(2.0, 4 * min_sites * 1.04 / 2 ** (SKETCH_BITS / 2))
    sketched = lines.groupBy("key").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"))
    spread = staged(sketched.select("key", F.hll_sketch_estimate("sites").alias("sites"))
                    .filter(F.col("sites") >= min_sites - margin), "line-spread")
    near = spread.filter(F.abs(F.col("sites") - min_sites) <= margin).select("key")
    exact = (lines.join(near, "key", "left_semi").distinct().groupBy("key").count()
             .filter(F.col("count") >= min_sites).select("key"))
    return spread.filter(F.col("sites") > min_sites + margin).select("key").unionByName(exact)


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Remove boilerplate lines from ``text``; add ``n_lines`` and ``n_removed``.

    ``source`` names a document's site; documents without one count as no
    site, but lose boilerplate lines too.  Null texts stay null, with no lines.
    Blank lines stay.  A document can end up empty.
    """
    rows = docs.drop("n_lines", "n_removed")
    split = F.split("text", "\n")
    lines = (docs.filter(F.col("text").isNotNull())
             .select(F.col("source").alias("site"), F.explode(F.array_distinct(F.transform(split, line_key)))
                     .alias("key")).filter("key is not null and site is not null"))
    common = staged(boilerplate(lines, min_sites), "boilerplate-lines")
    found = (docs.filter(F.col("text").isNotNull())
             .select(F.xxhash64("text").alias("__text"), F.explode(F.array_distinct(F.transform(split, line_key)))
                     .alias("key")).distinct().join(common, "key")
             .groupBy("__text").agg(F.collect_set("key").alias("__common")))
    joined = rows.withColumn("__text", F.xxhash64("text")).join(found, "__text", "left")
    kept = F.filter(split, lambda line: ~F.coalesce(
        F.array_contains(F.col("__common"), line_key(line)), F.lit(False)))
    return (joined.withColumn("__kept", F.when(F.col("__common").isNull(), split).otherwise(kept))
            .withColumn("n_lines", F.coalesce(F.size(split), F.lit(0)).cast("long"))
            .withColumn("n_removed", F.when(F.col("text").isNull(), 0)
                        .otherwise(F.size(split) - F.size("__kept")).cast("long"))
            .withColumn("text", F.array_join("__kept", "\n"))
            .select(*rows.columns, "n_lines", "n_removed"))
