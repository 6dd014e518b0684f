"""Exact duplicates, found with a stored index of text digests that grows batch by batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from releasewatch.session import staged
from releasewatch.sources.buckets import BucketedTable


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8 as lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


class DigestIndex:
    """A Parquet table of every distinct text seen, bucketed and sorted by digest.

    Both sides of the look-up are joined by sort-merge on the digest, and the
    index side is stored in that layout, so it isn't shuffled.  Opening a path
    that holds an index goes on with it; nothing in it is ever rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        """``buckets`` is the least number of buckets; a first batch of many rows gets more."""
        self.least = buckets
        self.table = BucketedTable(spark, path, "digest string, keep_id long", "digest")

    def read(self) -> DataFrame:
        return self.table.read()

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the texts of a batch and decide which of its rows stay.

        Returns a row for each row of ``docs``: doc_id, keep_id, group_size
        (rows of the batch with this text), kept, digest.  Of equal texts in a
        batch the one with the largest doc_id stays; a text indexed earlier
        keeps its old keep_id, so adding a batch again gives the same answer.
        Of rows that repeat both doc_id and text, one is kept.  Null texts
        count as empty.  Other columns of ``docs`` are ignored.
        """
        rows = staged(docs.select("doc_id", digest(F.col("text")).alias("digest"))
                      .withColumn("row", F.monotonically_increasing_id()), "text-digests")
        self.table.create(rows.count(), self.least)
        groups = rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("best"),
                                            F.count(F.lit(1)).alias("group_size"))
        new = (groups.join(self.read().hint("merge"), "digest", "left_anti")
               .select("digest", F.col("best.doc_id").alias("keep_id")))
        self.table.append(new)
        decided = groups.join(self.read().hint("merge"), "digest")
        return rows.join(decided, "digest").select(
            "doc_id", "keep_id", "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == F.col("best.row"))).alias("kept"),
            "digest")


def without_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` whose text is neither in the index yet nor repeated by a row that stays."""
    kept = index.add(docs).filter("kept").select(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"))
    found = docs.withColumn("__text", digest(F.col("text"))).join(
        kept, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__digest"))) \
        .drop("__id", "__digest")
    return one_each(found, "__text").drop("__text")


def one_each(docs: DataFrame, key: str) -> DataFrame:
    """Leave one row of those that share doc_id and ``key``; only such rows are moved."""
    again = docs.groupBy("doc_id", key).count().filter("count > 1").drop("count") \
        .select(F.col("doc_id").alias("__id"), F.col(key).alias("__key"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col(key).eqNullSafe(F.col("__key"))
    return docs.join(again, same, "left_anti").unionByName(
        docs.join(again, same, "left_semi").dropDuplicates(["doc_id", key]))
