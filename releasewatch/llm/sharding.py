"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) of a ring, and a row belongs to
the first point clockwise from the hash of its key.  No shard takes more than
its share: rows beyond it go on clockwise to the next shard with room.  Shares
differ by one row at most, so the shards do too, and most rows stay where they
are when a shard is added.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from releasewatch.session import staged

POINTS = 64
"""Virtual nodes for each shard."""

PLACES = 4096
"""Places on the ring; rows in one place share their first shard."""

PARTS = 8
"""The rows of a place are numbered in so many parts, so that a frequent key isn't one task's work."""


def place_of(*key) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(PLACES)).cast("int")


def ring(spark: SparkSession, shards: int) -> list[tuple[int, int]]:
    """(place, shard) of all virtual nodes, clockwise."""
    nodes = spark.range(shards).select(F.col("id").cast("int").alias("shard"),
                                       F.explode(F.sequence(F.lit(1), F.lit(POINTS))).alias("point"))
    return sorted((r.place, r.shard) for r in nodes.select(place_of("shard", "point").alias("place"), "shard")
                  .collect())


def plan(nodes: list[tuple[int, int]], counts: dict[int, int], shards: int) -> list[dict]:
    """Say which rows of each place go to which shard, from the number of rows in each place.

    Returns pieces: rows ``first`` up to ``end`` of ``place`` get the slots of
    ``shard`` from ``slot`` on.  Their number depends on the ring alone.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, pieces = [0] * shards, []

    def put(place: int, first: int, end: int, shard: int) -> int:
        """Give the shard what fits; returns the first row that doesn't."""
        taken = min(end - first, room[shard] - used[shard])
        if taken:
            pieces.append({"place": place, "first": first, "end": first + taken, "shard": shard, "slot": used[shard]})
            used[shard] += taken
        return first + taken

    beyond = defaultdict(list)
    for place, n in sorted(counts.items()):
        node = bisect_left(nodes, (place, -1)) % len(nodes)
        if (first := put(place, 0, n, nodes[node][1])) < n:
            beyond[node].append((place, first, n))
    waiting: deque = deque()
    for node, (_, shard) in [*enumerate(nodes), *enumerate(nodes)]:
        waiting.extend(beyond.pop(node, []))
        while waiting and used[shard] < room[shard]:
            place, first, end = waiting.popleft()
            if (first := put(place, first, end, shard)) < end:
                waiting.appendleft((place, first, end))
    return pieces


def with_shards(rows: DataFrame, key: str, shards: int = 16) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard), replacing such columns.

    Row counts of any two shards differ by at most one.  Equal keys, null
    among them, belong to one place, yet overflow like all others.  Rows are
    stored once with their number within place and part; only the counts of
    places and parts come to the driver, so its work depends on the ring alone.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    parted = staged(rows.select(*columns, place_of(key).alias("_place"),
                                (F.spark_partition_id() % PARTS).alias("_part")), "sharding")
    counts, before = defaultdict(int), []
    for r in parted.groupBy("_place", "_part").count().orderBy("_place", "_part").collect():
        before.append({"place": r["_place"], "part": r["_part"], "before": counts[r["_place"]]})
        counts[r["_place"]] += r["count"]
    pieces = plan(ring(rows.sparkSession, shards), counts, shards)

    def table(found: list[dict], fields: str) -> DataFrame:
        return rows.sparkSession.range(1).select(
            F.inline(F.from_json(F.lit(json.dumps(found)), f"array<struct<{fields}>>")))

    starts = table(before, "place int, part int, before long").toDF("_place", "_part", "_before")
    targets = table(pieces, "place int, first long, end long, shard int, slot long") \
        .toDF("_place", "_first", "_end", "_shard", "_slot")
    order = Window.partitionBy("_place", "_part").orderBy(F.xxhash64(F.lit("row"), key), key)
    # The size of both small tables is set by the ring, whatever the number of rows.
    return (parted.withColumn("_rank", F.row_number().over(order) - 1)
            .join(F.broadcast(starts), ["_place", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
            .join(F.broadcast(targets), "_place").filter("_rank >= _first and _rank < _end")
            .select(*columns, F.col("_shard").alias("shard"),
                    (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot")))
