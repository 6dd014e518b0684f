"""Row numbers and connected components over many partitions, against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from releasewatch.functions.ids import number_rows
from releasewatch.operators.graph import connected_components


@pytest.fixture()
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "48")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("ordered", [True, False])
def test_numbers_are_dense_over_wide_rows(spark, many_partitions, ordered):
    rows = spark.range(200000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("wide"), 50).alias("text")) \
        .groupBy("k").agg(F.first("text").alias("text"))
    found = number_rows(rows, ["k"], "n", start=10, ordered=ordered).select("k", "n").toPandas()
    assert sorted(found["n"]) == list(range(11, 200011))
    if ordered:
        assert found.sort_values("n")["k"].is_monotonic_increasing


def test_numbers_restart_in_each_group(spark, many_partitions):
    rows = spark.range(100000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").alias("k"))
    found = number_rows(rows, ["k"], "n", group_cols=("g",)).groupBy("g").agg(
        F.max("n").alias("most"), F.countDistinct("n").alias("n")).collect()
    assert sorted(tuple(r) for r in found) == [(0, 50000, 50000), (1, 50000, 50000)]


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def test_components_of_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(1)
    chain = list(range(1000, 1400))
    rng.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *[(5000, 5001 + k) for k in range(500)], (7, 7),
             *[(rng.randrange(10000, 10600), rng.randrange(10000, 10600)) for _ in range(300)]]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == union_find(edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
