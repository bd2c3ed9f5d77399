"""Numbering and graph walks against brute-force versions on small made-up inputs."""

from __future__ import annotations

import itertools

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.graph import connected_components, hops_from
from marquee.operators.numbering import dense_keys, number_within_groups


def test_dense_keys_match_row_number(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 1000).alias("v"), F.col("id"))
    got = dense_keys(df, ["v", "id"], "k", start=11, num_partitions=7)
    want = df.withColumn("k", F.row_number().over(Window.orderBy("v", "id")) + 10)
    assert got.select("id", "k").exceptAll(want.select("id", "k")).count() == 0
    assert got.count() == 500


def test_numbering_within_a_hot_group(spark):
    # One group holds most rows, one group is null, and groups span partitions.
    rows = [("hot", i) for i in range(300)] + [("cold", i) for i in range(5)] + [(None, i) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = number_within_groups(df, ["g"], [F.col("v").desc()], "seq", num_partitions=6)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    assert got.select("g", "v", "seq").exceptAll(want).count() == 0
    assert got.count() == len(rows)


def _components_brute(edges):
    groups = {}
    for g, item in edges:
        groups.setdefault(g, set()).add(item)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for members in groups.values():
        first, *rest = sorted(members)
        for m in rest:
            parent[find(m)] = find(first)
    comps = {}
    for item in {i for _, i in edges}:
        comps.setdefault(find(item), set()).add(item)
    return {i: (min(c), len(c)) for c in comps.values() for i in c}


def test_components_match_union_find(spark):
    edges = [("f1", "a"), ("f1", "b"), ("f2", "b"), ("f2", "c"), ("f3", "d"), ("f4", "e"), ("f4", "d"),
             ("f5", "z"), ("f6", "y"), ("f6", "z"), ("f7", "m")]
    df = spark.createDataFrame(edges, "film string, actor string")
    got = {r["actor"]: (r["component"], r["component_size"]) for r in connected_components(df, "film", "actor").collect()}
    assert got == _components_brute(edges)


def test_hops_match_breadth_first_search(spark):
    edges = [("f1", "a"), ("f1", "b"), ("f2", "b"), ("f2", "c"), ("f3", "c"), ("f3", "d"), ("f4", "a"),
             ("f4", "d"), ("f5", "x"), ("f5", "y")]
    df = spark.createDataFrame(edges, "film string, actor string")
    got = {r["actor"]: r["hops"] for r in hops_from(df, "film", "actor", spark.createDataFrame([("a",)], "actor string")).collect()}
    links = {}
    for (f1, a1), (f2, a2) in itertools.product(edges, edges):
        if f1 == f2 and a1 != a2:
            links.setdefault(a1, set()).add(a2)
    want, frontier, depth = {"a": 0}, {"a"}, 0
    while frontier:
        depth += 1
        frontier = {n for x in frontier for n in links.get(x, ())} - set(want)
        want.update({n: depth for n in frontier})
    assert got == want
