"""The tree of conversation beginnings against listing every beginning, on made-up turns."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from marquee.llm.conversation_tree import conversation_tree, id_list_digests


def made_up_conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Few different turns, so that many conversations begin alike, end early or are equal."""
    rng = np.random.default_rng(seed)
    return {int(c): [(["user", ""][rng.integers(2)], "yéé"[: rng.integers(1, 4)]) for _ in range(rng.integers(0, 7))] for c in rng.permutation(150)}


def expected(conversations: dict) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(own), len(n), min(members[n[:-1]]) if n else -1, len(own), children[n], leaves[n], saved[n], min(ends[n], default=-1)) for n, own in members.items())


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_nodes_match_listing_all_beginnings(spark, coalesce):
    # Without merging of small ranges, most nodes reach across several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        conversations = made_up_conversations(1)
        rows = [(c, i if i else None, role or None, text, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
        turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", 1)], "conv_id long, turn int, role string, text string, depth int")
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        nodes, equal = conversation_tree(turns, ids)
        columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ending"]
        assert sorted(tuple(r) for r in nodes.select(columns).fillna(-1).collect()) == expected(conversations)
        same = defaultdict(list)
        for c, own in conversations.items():
            same[tuple(own)].append(c)
        assert {r["conv_id"]: r["ending"] for r in equal.collect()} == {c: min(own) for own in same.values() for c in own}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_no_conversations_and_only_empty_ones(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_tree(turns)[0].isEmpty()
    nodes, _ = conversation_tree(turns, spark.createDataFrame([(7,), (3,)], "conv_id long"))
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_leaves"], r["ending"]) for r in nodes.collect()] == [(3, 0, 2, 1, 3)]


def test_digest_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr("marquee.llm.conversation_tree._RUN_IDS", 1000)
    rows = spark.range(30_000).selectExpr("CAST(id % 7 = 0 AS INT) AS g", "id").union(spark.createDataFrame([(5, -3)], "g int, id long"))
    want = {g: sha256(",".join(str(i) for i in range(30_000) if (i % 7 == 0) == g).encode()).hexdigest() for g in (0, 1)} | {5: sha256(b"-3").hexdigest()}
    assert {r["g"]: r["digest"] for r in id_list_digests(rows, "g", "id").collect()} == want
