"""The prefix trie against one built turn by turn. All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dryline.llm import prefix_trie as tries


def plain_trie(convs: dict[int, tuple]) -> list[tuple]:
    members, children = {}, {}
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
    return sorted(
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children.get(node, [])),
         leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(node)).encode()).hexdigest())
        for node, m in members.items())


@pytest.mark.parametrize(("id_block_bits", "seed"), [(14, 1), (2, 2), (2, 3)])
def test_trie_equals_plain_trie(spark, monkeypatch, id_block_bits, seed):
    monkeypatch.setattr(tries, "ID_BLOCK_BITS", id_block_bits)
    draw, convs = random.Random(seed), {}
    for conv_id in draw.sample(range(-5, 400), 150):
        length = draw.choice([0, 1, 2, 3, 4, 5, 5])
        convs[conv_id] = tuple((draw.choice(["user", "assistant"]), draw.choice(["", "yes", "né"])) for _ in range(length))
    shared = tuple(("user", f"turn {k}") for k in range(60))
    convs |= {1000 + k: shared for k in range(40)} | {2000 + k: shared[:k] for k in range(0, 60, 7)}
    rows = [(c, k * 10, role, text or None, "x") for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")],
                                  "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = tries.prefix_trie(turns, ids.unionByName(ids.limit(9))).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == plain_trie(convs)


def test_trie_of_odd_tables(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert tries.prefix_trie(empty).count() == 0
    only_root = tries.prefix_trie(empty, spark.range(3).select(F.col("id").alias("conv_id"))).collect()
    assert [tuple(r) for r in only_root] == plain_trie({0: (), 1: (), 2: ()})
    # Without a number a turn comes first; repeated rows are turns of their own.
    rows = [(1, 5, "user", "b"), (1, None, None, "a"), (1, 5, "user", "b"), (2, 0, "", "a")]
    found = tries.prefix_trie(spark.createDataFrame(rows, empty.schema)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == plain_trie(
        {1: (("", "a"), ("user", "b"), ("user", "b")), 2: (("", "a"),)})
