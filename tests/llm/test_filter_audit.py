"""The filter audit against applying the filters one after another in every order."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import functions as F

from dryline.llm.filter_audit import adjacent_swaps, audit_filters, text_failures


def test_adjacent_swaps_visit_every_order_once():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for place in adjacent_swaps(n):
            order[place], order[place + 1] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n) == 1 + len(list(adjacent_swaps(n)))


def test_audit_equals_filtering_in_turn(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "a", "a", "b", None, ""]), *(draw.choice([True, False, False, None]) for _ in range(6)))
            for _ in range(400)]
    docs = spark.createDataFrame(rows, "part string, x boolean, y boolean, z boolean, w boolean, good boolean, "
                                       "kept boolean")
    names = "XYZW"
    found = audit_filters(docs, F.col("part"), dict(zip(names, map(F.col, "xyzw"), strict=True)), F.col("good"),
                          F.col("kept"))
    expected, shapley = {}, {}
    for part in {row[0] or "" for row in rows}:
        mine = [row[1:] for row in rows if (row[0] or "") == part]
        for order in itertools.permutations(names):
            left = mine
            for step, name in enumerate(order, 1):
                k = names.index(name)
                gone = [r for r in left if r[k]]
                left = [r for r in left if not r[k]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(bool(r[k]) for r in mine) - len(gone),
                    sum([bool(v) for v in r[:4]] == [j == k for j in range(4)] for r in mine),
                    sum(bool(r[4]) for r in gone), sum(bool(r[5]) for r in gone))
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in found.collect()} == {
        key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in expected.items()}
    assert audit_filters(docs.limit(0), F.col("part"), {"X": F.col("x")}, F.col("good"), F.col("kept")).count() == 0


def test_text_failures_on_odd_rows(spark):
    """Copies are found across sources, whatever other columns are called; null and empty texts are equal."""
    long_text = " ".join(f"word{k}" for k in range(300))
    texts = [(1, long_text), (2, long_text), (2, long_text), (3, None), (4, ""), (None, ""), (5, "A B"), (6, "a " * 250),
             (7, "1 | 2"), (8, long_text + "\x85x"), (1, long_text)]
    docs = spark.createDataFrame([(i, t, f"s{k}", "x", True) for k, (i, t) in enumerate(texts)],
                                 "doc_id long, text string, source string, digest string, first boolean")
    found = {r.source: tuple(r)[2:] for r in text_failures(docs).collect()}
    assert len(found) == len(texts)
    #                      short, repetitive, capitals, symbols, copied
    assert found["s0"] == found["s10"] == (False, False, False, False, False)
    assert found["s1"] == found["s2"] == (False, False, False, False, True)
    assert found["s3"] == found["s5"] == (True, False, False, False, False)
    assert found["s4"] == (True, False, False, False, True)
    assert found["s6"] == (True, False, True, False, False)
    assert found["s7"] == (False, True, False, False, False)
    assert found["s8"] == (True, False, False, True, False)
    assert found["s9"] == (False, False, False, False, False)
    assert text_failures(docs.limit(0)).count() == 0
