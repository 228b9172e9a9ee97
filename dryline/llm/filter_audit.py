"""How text filters interact: what each removes at every place of every order.

Documents are counted by the set of filters they fail, so a part of the corpus (a source, say) shrinks to
at most 2**n counts for n filters. A decision diagram over those counts tests one filter at each level.
Its all-pass path shows what an order of the filters removes step by step, and swapping two adjacent levels
gives the diagram of the next order without counting anything again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryline.llm.storage import written
from dryline.llm.text import text_function

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Node(NamedTuple):
    """Counts of the documents that reach a node, and where those go that pass or fail its filter."""
    counts: tuple[int, ...]
    passed: Node | None
    failed: Node | None


class Diagram:
    """A decision diagram over document counts. Equal branches are one shared node."""

    def __init__(self, counts: dict[int, tuple[int, ...]], n_filters: int, width: int):
        """``counts`` by failure mask: bit k is set if the k-th filter fails."""
        self.shared: dict[tuple, Node] = {}
        nothing = (0,) * width

        def grow(level: int, mask: int) -> Node:
            if level == n_filters:
                leaf = counts.get(mask, nothing)
                return self.shared.setdefault(leaf, Node(leaf, None, None))
            return self.node(grow(level + 1, mask), grow(level + 1, mask | 1 << level))

        self.root = grow(0, 0)

    def node(self, passed: Node, failed: Node) -> Node:
        key = id(passed), id(failed)
        if key not in self.shared:
            total = tuple(a + b for a, b in zip(passed.counts, failed.counts, strict=True))
            self.shared[key] = Node(total, passed, failed)
        return self.shared[key]

    def swap(self, level: int) -> None:
        """Exchange the filters tested at ``level`` and at the one below it."""
        done: dict[int, Node] = {}

        def swapped(node: Node, depth: int) -> Node:
            if id(node) not in done:
                if depth:
                    done[id(node)] = self.node(swapped(node.passed, depth - 1), swapped(node.failed, depth - 1))
                else:
                    done[id(node)] = self.node(self.node(node.passed.passed, node.failed.passed),
                                               self.node(node.passed.failed, node.failed.failed))
            return done[id(node)]

        self.root = swapped(self.root, level)

    def steps(self) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """Counts kept and removed by each filter in turn, down the all-pass path."""
        node = self.root
        while node.passed:
            yield node.passed.counts, node.failed.counts
            node = node.passed


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places to swap one after another so that ``n`` things take every order once."""
    if n < 2:
        return
    sweep, in_front = list(range(n - 2, -1, -1)), True
    for other in [*adjacent_swaps(n - 1), None]:
        yield from sweep
        if other is not None:
            yield other + in_front
        sweep.reverse()
        in_front = not in_front


def audit_part(counts: dict[int, tuple[int, int, int]], names: list[str]) -> list[tuple]:
    """One row for each order and step: see ``audit_filters``."""
    diagram, order = Diagram(counts, len(names), 3), list(names)
    failing = {name: sum(c[0] for mask, c in counts.items() if mask >> k & 1) for k, name in enumerate(names)}
    alone, removals, rows = {}, dict.fromkeys(names, 0), []
    for place in [None, *adjacent_swaps(len(names))]:
        if place is not None:
            diagram.swap(place)
            order[place], order[place + 1] = order[place + 1], order[place]
        for step, (name, (kept, removed)) in enumerate(zip(order, diagram.steps(), strict=True), 1):
            removals[name] += removed[0]
            if step == len(names):
                alone[name] = removed[0]
            rows.append(("".join(order), step, name, kept[0], removed[0], failing[name] - removed[0], *removed[1:]))
    return [(order, step, kept, removed, redundant, alone[name], good, toxic, removals[name])
            for order, step, name, kept, removed, redundant, good, toxic in rows]


def audit_filters(docs: DataFrame, part: Column, filters: dict[str, Column], good: Column,
                  toxic: Column) -> DataFrame:
    """What each filter removes from each part of ``docs``, in every order of the filters.

    ``filters`` names boolean columns that are true where a document fails; a null counts as passing, as it
    does in ``good`` and ``toxic``. A null ``part`` counts as the empty string. The result has one row per
    ``part``, ``filter_order`` (the names joined) and ``step``, with document counts of that part:

    * ``kept`` after the step and ``removed`` by it, with ``good_lost`` and ``toxic_lost`` among the removed,
    * ``redundant``: failing the filter, but removed before,
    * ``unique_fails``: failing this filter and no other,
    * ``shapley``: removed by this filter, summed over all orders. Divided by the number of orders it is the
      filter's fair share of all removals.

    Rows grow with the factorial of the number of filters: five give 600 rows a part. An empty table gives none.
    """
    names = list(filters)
    mask = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(filters.values())), F.lit(0))
    counts = docs.groupBy(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic"))

    def audit(key: tuple[str], found: pd.DataFrame) -> pd.DataFrame:
        by_mask = {int(m): (int(n), int(g), int(t)) for m, n, g, t in
                   zip(found["mask"], found["n"], found["good"], found["toxic"], strict=True)}
        out = pd.DataFrame(audit_part(by_mask, names), columns=columns[1:])
        out.insert(0, "part", key[0])
        return out

    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
               "toxic_lost", "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns[3:])
    return counts.groupBy("part").applyInPandas(audit, schema)


def _text_failures(texts: list[str | None]) -> list[tuple[bool, bool, bool, bool]]:
    found = []
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = raw.split()
        capitals = len(raw) - len(raw.translate(None, CAPITALS))
        found.append((len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
                      100 * capitals > MAX_CAPITAL_PERCENT * len(text or ""),
                      len(raw) != len(raw.translate(None, SYMBOLS))))
    return found


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``source`` of every row of ``docs``, with five failures of its text.

    ``short``, ``repetitive`` (few distinct words), ``capitals``, ``symbols``, and ``copied``: a smaller
    ``doc_id`` has the same text. Words are separated by ASCII white space; a null text is an empty one. Rows
    without an id are no copies and make none; repeated rows of one id are judged alike. Texts are compared by
    their SHA-256 digests, and only ids and digests are shuffled, so a text that fills much of the table costs
    no more than others.
    """
    judge = text_function(_text_failures, "struct<short: boolean, repetitive: boolean, capitals: boolean, "
                                          "symbols: boolean>")
    facts = written(docs.select(
        "doc_id", "source", judge("text").alias("failures"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "failures")
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return facts.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "source", "failures.*",
        (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("copied"))
