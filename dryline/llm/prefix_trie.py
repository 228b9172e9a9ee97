"""The trie of conversations that begin alike, and what sharing their prefixes saves.

Conversations are sorted by their turns, so those with a common prefix are neighbours, and the number of
turns that neighbours share (their LCP) holds the whole trie: joining neighbours from the longest common
prefix to the shortest, each union of two components makes or widens a branching node. Sorted ranges do this
independently. A node that reaches over the edge of a range is counted in each of them, and since every
figure of a node is a sum or a minimum over the conversations below it, those counts simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dryline.llm.storage import written

#: Bytes of the digest that stands for a turn.
DIGEST = 16
#: Ids below one sequence are joined in blocks of this many consecutive numbers.
ID_BLOCK_BITS = 14
#: Turns of different sequences in one sorted range, on average.
RANGE_TURNS = 1_000_000
SEQUENCES = "sequence binary, sizes array<long>, n_convs long, conv_id long, ends_sha256 string"
NODES = ("range int, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def _conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: the digests of its turns in order, and the bytes of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))
    return rows.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("sequence"), F.col("turns.size").alias("sizes"))


def _distinct_sequences(convs: DataFrame) -> DataFrame:
    """One row per different sequence of turns, in sorted ranges, with the conversations that equal it.

    The ids of a sequence are hashed as one text. They are first joined in blocks, then streamed through the
    hash block by block, so that a sequence which many conversations share is no larger in memory than others.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = written(convs.groupBy("sequence", F.shiftright("conv_id", ID_BLOCK_BITS).alias("block")).agg(
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"),
        ids.alias("ids")), "sequences")
    turns = blocks.agg(F.sum(F.size("sizes"))).first()[0] or 0
    ranges = max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), turns // RANGE_TURNS)

    columns = ["sequence", "sizes", "n_convs", "conv_id", "ends_sha256"]

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = ends = None
        for batch in batches:
            done = []
            for sequence, sizes, n, conv_id, text in zip(batch["sequence"], batch["sizes"], batch["n"],
                                                         batch["conv_id"], batch["ids"], strict=True):
                if current and current[0] == sequence:
                    current[2] += n
                    ends.update(b"," + text.encode())
                else:
                    if current:
                        done.append((*current, ends.hexdigest()))
                    current, ends = [sequence, sizes, n, conv_id], hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=columns)
        if current:
            yield pd.DataFrame([(*current, ends.hexdigest())], columns=columns)

    return written(blocks.repartitionByRange(ranges, "sequence").sortWithinPartitions("sequence", "block")
                   .mapInPandas(joined, SEQUENCES).withColumn("range", F.spark_partition_id()),
                   "sorted-sequences")


def _with_neighbours(sequences: DataFrame) -> DataFrame:
    """Each range with the last sequence before it and the first one after it, as rows of no conversation."""
    edges = sequences.groupBy("range").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last"))
    in_order = Window.orderBy("range")  # one row for each range
    around = edges.select("range", F.array(F.lag("last").over(in_order), F.lead("first").over(in_order)).alias("edges"))
    edges = around.select("range", F.explode("edges").alias("sequence")).where("sequence is not null")
    none = F.lit(0).cast("long")
    return sequences.unionByName(edges.withColumns({"n_convs": none, "conv_id": none}), allowMissingColumns=True)


def _shared_turns(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * DIGEST:middle * DIGEST] == b[low * DIGEST:middle * DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


class Branch:
    """A node that ends a sequence or branches, with the unary nodes between it and the branch above."""
    __slots__ = ("low", "high", "depth", "conv_id", "children", "parent")

    def __init__(self, low: int, high: int, depth: int, conv_id: int):
        self.low, self.high, self.depth, self.conv_id = low, high, depth, conv_id
        self.children, self.parent = 0, None


def _branches(lengths: list[int], shared: list[int], own: list[bool], ids: list[int]) -> list[Branch]:
    """The branches of the trie of sorted sequences; ``shared[k]`` is the LCP of sequences k - 1 and k.

    Joins neighbours from the longest common prefix to the shortest. Where several are equal they are joined
    from left to right, so the right component always hangs below the joint node, while the left one may
    already end in it. Children count where they begin at an ``own`` sequence.
    """
    branches = [Branch(k, k, n, ids[k]) for k, n in enumerate(lengths)]
    top, above = list(branches), list(range(len(lengths)))

    def find(k: int) -> int:
        while above[k] != k:
            above[k] = above[above[k]]
            k = above[k]
        return k

    for k in sorted(range(1, len(lengths)), key=lambda k: -shared[k]):
        component, other = find(k - 1), find(k)
        left, right = top[component], top[other]
        node = left
        if left.depth > shared[k]:
            node = top[component] = Branch(left.low, left.high, shared[k], left.conv_id)
            branches.append(node)
            left.parent = node
            node.children = int(own[left.low])
        right.parent = node
        node.children += own[right.low]
        node.high, node.conv_id = right.high, min(node.conv_id, right.conv_id)
        above[other] = component
    return branches


def _range_nodes(found: pd.DataFrame) -> pd.DataFrame:
    """All nodes of one sorted range; those that a neighbouring sequence shares carry a digest as their name."""
    found = found.sort_values("sequence", ignore_index=True)
    sequences, own = list(found["sequence"]), list(found["n_convs"] > 0)
    lengths = [len(s) // DIGEST for s in sequences]
    shared = [0] + [_shared_turns(a, b) for a, b in zip(sequences, sequences[1:])]
    first, last = own.index(True), len(sequences) - 1
    far = np.iinfo(np.int64).max
    ids = [int(c) if o else far for c, o in zip(found["conv_id"], own, strict=True)]
    bytes_to = [np.concatenate(([0], np.cumsum(s))).astype(np.int64) if o else np.zeros(1, np.int64)
                for s, o in zip(found["sizes"], own, strict=True)]
    n, total = found["n_convs"].to_numpy(np.int64), np.array([b[-1] for b in bytes_to])
    # A sequence adds the turns that its left neighbour lacks, and a leaf if the right one does not go on from it.
    new = [b[-1] - b[s] if o else 0 for b, s, o in zip(bytes_to, shared, own, strict=True)]
    leaf = [o and (k == last or shared[k + 1] < lengths[k]) for k, o in enumerate(own)]
    n_to, bytes_all, bytes_new, leaves = (np.concatenate(([0], np.cumsum(x))).astype(np.int64)
                                          for x in (n, n * total, new, leaf))

    names = {}
    for edge, reach in ((0, shared[min(1, last)]), (last, shared[last])):
        if not own[edge]:
            digest = hashlib.md5()
            for depth in range(reach + 1):
                names[edge, depth] = digest.digest() + depth.to_bytes(4)
                digest.update(sequences[edge][depth * DIGEST:(depth + 1) * DIGEST])

    def name(branch: Branch, depth: int) -> bytes | None:
        return (names.get((0, depth)) if branch.low < first else None) or (
            names.get((last, depth)) if branch.high == last else None)

    rows = []
    for branch in _branches(lengths, shared, own, ids):
        low, high = branch.low, branch.high + 1
        count = int(n_to[high] - n_to[low])
        if not count:
            continue
        for depth in range(branch.parent.depth + 1 if branch.parent else 0, branch.depth + 1):
            above = branch if branch.parent is None or depth > branch.parent.depth + 1 else branch.parent
            before = bytes_to[max(low, first)][max(depth - 1, 0)]
            added = bytes_new[high] - bytes_new[low + 1] + (total[low] - before if own[low] else 0)
            parent = name(above, depth - 1) if depth else None
            rows.append((
                name(branch, depth), parent, branch.conv_id, depth, above.conv_id if depth and not parent else None,
                count, branch.children if depth == branch.depth else int(own[low]), int(leaves[high] - leaves[low]),
                int(bytes_all[high] - bytes_all[low] - count * before - added),
                found["ends_sha256"][low] if own[low] and lengths[low] == depth else None))
    out = pd.DataFrame(rows, columns=[c.split()[0] for c in NODES.split(", ")][1:], dtype=object)
    out.insert(0, "range", found["range"].iloc[0])
    return out


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix trie of ``turns`` (conv_id, turn, role, text).

    A node is a different sequence of the first ``depth`` turns of some conversation, from the root (depth 0)
    down. Turns are equal if role and text are; nulls count as empty. A conversation's turns are ordered by
    ``turn``, null first, and repeated numbers by a digest of role and text. ``conversations`` (conv_id) names
    conversations that count even if they have no turn. Rows without a ``conv_id`` belong to none. Without any
    conversation there is no node. The result has

    * ``conv_id``: the smallest conversation that begins with the node, ``parent_conv_id``: its parent's,
    * ``n_convs`` that begin with it, ``n_children``, and ``n_leaves``: nodes without children from it down,
    * ``saved_tokens``: bytes of text that need not be stored or encoded again if the prefixes from this node
      down are kept once: (n_convs - 1) times the bytes of the last text, summed over the subtree,
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end at the node, joined by commas.

    A conversation is held in memory as 24 bytes a turn; texts are not.
    """
    sequences = _distinct_sequences(_conversations(turns, conversations))
    nodes = written(_with_neighbours(sequences).groupBy("range").applyInPandas(_range_nodes, NODES), "trie-nodes")
    crossing = nodes.where("node is not null")
    merged = written(crossing.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256")), "crossing-nodes")
    holders = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("holder"))
    # A crossing node may have children without end, but only so many in a range: look its id up range by range.
    by_range = crossing.select("range", F.col("node").alias("parent")).join(holders, "parent")
    inside = nodes.where("node is null").join(by_range, ["range", "parent"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "holder"))
    across = merged.join(holders, "parent", "left").withColumn("parent_conv_id", F.col("holder"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return inside.select(*columns, "ends_sha256").unionByName(across.select(*columns, "ends_sha256")).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
