"""Group near-duplicate documents by weighted MinHash signatures (BagMinHash).

A text is a multiset of five-word shingles. Each shingle starts Poisson processes whose
points fall on the signature's registers; a register keeps its earliest point. Weights
are discretised to whole numbers and cut into intervals that double in width, each with a
process of its own, so heavier shingles cost only the logarithm of their weight.
Two texts then agree in a register with a probability of exactly their weighted Jaccard
similarity. Texts that agree in all registers of a band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryline.llm.components import components
from dryline.llm.storage import written
from dryline.llm.text import mix, row_ids, shingle_hashes, text_function, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: At a similarity of 0.8 two texts share a band of 5 registers with a probability of 0.9999.
BANDS, BAND_REGISTERS = 24, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Shingles handled at once; longer texts are handled alone.
BATCH_SHINGLES = 200_000
#: Texts on each side of one comparison task for groups that one hub does not hold together.
BLOCK_TEXTS = 100

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def bag_minhash(rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Signatures of ``n`` multisets given as (row, shingle, weight); rows without shingles stay infinite."""
    table = np.full(n * REGISTERS, np.inf)
    # Interval 0 holds weight level 0, interval k the levels from 2**(k-1) to 2**k - 1.
    row, seed, low, width, weight = [], [], [], [], []
    level = 0
    while True:
        start, size = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
        held = weights > start
        if not held.any():
            break
        row.append(rows[held])
        seed.append(mix(shingles[held] + np.array([level + 1], np.uint64) * _STEP))
        weight.append(weights[held])
        low.append(np.full(held.sum(), start))
        width.append(np.full(held.sum(), size))
        level += 1
    if not row:
        return table.reshape(n, REGISTERS)
    row, seed, low, width, weight = map(np.concatenate, (row, seed, low, width, weight))
    time, drawn = np.zeros(len(row)), 0
    while len(row):
        # The fewer processes still run, the more points each of them draws at once.
        points = int(np.clip(20_000 // len(row), 1, 64))
        count = np.arange(drawn + 1, drawn + points + 1, dtype=np.uint64) * _STEP
        first = mix(seed[:, None] + count)
        gaps = -np.log(_uniform(first)) / (REGISTERS * width[:, None])
        # Added one after another, so a point's time has the same last bit however many are drawn at once.
        times = np.cumsum(np.column_stack((time, gaps)), axis=1)[:, 1:]
        second = mix(first ^ _STEP)
        register = (second % np.uint64(REGISTERS)).astype(np.int64)
        # A point stands at a random level of its interval and counts below the weight only.
        counts = low[:, None] + np.floor(_uniform(mix(second)) * width[:, None]) < weight[:, None]
        np.minimum.at(table, (row[:, None] * REGISTERS + register)[counts], times[counts])
        latest = table.reshape(n, REGISTERS).max(axis=1)
        time, drawn = times[:, -1], drawn + points
        runs = time < latest[row]
        row, seed, low, width, weight, time = (x[runs] for x in (row, seed, low, width, weight, time))
    return table.reshape(n, REGISTERS)


def _shingles(text: str | None) -> np.ndarray:
    return shingle_hashes(word_hashes(text), SHINGLE_WORDS)


def band_hashes(texts: list[str | None]) -> list[np.ndarray]:
    """One hash per band for each text; none for texts without words."""
    out: list[np.ndarray] = []
    batch: list[tuple[np.ndarray, np.ndarray]] = []

    def finish() -> None:
        rows = np.repeat(np.arange(len(batch)), [len(s) for s, _ in batch])
        table = bag_minhash(rows, np.concatenate([s for s, _ in batch]),
                            np.concatenate([w for _, w in batch]), len(batch))
        bits = table.view(np.uint64).reshape(len(batch), BANDS, BAND_REGISTERS)
        value = np.zeros((len(batch), BANDS), np.uint64)
        for k in range(BAND_REGISTERS):
            value = mix(value * _STEP + bits[:, :, k])
        out.extend(v if len(s) else v[:0] for (s, _), v in zip(batch, value.view(np.int64), strict=True))
        batch.clear()

    size = 0
    for text in texts:
        shingles, weights = np.unique(_shingles(text), return_counts=True)
        if batch and size + len(shingles) > BATCH_SHINGLES:
            finish()
            size = 0
        batch.append((shingles, weights))
        size += len(shingles)
    if batch:
        finish()
    return out


def _numbered(shingles: np.ndarray) -> np.ndarray:
    """Distinct values for repeated shingles, so that a multiset becomes a set."""
    values, counts = np.unique(shingles, return_counts=True)
    if counts.max(initial=1) == 1:
        return values
    start = np.repeat(np.cumsum(counts) - counts, counts)
    nth = np.arange(len(start)) - start
    values = np.repeat(values, counts)
    return np.sort(np.where(nth, mix(values + nth.astype(np.uint64) * _STEP), values))


def text_similarity(a: str | None, b: str | None) -> float:
    """Weighted Jaccard similarity of the five-word shingles of two texts."""
    left, right = _numbered(_shingles(a)), _numbered(_shingles(b))
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common / (len(left) + len(right) - common) if common else 0.0


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose texts reach the threshold."""
    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([text_similarity(x, y) >= THRESHOLD for x, y in zip(left, right, strict=True)],
                         dtype=bool)

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("_left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("_right"))
    return pairs.join(left, "a").join(right, "b").where(alike("_left", "_right")).select("a", "b")


def _links_in_block(group: pd.DataFrame) -> pd.DataFrame:
    """Links between texts of different components in one block of a bucket.

    Strays stand on one side, all texts of the other block on the other side.
    """
    sets = [_numbered(_shingles(t)) for t in group["text"]]
    values = np.unique(np.concatenate(sets))
    left = np.flatnonzero(group["stray"].to_numpy())
    right = np.flatnonzero(group["other"].to_numpy())
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(values), 10_000):
        part = values[at:at + 10_000]
        held = np.array([np.isin(part, s, assume_unique=True) for s in sets], np.float32)
        common += held[left] @ held[right].T
    size = np.array([len(s) for s in sets])
    alike = common >= THRESHOLD * (size[left][:, None] + size[right] - common) - 1e-6
    root = group["root"].to_numpy()
    alike &= root[left][:, None] != root[right]
    # One link from each stray to each component that it touches is enough.
    node, out = group["node"].to_numpy(), {}
    for i, j in np.argwhere(alike):
        out.setdefault((node[left[i]], root[right[j]]), (node[left[i]], node[right[j]]))
    return pd.DataFrame(list(out.values()), columns=["a", "b"])


def _links_beside_hubs(shared: DataFrame, hubs: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that comparing with hubs alone would miss.

    In each bucket, texts that did not join the hub's component are compared with all
    others. Both sides are cut into blocks of bounded size, so a large bucket is many tasks.
    """
    member = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    hub = hubs.join(roots.withColumnRenamed("node", "hub"), "hub", "left").select(
        "band", "value", F.coalesce("root", "hub").alias("hub_root"))
    rows = member.join(hub, ["band", "value"]).withColumn("stray", F.col("root") != F.col("hub_root"))
    strays = rows.where("stray").groupBy("band", "value").agg(F.count(F.lit(1)).alias("n_stray"))
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    stray_blocks = F.ceil(F.col("n_stray") / BLOCK_TEXTS).cast("int")
    spread = F.xxhash64("node", F.lit("block"))
    rows = (rows.join(strays, ["band", "value"])
            .withColumn("i", F.pmod(spread, stray_blocks).cast("int"))
            .withColumn("j", F.pmod(spread, blocks).cast("int")))
    cells = ["band", "value", "i", "j", "node", "root"]
    left = (rows.where("stray").withColumn("j", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select(*cells, F.lit(True).alias("stray"), F.lit(False).alias("other")))
    right = (rows.withColumn("i", F.explode(F.sequence(F.lit(0), stray_blocks - 1)))
             .select(*cells, F.lit(False).alias("stray"), F.lit(True).alias("other")))
    kind = texts.schema["node"].dataType.simpleString()
    return (left.unionByName(right).join(texts, "node").groupBy("band", "value", "i", "j")
            .applyInPandas(_links_in_block, f"a {kind}, b {kind}"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and ``class_id``, the smallest id of its group of near duplicates.

    Equal texts are one node from the start. Within each bucket of texts that agree in a
    band, all are compared with a hub, the text that shares most buckets; a text that does not join the
    hub's component is compared with every other text of the bucket. So every pair
    that shares a band and reaches the threshold ends in one class, without listing pairs.
    Null texts and texts without words are classes of their own. Rows that repeat an id
    count as one document; rows without an id get a null class.
    """
    bands = text_function(band_hashes, "array<bigint>")
    key = ["h1", "h2"]
    signed = written(docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h1"),
        F.xxhash64(F.col(text_col), F.lit("second")).alias("h2"), bands(F.col(text_col)).alias("bands")),
        "signatures")
    worded = signed.where(F.size("bands") > 0)
    copies = written(worded.groupBy(*key).agg(F.min("id").alias("node"), F.any_value("bands").alias("bands")),
                     "texts")
    cells = copies.select("node", F.posexplode("bands").alias("band", "value"))
    sizes = cells.groupBy("band", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = written(cells.join(sizes, ["band", "value"]), "buckets")
    fame = shared.groupBy("node").agg(F.sum("n").alias("fame"))
    hubs = written(shared.join(fame, "node").groupBy("band", "value").agg(
        F.max_by("node", F.struct("fame", -F.xxhash64("node"))).alias("hub")), "hubs")
    texts = written(docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
                    .join(fame.select("node"), "node").dropDuplicates(["node"]), "candidates")
    pairs = shared.join(hubs, ["band", "value"]).where("node <> hub").select(
        F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = written(_similar(pairs, texts), "similar")
    more = written(_links_beside_hubs(shared, hubs, components(links), texts), "similar")
    roots = components(links.unionByName(more))
    classes = copies.select(*key, "node").join(roots, "node", "left").select(
        *key, F.coalesce("root", "node").alias("class_id"))
    known = worded.select("id", *key).join(classes, key).select("id", "class_id")
    alone = signed.where(F.coalesce(F.size("bands"), F.lit(0)) < 1).select("id", F.col("id").alias("class_id"))
    nameless = docs.where(F.col(id_col).isNull()).select(
        F.col(id_col).alias("id"), F.col(id_col).alias("class_id"))
    return known.unionByName(alone).unionByName(nameless).withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Rows without an id are compared like all others. Those that have no words either stay. If an id comes with
    several texts, all of them stay where one does.
    """
    worded = F.coalesce(F.col(text_col).rlike(r"[^ \t-\r]"), F.lit(False))
    bare = F.col(id_col).isNull() & ~worded
    rows = docs.where(~bare).withColumn("_row", row_ids(docs, id_col, text_col))
    kept = (near_duplicate_classes(rows, "_row", text_col)
            .where(F.col("_row") == F.col("class_id")).select("_row").distinct())
    one = rows.join(kept, "_row", "left_semi").withColumn("_text", F.xxhash64(text_col)).dropDuplicates(
        ["_row", "_text"]).select(docs.columns)
    return one.unionByName(docs.where(bare))
