"""Find passages of benchmark items in documents.

A window as long as the item slides over each document (a shorter document is one
window as a whole), and both are reduced to
64-bit SimHash fingerprints of their five-word shingles. The fingerprints are cut into
blocks: two of them within the radius must be nearly equal in at least one block, so
looking up the few neighbours of each block finds every item within the radius. What is
found is verified by the exact similarity of the two multisets of shingles.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryline.llm.text import row_ids, shingle_hashes, text_function, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Two texts of similarity 0.8 differ in 10 of 64 bits on average, and in over 19 once in 1,000 times.
RADIUS = 19
#: Bits of each fingerprint block.
BLOCK_BITS = (13, 13, 13, 13, 12)
#: Items compared in one pass over the documents, which bounds what is sent to each task.
ITEMS_PER_PASS = 1000

_SHIFT = np.arange(64, dtype=np.uint64)


def _signs(shingles: np.ndarray) -> np.ndarray:
    """One row per shingle with 1 or -1 for each bit of its hash."""
    return ((shingles[:, None] >> _SHIFT) & np.uint64(1)).astype(np.int32) * 2 - 1


def simhash(shingles: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all windows of ``size`` shingles."""
    total = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(_signs(shingles), axis=0, out=total[1:])
    return ((total[size:] > total[:-size]) * (np.uint64(1) << _SHIFT)).sum(axis=1, dtype=np.uint64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets of shingles."""
    left, right = Counter(a.tolist()), Counter(b.tolist())
    common = sum((left & right).values())
    return common / (len(a) + len(b) - common) if common else 0.0


class BlockIndex:
    """Fingerprints by block value, together with all values that differ in few enough bits."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS):
        self.prints, self.radius = prints, radius
        self.tables, self.shifts, at = [], [], 0
        for bits in BLOCK_BITS:
            near = [sum(1 << b for b in flip) for n in range(radius // len(BLOCK_BITS) + 1)
                    for flip in combinations(range(bits), n)]
            table = np.zeros((1 << bits, len(prints)), bool)
            block = self._block(prints, at, bits)
            for k in range(len(prints)):
                table[block[k] ^ np.array(near), k] = True
            self.tables.append(table)
            self.shifts.append(at)
            at += bits

    @staticmethod
    def _block(prints: np.ndarray, at: int, bits: int) -> np.ndarray:
        return ((prints >> np.uint64(at)) & np.uint64((1 << bits) - 1)).astype(np.int64)

    def near(self, prints: np.ndarray) -> np.ndarray:
        """Pairs (row of ``prints``, indexed fingerprint) within the radius, all of them."""
        maybe = np.zeros((len(prints), len(self.prints)), bool)
        for table, at, bits in zip(self.tables, self.shifts, BLOCK_BITS, strict=True):
            maybe |= table[self._block(prints, at, bits)]
        pairs = np.argwhere(maybe)
        apart = np.bitwise_count(prints[pairs[:, 0]] ^ self.prints[pairs[:, 1]])
        return pairs[apart <= self.radius]


class PassageFinder:
    """Benchmark items with one block index for each item length."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.items = []
        for item_id, text in items:
            words = word_hashes(text, True)
            if len(words) >= SHINGLE_WORDS:
                self.items.append((item_id, shingle_hashes(words, SHINGLE_WORDS)))
        known = [s for _, s in self.items]
        self.known = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.known >> np.uint64(44)).astype(np.int64)] = True
        self.by_size: dict[int, tuple[list[int], BlockIndex]] = {}

    def _index(self) -> None:
        sizes: dict[int, list[int]] = {}
        for k, (_, shingles) in enumerate(self.items):
            sizes.setdefault(len(shingles), []).append(k)
        for size, own in sizes.items():
            prints = np.concatenate([simhash(self.items[k][1], size) for k in own])
            self.by_size[size] = own, BlockIndex(prints)

    def find(self, text: str | None) -> list[tuple[int, int, float]]:
        """(item, first word, similarity) of the best window for each item found in ``text``."""
        shingles = shingle_hashes(word_hashes(text, True), SHINGLE_WORDS)
        at = np.flatnonzero(self.maybe[(shingles >> np.uint64(44)).astype(np.int64)])
        if len(at):
            place = np.minimum(np.searchsorted(self.known, shingles[at]), len(self.known) - 1)
            at = at[self.known[place] == shingles[at]]
        if not len(at):
            return []  # without one common shingle no window can be similar
        if not self.by_size:
            self._index()
        best: dict[int, tuple[int, int, float]] = {}
        # Windows that reach a common shingle lie within the longest item's length of it.
        for part in np.split(at, np.flatnonzero(np.diff(at) > max(self.by_size)) + 1):
            low = max(0, int(part[0]) - max(self.by_size) + 1)
            area = shingles[low:int(part[-1]) + max(self.by_size)]
            for size, (own, index) in self.by_size.items():
                # A text shorter than the item is one window, if it is long enough to be similar.
                window = min(size, len(area))
                if window / size < THRESHOLD:
                    continue
                for start, k in index.near(simhash(area, window)):
                    item_id, wanted = self.items[own[k]]
                    score = similarity(area[start:start + window], wanted)
                    if score >= THRESHOLD and score > best.get(own[k], (0, 0, 0.0))[2]:
                        best[own[k]] = item_id, low + int(start), score
        return sorted(best.values())


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains: the document's id, ``item_id``,
    ``first_word`` and ``similarity`` of the best matching window.

    Case and ASCII punctuation do not count. Null texts and items of fewer than five
    words match nothing. The items are taken in passes of about ``ITEMS_PER_PASS``
    over all documents, so a large benchmark costs more passes, not more memory.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long"), item_text_col).where(
        F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    kind = "array<struct<item_id:bigint,first_word:int,similarity:double>>"
    keys = ("item_id", "first_word", "similarity")
    out = spark.createDataFrame([], f"{id_col} {docs.schema[id_col].dataType.simpleString()}, "
                                    "item_id bigint, first_word int, similarity double")
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64(item_col), F.lit(passes)) == k).collect()
        finder = PassageFinder([tuple(r) for r in own])
        search = text_function(lambda texts, f=finder: [
            [dict(zip(keys, m, strict=True)) for m in f.find(t)] for t in texts], kind)
        found = docs.select(id_col, F.explode(search(F.col(text_col))).alias("match")).select(id_col, "match.*")
        out = found if k == 0 else out.unionByName(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    rows = docs.withColumn("_row", row_ids(docs, id_col, text_col))
    found = find_benchmark_passages(rows, benchmark, "_row", text_col).select("_row").distinct()
    return rows.join(found, "_row", "left_anti").select(docs.columns)
