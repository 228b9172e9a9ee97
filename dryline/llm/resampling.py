"""Choose documents like a target by importance resampling over hashed n-grams.

Two generative models draw every word and word pair of a text independently from
hashed buckets: one with the frequencies of all texts, one with those of texts
known to be good. The log ratio of a text's probability under the two is its
importance weight. Adding Gumbel noise and taking the largest keys draws
documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryline.llm.storage import written
from dryline.llm.text import shingle_hashes, text_function, word_hashes

BUCKETS = 10_000
#: Expected number of target texts that the target model is fitted on.
TARGET_SAMPLE = 20_000
#: The target model starts as this many n-grams drawn from all texts, so that buckets without
#: target texts stay possible and a small target changes the weights only a little.
PRIOR_NGRAMS = 1000.0
#: Rows among which the last step of the top-k search looks on the driver.
FINAL_ROWS = 10_000


def ngram_buckets(text: str | None) -> np.ndarray:
    """Bucket of each word and each pair of neighbouring words, case and punctuation kept."""
    words = word_hashes(text)
    pairs = shingle_hashes(words, 2) if len(words) > 1 else words[:0]
    return (np.concatenate((words, pairs)) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_counts(docs: DataFrame, text_col: str, target_col: str) -> np.ndarray:
    """Counts by bucket over all texts (row 0) and over target texts (row 1).

    Each task adds up its own rows, so the driver gets one row per bucket.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"], strict=True):
                found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                total[0] += found
                if target:
                    total[1] += found
        used = np.flatnonzero(total[0])
        yield pd.DataFrame({"bucket": used, "n_all": total[0][used], "n_target": total[1][used]})

    rows = (docs.select(F.col(text_col).alias("text"), F.col(target_col).alias("target"))
            .where("text is not null")
            .mapInPandas(count, "bucket long, n_all long, n_target long")
            .groupBy("bucket").agg(F.sum("n_all"), F.sum("n_target")).collect())
    out = np.zeros((2, BUCKETS))
    for bucket, everything, target in rows:
        out[:, bucket] = everything, target
    return out


def importance_weights(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Add ``log_weight``: how much likelier a text is under the target than under all texts.

    ``target_ids`` holds the ids of known good texts; about ``TARGET_SAMPLE``
    of them, chosen by hash, fit the target model. The model of all texts counts
    every row. Texts without words, and all texts if no target is known, get 0.
    """
    known = target_ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("target")), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(draw < TARGET_SAMPLE / max(known.count(), 1)).withColumn("_target", F.lit(True))
    marked = docs.select(id_col, text_col).join(F.broadcast(sample), id_col, "left")
    counts = bucket_counts(marked, text_col, "_target")
    ratio = np.zeros(BUCKETS)
    if counts[1].sum():
        seen = counts[0] > 0
        shares = counts[0][seen] / counts[0].sum()
        target = (counts[1][seen] + PRIOR_NGRAMS * shares) / (counts[1].sum() + PRIOR_NGRAMS)
        ratio[seen] = np.log(target / shares)
    weigh = text_function(lambda texts: [float(ratio[ngram_buckets(t)].sum()) for t in texts], "double")
    return docs.withColumn("log_weight", weigh(F.col(text_col)))


def with_gumbel_key(docs: DataFrame, weight_col: str = "log_weight", id_col: str = "doc_id",
                    seed: int = 0) -> DataFrame:
    """Add ``sample_key``: the weight plus Gumbel noise fixed by ``seed`` and the row's id."""
    uniform = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    return docs.withColumn("sample_key", F.col(weight_col) - F.log(-F.log(uniform)))


def kth_largest(rows: DataFrame, col: str, k: int) -> float:
    """The k-th largest value of ``col`` (minus infinity if there are fewer), exactly.

    Counts values in 1,000 equal intervals and looks again into the one that
    holds the answer, until few enough rows are left to sort. Nothing is shuffled
    but interval counts, so this also suits tables of billions of rows.
    """
    low, high, n = rows.agg(F.min(col), F.max(col), F.count(col)).first()
    if k <= 0:
        return float("inf")
    if k > n:
        return float("-inf")
    value = F.col(col)
    while n > FINAL_ROWS and low < high:
        step = (high - low) / 1000
        part = F.least(F.floor((value - low) / step), F.lit(999))
        inside = rows.where((value >= low) & (value <= high))
        found = sorted(inside.groupBy(part.alias("part"))
                       .agg(F.count(col), F.min(col), F.max(col)).collect(), reverse=True)
        for _, n, least, most in found:
            if k <= n:
                break
            k -= n
        if (least, most) == (low, high):
            break
        low, high = least, most
    if low == high:
        return low
    return (rows.where((value >= low) & (value <= high)).select(col)
            .orderBy(F.desc(col)).limit(k).agg(F.min(col)).first()[0])


def resample(weighted: DataFrame, share: float, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``sample_key`` and ``selected``: true for the ``share`` of rows with the largest keys.

    Repeated rows have equal keys and are chosen or left together. The keyed rows are written
    first, so that the threshold is compared with the very values it was taken from.
    """
    keyed = written(with_gumbel_key(weighted, id_col=id_col, seed=seed), "sample-keys")
    threshold = kth_largest(keyed, "sample_key", round(share * keyed.count()))
    return keyed.withColumn("selected", F.coalesce(F.col("sample_key") >= threshold, F.lit(False)))
