"""Shared text helpers: vectorised word hashes, shingles and Python column functions.

A word is a run of characters other than space and the ASCII control characters
tab to carriage return. Hashes are computed over the UTF-8 bytes of a whole text
at once with numpy, so the cost does not depend on how many different words a
corpus holds, and nothing is cached between texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

MULTIPLIER = 0x9E3779B97F4A7C15
#: Inverse of MULTIPLIER modulo 2**64.
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: Lower-cases ASCII letters and turns ASCII punctuation into spaces.
NORMALISE = bytes(
    b + 32 if 65 <= b <= 90 else 32 if b < 128 and not chr(b).isalnum() else b for b in range(256))
#: Texts are handed to Python in batches of this many rows, which bounds a
#: worker's memory when a table holds many very long texts.
BATCH_ROWS = 500


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(MULTIPLIER, 1 << 12), _powers(INVERSE, 1 << 12)


def mix(x: np.ndarray) -> np.ndarray:
    """Finaliser of splitmix64: spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None, normalise: bool = False) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order (none for a null text).

    With ``normalise`` ASCII case and punctuation do not count.
    """
    global _UP, _DOWN
    raw = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw.translate(NORMALISE) if normalise else raw, np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    if len(_UP) < len(data):
        size = 1 << int(len(data)).bit_length()
        _UP, _DOWN = _powers(MULTIPLIER, size), _powers(INVERSE, size)
    space = IS_SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    bounds = np.concatenate(([0] if not space[0] else [], edge,
                             [len(data)] if not space[-1] else [])).astype(np.int64)
    start, end = bounds[::2], bounds[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _UP[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * _DOWN[start])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one single run."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        out = out * np.uint64(MULTIPLIER) + words[k:len(words) - size + 1 + k]
    return mix(out)


class Remembering(dict):
    """A dictionary that works out missing values with ``make`` and forgets those not used lately.

    Full, it becomes the older half and starts anew; values found in the older half come back.
    So frequent keys stay, and at most twice ``size`` values are held.
    """

    def __init__(self, make: Callable[[str], bytes], size: int):
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def text_function(fn: Callable[[list[str | None]], object], returns: str) -> Callable[..., Column]:
    """A column function that gives ``fn`` the texts of one batch as a list.

    ``fn`` returns a list of values, or of tuples for a struct type.
    """
    def texts(batch: pd.Series) -> list[str | None]:
        return [t if isinstance(t, str) else None for t in batch]

    if returns.startswith("struct<"):
        names = DataType.fromDDL(returns).names

        @F.pandas_udf(returns)
        def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(fn(texts(batch)), columns=names)
    else:
        @F.pandas_udf(returns)
        def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series(fn(texts(batch)), dtype=object)
    return apply


def row_ids(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """The id of each row or, where it is null, a large number made from the text.

    Equal texts without an id share their number.
    """
    made = F.xxhash64(text_col).bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    kind = docs.schema[id_col].dataType
    return F.coalesce(id_col, made.cast(kind) if isinstance(kind, StringType) else made)


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in batches of ``BATCH_ROWS`` rows in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``location``, read in bounded batches."""
    bound_batches(spark)
    return spark.read.parquet(f"{location}/{name}.parquet")
