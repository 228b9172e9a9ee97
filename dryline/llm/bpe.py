"""Byte-pair encoding with a priority queue of merges, and decoding.

A word is a doubly linked list of symbols. The queue holds the rank and place of
every possible merge; merging two symbols leaves older entries in the queue that
no longer fit the list, and these are skipped when they come up.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from unicodedata import is_normalized, normalize

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryline.llm.text import Remembering, text_function

#: Encoded strings, and words in them, that a worker remembers before it forgets older ones.
CACHE_STRINGS = 100_000
PLACE = (1 << 32) - 1
NO_SPACE = regex.compile(r"\S+")
CONTROLS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordEncoder:
    """Encoder of a lower-casing BPE vocabulary with word ends, read from its JSON file.

    Encoded strings are bytes that hold 32 bits for each id.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.strings = {i: s for s, i in (self.ids | self.added).items()}
        self.symbols = byte_symbols()
        self.encoded = Remembering(self._chunk, CACHE_STRINGS)
        self.encoded_words = Remembering(self._word, CACHE_STRINGS)

    def merge(self, symbols: list[str]) -> list[str]:
        """Merge neighbouring symbols, lowest rank first, until no merge is left."""
        ranks = self.ranks
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        queue = [rank << 32 | i
                 for i, rank in enumerate(map(ranks.get, zip(symbols, symbols[1:], strict=False)))
                 if rank is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & PLACE
            j = after[i]
            if j < 0 or ranks.get((symbols[i], symbols[j])) != entry >> 32:
                continue  # stale: one of the two has merged since
            symbols[i] += symbols[j]
            symbols[j] = ""
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                rank = ranks.get((symbols[i], symbols[k]))
                if rank is not None:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0:
                rank = ranks.get((symbols[h], symbols[i]))
                if rank is not None:
                    heappush(queue, rank << 32 | h)
        return [s for s in symbols if s]

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            symbols = list(word)  # visible ASCII characters stand for themselves
        else:
            symbols = [self.symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        symbols[-1] += self.end
        return array("i", map(self.ids.__getitem__, self.merge(symbols))).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Encode a string without white space."""
        if chunk.isascii() and chunk.isalpha():
            return self.encoded_words[chunk]
        return b"".join(map(self.encoded_words.__getitem__, self.words.findall(chunk)))

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            if not is_normalized("NFC", text):
                text = normalize("NFC", text)
            # Lower case goes letter by letter here, without a form of its own for a last sigma.
            text = text.replace("Σ", "σ")
        text = text.lower()
        # str.split also cuts at these four control characters, which are no white space here.
        chunks = NO_SPACE.findall(text) if CONTROLS.search(text) else text.split()
        return b"".join(map(self.encoded.__getitem__, chunks))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; the strings of added tokens in it become those tokens."""
        if not text:
            return np.zeros(0, np.int32)
        if "<|" not in text:
            return np.frombuffer(self._plain(text), np.int32)
        return np.frombuffer(b"".join(
            np.int32(self.added[part]).tobytes() if part in self.added else self._plain(part)
            for part in self.special.split(text)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings one after another, with a space between."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, text_col: str = "text", out: str = "token_ids",
           vocabulary: str | None = None) -> DataFrame:
    """Add ``out``: the token ids of each whole text (an empty array for null and empty texts)."""
    path = vocabulary or default_vocabulary()
    ids = text_function(lambda texts: [_encoder(path).encode(t) for t in texts], "array<int>")
    return docs.withColumn(out, ids(F.col(text_col)))


def decode(docs: DataFrame, ids_col: str = "token_ids", out: str = "decoded",
           vocabulary: str | None = None) -> DataFrame:
    """Add ``out``: the text of each row's ids, special tokens included (empty for no ids)."""
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(["" if ids is None else _encoder(path).decode(ids) for ids in batch],
                            dtype=object)

    return docs.withColumn(out, text(F.col(ids_col)))
