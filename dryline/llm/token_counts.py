"""Exact token counts at every prefix of a text, by dynamic programming.

For byte-pair encodings in which any two neighbours whose joint string is a
piece may merge, best piece first, the last piece of a prefix is the one piece
ending there that stays apart from the last piece of what stands before it.
So one pass gives the number of tokens of every prefix: where to cut a text for a
token budget, or what a part of it costs, needs no second encoding.
"""

from __future__ import annotations

import os
import re
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryline.llm.text import Remembering, text_function

#: Counted units, and parts of them, that a worker remembers before it forgets older ones.
CACHE_UNITS = 100_000
#: Pairs of pieces of which a worker remembers whether they stay apart.
CACHE_PAIRS = 1_000_000
SPACE = "▁"
#: A run of spaces with the word after it. No piece has a space inside or at its end.
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class PrefixCounter:
    """Token counts of a SentencePiece BPE model, as steps from each prefix to the next.

    A step is one signed byte per character: by how much the token count changes with it.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only models that keep texts as they are have one count per character")
        normal = [p for p in proto.pieces if p.type == 1]
        self.rank = {p.piece: -p.score for p in normal}
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.apart: dict[tuple[str, str], bool] = {}
        self.units = Remembering(self._unit, CACHE_UNITS)
        self.parts = Remembering(self._part, CACHE_UNITS)
        #: The two parts whose merge completes a piece.
        self.halves: dict[str, tuple[str, str]] = {}
        whole = {}
        for piece, rank in self.rank.items():
            if len(piece) == 1 or self.merged(piece, self.halves) == [piece]:
                whole[piece] = rank
        self.rank = whole
        #: Neighbouring characters inside some piece; no merge crosses any others.
        self.inner = {p[i:i + 2] for p in whole for i in range(len(p) - 1)}
        #: The pieces as nested dictionaries by character; key "" holds the piece itself.
        self.tree: dict = {}
        for piece in whole:
            node = self.tree
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = piece

    def merged(self, text: str, halves: dict[str, tuple[str, str]] | None = None) -> list[str]:
        """Merge neighbours while any two form a piece: lowest rank first, then leftmost.

        ``halves`` gets the two parts of each merge.
        """
        parts: list[str] = list(text)
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        queue = [(self.rank[a + b], i, a + b)
                 for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.rank]
        heapify(queue)
        while queue:
            _, i, joint = heappop(queue)
            j = after[i]
            if not parts[i] or j < 0 or parts[i] + parts[j] != joint:
                continue
            if halves is not None:
                halves[joint] = parts[i], parts[j]
            parts[i], parts[j], after[i] = joint, "", after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    pair = parts[left] + parts[after[left]]
                    if pair in self.rank:
                        heappush(queue, (self.rank[pair], left, pair))
        return [p for p in parts if p]

    def _apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay as they are when their joint text is encoded."""
        key = (left, right)
        known = self.apart.get(key)
        if known is None:
            if len(self.apart) > CACHE_PAIRS:
                self.apart.clear()
            if right[0] == SPACE:  # pieces of several spaces share one rank
                known = self.merged(left + right) == [left, right]
            else:
                known = self._never_met(left, right)
            self.apart[key] = known
        return known

    def _never_met(self, left: str, right: str) -> bool:
        """Undo the merges next to the border, latest first; the parts that then face each
        other must not have had an earlier merge of their own."""
        rank, halves, limit = self.rank, self.halves, float("inf")
        while True:
            if rank.get(left + right, float("inf")) < limit:
                return False
            a = rank[left] if len(left) > 1 else -1.0
            b = rank[right] if len(right) > 1 else -1.0
            if a < 0 and b < 0:
                return True
            if a > b:
                limit, left = a, halves[left][1]
            else:  # of two equal merges the left one comes first
                limit, right = b + 0.5, halves[right][0]

    def _unit(self, unit: str) -> bytes:
        """Steps of some spaces and the word after them, cut where no merge can cross."""
        inner = self.inner
        cuts = [i for i in range(1, len(unit)) if unit[i - 1:i + 1] not in inner]
        if not cuts:
            return self.parts[unit]
        return b"".join([self.parts[unit[i:j]]
                         for i, j in zip([0, *cuts], [*cuts, len(unit)], strict=True)])

    def _part(self, unit: str) -> bytes:
        size, apart, joins = len(unit), self.apart, self._apart
        last, count = [""] * (size + 1), [0] * (size + 1)
        for start in range(size):
            left, node = last[start], self.tree
            if start and not count[start]:  # a character outside the vocabulary: its bytes
                count[start] = count[start - 1] + len(unit[start - 1].encode("utf-8", "surrogatepass"))
            for end in range(start, size):
                node = node.get(unit[end])
                if node is None:
                    break
                if "" in node and not count[end + 1]:
                    piece = node[""]
                    known = apart.get((left, piece)) if left else True
                    if known or (known is None and joins(left, piece)):
                        last[end + 1], count[end + 1] = piece, count[start] + 1
        if not count[size]:
            count[size] = count[size - 1] + len(unit[-1].encode("utf-8", "surrogatepass"))
        return bytes([(b - a) & 255 for a, b in zip(count, count[1:], strict=False)])

    def steps(self, text: str | None) -> bytes:
        """One signed byte per character of ``text``: the change in its prefix's token count."""
        if not text:
            return b""
        marked = self.prefix + text.replace(" ", SPACE)
        out = b"".join(map(self.units.__getitem__, UNIT.findall(marked)))
        if not self.prefix:
            return out
        # The space that the model puts before a text belongs to its first character.
        first = int(np.int8(out[0] if out[0] < 128 else out[0] - 256)) + (out[1] ^ 128) - 128
        return bytes([first & 255]) + out[2:]


def prefix_counts(steps: bytes) -> np.ndarray:
    """Token counts of the prefixes with 1, 2, ... characters."""
    return np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)


_COUNTERS: dict[str, PrefixCounter] = {}


def _counter(path: str) -> PrefixCounter:
    if path not in _COUNTERS:
        with open(path, "rb") as file:
            _COUNTERS[path] = PrefixCounter(file.read())
    return _COUNTERS[path]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_prefix_steps(docs: DataFrame, text_col: str = "text", out: str = "token_steps",
                      model: str | None = None) -> DataFrame:
    """Add ``out``: for each character, how the token count of the prefix up to it changes.

    Summed up to a position this is the exact number of tokens the text would have
    if it ended there, without begin or end tokens. Null and empty texts get
    no bytes. ``model`` is a SentencePiece file that every executor can read.
    """
    path = model or default_model()
    steps = text_function(lambda texts: [_counter(path).steps(t) for t in texts], "binary")
    return docs.withColumn(out, steps(F.col(text_col)))


def with_token_counts(docs: DataFrame, text_col: str = "text", budget: int = 4096,
                      model: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``chars_in_budget``, the length of the longest prefix of at most
    ``budget`` tokens, both read from the prefix table. Null and empty texts get 0 and 0.
    """
    path = model or default_model()

    def answer(texts: list[str | None]) -> list[tuple[int, int]]:
        out = []
        for text in texts:
            steps = np.frombuffer(_counter(path).steps(text), np.int8)
            total = int(steps.sum(dtype=np.int64))
            fits = len(steps)
            if total > budget or len(steps) > budget:
                within = np.flatnonzero(np.cumsum(steps, dtype=np.int64) <= budget)
                fits = int(within[-1]) + 1 if len(within) else 0
            out.append((total, fits))
        return out

    count = text_function(answer, "struct<n_tokens:bigint,chars_in_budget:bigint>")
    return (docs.withColumn("_tokens", count(F.col(text_col)))
            .withColumns({"n_tokens": F.col("_tokens.n_tokens"),
                          "chars_in_budget": F.col("_tokens.chars_in_budget")}).drop("_tokens"))
