"""Find personal data and secrets in texts, and mask them.

E-mail addresses, IP addresses, card numbers and phone numbers follow exact
patterns. Keys, tokens and passwords have no fixed form, so several weak
labelers vote on every long code-like string and on every value that is assigned to
a secret's name: its character mix, a list of prefixes that services give their keys,
and the words and signs before it. No
labelled data is needed: expectation-maximisation works out from the votes' agreement
how reliable each labeler is, and a logistic classifier trained on the
resulting probabilities makes the final choice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryline.llm.storage import written
from dryline.llm.text import text_function

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGIT = re.compile("[0-9]")
# A run of digits is tried from its start only; later starts cannot match if that fails.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Strings that may be secrets: at least 16 code characters.
CODE = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+={0,2}")
#: How well-known services begin their keys.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "sk-", "sk_live_",
                "sk_test_", "pk_live_", "xoxb-", "xoxp-", "eyJ", "npm_", "hf_", "ya29")
#: Names of secrets; an author is none.
NAMED = re.compile(
    r"(?:token|secret|passw(?:or)?d|pwd|api[ _-]?key|access[ _-]?key|private[ _-]?key|auth(?!or(?!i[sz]))\w*|credential\w*)"
    r"\W{0,12}$", re.I)
ASSIGNED = re.compile(r"[=:]>?\s*[\"'`]?$")
SIGN = re.compile(r"[=:]++>?\s*+")
#: An assigned value goes to its closing quote or, without quotes, to the next space.
VALUE = re.compile(r""""((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|`([^`\n]++)`|["'`]?([^\s"'`]\S*+)""")
#: Labelers; each votes 1 (secret), -1 (no secret) or 0 (no opinion).
LABELERS = ("mix", "prefix", "name", "sign")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", match.end() if match else at + 1)


def exact_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all e-mail and IP addresses, card and phone numbers."""
    out = [(s, e, "email") for s, e in _emails(text)]
    if DIGIT.search(text):
        out += [(*m.span(), "ip") for m in IP.finditer(text)
                if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                out.append((*m.span(), "card"))
        out += [(*m.span(), "phone") for m in PHONE.finditer(text)
                if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def votes(text: str, start: int, end: int) -> tuple[int, int, int, int]:
    """What each labeler says about the possible secret at ``start``."""
    code, before = text[start:end], text[max(0, start - 40):start]
    digits = sum(c.isdigit() for c in code)
    mix = 0
    if digits == len(code) or (not digits and not code.isupper()):
        mix = -1
    elif digits >= 3 and len(set(code)) >= 8:
        mix = 1
    return (mix, int(code.startswith(KEY_PREFIXES)), 1 if NAMED.search(before) else -1,
            1 if ASSIGNED.search(before) else -1)


def named_values(text: str) -> list[tuple[int, int]]:
    """(start, end) of all values assigned to a secret's name, of any length and characters."""
    out, done = [], 0
    for sign in SIGN.finditer(text):
        if sign.start() < done or not NAMED.search(text, max(0, sign.start() - 40), sign.start()):
            continue
        if value := VALUE.match(text, sign.end()):
            start, done = value.span(value.lastindex)
            if value.lastindex == 4:  # punctuation of the sentence around it
                done = start + len(value[4].rstrip(".,;)]}"))
            if start < done:
                out.append((start, done))
    return out


def _read(text: str | None) -> tuple[list[dict], list[dict]]:
    if not text:
        return [], []
    spans = exact_spans(text)
    values, codes, reached, k = named_values(text), [], -1, 0
    for start, end in values:
        while k < len(spans) and spans[k][0] <= start:
            reached = max(reached, spans[k][1])
            k += 1
        if reached < end:  # a value that an exact pattern claims in part is still one secret
            codes.append({"start": start, "end": end, "votes": votes(text, start, end)})
    reached, k, v = -1, 0, 0
    for match in CODE.finditer(text):
        start, end = match.span()
        while v < len(values) and values[v][1] <= start:
            v += 1
        if v < len(values) and values[v][0] <= start:
            continue
        while k < len(spans) and spans[k][0] < end:
            reached = max(reached, spans[k][1])
            k += 1
        if reached <= start:  # what an exact pattern has claimed is no secret
            codes.append({"start": start, "end": end, "votes": votes(text, start, end)})
    return [dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans], codes


def fit_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of a secret for each vote pattern, by expectation-maximisation.

    Labelers are taken to err independently. Start: the share of positive votes.
    """
    cast = patterns != 0
    p = np.where(cast.any(axis=1), (patterns > 0).sum(axis=1) / np.maximum(cast.sum(axis=1), 1), 0.5)
    p = np.clip(p, 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.zeros(len(patterns))
        weights = np.stack((counts * p, counts * (1 - p)))
        prior = (weights.sum(axis=1) + 1) / (weights.sum() + 2)
        log_odds += np.log(prior[0] / prior[1])
        for k in range(patterns.shape[1]):
            for vote in (-1, 0, 1):
                said = patterns[:, k] == vote
                share = (weights[:, said].sum(axis=1) + 1) / (weights.sum(axis=1) + 3)
                log_odds[said] += np.log(share[0] / share[1])
        p = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return p


def fit_classifier(patterns: np.ndarray, counts: np.ndarray, p: np.ndarray,
                   rounds: int = 300) -> np.ndarray:
    """Weights (last: constant) of a logistic classifier trained on probable labels."""
    x = np.column_stack((patterns, np.ones(len(patterns))))
    share, w = counts / max(counts.sum(), 1), np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-x @ w))
        w += 2.0 * (x.T @ (share * (p - guess)) - 0.001 * w)
    return w


def find_personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The id and ``spans`` of each row of ``docs``: an array of start, end (exclusive, in
    characters) and kind, ordered by start. Null and empty texts have no spans.

    Texts are read once. The labelers' reliabilities come from the vote counts of
    the whole table, which has at most 3 to the power of 4 different vote patterns.
    """
    read = text_function(lambda texts: [_read(t) for t in texts],
                         "struct<spans:array<struct<start:int,end:int,kind:string>>,"
                         "codes:array<struct<start:int,end:int,votes:array<int>>>>")
    rows = written(docs.select(F.col(id_col), read(F.col(text_col)).alias("found"))
                   .select(id_col, "found.*"), "personal-data")
    seen = (rows.select(F.explode("codes.votes").alias("votes")).groupBy("votes").count()
            .orderBy("votes").collect())
    secret: Column = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    if seen:
        patterns = np.array([r["votes"] for r in seen])
        counts = np.array([r["count"] for r in seen], float)
        weights = fit_classifier(patterns, counts, fit_reliability(patterns, counts)).tolist()

        def sure(code: Column) -> Column:
            score = F.lit(weights[-1])
            for k, weight in enumerate(weights[:-1]):
                score = score + code["votes"][k] * weight
            # A service's own key format is proof enough, however rare such keys are in these texts.
            mixed, prefixed = (code["votes"][LABELERS.index(name)] for name in ("mix", "prefix"))
            return (score > 0) | ((prefixed > 0) & (mixed >= 0))

        secret = F.transform(F.filter("codes", sure), lambda c: F.struct(
            c["start"].alias("start"), c["end"].alias("end"), F.lit("secret").alias("kind")))
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(F.concat("spans", secret), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"),
        s["kind"].alias("kind")))
    return rows.select(id_col, F.transform(F.array_sort(keyed), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))).alias("spans"))


def mask(text: str | None, spans: list[dict]) -> str | None:
    """``text`` with each span replaced by its kind in brackets; overlapping ones become one."""
    if not text or not len(spans):
        return text
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with all personal data in ``text_col`` masked; other columns and rows stay.

    Only documents with findings meet their spans in a join, by a digest of id and text, so repeated ids and
    rows without an id are treated like all others.
    """
    rows = docs.withColumn("_row", F.unhex(F.md5(F.concat_ws("\n", F.col(id_col).cast("string"), text_col))))
    found = find_personal_data(rows, text_col, "_row").where(F.size("spans") > 0).dropDuplicates(["_row"])

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else mask(t, s) for t, s in zip(texts, spans, strict=True)],
                         dtype=object)

    joined = rows.join(found.withColumnRenamed("spans", "_spans"), "_row", "left")
    clean = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(masked(text_col, "_spans"))
    return joined.withColumn(text_col, clean).select(docs.columns)
