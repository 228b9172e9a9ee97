"""Quality rules learned as an ordered list of threshold conditions.

Sequential covering: grow one conjunction of thresholds that singles out bad
texts, prune it on rows it was not grown on, set aside the rows it covers, and go
on with the rest. The result is a short list of rules that people can read, and one Spark
expression. Features, learning statistics and verdicts are all DataFrame
functions; only counts per feature interval reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryline.llm.storage import written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Learned features, each a share or mean so that it does not grow with the text.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_100_words": "100 * n_dup_lines / greatest(n_words, 1)",
    "n_words": "cast(n_words as double)",
}
#: Intervals per feature between which thresholds are sought.
INTERVALS = 40
MAX_RULES = 8
MAX_CONDITIONS = 3
#: A rule must be right about this share of the texts it rejects, on rows it was not grown on.
MIN_PRECISION = 0.9
#: A rule must reject at least this share of the labelled bad texts.
MIN_COVERAGE = 0.01


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; the first that holds rejects a text, and a text without one is kept."""

    rules: list[list[Condition]] = field(default_factory=list)

    def keeps(self) -> Column:
        verdict = None
        for rule in self.rules:
            holds = _all(rule)
            verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
        return F.lit(True) if verdict is None else verdict.otherwise(True)

    def __str__(self) -> str:
        lines = ["reject if " + " and ".join(map(str, rule)) for rule in self.rules]
        return "\n".join([*lines, "keep"])


def _all(rule: list[Condition]) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _repeated_words(words: Column) -> Column:
    """Words inside windows of three words that occur again in the same text.

    Equal windows are neighbours once sorted by hash. The starts of repeated
    windows, in text order, then each add the words that the one before did not cover.
    """
    size = F.size(words)
    windows = F.arrays_zip(words, F.slice(words, 2, size), F.slice(words, 3, size))
    hashed = F.transform(F.slice(windows, 1, size - 2), lambda w: F.xxhash64(w))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # One element holds the sorted array, so that it is worked out once.
        starts = F.transform(F.array(placed), lambda p: F.array_sort(F.array_distinct(F.flatten(
            F.filter(F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.when(
                a["h"] == b["h"], F.array(a["i"], b["i"]))), lambda pair: pair.isNotNull())))))[0]
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, start, lambda acc, i: F.struct(
            (acc["n"] + i + 3 - F.greatest(acc["end"], i)).alias("n"), (i + 3).alias("end")))["n"]

    return F.when(size < 4, F.lit(0).cast("long")).otherwise(F.transform(F.array(hashed), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))[0])


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs of characters other than space and tab to carriage return.
    Null and empty texts get zeros.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"[{SPACES}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    long = "long"
    return (docs.withColumn("_words", words).withColumn("_lines", lines)
            .withColumns({
                "n_words": F.size("_words").cast(long),
                "word_chars": F.length(F.array_join("_words", "")).cast(long),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast(long),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast(long),
                "n_repeat_words": _repeated_words(F.col("_words")),
            }).drop("_words", "_lines"))


def base_failed() -> Column:
    """Texts of under 50 words, or with over half of their words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold that best separates bad from good rows, by weighted relative accuracy."""
    def interval(name: str) -> Column:
        return F.size(F.filter(F.lit(cuts[name]), lambda edge: edge < F.expr(FEATURES[name])))

    values = F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), interval(name).alias("interval")) for name in cuts]
    )).alias("cell")
    counts = (rows.select("bad", values).groupBy("cell.feature", "cell.interval")
              .agg(F.sum(F.col("bad").cast("long")).alias("bad"), F.count(F.lit(1)).alias("n")).collect())
    best, gain = None, 0.0
    for name, edges in cuts.items():
        own = {r["interval"]: (r["bad"], r["n"]) for r in counts if r["feature"] == name}
        all_bad, all_n = (sum(v[k] for v in own.values()) for k in (0, 1))
        bad = n = 0
        for k, edge in enumerate(edges):
            bad, n = bad + own.get(k, (0, 0))[0], n + own.get(k, (0, 0))[1]
            for above, b, m in ((False, bad, n), (True, all_bad - bad, all_n - n)):
                if m and 0 < m < all_n:
                    better = (b - m * all_bad / all_n) / all_n
                    if better > gain + 1e-12:
                        best, gain = Condition(name, above, edge), better
    if best is None:
        return None
    # Rows on either side of the gap are told apart by any threshold in it; the middle is the safest one.
    value = F.expr(FEATURES[best.feature])
    low, high = rows.agg(F.max(F.when(value <= best.threshold, value)),
                         F.min(F.when(value > best.threshold, value))).first()
    return Condition(best.feature, best.above, (float(low) + float(high)) / 2)


def learn_rules(labelled: DataFrame, id_col: str = "doc_id") -> DecisionList:
    """Learn from rows with text statistics and a boolean ``bad`` (rows where it is null are left out).

    Two thirds of the rows, chosen by id, grow the rules and the rest prune them.
    """
    rows = written(labelled.where("bad is not null").select(id_col, "bad", *STATISTICS), "quality-rules")
    quantiles = rows.agg(*[F.percentile_approx(F.expr(e), [k / INTERVALS for k in range(1, INTERVALS)], 1000)
                           for e in FEATURES.values()]).first()
    cuts = {name: sorted(set(q)) for name, q in zip(FEATURES, quantiles, strict=True) if q}
    grows = F.pmod(F.xxhash64(F.col(id_col), F.lit("grow")), F.lit(3)) > 0
    total = rows.where("bad").count()
    rules: list[list[Condition]] = []
    while cuts and total and len(rules) < MAX_RULES:
        left = rows
        for rule in rules:
            left = left.where(~_all(rule))
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            condition = _best_condition(left.where(grows & _all(rule)), cuts)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        # Keep the shortest beginning of the rule that is right most often.
        heads = [rule[:k + 1] for k in range(len(rule))]
        found = left.where(~grows).agg(*[c for head in heads for c in (
            F.count_if(_all(head) & F.col("bad")), F.count_if(_all(head)))]).first()
        scores = [(found[2 * k] + 1) / (found[2 * k + 1] + 2) for k in range(len(heads))]
        k = max(range(len(heads)), key=lambda i: (round(scores[i], 3), -i))
        if found[2 * k + 1] == 0 or found[2 * k] / found[2 * k + 1] < MIN_PRECISION or (
                3 * found[2 * k] < MIN_COVERAGE * total):
            break
        rules.append(heads[k])
    return DecisionList(rules)


def apply_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with text statistics."""
    return statistics.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & rules.keeps()})
