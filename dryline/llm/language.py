"""Language identification in two steps: family first, then the language within it.

Closely related languages share most letter sequences, so one flat classifier
spends its weights on telling families apart. Here linear support vector machines
decide between each pair of families, and within the winning family further
machines decide between each pair of its languages. Features are hashed
letter trigrams of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dryline.llm.text import text_function

#: Language families by ISO 639-1 code; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("an", "ca", "co", "es", "fr", "gl", "ht", "it", "la", "oc", "pt", "rm", "ro", "sc", "wa"),
    "slavic": ("be", "bg", "bs", "cs", "cu", "hr", "mk", "pl", "ru", "sh", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd", "gv", "kw"),
    "uralic": ("et", "fi", "hu", "kv", "se"),
    "indo-aryan": ("as", "bn", "dv", "gu", "hi", "ks", "mr", "ne", "or", "pa", "pi", "sa", "sd", "si", "ur"),
    "iranian": ("fa", "ku", "os", "ps", "tg"),
    "turkic": ("az", "ba", "cv", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "afroasiatic": ("aa", "am", "ar", "ha", "he", "mt", "om", "so", "ti"),
    "bantu": ("hz", "kg", "ki", "kj", "lg", "ln", "lu", "nd", "ng", "nr", "ny", "rn", "rw", "sn", "ss", "st", "sw",
              "tn", "ts", "ve", "xh", "zu"),
    "west african": ("ak", "bm", "ee", "ff", "ig", "sg", "tw", "wo", "yo"),
    "austronesian": ("ch", "fj", "ho", "id", "jv", "mg", "mh", "mi", "ms", "na", "sm", "su", "tl", "to", "ty"),
    "sino-tibetan": ("bo", "dz", "ii", "my", "zh"),
    "tai": ("lo", "th", "za"),
    "austroasiatic": ("km", "vi"),
    "american": ("ay", "cr", "gn", "ik", "iu", "kl", "nv", "oj", "qu"),
    "constructed": ("eo", "ia", "ie", "io", "vo"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}
UNKNOWN = "und"
BUCKETS = 4096
#: Expected number of training texts of each language.
SAMPLE_PER_LANGUAGE = 600
#: Expected number of training texts of all languages; if there are many, each gives fewer.
SAMPLE = 24_000
#: Letters fall into blocks of 256 code points. A language uses the blocks that hold this share of its letters.
LEAST_BLOCK_SHARE = 0.002
#: Steepness of the logistic curve that turns a margin into a score.
SLOPE = 4.0

_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Relative frequencies of hashed letter trigrams; None if there is no letter.

    Case is ignored and every run of other characters counts as one space.
    """
    if not text:
        return None
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _LETTER[points]
    if not letter.any():
        return None
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    chars = np.where(letter, points, 32)[keep]
    chars = np.concatenate(([32], chars, [32])).astype(np.uint32)
    code = (chars[:-2] * np.uint32(0x9E3779B1) + chars[1:-1]) * np.uint32(0x85EBCA6B) + chars[2:]
    code = (code * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    counts = np.bincount(code, minlength=BUCKETS).astype(np.float32)
    return counts / np.sqrt((counts * counts).sum())


def letter_blocks(text: str) -> np.ndarray:
    """The block of 256 code points of every letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return points[_LETTER[points]] >> np.uint32(8)


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """Weights of a linear SVM (squared hinge loss) by dual coordinate descent; y is -1 or 1."""
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    norms, order = (x * x).sum(axis=1) + 0.5 / cost, np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            gradient = y[i] * (x[i] @ weights) - 1 + alpha[i] * 0.5 / cost
            new = max(alpha[i] - gradient / norms[i], 0.0)
            if new != alpha[i]:
                weights += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return weights


@dataclass
class PairwiseVote:
    """One-versus-one linear machines over a few classes."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> PairwiseVote:
        classes = sorted(set(labels))
        pairs, weights = list(combinations(range(len(classes)), 2)), []
        for a, b in pairs:
            rows = (labels == classes[a]) | (labels == classes[b])
            weights.append(fit_svm(x[rows], np.where(labels[rows] == classes[a], 1.0, -1.0)))
        return cls(classes, pairs, np.array(weights, np.float32).reshape(len(pairs), x.shape[1]))

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The class with the most support, and its weakest duel as a score from 0 to 1."""
        support, weakest = np.zeros(len(self.classes)), np.ones(len(self.classes))
        for (a, b), margin in zip(self.pairs, self.weights @ x, strict=True):
            p = 1 / (1 + np.exp(-SLOPE * float(margin)))
            for k, share in ((a, p), (b, 1 - p)):
                support[k] += share
                weakest[k] = min(weakest[k], share)
        best = int(support.argmax())
        return self.classes[best], float(weakest[best])


@dataclass
class LanguageModel:
    families: PairwiseVote
    languages: dict[str, PairwiseVote]
    #: For each language, whether it uses each block of letters.
    alphabets: dict[str, np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, score, and the share of letters that the language uses; ``und`` and 0 without letters."""
        x = trigram_counts(text)
        if x is None or not self.families.classes:
            return UNKNOWN, 0.0, 0.0
        family, first = self.families.predict(x)
        language, second = self.languages[family].predict(x)
        return language, first * second, float(self.alphabets[language][letter_blocks(text)].mean())


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       id_col: str = "doc_id",
                       sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn every label from a hashed sample of labelled texts, about ``sample_per_language`` of each.

    Only the sample's feature vectors reach the driver, about ``SAMPLE`` of them at most.
    """
    named = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in named.groupBy(lang_col).count().orderBy(lang_col).collect()}
    each = min(sample_per_language, SAMPLE / max(len(sizes), 1))
    # The share of each language to take is known, so choosing rows needs no shuffle.
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    shares = [F.lit(v) for lang, count in sizes.items() for v in (lang, each / count)]
    wanted = draw < F.create_map(*shares)[F.col(lang_col)] if shares else F.lit(False)

    def vectors(texts: list[str | None]) -> list[tuple]:
        found = []
        for text in texts:
            x = trigram_counts(text)
            blocks, letters = (None, None) if x is None else np.unique(letter_blocks(text), return_counts=True)
            found.append((None, None, None) if x is None else (
                x.astype(np.float16).tobytes(), blocks.tolist(), letters.tolist()))
        return found

    read = text_function(vectors, "struct<x:binary,blocks:array<int>,letters:array<int>>")
    rows = (named.where(wanted).select(F.col(lang_col).alias("lang"), read(F.col(text_col)).alias("read"))
            .select("lang", "read.*").where("x is not null").collect())
    x = np.array([np.frombuffer(r["x"], np.float16) for r in rows], np.float32).reshape(-1, BUCKETS)
    labels = np.array([r["lang"] for r in rows], object)
    letters = {lang: np.zeros(len(_LETTER) >> 8) for lang in set(labels)}
    for row in rows:
        letters[row["lang"]][row["blocks"]] += row["letters"]
    family = np.array([FAMILY_OF.get(lang, lang) for lang in labels], object)
    return LanguageModel(PairwiseVote.fit(x, family),
                         {f: PairwiseVote.fit(x[family == f], labels[family == f])
                          for f in sorted(set(family))},
                         {lang: n >= LEAST_BLOCK_SHARE * n.sum() for lang, n in letters.items()})


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``familiar``, read from the whole text alone.

    ``familiar`` is the share of the text's letters that ``lang_pred`` uses: near 0 for a text in a script that
    no labelled language has. Null texts and texts without a letter get ``und`` and zeros, as does every text
    if the model was fitted without labelled rows. Columns of those names are replaced.
    """
    predict = text_function(lambda texts: [model.predict(t) for t in texts],
                            "struct<lang_pred:string,score:double,familiar:double>")
    return docs.withColumn("_language", predict(F.col(text_col))).withColumns(
        {name: F.col(f"_language.{name}") for name in ("lang_pred", "score", "familiar")}).drop("_language")


def is_held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """One fold of the rows, chosen by their id, on which accuracy can be measured."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 0
