"""Language identification by hierarchical discrimination.

A linear support vector machine first tells the language families apart; inside the family
found, one machine for each pair of its languages votes. Telling close relatives apart thus
uses weights learned on those two languages alone. Features are byte trigrams of the whole
lower-cased text, hashed to a fixed width.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from vitrina.llm.corpus import bind

WIDTH = 2048
# Distinct labelled texts per language that the machines are fitted on at most.
FIT_ROWS = 1500
UNKNOWN = "und"
# Confidence below which a text counts as being in none of the languages, or in a mix of them;
# 0.5 is a coin toss between two.
LEAST_SURE = 0.55

# ISO 639-1 codes by family; a language missing here is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indic": "hi bn mr ne pa gu ur",
}
_FAMILY = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
_LETTER = regex.compile(r"\p{L}")


def trigrams(text: str) -> np.ndarray:
    """Unit vector of the text's hashed byte trigrams, with counts dampened by square root."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    h = (b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA6B) ^ b[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(21)
    x = np.sqrt(np.bincount(h % WIDTH, minlength=WIDTH)).astype(np.float32)
    return x / max(1e-9, float(np.linalg.norm(x)))


def _machine(x: np.ndarray, side: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss; ``side`` is +1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum())).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32)
    ahead, speed = w.copy(), 0.25
    for k in range(steps):  # accelerated gradient descent
        slack = np.maximum(0, 1 - side * (x @ ahead))
        nxt = ahead + speed * (2 * x.T @ (weight * slack * side) - 1e-4 * ahead)
        ahead, w = nxt + k / (k + 3) * (nxt - w), nxt
    return w


@dataclass(frozen=True)
class Tree:
    """Languages by family, a machine per family, and one per pair of languages in a family."""

    families: dict[str, list[str]]
    family: dict[str, np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a confidence; ``und`` and 0 for texts without a letter."""
        if not text or not self.families or not _LETTER.search(text):
            return UNKNOWN, 0.0
        x = np.append(trigrams(text), np.float32(1))
        margins = {f: float(w @ x) for f, w in self.family.items()}
        best = max(sorted(margins), key=margins.__getitem__)
        sure = _sigmoid(margins[best]) if len(margins) > 1 else 1.0
        langs = self.families[best]
        votes = dict.fromkeys(langs, 0.0)
        for a, b in combinations(langs, 2):
            p = _sigmoid(float(self.pairs[a, b] @ x))
            votes[a if p >= 0.5 else b] += 1 + max(p, 1 - p) / len(langs)
            sure_pair = max(p, 1 - p)
            sure = min(sure, sure_pair) if len(langs) == 2 else sure
        return max(langs, key=votes.__getitem__), sure


def _sigmoid(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(4 * margin, -30, 30))))


def fit_tree(x: np.ndarray, langs: list[str]) -> Tree:
    """Fit the machines to trigram vectors and their languages."""
    y = np.array(langs, object)
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        families.setdefault(_FAMILY.get(lang, lang), []).append(lang)
    of = np.array([_FAMILY.get(v, v) for v in y], object)
    return Tree(
        families,
        {f: _machine(x, np.where(of == f, 1, -1).astype(np.float32)) for f in families},
        {(a, b): _machine(x[pick := (y == a) | (y == b)], np.where(y[pick] == a, 1, -1).astype(np.float32))
         for own in families.values() for a, b in combinations(own, 2)},
    )


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", fit_rows: int = FIT_ROWS) -> Tree:
    """Learn from the distinct texts of each language; of more than ``fit_rows``, those with the smallest hashes."""
    rows = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("h"))

    def below(last: dict[str, int]) -> Column:
        picks = F.lit(False)
        for lang, h in last.items():
            picks = picks | ((F.col("lang") == lang) & (F.col("h") <= h))
        return picks

    # Thinned by hash first, so that few are ranked however many there are. Only hashes are ranked, not texts.
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()
    thinned = rows.where(below({r.lang: min(2**64 - 1, 2 * fit_rows * 2**64 // max(1, r.n)) - 2**63 for r in sizes}))
    ranked = thinned.select("lang", "h").distinct().withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("h")))
    last = {r.lang: r.h for r in ranked.where(F.col("rank") <= fit_rows).groupBy("lang").agg(F.max("h").alias("h")).collect()}

    @F.pandas_udf("binary")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigrams(t).astype(np.float16).tobytes())

    sample = rows.where(below(last)).dropDuplicates(["lang", "h"]).select("lang", vectors("text").alias("x")).collect()
    sample.sort(key=lambda r: (r.lang, r.x))
    x = np.frombuffer(b"".join(r.x for r in sample), np.float16).reshape(-1, WIDTH).astype(np.float32)
    return fit_tree(x, [r.lang for r in sample])


def identify(text: Column, model: Tree) -> Column:
    """Struct ``(lang, score)`` for each text."""
    @F.pandas_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])
    return run(text)


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: float = LEAST_SURE) -> DataFrame:
    """``docs`` whose language is told with a confidence of at least ``least``.

    Texts that are null or have no letter go, and so do texts in which languages are mixed or
    that look like none of those learned. Without a labelled text there is no language to
    learn, and every text with a letter stays."""
    model = fit(docs, text_col, lang_col)
    if not model.families:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    return docs.where(bind(identify(F.col(text_col), model), lambda told: (told["lang"] != UNKNOWN) & (told["score"] >= least)))
