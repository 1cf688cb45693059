"""Document quality by Bradley-Terry pairwise ranking.

A document's worth is a weighted sum of its text features. Labelled documents give
preference pairs (a good one is preferred to a bad one); the weights come from logistic
loss on the feature differences of all pairs. No pair is ever built: documents fall into narrow
steps of worth, and how often a step is preferred to another follows from sums over each, which
Spark takes over all labelled documents. Scores are cut at the quantile that matches the
share of bad documents among the labelled ones, which is where a score of 0.5 lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from vitrina.llm.corpus import saved

# Steps that worths from -REACH to REACH are cut into while fitting; the last ones take all beyond.
STEPS = 1024
REACH = 16


def _classes() -> np.ndarray:
    """Byte value -> kind: upper, lower, digit, blank, line end, stop, other mark, non-ASCII."""
    kind = np.full(256, 6)
    kind[65:91], kind[97:123], kind[48:58] = 0, 1, 2
    kind[[9, 32]], kind[[10, 13]], kind[[44, 46]], kind[128:] = 3, 4, 5, 7
    return kind


_KIND = _classes()


def text_features(text: str | None) -> np.ndarray:
    """Shares of character kinds, word lengths, repetition and marks of the whole text."""
    text = text or ""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    kinds = np.bincount(_KIND, raw, 8) / max(1, raw.sum())
    marks = raw[_KIND == 6]
    words = text.split()
    n = len(words)
    distinct = len(set(words))
    lines = text.split("\n")
    spelled = sum(map(len, words)) / max(1, n)
    x = np.array([
        *kinds, marks.max(initial=0) / max(1, n), marks.sum() / max(1, n), (marks > n / 20).sum(),
        distinct / max(1, n), np.log1p(distinct) / max(1.0, np.log1p(n)), np.log1p(n), spelled,
        sum(a == b for a, b in zip(words, words[1:])) / max(1, n), len(set(lines)) / len(lines),
        np.log1p(n / len(lines)), kinds[0] / (kinds[0] + kinds[1] + 1e-3), float(n == 0),
    ])
    return np.concatenate([x, np.sqrt(np.abs(x))])


@F.pandas_udf(ArrayType(DoubleType()))
def features(texts: pd.Series) -> pd.Series:
    return texts.map(text_features)


@dataclass(frozen=True)
class Ranking:
    """Feature scaling, weights, and the score at which bad documents end."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def worth(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights


def _total(rows: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``sums(x, good)`` of each batch of rows, added up over all of them."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for b in batches:
            if len(b):
                total = total + sums(np.stack(b["x"].to_numpy()), b["label"].to_numpy() == 1)
        if np.ndim(total):
            yield pd.DataFrame({"sums": [total.ravel()]})

    # One short row per task, its size fixed by the number of features and steps.
    found = rows.mapInPandas(each, "sums array<double>").select(F.posexplode("sums").alias("at", "v")).groupBy("at").agg(
        F.sum("v").alias("v")).toPandas().sort_values("at")
    return found["v"].to_numpy()


def fit_pairs(rows: DataFrame, rounds: int = 30) -> Ranking:
    """Fit the ranking to all ``rows(x, label)``. One label alone ranks nothing: all score 0."""
    width = len(text_features(""))
    first = _total(rows, lambda x, good: np.concatenate([[len(x), good.sum()], x.sum(0)]))
    n, won = (int(v) for v in first[:2]) if len(first) else (0, 0)
    lost = n - won
    mean = first[2:] / n if n else np.zeros(width)
    scale = np.sqrt(_total(rows, lambda x, good: ((x - mean) ** 2).sum(0)) / n) + 1e-9 if n else np.ones(width)
    weights = np.zeros(width)
    if not won or not lost:
        return Ranking(mean, scale, weights, 0.0 if lost else -20.0)
    for _ in range(rounds):  # Newton's method on the penalised logistic loss
        def placed(x: np.ndarray, w: np.ndarray = weights) -> tuple[np.ndarray, np.ndarray]:
            z = np.clip((x - mean) / scale, -8, 8)
            return z, np.clip((z @ w + REACH) / (2 * REACH) * STEPS, 0, STEPS - 1).astype(int)

        def by_step(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            z, at = placed(x)
            out = np.zeros((2, STEPS, width + 1))
            np.add.at(out, (good.astype(int), at), np.column_stack([np.ones(len(z)), z]))
            return out

        bad, fine = _total(rows, by_step).reshape(2, STEPS, width + 1)
        # A step's worth is the mean of its documents' worths.
        level = [s[:, 1:] @ weights / np.maximum(s[:, 0], 1) for s in (bad, fine)]
        p = 1 / (1 + np.exp(np.clip(level[1][:, None] - level[0][None], -30, 30)))
        q = p * (1 - p)
        pairs = float(won) * lost
        slope = ((p @ bad[:, 0]) @ fine[:, 1:] - (fine[:, 0] @ p) @ bad[:, 1:]) / pairs - 1e-3 * weights
        share = np.stack([fine[:, 0] @ q, q @ bad[:, 0]]) / pairs

        def squares(x: np.ndarray, good: np.ndarray, share: np.ndarray = share) -> np.ndarray:
            z, at = placed(x)
            return (z * share[good.astype(int), at][:, None]).T @ z

        cross = fine[:, 1:].T @ q @ bad[:, 1:] / pairs
        curve = _total(rows, squares).reshape(width, width) - cross - cross.T + 1e-3 * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    model = Ranking(mean, scale, weights, 0.0)

    @F.pandas_udf(DoubleType())
    def worth(x: pd.Series) -> pd.Series:
        return pd.Series(model.worth(np.stack(x.to_numpy())))

    # Halfway between the two scores that the quantile falls between.
    ends = rows.select(worth("x").alias("w")).agg(
        F.percentile_approx("w", [(lost - 0.5) / n, (lost + 0.5) / n], 1_000_000)).first()[0]
    return Ranking(mean, scale, weights, float(sum(ends) / 2))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> Ranking:
    """Learn from all labelled documents: ``labels`` holds ``id`` and a 0/1 label; nulls are skipped."""
    given = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    # Features are taken before the join, so that no text is shuffled.
    known = docs.select(F.col(id_col).alias("__id"), features(F.col(text_col)).alias("x"))
    return fit_pairs(saved(known.join(given, "__id").select("x", "label"), "quality_features"))


def score(text: Column, model: Ranking) -> Column:
    """0 to 1 for each text, 0.5 at the cut; null and empty texts are scored like any other."""
    @F.pandas_udf(DoubleType())
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([text_features(t) for t in texts]).reshape(len(texts), -1)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.worth(x) - model.cut, -30, 30))))
    return run(text)
