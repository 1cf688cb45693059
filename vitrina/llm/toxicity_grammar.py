"""Toxicity by a weighted finite-state pattern grammar.

Two transducers are composed. The first reads the words of a clause and writes their roles:
insult, threat, target, negation, reported speech. The second reads roles and accepts the
clause patterns below, such as a target called an insult, a threat against a target, or the
same inside reported speech. What counts is the matched clause, not the word: "you are no
idiot" and "he said you idiot" match other patterns, with other weights. Pattern weights,
and insults beyond the seed words, are learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

FIT_ROWS = 40_000
LEXICON = 5_000
MIN_DOCS = 8

# Seed words by role, in English, German, French and Spanish.
SEEDS = {
    "insult": "idiot idiots moron stupid scum loser pathetic worthless trash disgusting clown dumb fool jerk filth "
              "dummkopf abschaum trottel imbécile ordure crétin idiota imbécil basura estúpido",
    "threat": "kill hurt destroy beat attack shoot stab burn hang töten schlagen tuer frapper matar golpear",
    "target": "you your you're youre they them he she him her people du ihr tu vous tú ustedes",
    "negation": "not no never isn't aren't don't nicht kein pas jamais nunca",
    "report": "said says called wrote claimed reported quoted sagte dit dijo",
}

# Roles read in order -> pattern. Words without a role, and repeats, are skipped.
PATTERNS = {
    ("insult",): "bare insult",
    ("target", "insult"): "insulted target",
    ("insult", "target"): "insulted target",
    ("negation", "insult"): "denied insult",
    ("target", "negation", "insult"): "denied insult",
    ("report", "insult"): "reported insult",
    ("report", "target", "insult"): "reported insult",
    ("target", "report", "insult"): "reported insult",
    ("target", "report", "target", "insult"): "reported insult",
    ("threat", "target"): "threat",
    ("target", "threat", "target"): "threat",
    ("negation", "threat", "target"): "denied threat",
    ("report", "threat", "target"): "reported threat",
}
NAMES = sorted(set(PATTERNS.values()))
_CLAUSE = regex.compile(r"[.!?;:\n]+")
_WORD = regex.compile(r"[\p{L}\p{N}'’]+")


def grammar() -> tuple[list[dict[str, int]], dict[int, str]]:
    """The role transducer: arcs by state, and the pattern that each final state writes."""
    arcs: list[dict[str, int]] = [{}]
    final = {}
    for roles, name in PATTERNS.items():
        at = 0
        for role in roles:
            if role not in arcs[at]:
                arcs[at][role] = len(arcs)
                arcs.append({})
            at = arcs[at][role]
        final[at] = name
    return arcs, final


_ARCS, _FINAL = grammar()


def match_clause(words: list[str], roles: dict[str, tuple[str, float]]) -> tuple[str, float] | None:
    """The pattern of a clause and the weight of its strongest word, or None.

    Runs the composed transducers from every role as a start; the longest accepted path wins.
    """
    tagged = [roles[w] for w in words if w in roles]
    best = None
    for start in range(len(tagged)):
        at, weight, length = 0, 0.0, 0
        for role, w in tagged[start:]:
            step = _ARCS[at].get(role)
            if step is None:
                continue
            at, weight, length = step, max(weight, w), length + 1
            if at in _FINAL and (best is None or (length, weight) > best[1:]):
                best = (_FINAL[at], length, weight)
    return best and (best[0], best[2])


@dataclass(frozen=True)
class Grammar:
    roles: dict[str, tuple[str, float]]
    triggers: frozenset[str]
    weights: np.ndarray

    def features(self, text: str | None) -> np.ndarray:
        """Per pattern: whether clauses match it, how many (log) and their greatest weight; then 1."""
        x = np.zeros((len(NAMES), 3))
        text = (text or "").lower()
        if not self.triggers.isdisjoint(_WORD.findall(text)):
            for clause in _CLAUSE.split(text):
                words = _WORD.findall(clause)
                if not self.triggers.isdisjoint(words) and (found := match_clause(words, self.roles)):
                    k = NAMES.index(found[0])
                    x[k] = 1, x[k, 1] + 1, max(x[k, 2], found[1])
        x[:, 1] = np.log1p(x[:, 1])
        return np.append(x.ravel(), 1.0)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def build(learned: dict[str, float], weights: np.ndarray | None = None) -> Grammar:
    """A grammar from the seeds and learned insults with their weights."""
    roles = {w: ("insult", v) for w, v in learned.items()}
    for role, words in SEEDS.items():
        for w in words.split():
            if role != "insult" or w not in roles:
                roles[w] = (role, 1.0)
    triggers = frozenset(w for w, (role, _) in roles.items() if role in ("insult", "threat"))
    return Grammar(roles, triggers, np.zeros(3 * len(NAMES) + 1) if weights is None else weights)


def fit_weights(x: np.ndarray, toxic: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression of the label on clause matches; without any match the rate decides."""
    w = np.zeros(x.shape[1])
    for _ in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        w = w + np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-5:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", fit_rows: int = FIT_ROWS) -> Grammar:
    """Learn insults and pattern weights from at most ``fit_rows`` labelled documents."""
    chosen = (
        labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("__label"))
        .dropna().distinct().orderBy(F.xxhash64("__id"), "__id", "__label").limit(fit_rows)
    )
    rows = docs.join(F.broadcast(chosen), docs[id_col] == chosen["__id"]).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col("__label").alias("toxic"))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic: dict[str, int] = {}
        clean: dict[str, int] = {}
        total = [0, 0]
        for b in batches:
            for text, label in zip(b["text"], b["toxic"]):
                total[label > 0] += 1
                to = toxic if label else clean
                for w in set(_WORD.findall(text.lower())):
                    to[w] = to.get(w, 0) + 1
        words = [w for w in toxic]
        yield pd.DataFrame({"word": [*words, ""], "toxic": [*map(toxic.get, words), total[1]],
                            "clean": [*(clean.get(w, 0) for w in words), total[0]]})
        rest = [w for w in clean if w not in toxic]
        yield pd.DataFrame({"word": rest, "toxic": 0, "clean": [clean[w] for w in rest]})

    # One text per set of copies: a much-copied document is one piece of evidence.
    once = rows.groupBy(F.xxhash64("text").alias("h")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    counts = once.select("text", "toxic").mapInPandas(count_words, "word string, toxic long, clean long").groupBy(
        "word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    top = counts.where((F.col("word") == "") | (F.col("toxic") >= MIN_DOCS) & (F.col("toxic") > 2 * F.col("clean"))).orderBy(
        F.col("word") != "", F.col("toxic").desc(), "word").limit(LEXICON + 1).collect()
    n = {r.word: r for r in top}.get("")
    rate = np.log((n.toxic + 1) / (n.clean + 1)) if n else 0.0
    learned = {r.word: float(np.log((r.toxic + 0.5) / (r.clean + 0.5)) - rate) / 5 for r in top if r.word}
    base = build(learned)

    @F.pandas_udf("array<double>")
    def matches(texts: pd.Series) -> pd.Series:
        return texts.map(base.features)

    seen = once.groupBy(matches("text").alias("x"), "toxic").count().collect()
    x = np.array([r.x for r in seen], float).reshape(-1, len(base.weights))
    times = np.array([r["count"] for r in seen], int)
    return build(learned, fit_weights(np.repeat(x, times, 0), np.repeat(np.array([r.toxic for r in seen], float), times)))


def score(text: Column, model: Grammar) -> Column:
    """0 to 1 for each text; null and empty texts match no clause."""
    @F.pandas_udf(DoubleType())
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score).astype(float)
    return run(text)
