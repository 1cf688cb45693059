"""Importance resampling: draws documents so that the sample looks like a target set of texts.

Words and short word runs are hashed to buckets. An array holds what each bucket gains a text:
how much more often the target uses it than the documents do. A document's weight is its mean
gain, and random noise on top of the weights makes the highest scores a draw without
replacement. The cutoff is found by bracketing: a quantile sketch gives two scores around it,
exact counts outside validate them or widen the bracket, and only what lies inside is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.corpus import saved

BUCKETS, LONGEST = 10_000, 2
PERCENT, LEAST_WORDS, SEED = 25, 20, 7
# Share of the documents on either side of the estimated cutoff at first.
MARGIN = 0.001
# A-Z in lower case, and a space for any other ASCII character but digits and letters.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def features(text: str | None, buckets: int = BUCKETS, longest: int = LONGEST) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of each run of 1 to ``longest`` words, repeats included."""
    words = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
    run = list(map(crc32, words))
    found = list(run)
    for k in range(1, longest):
        run = list(map(crc32, words[k:], map(crc32, repeat(b" "), run)))
        found += run
    return len(words), np.array(found, np.int64) % buckets


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for text in b["text"]:
                total += np.bincount(features(text, buckets, longest)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": some, "n": total[some]})

    out = np.zeros(buckets, np.int64)
    for r in docs.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the buckets' shares in target and source, one count added to each."""
    s, t, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log(float((b + 1) * (s + n)) / float((a + 1) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def weigh(text: Column, gain: np.ndarray, longest: int = LONGEST) -> Column:
    """Struct ``(n_words, n_features, weight)``: a text's weight is its features' mean gain, rounded
    down, and 0 without features."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            n, found = features(t, len(gain), longest)
            rows.append((n, len(found), int(gain[found].sum()) // max(1, len(found))))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])
    return run(text)


def noise(id_col: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the id and the seed alone."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 2.0**32)))


def numbered(rows: DataFrame, *order: Column, column: str = "rank") -> DataFrame:
    """``rows`` with their position in ``order`` over all tasks, from 1; ``order`` leaves no ties.

    Tasks sort a range each; what lies before a range is the sum of one count per task."""
    ranges = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({
        "__range": F.spark_partition_id(), "__place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}), "ranges")
    before, starts = 0, []
    for r in ranges.groupBy("__range").count().orderBy("__range").collect():
        starts.append((r["__range"], before))
        before += r["count"]
    starts = rows.sparkSession.createDataFrame(starts, "__range int, __before long")
    return ranges.join(F.broadcast(starts), "__range").withColumn(column, F.col("__before") + F.col("__place") + 1).drop(
        "__range", "__place", "__before")


def bracket(rows: DataFrame, k: int, total: int, margin: float = MARGIN) -> tuple[int, int, int]:
    """Two scores between which the ``k``-th highest of ``total`` lies, and how many are above both."""
    while True:
        at = [max(0.0, 1 - k / total - margin), min(1.0, 1 - k / total + margin)]
        r = rows.agg(F.percentile_approx("score", at, 10_000).alias("q"), F.min("score").alias("lo"), F.max("score").alias("hi")).first()
        low, high = r.q if margin < 1 else (r.lo, r.hi)
        above, upto = rows.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < k <= upto:
            return low, high, above
        margin *= 8


def draw(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
    least_words: int = LEAST_WORDS, seed: int = SEED, margin: float = MARGIN
) -> DataFrame:
    """One row per document: ``id, n_words, n_features, weight, score, row, drawn``.

    Of the documents with at least ``least_words`` words, ``percent`` hundredths (rounded down)
    are drawn: those with the highest scores, ties to the smaller id. Words are runs of digits,
    letters and non-ASCII characters, lower-cased in A-Z; null texts have none. Repeated rows
    are documents of their own that tie; null ids come last. ``row`` numbers the rows.
    """
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    weighed = docs.select(F.col(id_col).alias("__id"), weigh(F.col(text_col), gain).alias("w")).select(
        F.col("__id").alias(id_col), "w.*", (F.col("w.weight") + noise(F.col("__id"), seed)).alias("score"),
        F.monotonically_increasing_id().alias("row"))
    weighed = saved(weighed, "weights")
    able = weighed.where(F.col("n_words") >= least_words)
    total = able.count()
    k = percent * total // 100
    if not k:
        return weighed.withColumn("drawn", F.lit(False))
    low, high, above = bracket(able, k, total, margin)
    inside = numbered(able.where(F.col("score").between(low, high)).select("score", id_col, "row"), *_order(id_col))
    last = inside.where(F.col("rank") == k - above).first()
    tie = F.col(id_col).isNull() if last[id_col] is None else F.col(id_col).eqNullSafe(F.lit(last[id_col]))
    ahead = F.col(id_col).isNotNull() if last[id_col] is None else F.coalesce(F.col(id_col) < F.lit(last[id_col]), F.lit(False))
    drawn = (F.col("score") > last.score) | (F.col("score") == last.score) & (ahead | tie & (F.col("row") <= last.row))
    return weighed.withColumn("drawn", (F.col("n_words") >= least_words) & drawn)


def _order(id_col: str) -> list[Column]:
    return [F.desc("score"), F.asc_nulls_last(id_col), F.asc("row")]


def ranked(scores: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The result of ``draw`` with the drawn documents' ``rank`` by score; null for others."""
    drawn = numbered(scores.where("drawn"), *_order(id_col))
    return drawn.unionByName(scores.where(~F.col("drawn")).withColumn("rank", F.lit(None).cast("long")))
