"""Removal of long passages that an earlier document already has, by seed and extend.

Seeds are winnowed anchors: in every ``length`` words the smallest hash of a shorter word
run. Two texts that share ``length`` words share that anchor, so documents first meet on
anchors alone, about one for each dozen words. Where an anchor occurs in several documents,
it is extended both ways to every window of ``length`` words around it, and a window counts
as repeated when the same words start in a document with a smaller id. Overlapping windows
make up the maximal repeats. No pair of documents is ever formed: a window is compared with
the smallest id that has it, so a passage that very many documents share costs one row each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.corpus import attach, saved
from vitrina.llm.rolling import WordHashes, runs, smallest

LENGTH = 50


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def anchors(hashes: np.ndarray, length: int) -> np.ndarray:
    """The anchor of each window of ``length`` words."""
    seed = (length + 1) // 2
    return smallest(runs(hashes, seed), length - seed + 1)


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that starts at one of ``starts``."""
    step = np.zeros(n + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, starts + length, -1)
    return np.cumsum(step[:-1]) > 0


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: ``id, print, n_words, n_removed, kept_sha256, kept``.

    A word goes when it lies in a window of ``length`` consecutive words that also starts in a
    document with a smaller id; windows are judged on the input. ``kept`` holds the remaining
    words joined by a space where any went, and is null where the text stays as it is. Words
    are runs without ASCII white space; null texts have none. Rows with the same id and text
    are one document; null ids count as the largest.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc"), F.xxhash64(body).alias("print"), body.alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def seed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for b in batches:
            rows = []
            for text in b["text"]:
                w = _words(text)
                rows.append((len(w), _digest(w), np.unique(anchors(hashes.of(w), length)).view(np.int64)))
            yield pd.concat([b[["doc", "print"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n", "sha", "anchors"])], axis=1)

    told = saved(keyed.mapInPandas(seed, f"doc {kind}, print long, n long, sha string, anchors array<long>"), "anchors")
    told = told.withColumn("rank", F.struct(F.col("doc").isNull().alias("none"), "doc"))

    # A text that repeats another from end to end goes whole; only the first copy is searched.
    first = told.where(F.col("n") >= length).groupBy("sha").agg(F.min("rank").alias("first"))
    whole = told.join(first, "sha", "left").withColumn("copy", F.coalesce(F.col("first") < F.col("rank"), F.lit(False)))
    seeds = whole.where(~F.col("copy")).select("doc", "print", "rank", F.explode("anchors").alias("anchor"))
    met = seeds.groupBy("anchor").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi")).where("lo <> hi").select("anchor")
    near = seeds.join(met, "anchor").groupBy("doc", "print").agg(F.collect_set("anchor").alias("anchors"))
    texts = saved(attach(keyed.dropDuplicates(["doc", "print"]), near, ["doc", "print"], "inner"), "seeded")

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one, two = WordHashes(), WordHashes(1)
        for b in batches:
            for doc, print_, text, wanted in zip(b["doc"], b["print"], b["text"], b["anchors"]):
                w = _words(text)
                h = one.of(w)
                at = np.flatnonzero(np.isin(anchors(h, length).view(np.int64), wanted))
                yield pd.DataFrame({
                    "doc": pd.Series([doc] * len(at), dtype=b["doc"].dtype), "print": print_, "at": at.astype(np.int32),
                    "a": runs(h, length)[at].view(np.int64), "b": runs(two.of(w), length)[at].view(np.int64)})

    windows = saved(texts.mapInPandas(extend, f"doc {kind}, print long, at int, a long, b long"), "windows")
    windows = windows.withColumn("rank", F.struct(F.col("doc").isNull().alias("none"), "doc"))
    known = windows.groupBy("a", "b").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi")).where("lo <> hi").drop("hi")
    repeated = windows.join(known, ["a", "b"]).where(F.col("lo") < F.col("rank")).groupBy("doc", "print").agg(
        F.collect_set("at").alias("at"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, at in zip(b["text"], b["at"]):
                w = _words(text)
                gone = covered(np.asarray(at, np.int64), length, len(w))
                left = [x for x, out in zip(w, gone.tolist()) if not out]
                rows.append((int(gone.sum()), _digest(left), b" ".join(left).decode("utf-8")))
            yield pd.concat([b[["doc", "print"]].reset_index(drop=True), pd.DataFrame(rows, columns=["gone", "left_sha", "kept"])], axis=1)

    less = attach(texts.drop("anchors"), repeated, ["doc", "print"], "inner").mapInPandas(
        cut, f"doc {kind}, print long, gone long, left_sha string, kept string")
    return attach(whole.dropDuplicates(["doc", "print"]), less, ["doc", "print"]).select(
        F.col("doc").alias(id_col), "print", F.col("n").alias("n_words"),
        F.when(F.col("copy"), F.col("n")).otherwise(F.coalesce("gone", F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), F.lit(_digest([]))).otherwise(F.coalesce("left_sha", "sha")).alias("kept_sha256"),
        F.when(F.col("copy"), F.lit("")).otherwise(F.col("kept")).alias("kept"))
