"""Language-model scoring with deleted interpolation of word pairs and words.

The probability of a word after another mixes three estimates: how often it followed that
word, how often it occurs at all, and an equal share for every word. How far each is trusted
depends on how often the word before was seen: these counts fall into buckets, and each
bucket's weights are learned by expectation-maximisation on texts deleted from the training
part. The final counts are those of all training texts.

Counts of words and of word pairs are one table that grows with the corpus and never leaves
the executors. It is kept in parts by key, packed as sorted differences. Texts are scored in
blocks: a block asks each part once for the counts of its distinct words and pairs, so a very
common pair is no heavier than another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.corpus import saved
from vitrina.llm.rolling import WordHashes, mix

END = b""
# Bits of a key; the lowest tells words from pairs.
KEY = 48
# Bytes of training text for each part of the table, and of text in a block; texts taken and keys counted at once.
PART_BYTES, BLOCK_BYTES, TEXTS, KEYS = 16 << 20, 8 << 20, 500, 1 << 22
BUCKETS = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)

TABLE = "part int, n long, keys binary, kept binary, deleted binary, n_kept long, n_deleted long, words long"


def tokens(text: str | None) -> list[bytes]:
    """Words without ASCII white space, A-Z lower-cased, then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def keys(texts: list[str | None], words: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key of each token and of its pair with the token before, and where each text starts."""
    found = [words.of(tokens(t)) for t in texts]
    starts = np.cumsum([0, *map(len, found)])[:-1]
    h = np.concatenate(found)
    # The end of one text stands before the first word of the next.
    before = np.append(np.uint64(words[END]), h[:-1])
    cut = np.uint64(64 - KEY)
    return mix(h) >> cut | _ONE, mix(before * _STEP + h) >> cut & ~_ONE, starts


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte: the high bytes of small ones take no room."""
    return pa.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(raw: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(raw, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _slices(sorted_keys: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """Part, start and end of the keys that fall into each part; parts are ranges of keys."""
    edges = np.array([(p << KEY) // parts for p in range(1, parts)], np.uint64)
    for p, (a, b) in enumerate(pairwise([0, *np.searchsorted(sorted_keys, edges).tolist(), len(sorted_keys)])):
        if a < b:
            yield p, a, b


def _differences(sorted_keys: np.ndarray) -> bytes:
    return packed(np.diff(sorted_keys, prepend=np.uint64(0)))


def _distinct(key: np.ndarray) -> np.ndarray:
    key = np.sort(key)
    return key[np.append(True, key[1:] != key[:-1])]


def _summed(key: np.ndarray, kept: np.ndarray, deleted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    at = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[at], np.add.reduceat(kept[order], at), np.add.reduceat(deleted[order], at)


def _merged(part: pa.Table) -> pa.Table:
    """One row for a part of the table, from the counts that the tasks sent."""
    rows = part.to_pydict()
    key = np.concatenate([np.cumsum(unpacked(k, n)) for k, n in zip(rows["keys"], rows["n"])]).view(np.uint64)
    key, kept, deleted = _summed(key, *(np.concatenate([unpacked(x, n) for x, n in zip(rows[c], rows["n"])]) for c in ("kept", "deleted")))
    word = (key & _ONE).astype(bool)
    return pa.table({"part": pa.array(rows["part"][:1], pa.int32()), "n": [len(key)], "keys": [_differences(key)],
                     "kept": [packed(kept)], "deleted": [packed(deleted)], "n_kept": [int(kept[word].sum())],
                     "n_deleted": [int(deleted[word].sum())], "words": [int(word.sum())]})


def count(texts: DataFrame, parts: int) -> DataFrame:
    """``texts(text, deleted)`` -> counts of words and word pairs in kept and deleted texts, a row for each part."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = WordHashes(), [], 0

        def run() -> pa.RecordBatch:
            # The lowest bit tells deleted texts from kept ones while keys are counted.
            told, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            out = (told & _ONE).astype(bool)
            key, kept, deleted = _summed(told >> _ONE, np.where(out, 0, times), np.where(out, times, 0))
            rows = [(p, b - a, _differences(key[a:b]), packed(kept[a:b]), packed(deleted[a:b])) for p, a, b in _slices(key, parts)]
            part, n, *raw = zip(*rows)
            return pa.record_batch([pa.array(part, pa.int32()), pa.array(n, pa.int64()), *(pa.array(x, pa.binary()) for x in raw)],
                                   names=["part", "n", "keys", "kept", "deleted"])

        for b in batches:
            for at in range(0, b.num_rows, TEXTS):
                rows = b.slice(at, TEXTS).to_pylist()
                for flag in (False, True):
                    some = [r["text"] for r in rows if r["deleted"] == flag]
                    if some:
                        word, pair, _ = keys(some, words)
                        held.append(np.concatenate([word, pair]) << _ONE | np.uint64(flag))
                        size += len(held[-1])
                if size >= KEYS:
                    yield run()
                    size = 0
        if size:
            yield run()

    sent = texts.select("text", "deleted").mapInArrow(each, "part int, n long, keys binary, kept binary, deleted binary")
    return sent.groupBy("part").applyInArrow(_merged, TABLE)


@dataclass(frozen=True)
class Model:
    """Bounded part of the model; ``weights`` are those of pairs, words and equal shares in each bucket."""

    total: int
    distinct: int
    parts: int
    weights: np.ndarray


def _asked(texts: DataFrame, table: DataFrame, parts: int, kept_only: bool, finish: Callable, schema: str) -> DataFrame:
    """``finish(block, starts, before, word, pair)`` for each block of ``texts(doc, print, text)``, where the
    last three are counts for each token: of the one before, its own, and of both in a row."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc", "print"), F.lit(int(size // BLOCK_BYTES + 1))).cast("int"))

    def ask(block: pa.Table) -> pa.Table:
        word, pair, _ = keys(block["text"].to_pylist(), WordHashes())
        key = _distinct(np.concatenate([word, pair]))
        part, n, raw = zip(*[(p, b - a, _differences(key[a:b])) for p, a, b in _slices(key, parts)])
        return pa.table([pa.array([block["block"][0].as_py()] * len(part), pa.int32()), pa.array(part, pa.int32()),
                         pa.array(n, pa.int64()), pa.array(raw, pa.binary())], names=["block", "part", "n", "keys"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        key, times = np.zeros(1, np.uint64), np.zeros(1, np.int64)
        for r in known.to_pylist():
            key = np.cumsum(unpacked(r["keys"], r["n"])).view(np.uint64)
            times = unpacked(r["kept"], r["n"]) + (0 if kept_only else unpacked(r["deleted"], r["n"]))
        found = []
        for raw, n in zip(asked["keys"].to_pylist(), asked["n"].to_pylist()):
            wanted = np.cumsum(unpacked(raw, n)).view(np.uint64)
            at = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            found.append(packed(np.where(key[at] == wanted, times[at], 0)))
        return asked.drop_columns(["keys"]).append_column("counts", pa.array(found, pa.binary()))

    def tell(block: pa.Table, told: pa.Table) -> pa.Table:
        word, pair, starts = keys(block["text"].to_pylist(), WordHashes())
        _, at = np.unique(np.concatenate([word, pair]), return_inverse=True)
        rows = sorted(zip(*(told[c].to_pylist() for c in ("part", "n", "counts"))))
        times = np.concatenate([unpacked(raw, n) for _, n, raw in rows])[at]
        own, both = times[:len(word)], times[len(word):]
        # Every text ends with the end, which also stands before its first word.
        return finish(block, starts, np.append(own[-1], own[:-1]), own, both)

    answers = blocks.groupBy("block").applyInArrow(ask, "block int, part int, n long, keys binary").groupBy("part").cogroup(
        table.select("part", "n", "keys", "kept", "deleted").groupBy("part")).applyInArrow(answer, "block int, part int, n long, counts binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(tell, schema)


def _bucket(n: np.ndarray) -> np.ndarray:
    return np.log2(n + 1.0).astype(int)


def mixture(estimates: np.ndarray, times: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """Weight of each estimate in each bucket, by expectation-maximisation on held-out events.

    An event occurred ``times`` times and had these probabilities, one row for each estimate.
    Buckets without events take the weights of the next smaller one with events."""
    kinds = len(estimates)
    weights = np.full((kinds, BUCKETS), 1 / kinds)
    total = np.bincount(bucket, times, BUCKETS)
    for _ in range(50):
        share = weights[:, bucket] * estimates
        share *= times / np.maximum(share.sum(0), 1e-300)
        weights = np.where(total > 0, [np.bincount(bucket, s, BUCKETS) for s in share] / np.maximum(total, 1), weights)
    # No weight is nothing, so that no word is impossible.
    weights = np.maximum(weights, 1e-6)
    seen = np.maximum.accumulate(np.where(total > 0, np.arange(BUCKETS), 0))
    return (weights / weights.sum(0))[:, seen]


def fit(texts: DataFrame, table: DataFrame, parts: int) -> Model:
    """Learn the weights from the deleted ``texts(doc, print, text)`` and a stored ``count`` table."""
    sums = table.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_kept", "n_deleted", "words")]).first()
    kept, deleted, distinct = sums

    def events(block: pa.Table, starts: np.ndarray, before: np.ndarray, own: np.ndarray, both: np.ndarray) -> pa.Table:
        # Estimates in quarters of powers of two: few different events, whatever the number of words.
        pair = np.where(both > 0, np.round(4 * np.log2(np.maximum(both, 1) / np.maximum(before, 1))), 1)
        word = np.where(own > 0, np.round(4 * np.log2(np.maximum(own, 1) / max(kept, 1))), 1)
        rows, times = np.unique(np.stack([_bucket(before), pair, word]).astype(np.int64), axis=1, return_counts=True)
        return pa.table([*rows, times], names=["bucket", "pair", "word", "times"])

    found = _asked(texts, table, parts, True, events, "bucket long, pair long, word long, times long").groupBy(
        "bucket", "pair", "word").agg(F.sum("times").alias("times")).toPandas()
    pair, word = (np.where(found[c] > 0, 0, 2.0 ** (found[c] / 4)) for c in ("pair", "word"))
    weights = mixture(np.stack([pair, word, np.full(len(found), 1 / (distinct + 1))]), found["times"].to_numpy(float), found["bucket"].to_numpy(int))
    return Model(kept + deleted, distinct, parts, weights)


def _keyed(docs: DataFrame, id_col: Column, text_col: str) -> DataFrame:
    body = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(id_col.alias("doc"), F.xxhash64(body).alias("print"), body.alias("text"))


def score(docs: DataFrame, model: Model, table: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, print, n_tokens, n_known, base_score, score``, in log10.

    ``base_score`` is the add-one unigram score, ``score`` the model's. A null text is empty
    and has only its end. Rows with the same id and text are one document.
    """
    def sums(block: pa.Table, starts: np.ndarray, before: np.ndarray, own: np.ndarray, both: np.ndarray) -> pa.Table:
        pair, word, equal = model.weights[:, _bucket(before)]
        chance = pair * both / np.maximum(before, 1) + word * own / max(model.total, 1) + equal / (model.distinct + 1)
        base = np.log10((own + 1) / (model.total + model.distinct + 1))
        n = np.diff(np.append(starts, len(own)))
        once = {k: i for i, k in enumerate(zip(block["doc"].to_pylist(), block["print"].to_pylist()))}
        columns = [n, *(np.add.reduceat(x, starts) for x in ((own > 0).astype(np.int64), base, np.log10(chance)))]
        return pa.table([block["doc"], block["print"], *columns],
                        names=["doc", "print", "n_tokens", "n_known", "base_score", "score"]).take(list(once.values()))

    kind = docs.schema[id_col].dataType.simpleString()
    found = _asked(_keyed(docs, F.col(id_col), text_col), table, model.parts, False, sums,
                   f"doc {kind}, print long, n_tokens long, n_known long, base_score double, score double")
    return found.withColumnRenamed("doc", id_col)


def train(docs: DataFrame, text_col: str = "text", deleted_share: int = 10) -> tuple[Model, DataFrame]:
    """Count all of ``docs`` and fit the model; one text in ``deleted_share`` is deleted for the weights."""
    # Copies of a text are deleted or kept together; the rest of the row spreads them over the blocks.
    texts = _keyed(docs, F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind]), text_col)
    deleted = F.pmod("print", F.lit(deleted_share)) == 0
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(size // PART_BYTES) + 1, docs.sparkSession.sparkContext.defaultParallelism)
    table = saved(count(texts.select("text", deleted.alias("deleted")), parts), "counts")
    return fit(texts.where(deleted), table, parts), table
