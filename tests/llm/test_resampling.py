"""Importance resampling against a plain model of the whole draw."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from vitrina.llm import resampling


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def buckets(text):
    w = words(text)
    runs = w + [f"{a} {b}" for a, b in zip(w, w[1:])]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs, target):
    s = collections.Counter(b for _, t in docs for b in buckets(t))
    t = collections.Counter(b for x in target for b in buckets(x))
    total = s.total() + 10_000, t.total() + 10_000
    rows = []
    for i, text in docs:
        found = buckets(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * total[0] / ((s[b] + 1) * total[1]))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = [r for r, (_, text) in zip(rows, docs) if len(words(text)) >= 20]
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for k, r in enumerate(able[:25 * len(able) // 100]):
        r[4] = k + 1
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("margin", [resampling.MARGIN, 1e-9, 2.0])
def test_draw_equals_plain_model(spark, margin):
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abÑé7Z", k=draw.randint(1, 4))) for _ in range(90)]
    texts = [draw.choice([" ", ", ", "\x1c"]).join(draw.choices(vocabulary, k=draw.choice([3, 19, 20, 60]))) for _ in range(300)]
    docs = [*enumerate(texts), (7, texts[7]), (7, texts[7]), (None, texts[9]), (None, texts[9]), (400, None), (401, ""), (402, "word " * 9000)]
    target = [" ".join(draw.choices(vocabulary[:30], k=15)) for _ in range(20)] + [None]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, row int").repartition(4)
    scores = resampling.draw(df, spark.createDataFrame([(t,) for t in target], "text string"), margin=margin)
    got = resampling.ranked(scores).select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, got), key=str) == expected(docs, target)


def test_short_or_no_documents(spark):
    for rows in ([], [(1, "too few words")]):
        df = spark.createDataFrame(rows, "doc_id long, text string")
        got = resampling.ranked(resampling.draw(df, df)).collect()
        assert [(r.doc_id, r["rank"]) for r in got] == [(i, None) for i, _ in rows]
