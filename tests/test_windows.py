"""Block-wise ordered windows equal plain per-key computations, hot keys included."""

import datetime
import random
import re

import pytest

from vitrina.operators.windows import prefix_value, trailing_value

T0 = datetime.datetime(2025, 8, 1)


def rows(seed, n=600):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(15)}"
        seq = i * 3
        ts = T0 + datetime.timedelta(seconds=rnd.randrange(0, 20 * 86400), microseconds=rnd.randrange(10**6))
        r = (k, seq, ts, rnd.randrange(1, 50))
        out.append(r)
        if rnd.random() < 0.05:
            out.append(r)
    return out


@pytest.mark.parametrize("how", ["last", "max", "min"])
def test_prefix_value(spark, how):
    data = rows(3)
    df = spark.createDataFrame(data, "k string, seq long, ts timestamp_ntz, v long")
    got = {(r["k"], r["seq"]): r["p"] for r in prefix_value(df, ["k"], "seq", "v", "p", how, width=20).collect()}
    exp = {}
    by = {}
    for k, seq, ts, v in sorted(set(data), key=lambda r: r[1]):
        prev = by.get(k, [])
        if prev:
            exp[(k, seq)] = prev[-1] if how == "last" else (max(prev) if how == "max" else min(prev))
        else:
            exp[(k, seq)] = None
        by.setdefault(k, []).append(v)
    assert len(got) == len(exp)
    assert got == exp


@pytest.mark.parametrize("whole_seconds", [True, False])
@pytest.mark.parametrize("how", ["min", "max"])
def test_trailing_value(spark, how, whole_seconds):
    data = rows(4)
    df = spark.createDataFrame(data, "k string, seq long, ts timestamp_ntz, v long")
    horizon = 2 * 86400
    res = trailing_value(df, ["k"], "ts", "v", "p", horizon, how, block_seconds=3600,
                         whole_seconds=whole_seconds).collect()

    def t(x):
        us = (x - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1)
        return us // 10**6 if whole_seconds else us

    span = horizon if whole_seconds else horizon * 10**6
    exp = []
    for k, seq, ts, v in data:
        frame = [w for (k2, s2, ts2, w) in data if k2 == k and t(ts) - span <= t(ts2) < t(ts)]
        exp.append((k, seq, (min(frame) if how == "min" else max(frame)) if frame else None))
    got = sorted((r["k"], r["seq"], r["p"]) for r in res)
    assert got == sorted(exp)


def test_trailing_value_runs_only_growing_frames(spark, capsys):
    """A frame with a moving start, or one open to the end, costs the square of a hot block."""
    df = spark.createDataFrame(rows(5, 20), "k string, seq long, ts timestamp_ntz, v long")
    trailing_value(df, ["k"], "ts", "v", "p", 7 * 86400).explain("formatted")
    frames = re.findall(r"specifiedwindowframe\((.*?)\)", capsys.readouterr().out)
    assert frames and all("unboundedpreceding" in f for f in frames)


@pytest.mark.parametrize("horizon", [3600, 7200, 10800])
def test_trailing_value_over_few_blocks(spark, horizon):
    data = [("a", T0 + datetime.timedelta(minutes=7 * i), (i * 7) % 11) for i in range(80)]
    df = spark.createDataFrame(data, "k string, ts timestamp_ntz, v long")
    got = {r["ts"]: r["p"] for r in trailing_value(df, ["k"], "ts", "v", "p", horizon, block_seconds=3600).collect()}
    span = datetime.timedelta(seconds=horizon)
    assert got == {t: min((v for _, u, v in data if t - span <= u < t), default=None) for _, t, _ in data}
