"""Byte-wise removal of repeats against a brute-force model, and the merge of sorted runs."""

import hashlib
import random

import numpy as np
import pytest

from vitrina.llm import suffix_merge


def texts():
    """Invented texts: copies, shared passages at odd places, low periods, odd bytes, nulls."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abñ漢 \0é", k=draw.randint(1, 5))) for _ in range(60)]

    def words(n):
        return " ".join(draw.choices(vocabulary, k=n))

    passage, line = words(40), "=" * 70 + "\n"
    out = [words(80), None, "", passage[:49], passage[3:60], passage + words(10), words(7) + passage + words(7), words(3) + passage]
    out += [out[0], out[0][5:90] + words(4) + out[0][60:200], line + words(9) + line * 3, "x" + line, words(2000), line * 40]
    for _ in range(20):
        a = draw.randrange(0, 150)
        out.append(words(draw.randint(0, 6)) + out[0][a:a + draw.randint(40, 70)] + words(draw.randint(0, 6)))
    return [*enumerate(out), (5, out[0]), (2, out[0]), (None, out[6]), (None, out[12]), (0, out[0])]


def removed(rows, length):
    """Removed places and the rest of each text, string by string."""
    first = {}
    order = [float("inf") if i is None else i for i, _ in rows]
    raw = [(t or "").encode() for _, t in rows]
    for i, b in zip(order, raw):
        for k in range(len(b) - length + 1):
            first[b[k:k + length]] = min(i, first.get(b[k:k + length], i))
    out = []
    for (i, _), o, b in zip(rows, order, raw):
        gone = np.zeros(len(b) + 2, int)
        for k in range(len(b) - length + 1):
            if first[b[k:k + length]] < o:
                gone[k + 1:k + length + 1] = 1
        left = bytes(x for x, g in zip(b, gone[1:]) if not g)
        out.append((i, len(b), tuple(np.flatnonzero(np.diff(gone)).tolist()), hashlib.sha256(left).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("length,crowd,tasks", [(50, suffix_merge.CROWD, 3), (50, 3, 9), (21, 5, 9)])
def test_removal_equals_brute_force(spark, monkeypatch, length, crowd, tasks):
    monkeypatch.setattr(suffix_merge, "MEET_BYTES", 5000)
    monkeypatch.setattr(suffix_merge, "MERGE_BYTES", 3000)
    rows = texts()
    # Columns named like the operator's own.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, spans string, part int").repartition(tasks)
    got = suffix_merge.remove_repeats(docs, length=length, crowd=crowd).collect()
    assert sorted([(r.doc_id, r.n_bytes, tuple(r.removed), r.kept_sha256) for r in got], key=str) == removed(rows, length)
    for r in got:
        if r.kept is not None:
            assert hashlib.sha256(r.kept).hexdigest() == r.kept_sha256


def test_texts_are_cut_alike_at_every_slice(monkeypatch):
    data = np.frombuffer(" ".join(t or "" for _, t in texts()).encode(), np.uint8)
    ends = np.array([500, 500, 3000, len(data)])
    whole = [np.concatenate(x).tolist() for x in zip(*suffix_merge.anchors(data, ends, 50))]
    monkeypatch.setattr(suffix_merge, "SLICE", 97)
    assert whole == [np.concatenate(x).tolist() for x in zip(*suffix_merge.anchors(data, ends, 50))]


def test_merge_of_runs_is_a_sort():
    draw = random.Random(1)
    for n in (1, 2, 3, 7, 16):
        runs = [sorted({bytes(draw.choices(b"ab", k=6)) for _ in range(draw.randint(1, 40))}) for _ in range(n)]
        coded = []
        for run in runs:
            rows = np.frombuffer(b"".join(run), np.uint8).reshape(-1, 6)
            lead = suffix_merge.common(rows)
            coded.append((lead, rows[np.arange(6) >= lead[:, None]].tobytes()))
        strings, lead, source = suffix_merge.merge(coded, 6)
        assert [bytes(s) for s in strings] == sorted(x for run in runs for x in run)
        assert lead.tolist() == suffix_merge.common(strings).tolist()
        assert np.bincount(source, minlength=n).tolist() == [len(run) for run in runs]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_merge.remove_repeats(docs).count() == 0
