"""Removal of byte strings that an earlier document already has, by merging sorted suffixes.

Only suffixes that start at anchors are sorted: places where the hash of the next bytes is the
smallest in some string of ``length`` bytes. Equal strings have equal anchors, so every repeat
holds one. Texts first exchange packed fingerprints of their anchors, and those that only one
text has are dropped.

A suffix is cut to the bytes that strings around its anchor can reach; those before the anchor
follow those after it. Each task sorts its suffixes into runs, in which equal suffixes are one
entry, and sends them front-coded: each entry as the length of the prefix it shares with the
one before, and the rest. Runs are merged by a loser tree that uses these lengths and never
compares a known prefix again. In the merged order, strings around an anchor are equal where
both of their parts are, and the document with the smallest id keeps them.

An anchor of very many texts would fill one task. Its suffixes are sent as the separate strings
around it, which are dealt out by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.corpus import attach, saved
from vitrina.llm.rolling import mix, smallest

LENGTH = 50
# Bytes of text whose anchors meet in one part, and whose suffixes do; bytes hashed at once;
# anchors and suffixes in a run; texts from which on an anchor's strings are dealt out separately.
MEET_BYTES, MERGE_BYTES, SLICE, ANCHORS, SUFFIXES, CROWD = 32 << 20, 16 << 20, 1 << 20, 1 << 19, 1 << 18, 1 << 18
# Bytes of an anchor's hash.
HASH = 6
_LAST = (1 << 63) - 1
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = 0x9E3779B97F4A7C15


def hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash, never 0, of each run of ``width`` bytes; built from runs of doubling width."""
    part, size, step = _BYTES[data], 1, _STEP
    out, have = np.zeros(len(data), np.uint64), 0
    while have < width:
        if width & size:
            n = len(data) - have - size + 1
            out, have = out[:n] * np.uint64(step) + part[have:have + n], have + size
        part = part[:-size] * np.uint64(step) + part[size:]
        step, size = step * step % (1 << 64), size * 2
    return mix(out) >> np.uint64(64 - 8 * HASH) | np.uint64(1)


def packed(h: np.ndarray) -> bytes:
    return np.ascontiguousarray(h.view(np.uint8).reshape(-1, 8)[:, :HASH]).tobytes()


def unpacked(h: bytes) -> np.ndarray:
    out = np.zeros((len(h) // HASH, 8), np.uint8)
    out[:, :HASH] = np.frombuffer(h, np.uint8).reshape(-1, HASH)
    return out.view(np.uint64).ravel()


def text_bytes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a batch as one array of bytes, and where each ends in it."""
    texts = batch.column("text").cast(pa.large_binary())
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[places[0]:places[-1]], places[1:] - places[0]


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, place and text number of each anchor, slice by slice."""
    seed, reach = length - length // 2, length // 2
    for at in range(0, len(data), SLICE):
        start = max(0, at - reach)  # strings that start before the slice can have their anchor in it
        piece = data[start:at + SLICE + length]
        if len(piece) < length:
            continue
        h = hashes(piece, seed)
        starts = np.arange(start, start + len(piece) - length + 1)
        inside = ends[np.searchsorted(ends, starts, "right")] - starts >= length
        least = np.where(inside, smallest(h, reach + 1), np.uint64(0))
        edge = np.zeros(reach, np.uint64)
        found = np.flatnonzero(~smallest(~np.concatenate([edge, least, edge]), reach + 1) == h) + start
        found = found[(found >= at) & (found < at + SLICE)]
        yield h[found - start], found, np.searchsorted(ends, found, "right")


def _groups(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Value, start and end of each run of equal values."""
    at = np.flatnonzero(np.diff(values, prepend=-1))
    yield from zip(values[at].tolist(), at.tolist(), [*at[1:].tolist(), len(values)])


def _by_text(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Id, print and packed values of each text; ``keys`` holds the first two for each value."""
    if len(keys):
        order = np.lexsort((keys[:, 1], keys[:, 0]))
        keys, values = keys[order], values[order]
        at = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        for a, b in zip(at.tolist(), [*at[1:].tolist(), len(keys)]):
            yield int(keys[a, 0]), int(keys[a, 1]), values[a:b].tobytes()


def _packed(part: np.ndarray, key: np.ndarray, h: np.ndarray) -> Iterator[tuple]:
    """Part, the rows in it, and packed: its texts, how many hashes each has, and those."""
    order = np.lexsort((key[:, 1], key[:, 0], part))
    key, h, part = key[order], h[order], part[order].astype(np.int64)
    for p, a, b in _groups(part):
        at = np.flatnonzero(np.append(True, (key[a + 1:b] != key[a:b - 1]).any(axis=1)))
        yield p, order[a:b], key[a + at].tobytes(), np.diff(np.append(at, b - a)).astype(np.uint32).tobytes(), packed(h[a:b])


def _unpacked(rows: dict[str, list]) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of everything in packed rows."""
    sizes = np.frombuffer(b"".join(rows["sizes"]), np.uint32)
    return np.repeat(np.frombuffer(b"".join(rows["keys"]), np.int64).reshape(-1, 2), sizes, axis=0), unpacked(b"".join(rows["anchors"]))


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(k).to_numpy() for k in ("doc", "print")], 1)


_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


class Columns(dict):
    """Names and types of packed rows that tasks send one another."""

    def table(self, rows: list[tuple]) -> pa.Table:
        columns = zip(*rows) if rows else [[]] * len(self)
        return pa.table([pa.array(c, _ARROW[t]) for c, t in zip(columns, self.values())], names=list(self))

    def __str__(self) -> str:
        return ", ".join(f"{k} {t}" for k, t in self.items())


PRINTS = Columns(part="int", keys="binary", sizes="binary", anchors="binary", texts="binary")
SHARED = Columns(home="int", keys="binary", sizes="binary", anchors="binary")
OWN = Columns(doc="long", print="long", anchors="binary")
RUNS = Columns(part="int", doc="long", print="long", spans="binary", common="binary", rest="binary",
               docs="binary", owners="binary", prints="binary", places="binary")
SPANS = Columns(doc="long", print="long", spans="binary")


def fingerprints(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Packed anchors of the texts, by part of their hash. Of the texts in one run that have an
    anchor, one sends it with their number; for the others, which are known to share it, ``texts`` is null."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def run() -> list[pa.RecordBatch]:
        h, key = (np.concatenate(x) for x in zip(*held))
        held.clear()
        order = np.lexsort((key[:, 0], key[:, 1], h))
        h, key = h[order], key[order]
        new = np.append(True, (h[1:] != h[:-1]) | (key[1:, 1] != key[:-1, 1]))
        h, key = h[new], key[new]
        first = np.append(True, h[1:] != h[:-1])
        texts = np.diff(np.append(np.flatnonzero(first), len(h))).astype(np.uint32)
        rows = [(p, *x, texts[i].tobytes()) for p, i, *x in _packed(h[first] % np.uint64(parts), key[first], h[first])]
        # What is known to be shared needs no meeting, so it is dealt out by text.
        key, h = key[~first], h[~first]
        rows += [(p, *x, None) for p, _, *x in _packed(key[:, 1].view(np.uint64) % np.uint64(parts), key, h)]
        return PRINTS.table(rows).to_batches()

    size = 0
    for batch in batches:
        data, ends = text_bytes(batch)
        keys = _keys(batch)
        for h, _, text in anchors(data, ends, length):
            held.append((h, keys[text]))
            size += len(h)
            if size >= ANCHORS:
                yield from run()
                size = 0
    if size:
        yield from run()


def shared(part: pa.Table, crowd: int, parts: int) -> pa.Table:
    """The anchors in a part that several different texts have, packed by text; without a home,
    those of a crowd of texts."""
    rows = part.to_pydict()
    key, h = _unpacked(rows)
    texts = np.concatenate([np.zeros(len(x) // HASH, np.uint32) if n is None else np.frombuffer(n, np.uint32)
                            for x, n in zip(rows["anchors"], rows["texts"])])
    order = np.lexsort((key[:, 1], h))
    key, h, texts = key[order], h[order], texts[order]
    start = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
    size = np.diff(np.append(start, len(h)))
    several = (key[start, 1] != key[start + size - 1, 1]) | (np.maximum.reduceat(texts, start) > 1)
    crowded = h[start][np.add.reduceat(texts.astype(np.int64), start) >= crowd]
    pick = np.repeat(several, size) | (texts == 0)
    key, h = key[pick], h[pick]
    out = [(p, *x) for p, _, *x in _packed(key[:, 1].view(np.uint64) % np.uint64(parts), key, h)]
    return SHARED.table(out + [(None, b"", b"", packed(crowded))] * (len(crowded) > 0))


def own(home: pa.Table) -> pa.Table:
    """The shared anchors of each text."""
    key, h = _unpacked(home.to_pydict())
    return OWN.table([*_by_text(key, h)])


def suffixes(data: np.ndarray, ends: np.ndarray, at: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """For each place, the ``length`` bytes from it on, then those before it that strings around
    it can reach, nearest first, and last how many of both the text has."""
    reach = length // 2
    after = np.minimum(ends[text] - at, length)
    before = np.minimum(at - np.append(0, ends)[text], reach)
    out = np.zeros((len(at), length + reach + 4), np.uint8)
    places = at[:, None] + np.append(np.arange(length), -1 - np.arange(reach))
    out[:, :-4] = data[np.clip(places, 0, len(data) - 1)]
    out[:, :length][np.arange(length) >= after[:, None]] = 0
    out[:, length:-4][np.arange(reach) >= before[:, None]] = 0
    out[:, -4:] = np.stack([after, before], 1).astype(">u2").view(np.uint8)
    return out


def room(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes after and before its anchor each suffix has."""
    n = strings[:, -4:].copy().view(">u2").astype(np.int64)
    return n[:, 0], n[:, 1]


def common(strings: np.ndarray) -> np.ndarray:
    """Length of the prefix that each string shares with the one before; 0 for the first."""
    differ = strings[1:] != strings[:-1]
    return np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1]))


def sorted_runs(batches: Iterator[pa.RecordBatch], length: int, parts: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Front-coded sorted suffixes at shared anchors, by part, and the spans that repeat inside a run."""
    held: list[tuple[np.ndarray, ...]] = []

    def run() -> list[pa.RecordBatch]:
        string, part, key, at = (np.concatenate(x) for x in zip(*held))
        held.clear()
        width = string.shape[1]
        order = np.lexsort((key[:, 0], string.view(f"S{width}").ravel(), part))
        string, part, key, at = string[order], part[order], key[order], at[order]
        new = (common(string) < width) | (np.diff(part, prepend=-1) != 0)
        entry = np.cumsum(new) - 1
        # An equal suffix of a smaller document repeats every string around the anchor.
        later = key[:, 0] > key[new, 0][entry]
        after, before = room(string[later])
        rows = [(k % parts, d, k, s, *[None] * 6)
                for d, k, s in _by_text(key[later], np.stack([at[later] - before, at[later] + after], 1).astype(np.int32))]
        string, head, key, at, entry, own = string[new], part[new], key, at[~later], entry[~later], key[~later]
        for p, a, b in _groups(head):
            lead = common(string[a:b])
            i, j = np.searchsorted(entry, [a, b])
            rows.append((p, None, None, None, lead.astype(np.uint16).tobytes(),
                         pa.compress(string[a:b][np.arange(width) >= lead[:, None]].tobytes(), "zstd", asbytes=True), own[np.searchsorted(entry, np.arange(a, b)), 0].tobytes(),
                         np.bincount(entry[i:j] - a).astype(np.uint32).tobytes(), own[i:j, 1].tobytes(), at[i:j].astype(np.int32).tobytes()))
        return RUNS.table(rows).to_batches()

    size = 0
    for batch in batches:
        data, ends = text_bytes(batch)
        keys, starts = _keys(batch), np.append(0, ends)
        wanted = np.unique(np.frombuffer(b"".join(batch.column("anchors").to_pylist()), np.uint64))
        for h, at, text in anchors(data, ends, length):
            pick = np.isin(h, wanted)
            h, at, text = h[pick], at[pick], text[pick]
            many = np.isin(h, crowded)
            sent = [(suffixes(data, ends, at[~many], text[~many], length), h[~many], at[~many], text[~many])]
            if many.any():
                # Strings that hold the anchor, each as a suffix with nothing before it.
                one = np.unique((at[many][:, None] - np.arange(length // 2 + 1)).ravel())
                own = np.searchsorted(ends, one, "right")
                fits = (one >= 0) & (ends[own] - one >= length)
                one, own = one[fits], own[fits]
                string = suffixes(data, ends, one, own, length)
                string[:, length:-4], string[:, -2:] = 0, 0
                sent.append((string, hashes(string[:, :length].ravel(), length)[::length], one, own))
            for string, x, a, t in sent:
                held.append((string, (x % np.uint64(parts)).astype(np.int64), keys[t], a - starts[t]))
                size += len(a)
            if size >= SUFFIXES:
                yield from run()
                size = 0
    if size:
        yield from run()


def merge(runs: list[tuple[np.ndarray, bytes]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge front-coded runs: the strings in order, their common prefixes, and the run of each.

    A loser tree over the runs' next strings. Each string carries the length of the prefix it
    shares with the last one put out. The longer that is, the smaller the string, and bytes are
    compared only beyond equal lengths.
    """
    n = len(runs)
    leads, rests = [r[0].tolist() for r in runs], [r[1] for r in runs]
    at, used = [1] * n, [width] * n
    head, lead = [r[:width] for r in rests], [0] * n
    lost = [-1] * n
    out, leads_out, source = [], [], []

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's length is then with the winner."""
        x, y = lead[a], lead[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        s, t = head[a], head[b]
        if s == t:
            lead[b] = width
            return a, b
        while s[x] == t[x]:
            x += 1
        if s[x] > t[x]:
            a, b = b, a
        lead[b] = x
        return a, b

    best = [*[0] * n, *range(n)]
    for node in range(n - 1, 0, -1):
        best[node], lost[node] = play(best[2 * node], best[2 * node + 1])
    top = best[1] if n > 1 else 0
    while lead[top] >= 0:
        out.append(head[top])
        leads_out.append(lead[top])
        source.append(top)
        k = at[top]
        if k < len(leads[top]):
            c, u = leads[top][k], used[top]
            used[top] = u + width - c
            head[top], lead[top], at[top] = head[top][:c] + rests[top][u:u + width - c], c, k + 1
        else:
            lead[top] = -1
        node = (top + n) // 2
        while node:
            top, lost[node] = play(top, lost[node])
            node //= 2
    return np.frombuffer(b"".join(out), np.uint8).reshape(-1, width), np.array(leads_out), np.array(source)


def repeated(strings: np.ndarray, lead: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of the merged order, the least and greatest distance before its anchor at
    which a string starts that a smaller document has too; -1 where there is none."""
    n, reach = len(strings), length // 2
    after, before = room(strings)
    least, most = np.full(n, -1), np.full(n, -1)
    left = strings[:, length:length + reach]
    order = np.argsort(np.ascontiguousarray(left).view(f"S{reach}").ravel(), kind="stable")
    shared_left = common(left[order])
    for o in range(reach + 1):
        # Strings are equal where the o bytes before the anchor and the others after it are.
        side = np.empty(n, np.int64)
        side[order] = np.cumsum(shared_left < o)
        i = np.flatnonzero((after >= length - o) & (before >= o))
        same = (np.cumsum(lead < length - o) * (n + 1) + side)[i]
        by = np.argsort(same, kind="stable")
        start = np.append(True, np.diff(same[by]) != 0)[:len(i)]
        if len(i):
            low = np.minimum.reduceat(docs[i][by], np.flatnonzero(start))[np.cumsum(start) - 1]
            hit = i[by][low < docs[i][by]]
            most[hit] = o
            least[hit[least[hit] < 0]] = o
    return least, most


def merged_spans(part: pa.Table, length: int) -> pa.Table:
    """Spans of texts, packed, that repeat strings of smaller documents, by merging a part's runs."""
    told = part.filter(pc.is_valid(part["spans"])).select(list(SPANS))
    runs = part.filter(pc.is_null(part["spans"])).to_pydict()
    if not runs["rest"]:
        return told
    width, coded = length + length // 2 + 4, []
    for lead, rest in zip(runs["common"], runs.pop("rest")):
        lead = np.frombuffer(lead, np.uint16)
        coded.append((lead, pa.decompress(rest, int((width - lead.astype(np.int64)).sum()), "zstd", asbytes=True)))
    strings, lead, source = merge(coded, width)
    order = np.argsort(source, kind="stable")  # the merged entries, run by run
    ids, owners, prints, places = (np.frombuffer(b"".join(runs[k]), t) for k, t in (
        ("docs", np.int64), ("owners", np.uint32), ("prints", np.int64), ("places", np.int32)))
    docs = np.empty(len(source), np.int64)
    docs[order] = ids
    least, most = repeated(strings, lead, docs, length)
    of = np.repeat(order, owners)
    hit = least[of] >= 0
    of, at = of[hit], places[hit]
    found = np.stack([at - most[of], at - least[of] + length], 1).astype(np.int32)
    return pa.concat_tables([told, SPANS.table([*_by_text(np.stack([docs[of], prints[hit]], 1), found)])])


def cut(text: bytes, spans: list[bytes] | None, copy: bool | None) -> tuple[int, list[int], str, bytes | None]:
    """Bytes of the text, where removed runs start and end in turn, the digest of the rest, and the rest if less."""
    if copy:
        spans = [np.array([0, len(text)], np.int32).tobytes()]
    if spans is None or not len(spans):
        return len(text), [], hashlib.sha256(text).hexdigest(), None
    span = np.frombuffer(b"".join(spans), np.int32).reshape(-1, 2)
    step = np.bincount(span[:, 0], minlength=len(text) + 1) - np.bincount(span[:, 1], minlength=len(text) + 1)
    gone = np.cumsum(step[:-1]) > 0
    left = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return len(text), np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist(), hashlib.sha256(left).hexdigest(), left


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, crowd: int = CROWD
) -> DataFrame:
    """One row per document: ``id, n_bytes, removed, kept_sha256, kept``.

    A byte goes when it lies in a string of ``length`` bytes (2 to 1000) that also starts in a
    document with a smaller id; strings are judged on the input and never cross documents.
    ``removed`` holds where each removed run starts and ends, in turn. ``kept`` holds the other
    bytes where any went, and is null where the text stays as it is. Null texts are empty. Ids
    are whole numbers; null counts as the largest. Every row gives one, repeated rows too, and
    rows with the same id never repeat one another.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("doc"), F.xxhash64(body).alias("print"),
                        body.cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    meeting, merging = int(total // MEET_BYTES + 1), int(total // MERGE_BYTES + 1)
    met = saved(texts.mapInArrow(lambda rows: fingerprints(rows, length, meeting), str(PRINTS)).groupBy("part").applyInArrow(
        lambda part: shared(part, crowd, meeting), str(SHARED)), "anchors")
    # At most one anchor for each ``crowd`` texts that have it.
    crowded = unpacked(b"".join(r.anchors for r in met.where(F.col("home").isNull()).collect()))

    # A text that repeats another from end to end goes whole, and only its first document is searched.
    told = texts.select("doc", "print", F.xxhash64(F.lit(1), "text").alias("other"), (F.octet_length("text") >= length).alias("long"))
    first = told.groupBy("print", "other").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n"))
    first = saved(first.where("n > 1").drop("n"), "copied")
    copies = saved(told.where("long").join(first, ["print", "other"]).where("doc > first").select("doc", "print").distinct(), "copies")
    near = attach(met.where(F.col("home").isNotNull()).groupBy("home").applyInArrow(own, str(OWN)), copies, ["doc", "print"], "left_anti")
    spans = attach(texts, near, ["doc", "print"], "inner").mapInArrow(
        lambda rows: sorted_runs(rows, length, merging, crowded), str(RUNS)).groupBy("part").applyInArrow(
        lambda part: merged_spans(part, length), str(SPANS))
    spans = spans.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    spans = spans.groupBy("doc", "print").agg(F.collect_list("spans").alias("spans"), F.max("copy").alias("copy"))

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = pd.DataFrame([cut(t, s, c) for t, s, c in zip(b["text"], b["spans"], b["copy"].eq(True))], columns=["n_bytes", "removed", "kept_sha256", "kept"])
            yield pd.concat([b[["doc"]].reset_index(drop=True), rows], axis=1)

    left = attach(texts, spans, ["doc", "print"]).mapInPandas(
        rest, "doc long, n_bytes long, removed array<int>, kept_sha256 string, kept binary")
    return left.select(F.when(F.col("doc") < _LAST, F.col("doc")).alias(id_col), "n_bytes", "removed", "kept_sha256", "kept")
