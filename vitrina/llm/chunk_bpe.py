"""BPE encoding and decoding with reuse of content-defined chunks.

A text is cut where a rolling hash of the last bytes before a space has a given remainder,
so equal passages are cut alike in every document, wherever they stand. A chunk seen before
is not encoded again. The tokens of neighbouring chunks are then joined: the words on both
sides of a cut are encoded together, and where that differs from the joined tokens the two
chunks are encoded again as one, until every joint agrees with the text as a whole.

Texts are taken by the megabyte: their new words, and the joints of all their cuts, go to the
tokenizer in one call each. What is remembered are packed token ids; numbers and texts are
made from them once for a whole document.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Spaces per cut, on average, and how many pieces and chunks a task remembers. Pieces are kept
# in two halves; when the newer is full, the older goes, but for those used since.
SPACING = 64
PIECES, CHUNKS = 300_000, 10_000
# Characters of text encoded at a time.
AT_ONCE = 1_000_000
STOPS = b".,;:!?"
_ROLL = 8
_POWERS = np.array([31**k for k in range(_ROLL)], np.uint64)

SCHEMA = "n_tokens long, ids string, decoded string"

Tokens = tuple[int, str, str]  # how many, their ids, their texts


def cuts(text: bytes, spacing: int) -> list[int]:
    """Places of the spaces at which ``text`` is cut: content-defined, so copies cut alike."""
    raw = np.frombuffer(text, np.uint8)
    at = np.flatnonzero(raw == 32)
    at = at[at >= _ROLL]
    h = np.zeros(len(at), np.uint64)
    for k in range(_ROLL):
        h += raw[at - 1 - k].astype(np.uint64) * _POWERS[k]
    return at[(h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(spacing) == 0].tolist()


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _lettered(word: bytes) -> bool:
    return word.isalpha() or word.decode("utf-8").isalpha()


class ChunkCoder:
    """Encodes texts with the tokenizer that the JSON text ``spec`` describes."""

    def __init__(self, spec: str, spacing: int = SPACING):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.spacing = spacing
        self.forget()
        # Words can be encoded alone when white space never shapes a token, and decoded alone
        # when decoding only joins tokens by spaces.
        probe = ["a", "b1", "é", "!?", "'s", "漢字", "7"]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.texts = np.full(max(vocabulary.values(), default=0) + 1, "", object)
        self.texts[list(vocabulary.values())] = list(vocabulary)
        self.numbers = np.array([str(i) for i in range(len(self.texts))], object)
        self.apart = self.tokenizer.decoder is None and all(
            self._ids(f"{a} {b}") == self._ids(a) + self._ids(b) == self._ids(f"{a}\n\t {b} ") for a in probe for b in probe)
        # Whether a mark ends the last token of every word, and stops are words of their own.
        mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.array([bool(mark) and t.endswith(mark) for t in self.texts], bool)
        stops = [STOPS.decode(), *STOPS.decode()]
        self.stops = bool(mark) and all(self._ids(a + s) == self._ids(a) + self._ids(s) for a in ("a", "Word") for s in stops)

    def forget(self) -> None:
        """Drop what was encoded so far: other jobs may use the worker next, and need its memory."""
        self.pieces: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _batch(self, texts: list[bytes]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast([t.decode("utf-8") for t in texts], add_special_tokens=False)
        return [_packed(e.ids) for e in coded]

    def _letters(self, words: list[bytes]) -> list[bytes]:
        """Packed tokens of words of letters, encoded as one text and parted where a token ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([b" ".join(words).decode("utf-8")], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):
            return self._batch(words)
        raw = ids.tobytes()
        return [raw[a:b] for a, b in pairwise([0, *(4 * ends).tolist()])]

    def _learn(self, words: set[bytes]) -> None:
        """Have all of ``words`` among the pieces."""
        new = words.difference(self.pieces)
        if len(self.pieces) + len(new) > PIECES // 2:
            self.older, self.pieces, new = self.pieces, {}, words
        new = self._recalled(new)
        # An ASCII word before a stop is the word and the stop; other letters may turn into marks that join the stop.
        stopped = {w: core for w in new if w[-1:] in STOPS and (core := w.rstrip(STOPS)).isalpha()} if self.stops else {}
        if stopped:
            parts = {*stopped.values(), *(w[len(core):] for w, core in stopped.items())}
            new = new.difference(stopped) | self._recalled(parts.difference(self.pieces))
        letters = [w for w in new if _lettered(w)] if self.stops else []
        rest = list(new.difference(letters))
        self.pieces.update(zip(letters, self._letters(letters)))
        self.pieces.update(zip(rest, self._batch(rest)))
        self.pieces.update((w, self.pieces[core] + self.pieces[w[len(core):]]) for w, core in stopped.items())

    def _recalled(self, words: set[bytes]) -> set[bytes]:
        """Take what the older half knows of ``words`` over to the newer; the rest is returned."""
        known = words.intersection(self.older)
        self.pieces.update((w, self.older[w]) for w in known)
        return words - known

    def _joined(self, words: list[bytes]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, words))

    def _told(self, packed: bytes) -> Tokens:
        ids = np.frombuffer(packed, np.int32)
        # Without a decoder, the text of tokens is their own texts joined by spaces.
        return len(ids), " ".join(self.numbers[ids].tolist()), " ".join(self.texts[ids].tolist())

    def _whole(self, text: str) -> Tokens:
        ids = self._ids(text)
        return len(ids), " ".join(map(str, ids)), self.tokenizer.decode(ids, skip_special_tokens=False)

    def encode(self, texts: list[str | None]) -> list[Tokens]:
        """Tokens of each text; what the texts need of the tokenizer is asked for together."""
        if not self.apart:
            return [self._whole(t) if t else (0, "", "") for t in texts]
        if len(self.chunks) > CHUNKS:
            self.chunks = {}
        raws = [(t or "").encode("utf-8", "replace") for t in texts]
        parts = [[raw[a:b] for a, b in pairwise([0, *cuts(raw, self.spacing), len(raw)])] for raw in raws]
        new = {p: p.split() for p in set(chain.from_iterable(parts)).difference(self.chunks)}
        # The words on both sides of each cut; the right part begins with the space.
        joints = [[a[a.rfind(b" ") + 1:] + b" ".join(b.split(b" ", 2)[:2]) for a, b in pairwise(p)] for p in parts]
        asked = {j: j.split() for j in set(chain.from_iterable(joints))}
        self._learn(set(chain(*new.values(), *asked.values())))
        self.chunks.update((p, self._joined(words)) for p, words in new.items())
        torn = {j for j, together in zip(asked, self._batch(list(asked))) if together != self._joined(asked[j])}
        return [self._told(b"".join(self._repaired(p, [j in torn for j in at]) if torn else map(self.chunks.__getitem__, p)))
                for p, at in zip(parts, joints)]

    def _repaired(self, parts: list[bytes], torn: list[bool]) -> list[bytes]:
        """Packed tokens of the parts; those with a torn joint between them are encoded as one."""
        runs = [[parts[0]]]
        for part, apart in zip(parts[1:], torn):
            if apart:
                runs[-1].append(part)
            else:
                runs.append([part])
        return [self.chunks[r[0]] if len(r) == 1 else _packed(self._ids(b"".join(r).decode("utf-8"))) for r in runs]


def _slices(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in runs of about ``AT_ONCE`` characters."""
    ends = np.cumsum([len(t or "") for t in texts]) // AT_ONCE
    for _, run in texts.groupby(ends):
        yield run.tolist()


_CODERS: dict[tuple[int, int], ChunkCoder] = {}


def encode(text: Column, tokenizer_path: str, spacing: int = SPACING) -> Column:
    """Struct ``(n_tokens, ids, decoded)``: token count, decimal ids joined by a space, and the
    text decoded from them. Equal to encoding each whole text without added special tokens;
    a null text is an empty one. The tokenizer file is read here and sent to the tasks."""
    with open(tokenizer_path, encoding="utf-8") as f:
        sent = SparkSession.getActiveSession().sparkContext.broadcast(f.read())

    @F.pandas_udf(SCHEMA)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # Spark runs a task per core; the tokenizer's own threads would only wait for one another.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = (hash(sent.value), spacing)
        if key not in _CODERS:  # the tokenizer is kept by the worker for its next tasks
            _CODERS.clear()
            _CODERS[key] = ChunkCoder(sent.value, spacing)
        coder = _CODERS[key]
        try:
            for texts in batches:
                for some in _slices(texts):
                    yield pd.DataFrame(coder.encode(some), columns=["n_tokens", "ids", "decoded"])
        finally:
            coder.forget()
    return run(text)

