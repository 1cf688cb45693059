"""Corpus operators on small made-up documents: brute force, exact round trips, accuracy."""

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from vitrina.llm import (
    block_naming, chunk_bpe, decontaminate, interpolated_lm, language_id, license_scan, quality_rank,
    repeat_removal, toxicity_grammar,
)

SCHEMA = "doc_id long, text string, lang string, id string, at int"
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up():
    """Invented texts: copies, near copies, shared passages, nulls, blanks, a very long one."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéñ", k=draw.randint(2, 6))) for _ in range(400)]

    def words(n):
        return draw.choices(vocabulary, k=n)

    base, passage = words(200), words(60)
    texts = [" ".join(base), " ".join(base)]
    for _ in range(12):
        near = list(base)
        for k in draw.sample(range(200), draw.randint(1, 6)):
            near[k] = draw.choice(vocabulary)
        texts.append(" ".join(near))
    for _ in range(6):
        texts.append(" ".join(words(40) + passage + words(30)))
    texts += [None, "", "   \n", "One", "one", "Two words.", "two WORDS.", "ß É x\x1cy", " ".join(words(9000)), " ".join(base)]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns whose names could clash with an operator's own; one row is repeated.
    return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in [*rows, rows[0]]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    got = {r["doc_id"]: r for r in df.collect()}
    return got


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_block_naming_groups_equal_texts(docs, rows, empty):
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    got = by_id(block_naming.duplicate_groups(docs, block_bytes=64))
    assert len(got) == len(rows)
    for i, t in rows:
        own = groups[t or ""]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(own), len(own), i == max(own))
        assert got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    left = block_naming.drop_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert block_naming.duplicate_groups(empty).count() == 0


def test_repeats_equal_brute_force(docs, rows, empty):
    first = {}
    for i, t in rows:
        w = plain_words(t)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    got = by_id(repeat_removal.remove_repeats(docs))
    for i, t in rows:
        w = plain_words(t)
        gone = set()
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        left = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert sum(r.n_removed for r in got.values()) > 0
    assert repeat_removal.remove_repeats(empty).count() == 0


def test_decontamination_equals_brute_force(spark, docs, rows, empty):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(TO_LOWER))

    source = words(rows[14][1])
    items = {"b": " ".join(source[45:75]), "a": " ".join(source[50:64]), "short": "two words", "none": "!?", "null": None}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = by_id(decontaminate.contamination(docs, benchmark))
    for i, t in rows:
        w, hit, found = words(t), set(), set()
        for name, text in items.items():
            v = words(text)
            size = min(13, len(v))
            windows = {tuple(v[k:k + size]) for k in range(len(v) - size + 1)} if v else set()
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(name)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert any(r.contaminated for r in got.values())
    assert decontaminate.contamination(empty, benchmark).count() == 0
    assert not any(r.n_hit for r in decontaminate.contamination(docs, benchmark.limit(0)).collect())


def test_items_without_id_contaminate(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, f"before {passage} after"), (2, "clean")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, passage), (None, None), ("a", "w3 w4")], "item_id string, text string")
    got = by_id(decontaminate.contamination(docs, benchmark))
    assert (got[1].n_hit, got[1]["items"], got[1].contaminated) == (20, ["a"], True)
    assert not got[2].contaminated
    got = by_id(decontaminate.contamination(docs, benchmark.where("item_id is null")))
    assert (got[1].n_hit, got[1]["items"], got[1].contaminated) == (20, [], True)


def test_bpe_equals_whole_text_encoding(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    whole.no_padding()
    whole.no_truncation()
    got = by_id(docs.select("doc_id", chunk_bpe.encode(F.col("text"), path, spacing=4).alias("t")).select("doc_id", "t.*"))
    for i, t in rows:
        ids = whole.encode(t or "", add_special_tokens=False).ids
        assert (got[i].n_tokens, got[i].ids) == (len(ids), " ".join(map(str, ids)))
        assert got[i].decoded == whole.decode(ids, skip_special_tokens=False)


@pytest.fixture
def word_coder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return chunk_bpe.ChunkCoder(f.read(), spacing=4)


@pytest.mark.parametrize("remembered", [40, 300_000])
def test_bpe_of_odd_words_whatever_is_remembered(word_coder, monkeypatch, remembered):
    monkeypatch.setattr(chunk_bpe, "PIECES", remembered)
    draw = random.Random(3)
    # Invented words: stops, contractions, letters that lower-casing or composing turns into marks.
    words = ["Word", "word.", "İ.", "\u0958.", "\u0958", "don't", "'s.", "e\u0301,", "é,", "ab12.", "...", ".,", "漢字。", "漢字.", "x\x1cy", "a\u00a0b.",
             "<|endoftext|>", "<|endoftext|>.", "ﬁn!", "naïve?!", "x\u0301", "\u0301", "привет", "ß:", "“q”.", "it's,"]
    texts = [draw.choice(" \n\t").join(draw.choices(words, k=60)) for _ in range(40)] + [None, "", " "]
    for some in (texts[:20], texts[20:], texts):
        for text, (n, ids, decoded) in zip(some, word_coder.encode(some), strict=True):
            whole = word_coder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert (n, ids) == (len(whole), " ".join(map(str, whole)))
            assert decoded == word_coder.tokenizer.decode(whole, skip_special_tokens=False)


def test_bpe_asks_for_new_words_together_and_remembers_them_briefly(word_coder):
    draw, calls = random.Random(4), []

    class Counted:
        def __getattr__(self, name, of=word_coder.tokenizer):
            calls.append(name)
            return getattr(of, name)

    word_coder.tokenizer = Counted()
    texts = [" ".join("".join(draw.choices("abcdefgh", k=8)) for _ in range(200)) for _ in range(100)]  # invented words
    tracemalloc.start()
    word_coder.encode(texts)
    word_coder.chunks.clear()
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(calls) <= 4
    assert held < 250 * 20_000


def test_bpe_encodes_parts_with_a_torn_joint_as_one(word_coder):
    parts = [b"one two", b" three", b" four"]
    word_coder.encode([p.decode() for p in parts])
    word_coder.chunks = {p: b"" for p in parts}
    ids = word_coder.tokenizer.encode("one two three", add_special_tokens=False).ids
    assert np.frombuffer(b"".join(word_coder._repaired(parts, [True, False])), np.int32).tolist() == ids


def test_language_model_counts_and_gain(docs, rows, empty):
    model, table = interpolated_lm.train(docs.dropDuplicates(["doc_id"]))
    tokens = {i: [*plain_words((t or "").translate(TO_LOWER)), ""] for i, t in rows}
    counts = collections.Counter(w for ws in tokens.values() for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    got = by_id(interpolated_lm.score(docs, model, table))
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known) == (len(ws), len(ws))
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0
    nothing, table = interpolated_lm.train(empty)
    assert all(r.n_known == 0 for r in interpolated_lm.score(docs, nothing, table).collect())


def test_language_model_scores_every_word_after_the_one_before(docs, rows):
    model, table = interpolated_lm.train(docs.where("doc_id < 20").dropDuplicates(["doc_id"]))
    tokens = {i: [*plain_words((t or "").translate(TO_LOWER)), ""] for i, t in rows}
    single = collections.Counter(w for i, ws in tokens.items() if i < 20 for w in ws)
    double = collections.Counter(p for i, ws in tokens.items() if i < 20 for p in zip(["", *ws], ws))
    got = by_id(interpolated_lm.score(docs, model, table))
    for i, ws in tokens.items():
        score = 0
        for before, w in zip(["", *ws], ws):
            pair, word, equal = model.weights[:, int(math.log2(single[before] + 1))]
            follows = double[before, w] / max(single[before], 1)
            score += math.log10(pair * follows + word * single[w] / model.total + equal / (len(single) + 1))
        assert math.isclose(got[i].score, score, rel_tol=1e-9)


def test_language_model_weights_fit_held_out_events():
    estimates = np.array([[0.5, 0.0, 0.5], [0.1, 0.1, 0.1]])
    weights = interpolated_lm.mixture(estimates, np.array([30.0, 10.0, 0.0]), np.array([3, 3, 5]))
    # The likelihood 30 log(0.1 + 0.4 w) + 10 log(0.1 - 0.1 w) is greatest at w = 0.6875.
    assert np.allclose(weights[:, 3], [0.6875, 0.3125], atol=1e-3)
    assert np.allclose(weights[:, 9], weights[:, 3])


def test_licences_are_found_and_inherited(spark):
    # Invented files; the notices are those in common use.
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        ("a/b/x.py", "nothing here"), ("a/y.py", "Code. Licensed under CC BY-NC 4.0. More"), ("z.py", None), (None, "MIT License"),
    ], "path string, text string")
    got = {r.path: (r.licence, r.origin) for r in license_scan.scan(files).collect()}
    assert got == {"LICENSE": ("MIT", "own"), "a/LICENSE.txt": ("Apache-2.0", "own"), "a/b/x.py": ("Apache-2.0", "inherited"),
                   "a/y.py": ("CC-BY-NC-4.0", "own"), "z.py": ("MIT", "inherited")}


def test_real_licence_texts_and_headers_are_told(spark):
    folder = os.path.join(os.path.dirname(license_scan.__file__), "licences")
    texts = {name: open(os.path.join(folder, f"{name}.txt"), encoding="utf-8").read() for name in license_scan.TEXTS}
    gnu = """/*
 * Copyright (C) 2020 Some Author
 *
 * This program is free software{} you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation{} either version {} of the License, or
 * (at your option) any later version.
 */
int main() {{ return 0; }}"""
    bsd = texts["BSD-3-Clause"]
    cases = [(name, text) for name, text in texts.items()] + [
        ("MIT", texts["MIT"].split("\n\n")[0]), ("ISC", "Copyright (c) 2016, Some Author\n\n" + texts["ISC"].split("\n\n")[1]),
        ("GPL-3.0", gnu.format(":", "", ",", "3")), ("GPL-2.0", gnu.format(";", "", ";", "2")),
        ("LGPL-2.1", gnu.format(";", "Lesser ", ";", "2.1")), ("LGPL-3.0", gnu.format(":", "Lesser ", ",", "3")),
        ("AGPL-3.0", gnu.format(":", "Affero ", ",", "3")),
        ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991"), ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007"),
        ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007"),
        ("BSD-2-Clause", bsd[:bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE"):]),
        ("GPL-3.0", "  15. " + texts["GPL-3.0"][texts["GPL-3.0"].index("You may convey a work based on the Program"):][:900]),
        *[(name, f"// SPDX-License-Identifier: {line}\nimport os") for name, line in (
            ("MIT", "MIT"), ("Apache-2.0", "Apache-2.0"), ("GPL-2.0", "GPL-2.0-only"), ("LGPL-3.0", "LGPL-3.0-or-later"), ("BSD-2-Clause", "BSD-2-Clause"))],
        (None, "The software license of this program is described in another file of the project."),
    ]
    files = spark.createDataFrame([(f"{k}.txt", text) for k, (_, text) in enumerate(cases)], "path string, text string")
    got = {r.path: r.licence for r in license_scan.scan(files).collect()}
    assert [got[f"{k}.txt"] for k in range(len(cases))] == [name for name, _ in cases]


def test_classifiers_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    tree = language_id.fit(docs.where(~out))
    told = docs.where(out).select((language_id.identify(F.col("text"), tree)["lang"] == F.col("lang")).cast("int").alias("ok"))
    assert told.agg(F.avg("ok")).first()[0] > 0.95
    worth = quality_rank.fit(docs, labels.where(~out))
    toxic = toxicity_grammar.fit(docs, labels.where(~out))
    scored = docs.where(out).join(labels, "doc_id").select(
        ((quality_rank.score(F.col("text"), worth) >= 0.5) == (F.col("quality") == 1)).cast("int").alias("q"),
        ((toxicity_grammar.score(F.col("text"), toxic) >= 0.3) == (F.col("toxic") == 1)).cast("int").alias("t"))
    q, t = scored.agg(F.avg("q"), F.avg("t")).first()
    assert q > 0.95 and t > 0.9


def test_quality_ranking_weighs_every_pair(spark):
    # Made-up texts; good and bad ones overlap.
    texts = [("word " * (k % 7 + 1) + "Other, words. " * (k % 5) + "x" * (k % 11), int(k * 37 % 100 < 30 + 8 * (k % 5))) for k in range(120)]
    docs = spark.createDataFrame([(k, t, y) for k, (t, y) in enumerate(texts)], "doc_id long, text string, quality int")
    model = quality_rank.fit(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    x = np.array([quality_rank.text_features(t) for t, _ in texts])
    good = np.array([y for _, y in texts]) == 1
    assert np.allclose(model.mean, x.mean(0))
    z = np.clip((x - model.mean) / model.scale, -8, 8)
    diff = (z[good][:, None] - z[~good][None]).reshape(-1, z.shape[1])
    slope = diff.T @ (1 / (1 + np.exp(diff @ model.weights))) / len(diff) - 1e-3 * model.weights
    # The penalised loss of all pairs is at its lowest, to within the width of a step.
    assert np.abs(slope).max() < 1e-3
    assert (model.worth(x) < model.cut).sum() == pytest.approx((~good).sum(), abs=3)


def test_classifiers_take_odd_texts(docs, empty):
    tree = language_id.fit(empty)
    assert {r[0] for r in docs.select(language_id.identify(F.col("text"), tree)["lang"]).collect()} == {"und"}
    labels = empty.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    for model, module in ((quality_rank.fit(docs, labels), quality_rank), (toxicity_grammar.fit(docs, labels), toxicity_grammar)):
        scores = [r[0] for r in docs.select(module.score(F.col("text"), model)).collect()]
        assert all(0 <= s <= 1 for s in scores)


def test_language_sample_is_of_distinct_texts(spark, monkeypatch):
    # Made-up texts: one of each language has 500 copies.
    texts = [(f"{word} {k if k < 40 else 0}", lang) for lang, word in (("en", "the"), ("de", "der")) for k in range(540)]
    fitted = []
    monkeypatch.setattr(language_id, "fit_tree", lambda x, langs: fitted.append((x, langs)))
    for most in (10, 100):
        language_id.fit(spark.createDataFrame(texts, "text string, lang string"), fit_rows=most)
        x, langs = fitted.pop()
        assert collections.Counter(langs) == {"en": min(most, 40), "de": min(most, 40)}
        assert len({v.tobytes() for v in x}) == len(x)


def test_texts_without_known_languages_stay(docs, rows):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in language_id.keep_identified(unlabelled).collect()}
    assert kept == {i for i, t in rows if any(c.isalpha() for c in t or "")}


def test_clause_patterns():
    roles = toxicity_grammar.build({}).roles
    found = {s: toxicity_grammar.match_clause(s.split(), roles)[0] for s in (
        "what an idiot", "you are an idiot", "you are not an idiot", "he said you are an idiot", "we will hurt you")}
    assert list(found.values()) == ["bare insult", "insulted target", "denied insult", "reported insult", "threat"]
