"""Licences of files: notices found by TF-IDF cosine, and inheritance along directories.

Each sentence of a file is compared with licence notices as a sparse TF-IDF vector: titles,
standard headers, identifier lines and the sentences of whole licence texts. A file without a
notice of its own inherits the licence of the nearest directory above it that holds a licence
file with one. Everything is joins and column expressions.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.corpus import bind

LEAST = 0.75
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|copyright)([-._].*)?$"

# Licence identifiers and the sentences that name them in headers and licence files.
NAMED = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0 January 2004"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License version 3"),
    ("GPL-3.0", "GNU General Public License Version 3 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License v 2.0"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("ISC", "Licensed under the ISC License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("Apache-2.0", "Apache License Version 2.0"),
    ("GPL-3.0", "GNU General Public License version 3"),
    ("GPL-2.0", "GNU General Public License version 2"),
    ("GPL-2.0", "GNU General Public License Version 2 June 1991"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
                " License version 2 as published by the Free Software Foundation"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3 29 June 2007"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General"
                 " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
                 " any later version"),
    ("LGPL-2.1", "GNU Lesser General Public License version 2.1"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3 19 November 2007"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General"
                 " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
                 " any later version"),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,"
                 " specifically designed to ensure cooperation with the community in the case of network server software"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("ISC", "ISC License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Licences whose whole text lies in the folder licences. All that BSD-2-Clause says, BSD-3-Clause says too.
TEXTS = ["0BSD", "Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense"]
SHORTER, LONGER = "BSD-2-Clause", "BSD-3-Clause"
# Everyday words of the notices: no reason to look at a sentence closely.
EVERYDAY = set("""a about all also an and any are as at be been but by can do each for form free from general has have he if in into is it its
    may more most must no not of on one only or other our own person public shall she should so some source such terms than that the their
    them then there these they this those to under up use used was we were what when where which who will with within work would you
    your""".split())
# Sentences end at a stop, a line without words, or around an identifier line. The GNU headers go on after their semicolons.
_END = r"[.!?](?=\s|$)\s*|;(?=\s|$)(?![^a-z0-9]*(?:either|you can)\b)\s*|\n[\s#*/;%-]*\n"
_IDENTIFIER = "spdx-license-identifier:"
# Terms are runs of ASCII letters, digits and dots, without a final dot.
_TERM = r"[^a-z0-9.]+|\.+(?=[^a-z0-9]|$)"


def terms(sentence: str) -> set[str]:
    return {t for t in re.split(_TERM, sentence.lower()) if t}


def _quoted() -> list[tuple[str, str]]:
    """The sentences by which whole licence texts are told apart.

    Short ones and disclaimers are left out, as other licences have them too, and so is what two of the texts share."""
    found: dict[frozenset[str], dict[str, str]] = {}
    for name in TEXTS:
        text = resources.files("vitrina.llm").joinpath("licences", f"{name}.txt").read_text("utf-8")
        for s in re.split(_END, text.lower()):
            own = frozenset(terms(s))
            if len(own) >= 8 and not own & {"warranty", "warranties", "liable", "liability"}:
                found.setdefault(own, {})[SHORTER if name == LONGER and "endorse" not in own else name] = " ".join(s.split())
    return [next(iter(names.items())) for names in found.values() if len(names) == 1]


def _identifiers(names: list[str]) -> list[tuple[str, str]]:
    ends = {n: ["", "-only", "-or-later"] if "GPL" in n else [""] for n in names}
    return [(n, f"SPDX-License-Identifier: {n}{end}") for n in names for end in ends[n]]


def known_notices() -> list[tuple[str, str]]:
    """Licence identifiers and sentences that tell of them."""
    commons = [(f"CC-{k}-4.0", s) for k, name in CREATIVE_COMMONS.items() for s in (
        f"Licensed under CC {k} 4.0", f"{name} 4.0 International", f"Creative Commons {name} 4.0 International Public License",
        f"This work is licensed under a Creative Commons {name} 4.0 International License")]
    known = NAMED + [c for c in commons if c not in NAMED]
    return known + _identifiers(sorted({n for n, _ in known} | set(TEXTS))) + _quoted()


def weigh(notices: list[tuple[str, str]]) -> dict[str, float]:
    """Inverse document frequency of each term among the notices."""
    found = [terms(s) for _, s in notices]
    return {t: math.log((1 + len(found)) / (1 + sum(t in f for f in found))) + 0.1 for t in set().union(*found)}


def needed(notices: list[tuple[str, str]], idf: dict[str, float], least: float) -> list[str]:
    """Terms of which any sentence as close as ``least`` to a notice has at least one.

    A notice's other terms are together too light to reach that cosine. Everyday words
    are left out first: they occur in most sentences."""
    keep: set[str] = set()
    for _, s in notices:
        own = sorted(terms(s), key=lambda t: (t not in EVERYDAY, idf[t], t))
        whole, light = sum(idf[t] ** 2 for t in own), 0.0
        for t in own:
            light += idf[t] ** 2
            if math.sqrt(light / whole) >= least:
                keep.add(t)
    return sorted(keep)


def _lookup(idf: dict[str, float], width: int = 1024):
    """Column function from a term to its weight, or null. Spark searches a map entry by entry, so the terms are dealt to many."""
    maps: list[dict[str, float]] = [{} for _ in range(width)]
    for t, w in idf.items():
        maps[zlib.crc32(t.encode()) % width][t] = w
    table = F.from_json(F.lit(json.dumps(maps)), "array<map<string,double>>")

    def weight(term: Column) -> Column:
        return F.element_at(F.element_at(table, (F.crc32(term.cast("binary")) % width + 1).cast("int")), term)
    return weight


def scan(files: DataFrame, path_col: str = "path", text_col: str = "text",
         notices: list[tuple[str, str]] | None = None, least: float = LEAST) -> DataFrame:
    """One row per path: ``path, licence, cosine, origin, from_path``.

    ``origin`` is ``own`` for a notice in the file, ``inherited`` for one of the licence file in
    the nearest directory above (or the file's own), else null. Of several notices the closest
    counts, then the first by name; a text that has the third BSD clause is not the licence of
    two. Repeated paths are one file; null paths are left out and null texts hold no notice.
    """
    notices = known_notices() if notices is None else notices
    idf = weigh(notices)
    unknown = math.log(1 + len(notices)) + 0.1
    spark = files.sparkSession
    # A row per term of a notice: as small as the list of notices.
    rows = [(k, name, t, idf[t] ** 2 / math.sqrt(sum(idf[u] ** 2 for u in terms(s)))) for k, (name, s) in enumerate(notices) for t in terms(s)]
    known = spark.createDataFrame(rows, "notice int, licence string, term string, weight double")
    weight = _lookup(idf)
    anchors = needed(notices, idf, least)

    named = files.where(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path"), F.lower(text_col).alias("text"))
    apart = F.when(F.contains("text", F.lit(_IDENTIFIER)), F.regexp_replace("text", f"({_IDENTIFIER}[^\\n]*)", "\n\n$1\n\n")).otherwise(F.col("text"))
    sentences = named.select("path", F.explode(F.split(apart, _END)).alias("s")).select(
        "path", F.array_remove(F.array_distinct(F.split("s", _TERM)), "").alias("terms"))

    def length(ts, other: float):
        return F.sqrt(F.aggregate(ts, F.lit(0.0), lambda s, t: s + F.pow(F.coalesce(weight(t), F.lit(other)), F.lit(2))))

    near = sentences.where(F.exists("terms", lambda t: t.isin(anchors))).select(
        "path", "terms", bind(F.col("terms"), lambda ts: F.struct(length(ts, unknown).alias("all"), length(ts, 0.0).alias("known"))).alias("norm"))
    # No cosine exceeds the share of the sentence's length that terms of notices make up.
    near = near.where(F.col("norm.known") >= (least - 1e-9) * F.col("norm.all")).select("path", "terms", F.col("norm.all").alias("norm"))
    # Only terms of notices leave the row; a sentence's number keeps repeated ones apart.
    near = near.withColumn("s", F.monotonically_increasing_id()).select(
        "path", "norm", "s", F.explode(F.filter("terms", lambda t: weight(t).isNotNull())).alias("term"))
    close = near.join(F.broadcast(known), "term").withColumn(
        "part", F.col("weight") / F.col("norm"))
    cosines = close.groupBy("path", "s", "notice", "licence").agg(F.sum("part").alias("cosine")).where(F.col("cosine") >= least)
    # Rounded, so that equal sentences tie.
    best = F.min(F.struct((-F.round("cosine", 9)).alias("far"), "licence")).alias("best")
    told = cosines.groupBy("path", "s").agg(best).select("path", "best.licence", (-F.col("best.far")).alias("cosine"))
    longer = F.min(F.when(F.col("licence") == LONGER, F.struct((-F.col("cosine")).alias("far"), "licence"))).alias("longer")
    own = told.groupBy("path").agg(best, longer).select("path", F.when(
        F.col("best.licence") == SHORTER, F.coalesce("longer", "best")).otherwise(F.col("best")).alias("best")).select(
        "path", F.col("best.licence").alias("licence"), (-F.col("best.far")).alias("cosine"))

    def folder(path):
        return F.regexp_replace(path, r"/?[^/]*$", "")

    licences = own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)).groupBy(folder(F.col("path")).alias("above")).agg(
        F.min(F.struct("path", "licence", "cosine")).alias("given"))
    # Each directory is resolved once, however many files it holds.
    paths = named.select("path").distinct().withColumn("folder", folder(F.col("path")))
    parts = F.split("folder", "/")
    above = paths.select("folder").distinct().select("folder", F.explode(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))).alias("above"))
    given = above.join(licences, "above").groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given"))
    return paths.join(own, "path", "left").join(given, "folder", "left").select(
        "path", F.coalesce("licence", "given.licence").alias("licence"), F.coalesce("cosine", "given.cosine").alias("cosine"),
        F.when(F.col("licence").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited").alias("origin"),
        F.when(F.col("licence").isNull(), F.col("given.path")).alias("from_path"))
