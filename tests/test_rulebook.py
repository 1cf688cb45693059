"""Stored products under edited rules, keyword joins without a size limit, and mined keywords."""

import os
import random

from vitrina.operators import rules as ru


def test_a_hundred_thousand_rules_match_like_a_plain_search(spark):
    # Made-up names and keywords, some of one or two characters and one without any.
    draw = random.Random(3)
    word = lambda n: "".join(draw.choices("abcdefñ ", k=n))
    names = [word(draw.randint(0, 40)) for _ in range(60)] + ["", None]
    rules = [(k, word(draw.randint(3, 12)), f"l{k % 7}") for k in range(100_000)]
    rules += [(100_000, "ñ", "short"), (100_001, "ab", "two"), (100_002, None, "rest")]
    got = ru.first_match_by_join(
        spark.createDataFrame(list(enumerate(names)), "id long, name string"), "name", "id",
        spark.createDataFrame(rules, "rank int, keyword string, label string"))
    want = {i: next(label for _, kw, label in rules if not kw or kw in (name or "")) for i, name in enumerate(names)}
    assert {r["id"]: r["label"] for r in got.collect()} == want
    assert len(set(want.values())) > 3
