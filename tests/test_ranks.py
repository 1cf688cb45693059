"""Exact medians against sorting, also of a group that holds most rows."""

import random

from vitrina.operators.ranks import lower_median


def test_lower_median_equals_sorting(spark):
    draw = random.Random(9)
    groups = {"hot": [draw.gauss(0, 1) for _ in range(30_000)], "same": [1.5] * 500, "two": [2.0, 1.0], "one": [7.0], "none": [None]}
    groups |= {f"g{n}": [float(draw.randint(0, 5)) for _ in range(n)] for n in range(3, 12)}
    rows = [(k, v) for k, values in groups.items() for v in values + [None]]
    got = {r.k: r.m for r in lower_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "m").collect()}
    assert got == {k: sorted(v)[(len(v) + 1) // 2 - 1] for k, v in groups.items() if v != [None]}
