"""Versions of terms equal a replay of the fold, and the snapshot as of any observation."""

import pytest
from pyspark.sql import functions as F

from tests.test_fold import frames, make_case, sequential
from vitrina.operators import fold as fo
from vitrina.operators.versions import term_versions
from vitrina.plans import history


def replayed(rows, state):
    """Versions by folding ever longer starts of the observations."""
    at = [fo.SNAPSHOT_COLUMNS.index(f) for f in ("categoria", *history.TERMS)]
    out, current = {}, {}
    for seq in [-1, *sorted({r["seq"] for r in rows})]:
        for doc in sequential([r for r in rows if r["seq"] <= seq], state)[0]:
            terms = tuple(doc[k] for k in at)
            if current.get(doc[:2]) != terms:
                current[doc[:2]] = terms
                out.setdefault(doc[:2], []).append((terms, seq))
    return {(*key, k + 1, *terms, seq, own[k + 1][1] if k + 1 < len(own) else None)
            for key, own in out.items() for k, (terms, seq) in enumerate(own)}


@pytest.mark.parametrize("seed,width", [(21, 1 << 20), (22, 37), (23, 400)])
def test_versions_equal_a_replay(spark, seed, width):
    rows, state = make_case(seed, 150, 6)
    got = term_versions(*frames(spark, rows, state), history.TERMS, width)
    assert {tuple(r)[:-1] for r in got.collect()} == replayed(rows, state)


def test_versions_at_a_seq_are_the_snapshot(spark):
    rows, state = make_case(24)
    offers, stored = frames(spark, rows, state)
    versions = term_versions(offers, stored, history.TERMS, 100).cache()
    for seq in (-1, 0, 777, 2000, 10**9):
        valid = versions.where((F.col("valid_from") <= seq) & (F.col("valid_to").isNull() | (F.col("valid_to") > seq)))
        columns = [*fo.KEY, "categoria", "precio", "promocion"]
        then = fo.fold(offers.where(F.col("seq") <= seq), stored)
        assert sorted(map(str, valid.select(*columns).collect())) == sorted(map(str, then.select(*columns).collect()))
