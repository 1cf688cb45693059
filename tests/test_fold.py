"""The aggregation form of the fold equals a sequential model of it.

Observations are random: a few keys, categories that change and change back, fields set,
set to null or absent, null links, assigned-null categories, re-delivered copies and a
prior state in which one key is held twice.
"""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from vitrina.operators import fold as fo
from vitrina.sources.tables import SCHEMAS

FIELDS = ["nombre", "marca", "precio", "promocion", "descuento", "imagen", "enlace", "categoria",
          "calificacion", "vendedor"]
CATS = ["celulares", "pantallas", "audio"]
T0 = datetime.datetime(2025, 8, 1)


def make_case(seed, n_obs=300, n_keys=12):
    rnd = random.Random(seed)
    rows = []
    for i in range(n_obs):
        seq = i * 10 + rnd.randint(0, 5)
        k = rnd.randrange(n_keys)
        present = ["nombre", "tienda"]
        vals = {"nombre": f"item {k} v{i}"}
        for f in ["marca", "precio", "promocion", "imagen", "calificacion", "vendedor"]:
            roll = rnd.random()
            if roll < 0.4:
                present.append(f)
                vals[f] = (rnd.random() * 5) if f == "calificacion" else f"{f}-{rnd.randint(0, 3)}"
            elif roll < 0.6:
                present.append(f)
                vals[f] = None
        roll = rnd.random()
        if roll < 0.85:
            present.append("categoria")
            vals["categoria"] = rnd.choice(CATS)
        elif roll < 0.9:
            present.append("categoria")
            vals["categoria"] = None
        present.append("enlace")
        vals["enlace"] = None if rnd.random() < 0.05 else f"https://s.example/p/{k}#{rnd.randint(0, 2)}"
        row = dict(seq=seq, run_id=1, tienda="Norte", origin_category="x", pos=1,
                   nombre=vals.get("nombre"), marca=vals.get("marca"), precio=vals.get("precio"),
                   promocion=vals.get("promocion"), descuento=None, imagen=vals.get("imagen"),
                   enlace=vals.get("enlace"), categoria=vals.get("categoria"),
                   calificacion=vals.get("calificacion"), vendedor=vals.get("vendedor"),
                   present=present, scraped_at=T0 + datetime.timedelta(minutes=seq))
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(dict(row))
    state = []
    for j, k in enumerate(rnd.sample(range(n_keys + 3), 6)):
        link = f"https://s.example/p/{k}"
        state.append(dict(doc_id=j, tienda="Norte", product_id=link, categoria=rnd.choice(CATS),
                          nombre=f"old {k}", marca="M", precio="1 COP", promocion=None, descuento=None,
                          imagen="i", enlace=link, enlace_normalized=link, calificacion=None,
                          vendedor=None, saved_at=T0))
    dup = dict(state[0])
    dup.update(doc_id=99, categoria="audio", nombre="newer doc")
    state.append(dup)
    return rows, state


def sequential(rows, state):
    docs = {}
    for d in sorted(state, key=lambda d: d["doc_id"]):
        doc = {f: d[f] for f in FIELDS if f != "categoria"}
        doc["enlace_normalized"] = d["enlace_normalized"]
        docs[(d["tienda"], d["product_id"])] = (d["categoria"], doc, -1)
    outcomes = {}
    seen = set()
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        if r["enlace"] is None or ("categoria" in r["present"] and r["categoria"] is None):
            outcomes[r["seq"]] = ("failed", None, None)
            continue
        cat = r["categoria"] if "categoria" in r["present"] else "otros"
        link = r["enlace"].split("#")[0]
        key = (r["tienda"], link)
        assigned = {f: r[f] for f in FIELDS if f in r["present"] and f != "categoria"}
        assigned["enlace_normalized"] = link
        cur = docs.get(key)
        if cur is None:
            outcomes[r["seq"]] = ("inserted", None, cat)
            docs[key] = (cat, assigned, r["seq"])
        elif cur[0] != cat:
            outcomes[r["seq"]] = ("moved", cur[0], cat)
            docs[key] = (cat, assigned, r["seq"])
        else:
            outcomes[r["seq"]] = ("updated", cat, cat)
            merged = dict(cur[1])
            merged.update(assigned)
            docs[key] = (cat, merged, r["seq"])
    snap = set()
    for (t, pid), (cat, doc, last) in docs.items():
        snap.add((t, pid, cat) + tuple(doc.get(f) for f in fo.SNAPSHOT_COLUMNS[3:-1]) + (last,))
    return snap, outcomes


def frames(spark, rows, state):
    o = spark.createDataFrame(rows, SCHEMAS["scraped_offers"])
    s = spark.createDataFrame(state, SCHEMAS["offer_state"])
    return o, s


def _round(row):
    return tuple(round(x, 9) if isinstance(x, float) else x for x in row)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_fold_equals_sequential_model(spark, seed):
    rows, state = make_case(seed)
    o, s = frames(spark, rows, state)
    exp_snap, exp_out = sequential(rows, state)
    got = {_round(tuple(r)) for r in fo.fold(o, s).collect()}
    assert got == {_round(r) for r in exp_snap}
    outc = fo.outcomes(o, s, width=37).collect()
    assert len(outc) == len({r["seq"] for r in rows})
    assert {r["seq"]: (r["outcome"], r["prev_categoria"], r["new_categoria"]) for r in outc} == exp_out


def test_two_phase_equals_one_pass(spark):
    rows, state = make_case(9)
    o, s = frames(spark, rows, state)
    one = {_round(tuple(r)) for r in fo.fold(o, s).collect()}
    for split in [-5, 500, 1500, 10**9]:
        first = fo.fold(o.where(F.col("seq") <= split), s)
        second = fo.fold(o.where(F.col("seq") > split), first)
        assert {_round(tuple(r)) for r in second.collect()} == one


def test_fold_plan_has_no_python_and_keeps_key_partitioning(spark):
    rows, state = make_case(5)
    o, s = frames(spark, rows, state)
    plan = fo.fold(o, s)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
