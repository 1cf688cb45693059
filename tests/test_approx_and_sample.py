"""Approximate counts and quantiles within their bounds; the stratified sample's promises."""

from pyspark.sql import functions as F

from vitrina.functions import money
from vitrina.plans import analytics as an
from vitrina.plans import snapshot as sn


def test_distinct_products_approx(spark, sf001):
    got = an.distinct_products_approx(spark, sf001)
    obs = an.observations(spark, sf001)
    exact = obs.groupBy("tienda", F.to_date("scraped_at").alias("day")).agg(
        F.count_distinct("product_id").alias("n"))
    j = got.join(exact, ["tienda", "day"], "full_outer").collect()
    assert j
    for r in j:
        assert r["n"] is not None and r["approx_products"] is not None
        if r["n"] < 100:
            assert r["approx_products"] == r["n"]
        else:
            assert abs(r["approx_products"] - r["n"]) <= 0.05 * r["n"]


def test_price_quantiles_approx(spark, sf001):
    got = {(r["tienda"], r["categoria"]): r for r in an.price_quantiles_approx(spark, sf001).collect()}
    s = sn.snapshot(spark, sf001).withColumn("price", money.price_value(F.col("precio"))).where("price is not null")
    groups = {}
    for r in s.select("tienda", "categoria", "price").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(groups)
    for k, prices in groups.items():
        n = len(prices)
        assert got[k]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            v = got[k][col]
            assert v in prices
            rank = sum(1 for p in prices if p <= v)
            assert abs(rank - q * n) <= max(1.0, 0.01 * n) + 1


def test_offer_sample_stratified(spark, sf001):
    sample = an.offer_sample_stratified(spark, sf001).collect()
    snap = {(r["tienda"], r["product_id"]): r for r in sn.snapshot(spark, sf001).collect()}
    sizes = {}
    for r in snap.values():
        sizes[(r["tienda"], r["categoria"])] = sizes.get((r["tienda"], r["categoria"]), 0) + 1
    counts = {}
    for r in sample:
        assert (r["tienda"], r["product_id"]) in snap
        counts[(r["tienda"], r["categoria"])] = counts.get((r["tienda"], r["categoria"]), 0) + 1
    assert counts == {k: min(20, m) for k, m in sizes.items()}
    again = {(r["tienda"], r["product_id"]) for r in an.offer_sample_stratified(spark, sf001).collect()}
    assert again == {(r["tienda"], r["product_id"]) for r in sample}
