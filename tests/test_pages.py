"""Card cutting and field rules on hand-written pages (markup and values made up for the tests)."""

import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F
from vitrina.plans import crawl
from vitrina.operators import rules as ru

T = datetime.datetime(2025, 9, 1, 10, 0)


def page(spark, store, html, url="https://s.example/cat?page=1", origin="celulares", pid=1):
    return spark.createDataFrame(
        [(pid, 10, 5, store, url, origin, 1, T, html)],
        "page_id long, seed_id long, run_id long, store string, url string, origin_category string, "
        "page_no int, scraped_at timestamp_ntz, html string",
    )


PACIFICO = (
    "<html><body>"
    '<div class="product"><a href="https://s.example/producto/a/"><span>Celular A</span></a>'
    "<bdi>$ 1.000.000</bdi></div>"
    '<div class="e-con e-child"><a href="https://s.example/producto/b/"><span>Celular B</span></a>'
    '<span class="onsale">-10%</span><bdi>$ 1.234.500</bdi></div>'
    '<div class="e-con e-child"><a href="/otra/c">no product link</a><bdi>$ 5</bdi></div>'
    '<li class="product"><a href="https://s.example/producto/d/">D</a></li>'
    "</body></html>"
)


def test_rules_as_list_equal_rules_as_table(spark):
    names = ["celular tv", "x", "monitor", "tab s", "audifonos consola"]
    rules = [
        {"rule_id": i, "pack": "p", "rank": r, "label": l, "kind": "any", "origin": None, "keyword": k}
        for i, (r, l, k) in enumerate([(1, "celulares", "celular"), (2, "pantallas", " tv"),
                                       (2, "pantallas", "monitor"), (3, "tablets", "tab "),
                                       (5, "audio", "audifonos"), (4, "consolas", "consola"),
                                       (99, "otros", "")])
    ]
    items = spark.createDataFrame([(i, f" {n} ") for i, n in enumerate(names)], "id long, t string")
    as_list = {r["id"]: r["l"] for r in items.select("id", ru.first_match(F.col("t"), rules).alias("l")).collect()}
    table = spark.createDataFrame(rules, "rule_id long, pack string, rank int, label string, kind string, origin string, keyword string")
    as_join = {r["id"]: r["label"] for r in ru.first_match_by_join(items, "t", "id", table).collect()}
    assert as_list == as_join == {0: "celulares", 1: "otros", 2: "pantallas", 3: "tablets", 4: "consolas"}


def test_keyword_sets_match_literally(spark):
    kws = ["a.b", "x\\Ey", "(c", "[d]"]
    df = spark.createDataFrame(
        [(1, "zza.bzz"), (2, "axb"), (3, "1x\\Ey2"), (4, "q(cq"), (5, "[d]"), (6, "d"), (7, None)],
        "id int, t string",
    )
    got = {r["id"]: r["hit"] for r in df.select("id", ru._any_hit(F.col("t"), kws).alias("hit")).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: True, 6: False, 7: None}
    every = df.select(ru._any_hit(F.col("t"), ["zz", ""]).alias("hit")).collect()
    assert all(r["hit"] for r in every)


def test_page_status_equals_a_window_over_whole_rows(spark, data_dir):
    import os

    from vitrina.plans import pages as pg
    from vitrina.sources.tables import read_table

    for folder in ("odd", "sf0.01"):
        p = read_table(spark, os.path.join(data_dir, folder), "listing_pages")
        w = Window.partitionBy(*pg.PAGE_KEY, "bad").orderBy(F.desc("scraped_at"), F.desc("page_id"))
        ranked = p.withColumn("bad", pg.is_bad(F.col("html"))).withColumn("n", F.row_number().over(w))
        expected = {r["page_id"]: "bad" if r["bad"] else "kept" if r["n"] == 1 else "superseded"
                    for r in ranked.select("page_id", "bad", "n").collect()}
        assert len(expected) > 0
        found = pg.pages_by_status(p)
        assert {r["page_id"]: r["status"] for r in found.select("page_id", "status").collect()} == expected
        kept = {k for k, v in expected.items() if v == "kept"}
        assert {r[0] for r in pg.kept_pages(p).select("page_id").collect()} == kept
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_kept_pages_takes_newest_good_copy(spark):
    good = "<html><body>ok</body></html>"
    rows = [(1, good, T), (2, good, T.replace(hour=11)), (3, "<html>cut", T.replace(hour=12)), (4, "  ", T)]
    p = spark.createDataFrame(
        [(pid, 10, 5, "Norte", "https://s.example/c", "celulares", 1, ts, h) for pid, h, ts in rows],
        "page_id long, seed_id long, run_id long, store string, url string, origin_category string, "
        "page_no int, scraped_at timestamp_ntz, html string",
    )
    from vitrina.plans import pages as pg

    # page 3 is newer but cut short, so the newest good copy is page 2
    assert [r[0] for r in pg.kept_pages(p).select("page_id").collect()] == [2]


def test_page_cleaning_has_no_keyed_shuffle(spark, data_dir):
    import os

    plan = crawl.pages_to_offers(spark, os.path.join(data_dir, "sf0.01")) \
        ._jdf.queryExecution().executedPlan().toString()
    # cards are cut and cleaned where their page was read: only the seed table is broadcast
    # and a small scan is spread round-robin; no exchange is keyed and no window sorts cards
    assert "hashpartitioning" not in plan
    assert "Window" not in plan and "SortMergeJoin" not in plan


def test_seller_name_drops_the_prefix_and_falls_back(spark):
    from vitrina.plans.pages import seller_name

    shown = spark.createDataFrame([("Por Ana",), (" Por ",), ("Por",), ("Portal",), (None,)], "s string")
    assert [r[0] for r in shown.select(seller_name(F.col("s"))).collect()] == ["Ana", "Llanos", "Llanos", "Portal", "Llanos"]
