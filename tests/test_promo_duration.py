"""Promotion runs on hand-built offers (made up for the test), with copies and rejects."""

import datetime
import tempfile

from vitrina.plans import analytics as an
from vitrina.sources.tables import SCHEMAS

T0 = datetime.datetime(2025, 9, 1, 8, 0)


def offer(seq, link, promo, secs):
    present = ["nombre", "tienda", "enlace", "promocion"]
    return (seq, 1, "Norte", "celulares", seq, "x", "m", "1.000 COP", promo, None, None, link,
            None, None, None, present, T0 + datetime.timedelta(seconds=secs))


def test_runs_of_promotions(spark):
    a, b = "https://s.example/product/11/a", "https://s.example/product/22/b"
    rows = [
        offer(1, a, "900 COP", 0), offer(2, a, "850 COP", 100), offer(2, a, "850 COP", 100),
        offer(3, a, None, 200), offer(4, a, "800 COP", 300), offer(5, a, "700 COP", 400),
        offer(6, b, None, 0), offer(7, b, "500 COP", 10), offer(8, b, None, 20),
        offer(9, None, "100 COP", 30),  # no link: rejected by the fold, so not an observation
    ]
    folder = tempfile.mkdtemp(prefix="vitrina-test-")
    spark.createDataFrame(rows, SCHEMAS["scraped_offers"]).coalesce(1).write.parquet(
        f"{folder}/scraped_offers.parquet")
    got = {(r["product_id"], r["first_seq"], r["last_seq"], r["n_obs"], r["duration_seconds"],
            r["lowest_promo"], r["ongoing"]) for r in an.promo_duration(spark, folder).collect()}
    assert got == {
        ("11", 1, 2, 2, 100, 850, False),
        ("11", 4, 5, 2, 100, 700, True),
        ("22", 7, 7, 1, 0, 500, False),
    }
