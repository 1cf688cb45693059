"""Edge rows of the cleaning columns (values are made up for the tests)."""

from pyspark.sql import functions as F

from vitrina.functions import links, money, text


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_ws_keeps_inner_spacing(spark):
    assert one(spark, text.strip_ws(F.col("x")), "  Celular  X\n\t") == "Celular  X"
    assert one(spark, text.strip_ws(F.col("x")), "   ") == ""


def test_fold_full_and_padded(spark):
    assert one(spark, text.fold_full(F.col("x")), "  PORTÁTIL Ñandú Über ") == "portatil nandu uber"
    assert one(spark, text.fold_padded(F.col("x")), "Televisión ÀB") == " television àb "
    # already decomposed input (e + combining acute) folds the same
    assert one(spark, text.fold_full(F.col("x")), "Café") == "cafe"


def test_canonical_link(spark):
    c = links.canonical_link(F.col("x"))
    assert one(spark, c, "https://h/p;v=1?q=2#f") == "https://h/p?q=2"
    assert one(spark, c, "https://h/a;x/b;jsessionid=9?") == "https://h/a;x/b"
    assert one(spark, c, "") == "://"
    assert one(spark, c, "HTTPS://H/P#top") == "HTTPS://H/P"
    assert one(spark, c, None) is None


def test_product_key(spark):
    k = links.product_key(F.col("x"))
    assert one(spark, k, "https://h/x/product/77/slug#r") == "77"
    assert one(spark, k, "https://h/x/product/77") == "https://h/x/product/77"
    assert one(spark, k, "https://h/product/7a/z/product/8/") == "8"


def test_resolve_link(spark):
    base = "https://s.example/a/b/c?page=2#top"
    cases = {
        "": "https://s.example/a/b/c?page=2",
        "x.php?id=1": "https://s.example/a/b/x.php?id=1",
        "../y": "https://s.example/a/y",
        "./": "https://s.example/a/b/",
        "/z?q=1#f": "https://s.example/z?q=1#f",
        "//cdn.example/i.jpg": "https://cdn.example/i.jpg",
        "?page=3": "https://s.example/a/b/c?page=3",
        "#r": "https://s.example/a/b/c?page=2#r",
        "http://o.example/k": "http://o.example/k",
        "../../../../g": "https://s.example/g",
    }
    df = spark.createDataFrame([(h, base) for h in cases], "h string, b string")
    got = {r["h"]: r["r"] for r in df.select("h", links.resolve_link(F.col("h"), F.col("b")).alias("r")).collect()}
    assert got == cases


def test_prices(spark):
    v = money.digits_value(F.col("x"))
    assert one(spark, v, "$ 1.234.567") == 1234567
    assert one(spark, v, "1.234,56") == 123456
    assert one(spark, v, "Consultar") is None
    assert one(spark, v, "9" * 30) is None
    assert one(spark, money.price_value(F.col("x")), "0 COP") is None
    n = F.col("x").cast("bigint")
    assert one(spark, money.display_price(n, "", "0 COP"), "1234567") == "1.234.567 COP"
    assert one(spark, money.display_price(n, "$ ", None), "999") == "$ 999 COP"
    assert one(spark, money.display_price(n, "", "N/D"), None) == "N/D"


def test_half_even_discount(spark):
    df = spark.createDataFrame([(2000, 1750), (5000, 4000), (2000, 1950)], "p bigint, q bigint")
    got = [r[0] for r in df.select(money.implied_discount(F.col("p"), F.col("q"))).collect()]
    assert got == [12, 20, 2]
    df = spark.createDataFrame([(1_234_500, 10)], "p bigint, c int")
    assert df.select(money.promo_from_badge(F.col("p"), F.col("c"))).first()[0] == 1_111_000


def test_rating(spark):
    r = money.rating_value(F.col("x"))
    assert one(spark, r, "4,5 (12)") == 4.5
    assert one(spark, r, "9.9") is None
    assert one(spark, r, "0.0") is None
    assert one(spark, r, "") is None
