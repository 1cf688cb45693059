"""Marketplace cards made up for each place where a name or a price can stand."""

import pytest

from vitrina.plans import crawl, pages
from vitrina.sources.tables import SCHEMAS

TITLE = '<b class="pod-title">Plain &amp; Simple</b>'
# What the card holds, and the name, list price, promotion and discount read from it.
CARDS = [
    (f'{TITLE}<b id="a-displaySubTitle-1"><i></i> First </b><b class="x copy2">Second</b>', ("First", None, None, None)),
    (f'{TITLE}<b id="displaySubTitle"></b><b class="copy2 y">Second</b>', ("Second", None, None, None)),
    (f'{TITLE}<div class="prices" data-internet-price="1.500"><span>$ 9</span></div>', ("Plain & Simple", 1500, None, None)),
    (f'{TITLE}<div class="prices" data-internet-price="0"><span>$ 1.700</span><span>$ 8</span></div>', ("Plain & Simple", 1700, None, None)),
    (f'{TITLE}<ul><li class="p prices-0" data-event-price="800"><span>$ 1</span></li><li class="prices-1" data-normal-price="1.000"></li></ul>'
     '<span class="discount-badge-item">-20%</span>', ("Plain & Simple", 1000, 800, 20)),
    (f'{TITLE}<ul><li class="prices-0"><span class="crossed">$ 5</span><span>$ 700</span></li>'
     '<li class="prices-1"><span>$ 6</span><span class="a crossed">$ 900</span></li></ul><span class="discount-badge">0%</span>',
     ("Plain & Simple", 900, 700, 0)),
    (f'{TITLE}<ul><li class="prices-0" data-event-price="600"></li></ul>', ("Plain & Simple", 600, None, None)),
    (f'{TITLE}<ul><li class="prices-1"><span>$ 400</span></li></ul>', ("Plain & Simple", 400, None, None)),
    ('<b class="pod-title"> </b><div class="prices"><span>$ 3</span></div>', None),
]


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    out = tmp_path_factory.mktemp("cards")
    html = "".join(f'<a data-pod="catalyst-pod" href="/x/product/{k}/y/">{card}</a>' for k, (card, _) in enumerate(CARDS))
    seed = spark.read.parquet(f"{sf001}/crawl_seeds.parquet").where("store = 'Llanos'").first()
    page = spark.read.schema(SCHEMAS["listing_pages"]).parquet(f"{sf001}/listing_pages.parquet").where("store = 'Llanos'").first().asDict()
    spark.createDataFrame([page | {"html": html, "seed_id": seed.seed_id}], SCHEMAS["listing_pages"]).write.parquet(f"{out}/listing_pages.parquet")
    for name in ("crawl_seeds", "category_rules", "brand_packs"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    return str(out)


def test_each_source_is_read(spark, folder):
    got = {r.pos: (r.nombre, r.precio, r.promocion, r.descuento_pct) for r in pages.marketplace_cards(spark, folder).collect()}
    assert got == {k + 1: terms for k, (_, terms) in enumerate(CARDS) if terms}


def test_page_job_reads_the_same_terms(spark, folder):
    def digits(price):
        return int("".join(c for c in price or "" if c.isdigit()) or 0) or None

    got = {r.pos: (r.nombre, digits(r.precio), digits(r.promocion)) for r in crawl.pages_to_offers(spark, folder).collect()}
    assert got and all(terms == CARDS[pos - 1][1][:3] for pos, terms in got.items())
