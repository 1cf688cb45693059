"""The whole crawl refresh: saved pages -> cards -> cleaned offers -> snapshot.

Each store is a configuration of the same column expressions: which texts make the name,
how prices become list price / promotion / discount, which brand and category rules
apply, and which fields the store assigns. Everything after the regex cut is a native
projection. The per-page first-seen link rule runs on each page's card array, so nothing
shuffles before the fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import links, money, text
from vitrina.operators import cards as ca
from vitrina.operators import fold as fo
from vitrina.operators import marketplace as mp
from vitrina.operators import rules as ru
from vitrina.plans import classify as cl
from vitrina.plans import offers as of
from vitrina.plans import pages as pg
from vitrina.sources.storage import VersionedTable, run_folder
from vitrina.sources.tables import read_table, spread

# Fields each store assigns on every card (promotion fields of the price-set store depend
# on the prices found).
PRESENT = {
    "Norte": ["nombre", "marca", "precio", "imagen", "enlace", "tienda", "categoria"],
    "Sabana": ["nombre", "marca", "descuento", "imagen", "enlace", "tienda", "categoria", "calificacion"],
    "Pacifico": ["nombre", "marca", "precio", "promocion", "descuento", "imagen", "enlace", "tienda", "categoria"],
    "Andes": ["nombre", "marca", "precio", "imagen", "enlace", "tienda", "categoria"],
    "Caribe": ["nombre", "marca", "precio", "imagen", "enlace", "tienda", "categoria"],
    "Llanos": ["nombre", "marca", "precio", "promocion", "descuento", "imagen", "enlace", "tienda",
               "categoria", "vendedor"],
}
# Image host of the store that lazy-loads images.
SABANA_IMAGE_HOST = "media.sabana-mercado.example"
# Stores whose nameless test runs before trimming, so a blank-looking name is kept as ''.
UNTRIMMED_NAME_TEST = ("Norte", "Sabana")
# Stores whose brand comes from the card's brand tag before the brand pack.
DIRECT_BRAND = ("Norte", "Sabana", "Llanos")


def _by_store(store: Column, values: dict[str, Column], default: Column | None = None) -> Column:
    out = default if default is not None else F.lit(None)
    for s, v in values.items():
        out = F.when(store == s, v).otherwise(out)
    return out


def _fmt(n: Column, store: str) -> Column:
    prefix, when_null = of.STORE_DISPLAY[store]
    return money.display_price(n, prefix, when_null)


def cards_to_offers(raw: DataFrame, rule_rows: list[dict], bp: dict[str, list[str]]) -> DataFrame:
    """Clean raw card rows (``cards.raw_fields`` of ``cards.explode_first_seen_cards``) into
    offer rows shaped like scraped offers."""
    store = F.col("store")
    names = F.col("name_texts")
    name_raw = _by_store(store, {"Pacifico": F.array_join(names, " "), "Llanos": mp.name(F.col("card"))}, F.get(names, 0))
    hrefs = F.col("hrefs")
    pac_href = F.get(F.filter(hrefs, lambda h: h.contains("/producto/")), 0)
    href = _by_store(store, {"Pacifico": pac_href}, F.get(hrefs, 0))
    d = raw.withColumn("name_raw", name_raw).withColumn("href", href)

    nombre = text.strip_ws(F.col("name_raw"))
    keep = F.when(store.isin(*UNTRIMMED_NAME_TEST), F.coalesce(F.col("name_raw"), F.lit("")) != "") \
        .otherwise(F.coalesce(nombre, F.lit("")) != "")
    d = d.where(keep).withColumn("nombre", F.coalesce(nombre, F.lit("")))

    # prices
    pt = F.col("price_texts")
    one = money.digits_value(F.get(pt, 0))
    sab_vals = F.array_distinct(F.filter(F.transform(pt, lambda x: money.digits_value(x)), lambda v: v > 1000))
    pac_vals = F.transform(F.filter(pt, lambda x: x.rlike("[0-9]")), lambda x: money.digits_value(x))
    pct = money.first_int(F.get(F.col("badge_texts"), 0))
    d = d.withColumn("__sv", sab_vals).withColumn("__pv", pac_vals).withColumn("__pct", pct)
    sv, pv, p = F.col("__sv"), F.col("__pv"), F.coalesce(F.col("__pct"), F.lit(0))
    pac_price = F.when(F.size(pv) == 2, F.array_max(pv)).when(F.size(pv) == 1, F.get(pv, 0))
    pac_promo = F.when(F.size(pv) == 2, F.array_min(pv)).when(
        (F.size(pv) == 1) & (p > 0), money.promo_from_badge(F.get(pv, 0), p))
    d = d.withColumn("__market", F.when(store == "Llanos", mp.prices(F.col("card"))))
    n_price = _by_store(store, {
        "Sabana": F.array_max(sv), "Pacifico": pac_price, "Llanos": F.col("__market.precio"),
    }, F.coalesce(one, F.lit(0)))
    n_promo = _by_store(store, {"Sabana": F.when(F.size(sv) >= 2, F.array_min(sv)), "Pacifico": pac_promo,
                              "Llanos": F.col("__market.promocion")})
    d = d.withColumn("__np", n_price).withColumn("__nq", n_promo)
    np_, nq = F.col("__np"), F.col("__nq")
    precio = _by_store(store, {s: _fmt(F.when(np_ != 0, np_), s) for s in of.STORE_DISPLAY})
    precio = _by_store(store, {s: money.display_price(np_, "", "0 COP") for s in ("Norte", "Andes", "Caribe")}, precio)
    promo = _by_store(store, {s: F.when(nq > 0, _fmt(nq, s)) for s in ("Sabana", "Pacifico", "Llanos")})
    sab_pct = F.when(F.size(sv) >= 2, money.implied_discount(F.array_max(sv), F.array_min(sv)))
    descuento = _by_store(store, {
        "Sabana": F.when(sab_pct.isNotNull(), F.concat(F.lit("-"), sab_pct.cast("string"), F.lit("%"))),
        "Pacifico": F.when(p > 0, F.concat(p.cast("string"), F.lit("%"))),
        "Llanos": F.when(F.col("__pct").isNotNull(), F.concat(F.col("__pct").cast("string"), F.lit("%"))),
    })

    # links and images
    enlace = links.resolve_link(F.col("href"), F.col("url"))
    sab_img = F.get(F.filter(F.concat(F.col("img_src"), F.col("img_data_src")),
                             lambda x: x.contains(SABANA_IMAGE_HOST)), 0)
    imagen = _by_store(store, {
        "Sabana": sab_img,
        "Pacifico": F.coalesce(F.get(F.col("img_data_src"), 0), F.get(F.col("img_src"), 0)),
        "Llanos": ca.pick_image(F.col("img_src"), F.col("img_srcset"), F.col("source_srcset"), pg.LLANOS_IMAGE_HOST),
    }, F.get(F.col("img_src"), 0))

    # brand and category; shared pieces become columns so no expression tree is repeated
    origin = F.col("origin_category")
    fm_rules = [r for r in rule_rows if r["pack"] == "first_match" and r["kind"] == "any"]
    ll_rules = [r for r in rule_rows if r["pack"] == "llanos"]
    sab_rules = [r for r in rule_rows if r["pack"] == "sabana"]
    d = d.withColumn("__padded", text.fold_padded(F.col("nombre"))) \
        .withColumn("__folded", text.fold_full(F.col("nombre"))) \
        .withColumn("__spaced", F.concat(F.lit(" "), F.col("__folded"), F.lit(" "))) \
        .withColumn("__upper", F.upper(F.col("nombre")))
    padded, folded = F.col("__padded"), F.col("__folded")
    d = d.withColumn("__fm", ru.first_match(padded, fm_rules)) \
        .withColumn("__ll_rule", F.when(store == "Llanos", cl.whitelist_rule_label(padded, origin, ll_rules))) \
        .withColumn("__flags", F.when(store == "Sabana", cl.category_flags(
            F.col("__spaced"), *cl.flag_rules(rule_rows))))
    sab_excl = ru._any_hit(folded, [r["keyword"] or "" for r in sab_rules
                                    if r["label"] == "excluir" and r["kind"] == "any"])
    tag = F.get(F.col("brand_texts"), 0)
    upper = F.col("__upper")
    marca = F.when(store.isin(*DIRECT_BRAND), cl.direct_fallback(store, tag, upper, bp)["brand"]) \
        .otherwise(cl.dictionary_brand(store, upper, bp))
    categoria = _by_store(store, {
        "Sabana": F.when(sab_excl, F.lit("excluir")).otherwise(cl.resolve_flags(F.col("__flags"), F.col("__spaced"))),
        "Pacifico": F.when(origin != "", origin).otherwise(F.col("__fm")),
        "Caribe": cl.by_origin(padded, origin, [r for r in rule_rows if r["pack"] == "caribe"]),
        "Llanos": cl.whitelist_label(F.col("__ll_rule"), origin, ll_rules),
    }, F.col("__fm"))

    vendedor = F.when(store == "Llanos", pg.seller_name(F.get(F.col("seller_texts"), 0)))
    calif = F.when(store == "Sabana", money.rating_value(F.get(F.col("rating_texts"), 0)))

    present_base = _by_store(store, {s: F.array(*[F.lit(x) for x in v]) for s, v in PRESENT.items()})
    sab_extra = F.when(F.size(sv) >= 1, F.array(F.lit("precio"), F.lit("promocion"))).otherwise(F.array().cast("array<string>"))
    present = F.when(store == "Sabana", F.concat(present_base, sab_extra)).otherwise(present_base)

    seq = F.unix_micros(F.to_timestamp("scraped_at")) * F.lit(1000) + F.col("pos")
    out = d.select(
        seq.alias("seq"), "run_id", store.alias("tienda"), "origin_category", "pos", "nombre",
        marca.alias("marca"), precio.alias("precio"), promo.alias("promocion"), descuento.alias("descuento"),
        imagen.alias("imagen"), enlace.alias("enlace"), categoria.alias("categoria"),
        calif.alias("calificacion"), vendedor.alias("vendedor"), present.alias("present"),
        "scraped_at", "page_id",
    )
    return out.where(F.coalesce(F.col("categoria"), F.lit("")) != "excluir")


def pages_to_offers(spark: SparkSession, tables: str, kept_only: bool = False) -> DataFrame:
    """Cut every saved page into cards and clean each card into one offer row."""
    p = spread(read_table(spark, tables, "listing_pages").where(F.col("html").isNotNull()))
    if kept_only:
        p = pg.kept_pages(p)
    seeds = pg.seeds(spark, tables).select("seed_id", F.col("origin_category").alias("seed_origin"))
    p = p.join(seeds, "seed_id", "left").withColumn(
        "origin_category", F.coalesce(F.col("origin_category"), F.col("seed_origin"))
    ).drop("seed_origin")
    raw = ca.raw_fields(ca.explode_first_seen_cards(p))
    rule_rows = ru.collect_rules(read_table(spark, tables, "category_rules"))
    bp = cl.packs(spark, tables)
    return cards_to_offers(raw, rule_rows, bp)


def crawl_full_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Whole job: kept pages -> cards -> offers -> fold into the stored snapshot.

    Publishes the offers and a new snapshot version under the run folder.
    """
    out = run_folder(spark, "crawl_full_refresh")
    offers = pages_to_offers(spark, tables, kept_only=True)
    offers.write.mode("errorifexists").parquet(f"{out}/offers")
    offers = spark.read.parquet(f"{out}/offers")
    snap = VersionedTable(spark, f"{out}/snapshot")
    snap.publish(fo.fold(offers.drop("page_id"), read_table(spark, tables, "offer_state")), 1)
    return snap.read(1)
