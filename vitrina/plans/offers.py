"""Per-offer cleaning jobs: names, links, keys, prices, badges, rejects, feed export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import links, money, text
from vitrina.operators import fold
from vitrina.plans import sqlparts as q
from vitrina.sources.storage import run_folder
from vitrina.sources.tables import read_table

# Each store's no-price text and display prefix.
STORE_DISPLAY = {
    "Norte": ("", "0 COP"),
    "Andes": ("", "0 COP"),
    "Caribe": ("", "0 COP"),
    "Pacifico": ("", "N/D"),
    "Llanos": ("", "N/D"),
    "Sabana": ("$ ", None),
}


def distinct_offers(spark: SparkSession, tables: str) -> DataFrame:
    """Scraped offers with re-delivered copies (equal seq) collapsed to one row."""
    return read_table(spark, tables, "scraped_offers").dropDuplicates(["seq"])


def name_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Names stripped of Unicode white space at both ends, with a flag for blank names."""
    clean = text.strip_ws(F.col("nombre"))
    return distinct_offers(spark, tables).select(
        "seq", clean.alias("clean"), (clean == "").alias("blank")
    )


NAME_NORMALIZE_SQL = f"""
SELECT seq, {q.trim_ws('nombre')} AS clean, {q.trim_ws('nombre')} = '' AS blank
FROM (SELECT DISTINCT seq, nombre FROM scraped_offers)"""


def accent_fold_full(spark: SparkSession, tables: str) -> DataFrame:
    """Trimmed, lower-cased, accent-free names for matching across stores."""
    return distinct_offers(spark, tables).select(
        "seq", text.fold_full(F.col("nombre")).alias("folded")
    )


ACCENT_FOLD_FULL_SQL = f"""
SELECT seq, {q.fold_full('nombre')} AS folded FROM (SELECT DISTINCT seq, nombre FROM scraped_offers)"""


def accent_fold_padded(spark: SparkSession, tables: str) -> DataFrame:
    """Space-padded, lightly folded names: the text keyword rules match against."""
    return distinct_offers(spark, tables).select(
        "seq", text.fold_padded(F.col("nombre")).alias("padded")
    )


ACCENT_FOLD_PADDED_SQL = f"""
SELECT seq, {q.fold_padded('nombre')} AS padded FROM (SELECT DISTINCT seq, nombre FROM scraped_offers)"""


def link_canonical(spark: SparkSession, tables: str) -> DataFrame:
    """Canonical link of every offer that has one."""
    return (
        distinct_offers(spark, tables)
        .where(F.col("enlace").isNotNull())
        .select("seq", "enlace", links.canonical_link(F.col("enlace")).alias("enlace_normalized"))
    )


LINK_CANONICAL_SQL = f"""
SELECT seq, enlace, {q.canonical('enlace')} AS enlace_normalized
FROM (SELECT DISTINCT seq, enlace FROM scraped_offers) WHERE enlace IS NOT NULL"""


def product_key(spark: SparkSession, tables: str) -> DataFrame:
    """Product key of every offer with a link, and whether it came from a path id."""
    e = F.col("enlace")
    return (
        distinct_offers(spark, tables)
        .where(e.isNotNull())
        .select("seq", "tienda", links.product_key(e).alias("product_id"),
                links.key_source(e).alias("id_source"))
    )


PRODUCT_KEY_SQL = f"""
SELECT seq, tienda, {q.product_id('enlace')} AS product_id,
  CASE WHEN regexp_extract(enlace, '/product/([0-9]+)/', 1) <> '' THEN 'path_id' ELSE 'canonical' END AS id_source
FROM (SELECT DISTINCT seq, tienda, enlace FROM scraped_offers) WHERE enlace IS NOT NULL"""


def unified(offers: DataFrame) -> DataFrame:
    """Typed offer columns beside the display texts."""
    return offers.select(
        "*",
        money.price_value(F.col("precio")).alias("precio_num"),
        money.price_value(F.col("promocion")).alias("promocion_num"),
        money.first_int(F.col("descuento")).alias("descuento_pct"),
        fold.assigned("precio").alias("has_price"),
    )


def offers_unified(spark: SparkSession, tables: str) -> DataFrame:
    """All stores' offers in one typed table."""
    return unified(distinct_offers(spark, tables)).select(
        "seq", "tienda", "nombre", "precio", "precio_num", "promocion_num", "descuento_pct",
        "has_price", "scraped_at",
    )


OFFERS_UNIFIED_SQL = f"""
SELECT seq, tienda, nombre, precio, {q.price_num('precio')} AS precio_num,
  {q.price_num('promocion')} AS promocion_num, {q.first_int('descuento')} AS descuento_pct,
  {q.has('precio')} AS has_price, scraped_at
FROM (SELECT DISTINCT ON (seq) * FROM scraped_offers)"""


def display_for_store(n, store) -> F.Column:
    out = F.lit(None).cast("string")
    for name, (prefix, when_null) in STORE_DISPLAY.items():
        out = F.when(store == name, money.display_price(n, prefix, when_null)).otherwise(out)
    return out


def price_display_format(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric price written the way each store displays it, with its no-price text."""
    u = unified(distinct_offers(spark, tables))
    return u.select(
        "seq", "tienda", "precio_num",
        display_for_store(F.col("precio_num"), F.col("tienda")).alias("display"),
    )


def _display_sql(n: str) -> str:
    grouped = f"replace(format('{{:,}}', {n}), ',', '.')"
    return (
        f"CASE WHEN tienda = 'Sabana' THEN CASE WHEN {n} IS NULL THEN NULL ELSE '$ ' || {grouped} || ' COP' END "
        f"WHEN tienda IN ('Norte','Andes','Caribe') THEN CASE WHEN {n} IS NULL THEN '0 COP' ELSE {grouped} || ' COP' END "
        f"WHEN tienda IN ('Pacifico','Llanos') THEN CASE WHEN {n} IS NULL THEN 'N/D' ELSE {grouped} || ' COP' END END"
    )


PRICE_DISPLAY_FORMAT_SQL = f"""
SELECT seq, tienda, precio_num, {_display_sql('precio_num')} AS display
FROM (SELECT seq, tienda, {q.price_num('precio')} AS precio_num FROM (SELECT DISTINCT ON (seq) * FROM scraped_offers))"""


def discount_badge_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Discount badges as whole percents, shown under each store's rule for zero."""
    pct = money.first_int(F.col("descuento"))
    shown = (
        F.when(F.col("tienda") == "Pacifico",
               F.when(F.col("pct") > 0, F.concat(F.col("pct").cast("string"), F.lit("%"))))
        .when(F.col("tienda") == "Llanos",
              F.when(F.col("pct").isNotNull(), F.concat(F.col("pct").cast("string"), F.lit("%"))))
        .when(F.col("tienda") == "Sabana",
              F.when(F.col("pct").isNotNull(),
                     F.concat(F.lit("-"), F.col("pct").cast("string"), F.lit("%"))))
    )
    return (
        distinct_offers(spark, tables)
        .where(F.col("descuento").isNotNull())
        .select("seq", "tienda", pct.alias("pct"))
        .withColumn("shown", shown)
    )


DISCOUNT_BADGE_PARSE_SQL = f"""
SELECT seq, tienda, pct,
  CASE WHEN tienda = 'Pacifico' THEN CASE WHEN pct > 0 THEN pct::VARCHAR || '%' END
       WHEN tienda = 'Llanos' THEN pct::VARCHAR || '%'
       WHEN tienda = 'Sabana' THEN '-' || pct::VARCHAR || '%' END AS shown
FROM (SELECT seq, tienda, {q.first_int('descuento')} AS pct
      FROM (SELECT DISTINCT ON (seq) * FROM scraped_offers) WHERE descuento IS NOT NULL)"""


def promo_only_swap(spark: SparkSession, tables: str) -> DataFrame:
    """Marketplace offers with a promotion but no price: the promotion becomes the price."""
    u = unified(distinct_offers(spark, tables).where(F.col("tienda") == "Llanos"))
    swap = (F.col("promocion_num") > 0) & F.col("precio_num").isNull()
    return u.select(
        "seq",
        F.when(swap, F.col("promocion_num")).otherwise(F.col("precio_num")).alias("precio"),
        F.when(swap, F.lit(None).cast("bigint"))
        .otherwise(F.when(F.col("promocion_num") > 0, F.col("promocion_num"))).alias("promocion"),
    )


PROMO_ONLY_SWAP_SQL = f"""
SELECT seq,
  CASE WHEN p > 0 AND n IS NULL THEN p ELSE n END AS precio,
  CASE WHEN p > 0 AND n IS NULL THEN NULL WHEN p > 0 THEN p END AS promocion
FROM (SELECT seq, {q.price_num('precio')} AS n, {q.price_num('promocion')} AS p
      FROM (SELECT DISTINCT ON (seq) * FROM scraped_offers) WHERE tienda = 'Llanos')"""


def rejects(offers: DataFrame) -> DataFrame:
    k = fold.keyed(offers).where(F.col("reject").isNotNull())
    return k.select("seq", "tienda", F.col("reject").alias("reason"), "scraped_at")


def offer_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of offers the fold cannot apply, with the reason.

    Writes the quarantine table and the count per reason under the run folder.
    """
    out = run_folder(spark, "offer_rejects")
    bad = rejects(distinct_offers(spark, tables))
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    q_tbl = spark.read.parquet(f"{out}/quarantine")
    q_tbl.groupBy("reason").count().write.mode("errorifexists").parquet(f"{out}/reason_counts")
    return q_tbl


OFFER_REJECTS_SQL = "WITH " + q.KEYED_OFFERS.strip() + """
SELECT seq, tienda, reject AS reason, scraped_at FROM keyed WHERE reject IS NOT NULL"""


def redelivery_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Copies per store; writes the de-duplicated offers table."""
    offers = read_table(spark, tables, "scraped_offers")
    out = run_folder(spark, "redelivery_dedupe")
    offers.dropDuplicates(["seq"]).write.mode("errorifexists").parquet(f"{out}/offers")
    stats = offers.groupBy("tienda").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("distinct_seq")
    )
    return stats.withColumn("redelivered", F.col("rows") - F.col("distinct_seq"))


REDELIVERY_DEDUPE_SQL = """
SELECT tienda, count(*) AS rows, count(DISTINCT seq) AS distinct_seq,
  count(*) - count(DISTINCT seq) AS redelivered
FROM scraped_offers GROUP BY tienda"""

# Fields written to the feed, in the item's order.
FEED_FIELDS = ["tienda", "nombre", "marca", "precio", "promocion", "descuento", "imagen",
               "enlace", "categoria", "calificacion", "vendedor"]


def feed_rows(offers: DataFrame) -> DataFrame:
    """Each offer as one JSON line: assigned fields only, an assigned null written as null."""
    opts = {"ignoreNullFields": "false"}

    def member(f: str) -> F.Column:
        js = F.to_json(F.struct(F.col(f).alias(f)), opts)
        return F.substring(js, 2, F.length(js) - F.lit(2))  # '"f":value'

    seq = F.concat(F.lit('"seq":'), F.col("seq").cast("string"))
    members = [seq] + [
        F.when(fold.assigned(f) | F.lit(f == "tienda"), member(f)) for f in FEED_FIELDS
    ]
    line = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    return offers.select(line.alias("value"))


def feed_schema():
    from pyspark.sql import types as T

    from vitrina.sources.tables import SCHEMAS

    src = SCHEMAS["scraped_offers"]
    return T.StructType([src["seq"]] + [src[f] for f in FEED_FIELDS])


def write_feed(offers: DataFrame, path: str) -> None:
    """Write every offer, copies and rejected rows included, as UTF-8 JSON lines."""
    feed_rows(offers).write.mode("errorifexists").option("encoding", "UTF-8").text(path)


def feed_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export every scraped offer as JSON lines and read the export back."""
    out = run_folder(spark, "feed_export")
    write_feed(read_table(spark, tables, "scraped_offers"), f"{out}/feed")
    back = spark.read.schema(feed_schema()).option("encoding", "UTF-8").json(f"{out}/feed")
    return back.select("seq", *[c for c in FEED_FIELDS])


FEED_EXPORT_SQL = """
SELECT seq, tienda,
  CASE WHEN list_contains(present, 'nombre') THEN nombre END AS nombre,
  CASE WHEN list_contains(present, 'marca') THEN marca END AS marca,
  CASE WHEN list_contains(present, 'precio') THEN precio END AS precio,
  CASE WHEN list_contains(present, 'promocion') THEN promocion END AS promocion,
  CASE WHEN list_contains(present, 'descuento') THEN descuento END AS descuento,
  CASE WHEN list_contains(present, 'imagen') THEN imagen END AS imagen,
  CASE WHEN list_contains(present, 'enlace') THEN enlace END AS enlace,
  CASE WHEN list_contains(present, 'categoria') THEN categoria END AS categoria,
  CASE WHEN list_contains(present, 'calificacion') THEN calificacion END AS calificacion,
  CASE WHEN list_contains(present, 'vendedor') THEN vendedor END AS vendedor
FROM scraped_offers"""
