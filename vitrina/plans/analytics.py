"""Price and listing analytics over the observations and the snapshot.

Observations are distinct arrival seqs, not rejected by the fold, keyed by
(tienda, product_id). Ordered per-key windows use the block-wise operators of
``vitrina.operators.windows`` so one very busy product never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions import money, text
from vitrina.operators import fold as fo
from vitrina.operators.windows import prefix_value, trailing_value
from vitrina.plans import offers as of
from vitrina.plans import snapshot as sn
from vitrina.plans import sqlparts as q
from vitrina.sources.tables import read_table

KEY = fo.KEY
DAY = 86400
# Look-back of a genuine offer and of an inflated list price, in days.
GENUINE_DAYS = 7
INFLATED_DAYS = 30


def observations(spark: SparkSession, tables: str, distinct: bool = True) -> DataFrame:
    """Valid observations with key, effective category and typed prices."""
    offers = read_table(spark, tables, "scraped_offers")
    if distinct:
        offers = offers.dropDuplicates(["seq"])
    return of.unified(fo.keyed(offers).where(F.col("reject").isNull()))


def priced(spark: SparkSession, tables: str, distinct: bool = True) -> DataFrame:
    return observations(spark, tables, distinct).where(F.col("precio_num").isNotNull()).withColumn(
        "price", F.col("precio_num")
    )


def price_history(spark: SparkSession, tables: str) -> DataFrame:
    """One row per price change of each product, in arrival order."""
    p = priced(spark, tables, distinct=False).select(*KEY, "seq", "scraped_at", "price")
    w = prefix_value(p, KEY, "seq", "price", "old_price", "last")
    return w.where(F.col("old_price").isNotNull() & (F.col("price") != F.col("old_price"))).select(
        *KEY, "seq", "scraped_at", "old_price", F.col("price").alias("new_price"),
        (F.col("price") - F.col("old_price")).alias("delta"),
        ((F.col("price") - F.col("old_price")) * F.lit(100.0) / F.col("old_price")).alias("pct"),
    )


PRICE_HISTORY_SQL = "WITH " + q.PRICED.strip() + """,
h AS (SELECT *, lag(price) OVER (PARTITION BY tienda, product_id ORDER BY seq) AS old_price FROM priced)
SELECT tienda, product_id, seq, scraped_at, old_price, price AS new_price, price - old_price AS delta,
  (price - old_price) * 100.0 / old_price AS pct
FROM h WHERE old_price IS NOT NULL AND price <> old_price"""


def genuine_offers(spark: SparkSession, tables: str, days: int = GENUINE_DAYS) -> DataFrame:
    """Observations whose effective price is below every price of the product in the
    previous ``days`` days (whole seconds)."""
    o = observations(spark, tables, distinct=False)
    eff = F.coalesce(F.col("promocion_num"), F.col("precio_num"))
    o = o.select(*KEY, "seq", "scraped_at", eff.alias("price")).where(F.col("price").isNotNull())
    t = trailing_value(o, KEY, "scraped_at", "price", "prior_min", days * DAY, "min")
    return (
        t.where(F.col("prior_min").isNotNull() & (F.col("price") < F.col("prior_min")))
        .dropDuplicates(["seq"])
        .select("seq", *KEY, "scraped_at", "price", "prior_min")
    )


GENUINE_OFFERS_SQL = "WITH " + q.VALID.strip() + f""",
e AS (SELECT *, coalesce({q.price_num('promocion')}, {q.price_num('precio')}) AS price,
        floor(epoch(scraped_at))::BIGINT AS ts FROM valid),
w AS (SELECT *, min(price) OVER (PARTITION BY tienda, product_id ORDER BY ts
        RANGE BETWEEN {GENUINE_DAYS * DAY} PRECEDING AND 1 PRECEDING) AS prior_min
      FROM e WHERE price IS NOT NULL)
SELECT seq, tienda, product_id, scraped_at, price, prior_min FROM w
WHERE prior_min IS NOT NULL AND price < prior_min"""


def inflated_list_price(spark: SparkSession, tables: str, days: int = INFLATED_DAYS) -> DataFrame:
    """Promotions shown against a list price above every price of the previous ``days`` days."""
    p = priced(spark, tables, distinct=False).select(
        *KEY, "seq", "scraped_at", "price", "promocion_num"
    )
    t = trailing_value(p, KEY, "scraped_at", "price", "prior_max", days * DAY, "max",
                       whole_seconds=False)
    hit = (
        F.col("promocion_num").isNotNull() & (F.col("promocion_num") < F.col("price"))
        & F.col("prior_max").isNotNull() & (F.col("price") > F.col("prior_max"))
    )
    return t.where(hit).dropDuplicates(["seq"]).select(
        "seq", *KEY, F.col("price").alias("precio"), F.col("promocion_num").alias("promocion"),
        "prior_max",
        ((F.col("price") - F.col("prior_max")) * F.lit(100.0) / F.col("prior_max")).alias("markup_pct"),
    )


INFLATED_LIST_PRICE_SQL = "WITH " + q.PRICED.strip() + f""",
w AS (SELECT *, {q.price_num('promocion')} AS promo,
        max(price) OVER (PARTITION BY tienda, product_id ORDER BY epoch_us(scraped_at)
        RANGE BETWEEN {INFLATED_DAYS * DAY * 1000000} PRECEDING AND 1 PRECEDING) AS prior_max
      FROM priced)
SELECT seq, tienda, product_id, price AS precio, promo AS promocion, prior_max,
  (price - prior_max) * 100.0 / prior_max AS markup_pct
FROM w WHERE promo IS NOT NULL AND promo < price AND prior_max IS NOT NULL AND price > prior_max"""


def promo_claim_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Stated discounts that differ by more than one point from what the prices imply."""
    u = of.unified(of.distinct_offers(spark, tables))
    u = u.where(
        F.col("precio_num").isNotNull() & F.col("promocion_num").isNotNull()
        & F.col("descuento_pct").isNotNull() & (F.col("precio_num") > 0)
    )
    implied = money.implied_discount(F.col("precio_num"), F.col("promocion_num"))
    return (
        u.select("seq", "tienda", F.col("descuento_pct").alias("claimed"), implied.alias("implied"))
        .where(F.abs(F.col("implied") - F.col("claimed")) > 1)
    )


PROMO_CLAIM_AUDIT_SQL = f"""
WITH u AS (SELECT seq, tienda, {q.price_num('precio')} AS n, {q.price_num('promocion')} AS p,
             {q.first_int('descuento')} AS claimed FROM (SELECT DISTINCT ON (seq) * FROM scraped_offers)),
v AS (SELECT seq, tienda, claimed, round_even(100 - p * 100.0 / n, 0)::INTEGER AS implied
      FROM u WHERE n IS NOT NULL AND p IS NOT NULL AND claimed IS NOT NULL AND n > 0)
SELECT seq, tienda, claimed, implied FROM v WHERE abs(implied - claimed) > 1"""


def listing_lifespan(spark: SparkSession, tables: str) -> DataFrame:
    """Per product: first and last sighting, sightings and distinct days seen."""
    o = observations(spark, tables)
    return o.groupBy(*KEY).agg(
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct(F.to_date("scraped_at")).alias("days_seen"),
    )


LISTING_LIFESPAN_SQL = "WITH " + q.VALID.strip() + """
SELECT tienda, product_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
  count(*) AS sightings, count(DISTINCT scraped_at::DATE) AS days_seen
FROM valid GROUP BY tienda, product_id"""


def delisted_products(spark: SparkSession, tables: str, window_days: int = 7) -> DataFrame:
    """Products not seen in any of their store's last ``window_days`` crawl days."""
    life = listing_lifespan(spark, tables)
    latest = life.groupBy("tienda").agg(F.max(F.to_date("last_seen")).alias("d"))
    j = life.join(latest, "tienda")
    last_day = F.to_date("last_seen")
    return j.where(last_day < F.date_sub(F.col("d"), window_days - 1)).select(
        *KEY, "last_seen", F.datediff(F.col("d"), last_day).alias("days_absent")
    )


DELISTED_PRODUCTS_SQL = "WITH " + q.VALID.strip() + """,
life AS (SELECT tienda, product_id, max(scraped_at) AS last_seen FROM valid GROUP BY ALL),
d AS (SELECT tienda, max(last_seen::DATE) AS d FROM life GROUP BY ALL)
SELECT tienda, product_id, last_seen, (d - last_seen::DATE)::INTEGER AS days_absent
FROM life JOIN d USING (tienda) WHERE last_seen::DATE < d - INTERVAL 6 DAY"""


def new_listings_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per store and day: products seen for the first time (not in the stored state) and
    products seen at all."""
    o = observations(spark, tables).select(*KEY, F.to_date("scraped_at").alias("day"))
    per_day = o.distinct()
    first = per_day.groupBy(*KEY).agg(F.min("day").alias("first_day"))
    known = read_table(spark, tables, "offer_state").select(*KEY).distinct()
    first = first.join(known, KEY, "left_anti")
    j = per_day.join(first, KEY, "left")
    return j.groupBy("tienda", "day").agg(
        F.count_if(F.col("first_day") == F.col("day")).alias("new_products"),
        F.count(F.lit(1)).alias("seen_products"),
    )


NEW_LISTINGS_DAILY_SQL = "WITH " + q.VALID.strip() + """,
pd AS (SELECT DISTINCT tienda, product_id, scraped_at::DATE AS day FROM valid),
f AS (SELECT tienda, product_id, min(day) AS first_day FROM pd GROUP BY ALL),
fn AS (SELECT * FROM f WHERE (tienda, product_id) NOT IN (SELECT (tienda, product_id) FROM offer_state))
SELECT tienda, day, count(*) FILTER (WHERE fn.first_day = pd.day) AS new_products, count(*) AS seen_products
FROM pd LEFT JOIN fn USING (tienda, product_id) GROUP BY tienda, day"""


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Observations that arrived after a later-scraped observation of the same product."""
    o = observations(spark, tables, distinct=False).select(*KEY, "seq", "scraped_at")
    w = prefix_value(o, KEY, "seq", "scraped_at", "prior_max", "max")
    lag_s = F.floor(
        (F.unix_micros(F.to_timestamp("prior_max")) - F.unix_micros(F.to_timestamp("scraped_at")))
        / F.lit(1_000_000)
    ).cast("long")
    return w.where(F.col("prior_max") > F.col("scraped_at")).select(
        "seq", *KEY, "scraped_at", lag_s.alias("lag_seconds")
    )


LATE_ARRIVALS_SQL = "WITH " + q.VALID.strip() + """,
w AS (SELECT *, max(scraped_at) OVER (PARTITION BY tienda, product_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM valid)
SELECT seq, tienda, product_id, scraped_at,
  ((epoch_us(prior_max) - epoch_us(scraped_at)) // 1000000)::BIGINT AS lag_seconds
FROM w WHERE prior_max > scraped_at"""


def lower_median(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group: n and the value at rank ceil(n/2) ascending (duplicates counted).

    Values are first counted per (group, value) with map-side combining, so the window only
    sees distinct values of a group, never all of its rows.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*group).orderBy(F.col(value))
    cum = counts.select(
        *group, value, F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__cum"),
        F.sum("__c").over(Window.partitionBy(*group)).alias("n"),
    )
    return (
        cum.where(F.col("__cum") >= F.ceil(F.col("n") / 2))
        .groupBy(*group)
        .agg(F.min(value).alias("med"), F.first("n").alias("n"))
    )


def price_outliers(spark: SparkSession, tables: str, min_obs: int = 5) -> DataFrame:
    """Observations three times above or below the product's median price."""
    p = priced(spark, tables).select(*KEY, "seq", "price")
    med = lower_median(p, KEY, "price")
    j = p.join(med, KEY).where(F.col("n") >= min_obs)
    hit = (F.col("price") >= F.col("med") * 3) | (F.col("price") <= F.col("med") / F.lit(3.0))
    return j.where(hit).select(
        "seq", *KEY, "price", "med", (F.col("price") / F.col("med")).alias("ratio")
    )


PRICE_OUTLIERS_SQL = "WITH " + q.PRICED.strip() + """,
r AS (SELECT *, row_number() OVER (PARTITION BY tienda, product_id ORDER BY price) AS rk,
        count(*) OVER (PARTITION BY tienda, product_id) AS n FROM priced),
m AS (SELECT tienda, product_id, any_value(n) AS n, min(price) FILTER (WHERE rk = ceil(n / 2.0)) AS med FROM r GROUP BY ALL)
SELECT seq, tienda, product_id, price, med, price / med AS ratio
FROM priced JOIN m USING (tienda, product_id)
WHERE n >= 5 AND (price >= 3 * med OR price <= med / 3.0)"""


def price_index_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily index per category: lower median over products of day price / first price."""
    p = priced(spark, tables).select(*KEY, "seq", "price", "cat", F.to_date("scraped_at").alias("day"))
    base = p.groupBy(*KEY).agg(F.min_by("price", "seq").alias("base"))
    daily = p.groupBy(*KEY, "day").agg(F.max_by(F.struct("price", "cat"), "seq").alias("last"))
    j = daily.join(base, KEY).select(
        F.col("last.cat").alias("categoria"), "day",
        (F.col("last.price") / F.col("base")).alias("ratio"),
    )
    med = lower_median(j, ["categoria", "day"], "ratio")
    return med.select("categoria", "day", F.col("med").alias("index"), F.col("n").alias("products"))


PRICE_INDEX_DAILY_SQL = "WITH " + q.PRICED.strip() + """,
b AS (SELECT tienda, product_id, arg_min(price, seq) AS base FROM priced GROUP BY ALL),
d AS (SELECT tienda, product_id, scraped_at::DATE AS day, arg_max(price, seq) AS price, arg_max(cat, seq) AS categoria
      FROM priced GROUP BY ALL),
r AS (SELECT categoria, day, price / base AS ratio FROM d JOIN b USING (tienda, product_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY categoria, day ORDER BY ratio) AS rk,
        count(*) OVER (PARTITION BY categoria, day) AS n FROM r)
SELECT categoria, day, min(ratio) FILTER (WHERE rk = ceil(n / 2.0)) AS index, any_value(n) AS products
FROM k GROUP BY ALL"""


def discount_depth_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Promotion depth per store and category in 10-point bands."""
    o = observations(spark, tables).where(
        F.col("precio_num").isNotNull() & F.col("promocion_num").isNotNull()
        & (F.col("promocion_num") > 0) & (F.col("promocion_num") < F.col("precio_num"))
    )
    depth = F.lit(100.0) - F.col("promocion_num") * F.lit(100) / F.col("precio_num")
    band = (F.floor(depth / 10) * 10).cast("int")
    return o.groupBy("tienda", F.col("cat").alias("categoria"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("observations")
    )


DISCOUNT_DEPTH_DISTRIBUTION_SQL = "WITH " + q.VALID.strip() + f""",
u AS (SELECT tienda, cat AS categoria, {q.price_num('precio')} AS n, {q.price_num('promocion')} AS p FROM valid)
SELECT tienda, categoria, (floor((100 - p * 100.0 / n) / 10) * 10)::INTEGER AS band, count(*) AS observations
FROM u WHERE n IS NOT NULL AND p IS NOT NULL AND p > 0 AND p < n GROUP BY ALL"""


def rating_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Average rating and rated listings per brand and category of the store with ratings."""
    o = fo.keyed(of.distinct_offers(spark, tables)).where(
        (F.col("tienda") == "Sabana") & (F.col("calificacion") > 0) & (F.col("calificacion") <= 5)
    )
    brand = F.upper(text.strip_ws(F.col("marca")))
    return o.groupBy(brand.alias("brand"), F.col("cat").alias("categoria")).agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("calificacion").alias("avg_rating")
    )


RATING_SUMMARY_SQL = "WITH " + q.KEYED_OFFERS.strip() + f"""
SELECT upper({q.trim_ws('marca')}) AS brand, cat AS categoria, count(*) AS ratings, avg(calificacion) AS avg_rating
FROM keyed WHERE tienda = 'Sabana' AND calificacion > 0 AND calificacion <= 5 GROUP BY ALL"""


def seller_share(spark: SparkSession, tables: str) -> DataFrame:
    """Marketplace seller mix: observations and distinct products per seller."""
    o = observations(spark, tables).where(F.col("tienda") == "Llanos")
    seller = F.coalesce(text.strip_ws(F.col("vendedor")), F.lit("Llanos"))
    return o.groupBy(seller.alias("seller")).agg(
        F.count(F.lit(1)).alias("observations"), F.count_distinct("product_id").alias("products")
    )


SELLER_SHARE_SQL = "WITH " + q.VALID.strip() + f"""
SELECT coalesce({q.trim_ws('vendedor')}, 'Llanos') AS seller, count(*) AS observations,
  count(DISTINCT product_id) AS products
FROM valid WHERE tienda = 'Llanos' GROUP BY ALL"""


def distinct_products_approx(spark: SparkSession, tables: str, exact_below: int = 200) -> DataFrame:
    """Approximate distinct products per store and day (HyperLogLog++, 1 % error); groups
    whose estimate is small are counted exactly so small counts are exact."""
    o = observations(spark, tables, distinct=False).select(
        "tienda", F.to_date("scraped_at").alias("day"), "product_id"
    )
    approx = o.groupBy("tienda", "day").agg(
        F.approx_count_distinct("product_id", 0.01).alias("approx_products")
    )
    small = approx.where(F.col("approx_products") < exact_below).select("tienda", "day")
    exact = (
        o.join(small, ["tienda", "day"], "left_semi")
        .groupBy("tienda", "day")
        .agg(F.count_distinct("product_id").alias("exact"))
    )
    return approx.join(exact, ["tienda", "day"], "left").select(
        "tienda", "day", F.coalesce(F.col("exact"), F.col("approx_products")).alias("approx_products")
    )


def current_priced(spark: SparkSession, tables: str) -> DataFrame:
    return sn.snapshot(spark, tables).withColumn("price", money.price_value(F.col("precio")))


def price_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of current prices per store and category."""
    s = current_priced(spark, tables).where(F.col("price").isNotNull())
    qs = F.percentile_approx("price", [0.5, 0.9], 100000)
    return s.groupBy("tienda", "categoria").agg(F.count(F.lit(1)).alias("n"), qs.alias("qs")).select(
        "tienda", "categoria", "n", F.col("qs")[0].alias("p50"), F.col("qs")[1].alias("p90")
    )


def bi_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Listings and price statistics by store, category and brand with subtotals."""
    s = current_priced(spark, tables).withColumn("marca", F.coalesce("marca", F.lit("(null)")))
    return s.rollup("tienda", "categoria", "marca").agg(
        F.count(F.lit(1)).alias("listings"), F.count("price").alias("priced"),
        F.avg("price").alias("avg_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def _snapshot_sql(select: str) -> str:
    return "WITH " + sn.SNAPSHOT_CTE.strip() + ",\n" + select


BI_ROLLUP_SQL = _snapshot_sql(f"""s AS (SELECT tienda, categoria, coalesce(marca, '(null)') AS marca,
  {q.price_num('precio')} AS price FROM snapshot)
SELECT tienda, categoria, marca, count(*) AS listings, count(price) AS priced, avg(price) AS avg_price,
  min(price) AS min_price, max(price) AS max_price
FROM s GROUP BY ROLLUP (tienda, categoria, marca)""")


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, spread: str,
          buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by ``order``, without one task holding a whole group.

    Each group is first cut into ``buckets`` hash buckets of ``spread``; the top k of each
    bucket contains the top k of the group, so the final window sees at most k x buckets
    rows per group.
    """
    b = F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets))
    local = df.withColumn("__b", b).withColumn(
        "__r", F.row_number().over(Window.partitionBy(*group, "__b").orderBy(*order))
    ).where(F.col("__r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).drop("__b", "__r")


def cheapest_topk_per_category(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The k cheapest current listings in each category across all stores."""
    s = current_priced(spark, tables).where(F.col("price").isNotNull())
    t = top_k(s, ["categoria"], [F.col("price"), F.col("tienda"), F.col("product_id")], k,
              "product_id")
    return t.select("categoria", F.col("rank").cast("int").alias("rank"), "tienda", "product_id", "price")


CHEAPEST_TOPK_PER_CATEGORY_SQL = _snapshot_sql(f"""s AS (SELECT *, {q.price_num('precio')} AS price FROM snapshot),
r AS (SELECT categoria, row_number() OVER (PARTITION BY categoria ORDER BY price, tienda, product_id) AS rank,
  tienda, product_id, price FROM s WHERE price IS NOT NULL)
SELECT categoria, rank::INTEGER AS rank, tienda, product_id, price FROM r WHERE rank <= 5""")


def store_price_compare(spark: SparkSession, tables: str) -> DataFrame:
    """The same product across stores: lowest and highest price, spread, cheapest store."""
    s = current_priced(spark, tables).where(F.col("price").isNotNull())
    per_store = s.groupBy(text.name_key(F.col("nombre")).alias("name_key"), "tienda").agg(
        F.min("price").alias("price")
    )
    g = per_store.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("n_stores"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(F.struct("price", "tienda")).alias("best"),
    )
    return g.where(F.col("n_stores") >= 2).select(
        "name_key", "n_stores", "min_price", "max_price",
        ((F.col("max_price") - F.col("min_price")) * F.lit(100.0) / F.col("min_price")).alias("spread_pct"),
        F.col("best.tienda").alias("cheapest_store"),
    )


STORE_PRICE_COMPARE_SQL = _snapshot_sql(f"""s AS (SELECT {q.name_key('nombre')} AS name_key, tienda,
  min({q.price_num('precio')}) AS price FROM snapshot WHERE {q.price_num('precio')} IS NOT NULL GROUP BY ALL)
SELECT name_key, count(*) AS n_stores, min(price) AS min_price, max(price) AS max_price,
  (max(price) - min(price)) * 100.0 / min(price) AS spread_pct,
  arg_min(tienda, (price, tienda)) AS cheapest_store
FROM s GROUP BY name_key HAVING count(*) >= 2""")


def offer_sample_stratified(spark: SparkSession, tables: str, k: int = 20, seed: int = 7) -> DataFrame:
    """Up to k current listings per store and category, each subset equally likely.

    A listing's draw is a seeded hash of its key, so a fixed seed gives the same sample.
    """
    s = sn.snapshot(spark, tables)
    draw = F.xxhash64(F.lit(seed), F.col("tienda"), F.col("product_id"))
    s = s.withColumn("__draw", draw)
    t = top_k(s, ["tienda", "categoria"], [F.col("__draw"), F.col("product_id")], k, "product_id")
    return t.select("tienda", "categoria", "product_id", "nombre", "precio")


def price_change_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """How often stores reprice: per store and category, priced products, observations,
    price changes, products that changed at least once, and changes per product."""
    p = priced(spark, tables, distinct=False).select(*KEY, "seq", "price", "cat")
    w = prefix_value(p, KEY, "seq", "price", "old_price", "last")
    changed = F.col("old_price").isNotNull() & (F.col("price") != F.col("old_price"))
    g = w.groupBy("tienda", F.col("cat").alias("categoria")).agg(
        F.count_distinct(*KEY).alias("products"),
        F.count(F.lit(1)).alias("observations"),
        F.count_if(changed).alias("changes"),
        F.count_distinct(F.when(changed, F.col("product_id"))).alias("changed_products"),
    )
    return g.withColumn("changes_per_product", F.col("changes") / F.col("products"))


PRICE_CHANGE_FREQUENCY_SQL = "WITH " + q.PRICED.strip() + """,
h AS (SELECT *, lag(price) OVER (PARTITION BY tienda, product_id ORDER BY seq) AS old_price FROM priced)
SELECT tienda, cat AS categoria, count(DISTINCT (tienda, product_id)) AS products, count(*) AS observations,
  count(*) FILTER (WHERE old_price IS NOT NULL AND price <> old_price) AS changes,
  count(DISTINCT CASE WHEN old_price IS NOT NULL AND price <> old_price THEN product_id END) AS changed_products,
  count(*) FILTER (WHERE old_price IS NOT NULL AND price <> old_price) / count(DISTINCT (tienda, product_id)) AS changes_per_product
FROM h GROUP BY ALL"""


def promo_duration(spark: SparkSession, tables: str) -> DataFrame:
    """One row per promotion run of each product: from the first to the last observation
    showing a promotion, until an observation without one ends the run.

    The last observation without a promotion before each row (a block-wise prefix maximum,
    so a very busy product is not sorted in one task) names the run a row belongs to; the
    runs themselves are an aggregation. ``ongoing`` marks a run that holds the product's
    latest observation.
    """
    o = observations(spark, tables, distinct=False).select(
        *KEY, "seq", "scraped_at", F.col("promocion_num").alias("promo"))
    o = o.withColumn("__off", F.when(F.col("promo").isNull(), F.col("seq")))
    runs = prefix_value(o, KEY, "seq", "__off", "run_after", "max").where(F.col("promo").isNotNull())
    runs = runs.groupBy(*KEY, F.coalesce(F.col("run_after"), F.lit(-1)).alias("run_after")).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min_by("scraped_at", "seq").alias("started_at"),
        F.max_by("scraped_at", "seq").alias("ended_at"),
        F.count(F.lit(1)).alias("n_obs"), F.min("promo").alias("lowest_promo"),
    )
    latest = o.groupBy(*KEY).agg(F.max("seq").alias("__latest"))
    seconds = F.unix_seconds(F.to_timestamp("ended_at")) - F.unix_seconds(F.to_timestamp("started_at"))
    return runs.join(latest, KEY).select(
        *KEY, "first_seq", "last_seq", "started_at", "ended_at", "n_obs",
        seconds.alias("duration_seconds"), "lowest_promo",
        (F.col("last_seq") == F.col("__latest")).alias("ongoing"),
    )


PROMO_DURATION_SQL = "WITH " + q.VALID.strip() + f""",
p AS (SELECT seq, tienda, product_id, scraped_at, {q.price_num('promocion')} AS promo FROM valid),
g AS (SELECT *, max(CASE WHEN promo IS NULL THEN seq END) OVER (PARTITION BY tienda, product_id
        ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_after FROM p),
latest AS (SELECT tienda, product_id, max(seq) AS m FROM p GROUP BY tienda, product_id)
SELECT g.tienda, g.product_id, min(seq) AS first_seq, max(seq) AS last_seq,
  arg_min(scraped_at, seq) AS started_at, arg_max(scraped_at, seq) AS ended_at, count(*) AS n_obs,
  floor(epoch(arg_max(scraped_at, seq)))::BIGINT - floor(epoch(arg_min(scraped_at, seq)))::BIGINT
    AS duration_seconds,
  min(promo) AS lowest_promo, max(seq) = any_value(latest.m) AS ongoing
FROM g JOIN latest USING (tienda, product_id)
WHERE promo IS NOT NULL
GROUP BY g.tienda, g.product_id, coalesce(run_after, -1)"""


# The marketplace store and the seller name it uses for its own listings.
MARKETPLACE = "Llanos"
MARKETPLACE_SELLER = "Llanos"


def seller_price_gap(spark: SparkSession, tables: str, store: str = MARKETPLACE,
                     own_seller: str = MARKETPLACE_SELLER) -> DataFrame:
    """Marketplace products offered by two or more sellers: the store's own lowest price,
    the cheapest other seller and the gap between them (positive when a seller undercuts
    the store; null when the store does not sell the product itself).

    A product is a name key (as in store_price_compare) among current listings; both steps
    are aggregations, so a product listed by very many sellers is combined map-side.
    """
    s = current_priced(spark, tables).where((F.col("tienda") == store) & F.col("price").isNotNull())
    seller = F.coalesce(text.strip_ws(F.col("vendedor")), F.lit(own_seller))
    per_seller = s.groupBy(text.name_key(F.col("nombre")).alias("name_key"), seller.alias("seller")) \
        .agg(F.min("price").alias("price"))
    own = F.col("seller") == own_seller
    g = per_seller.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("n_sellers"),
        F.min(F.when(own, F.col("price"))).alias("store_price"),
        F.min(F.when(~own, F.struct("price", "seller"))).alias("best"),
    )
    gap = F.col("store_price") - F.col("best.price")
    return g.where(F.col("n_sellers") >= 2).select(
        "name_key", "n_sellers", "store_price", F.col("best.seller").alias("cheapest_seller"),
        F.col("best.price").alias("cheapest_seller_price"), gap.alias("gap"),
        (gap * F.lit(100.0) / F.col("store_price")).alias("gap_pct"),
    )


SELLER_PRICE_GAP_SQL = _snapshot_sql(f"""s AS (SELECT {q.name_key('nombre')} AS name_key,
  coalesce({q.trim_ws('vendedor')}, '{MARKETPLACE_SELLER}') AS seller, min({q.price_num('precio')}) AS price
  FROM snapshot WHERE tienda = '{MARKETPLACE}' AND {q.price_num('precio')} IS NOT NULL GROUP BY ALL),
g AS (SELECT name_key, count(*) AS n_sellers,
  min(price) FILTER (WHERE seller = '{MARKETPLACE_SELLER}') AS store_price,
  arg_min(seller, (price, seller)) FILTER (WHERE seller <> '{MARKETPLACE_SELLER}') AS cheapest_seller,
  min(price) FILTER (WHERE seller <> '{MARKETPLACE_SELLER}') AS cheapest_seller_price
  FROM s GROUP BY name_key HAVING count(*) >= 2)
SELECT *, store_price - cheapest_seller_price AS gap,
  (store_price - cheapest_seller_price) * 100.0 / store_price AS gap_pct FROM g""")
