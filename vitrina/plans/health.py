"""Whether crawlers still fill the fields they used to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions import money, text
from vitrina.operators import fold as fo
from vitrina.plans import offers as of
from vitrina.plans import sqlparts as q

# Days before a day that say what is usual, and the share of it from which down a field alerts.
USUAL_DAYS = 7
ALERT_SHARE = 0.5
_PRICES = ["precio", "promocion"]


def extraction_health(spark: SparkSession, tables: str) -> DataFrame:
    """How many of a store's offers have each field, by day, next to the share in the week before.

    A store that changes its page markup shows as a field that suddenly stays empty. Offers are
    counted per store and day first, so only these counts are put in order.
    """
    offers = of.distinct_offers(spark, tables)

    def filled(field: str):
        value = F.col(field)
        there = money.price_value(value).isNotNull() if field in _PRICES else value.isNotNull() & (text.strip_ws(value.cast("string")) != "")
        return F.count_if(fo.assigned(field) & there).alias(field)

    days = offers.groupBy("tienda", F.to_date("scraped_at").alias("day")).agg(
        F.count(F.lit(1)).alias("offers"), *[filled(f) for f in fo.FIELDS])
    # One row for each day of a store by now.
    week = Window.partitionBy("tienda").orderBy(F.datediff("day", F.lit("1970-01-01"))).rangeBetween(-USUAL_DAYS, -1)
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("filled"), (F.sum(f).over(week) / F.sum("offers").over(week)).alias("usual"))
                       for f in fo.FIELDS])
    out = days.withColumn("fields", fields).select("tienda", "day", "offers", F.explode("fields").alias("f")).select(
        "tienda", "day", "f.field", "offers", "f.filled", "f.usual")
    low = (F.col("usual") > 0) & (F.col("filled") / F.col("offers") <= F.col("usual") * ALERT_SHARE)
    return out.withColumn("alert", F.coalesce(low, F.lit(False)))


def _filled_sql(field: str) -> str:
    there = f"{q.price_num(field)} IS NOT NULL" if field in _PRICES else f"{field} IS NOT NULL AND {q.trim_ws(f'{field}::VARCHAR')} <> ''"
    return f"SELECT seq, '{field}' AS field, {q.has(field)} AND {there} AS filled FROM o"


EXTRACTION_HEALTH_SQL = "WITH o AS (SELECT DISTINCT ON (seq) * FROM scraped_offers),\nfields AS (" + "\nUNION ALL ".join(
    _filled_sql(f) for f in fo.FIELDS) + f"""),
days AS (SELECT tienda, scraped_at::DATE AS day, field, count(*) AS offers, count(*) FILTER (WHERE filled) AS filled
  FROM fields JOIN o USING (seq) GROUP BY ALL),
weeks AS (SELECT *, sum(filled) OVER w / sum(offers) OVER w AS usual FROM days WINDOW w AS (PARTITION BY tienda, field ORDER BY day
  RANGE BETWEEN INTERVAL {USUAL_DAYS} DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT tienda, day, field, offers, filled, usual, coalesce(usual > 0 AND filled / offers <= usual * {ALERT_SHARE}, false) AS alert FROM weeks"""
