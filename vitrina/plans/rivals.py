"""Stores that sell the same product, compared: who is cheapest when, and who answers price cuts.

Listings belong together when their current names have the same name key. Observations are
first reduced to changes of price. Changes are then swept in order of time, one week of a
product name at a time, so that no task holds a whole name; each week starts from the prices
known before it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions import text
from vitrina.operators import fold as fo
from vitrina.operators.ranks import lower_median
from vitrina.operators.versions import numbered
from vitrina.operators.windows import TIME_BLOCK_SECONDS, prefix_value
from vitrina.plans import analytics as an
from vitrina.plans import snapshot as sn
from vitrina.plans import sqlparts as q
from vitrina.sources.storage import written

DAY = 86_400_000_000  # microseconds, as all times here
WEEK = 7 * DAY
# How long after a price cut another store's cut still counts as its answer.
ANSWER = 7 * DAY
_BOARD = "name_key string, week long, at long, tienda string, old_price long, new_price long, board array<struct<price:long,tienda:string>>"


def _moment(micros: Column) -> Column:
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def price_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Changes of the price shown (promotion, else list price) of each product that has a name key:
    ``name_key, tienda, product_id, at, price``. Of prices seen at one moment, the last to arrive counts."""
    seen = an.observations(spark, tables, distinct=False).select(
        *fo.KEY, "seq", F.unix_micros(F.to_timestamp("scraped_at")).alias("at"), F.coalesce("promocion_num", "precio_num").alias("price"))
    seen = seen.where(F.col("price").isNotNull()).groupBy(*fo.KEY, "at").agg(F.max_by("price", "seq").alias("price"))
    steps = prefix_value(seen, fo.KEY, "at", "price", "before", "last", TIME_BLOCK_SECONDS * 1_000_000)
    steps = steps.where(~F.col("price").eqNullSafe(F.col("before"))).drop("before")
    names = sn.snapshot(spark, tables).select(*fo.KEY, text.name_key(F.col("nombre")).alias("name_key"))
    return steps.join(names.where("name_key <> ''"), fo.KEY)


def _with_known(changes: DataFrame) -> DataFrame:
    """``changes`` by week, with each product's price before a week at the head of it (``at`` null)."""
    changes = changes.withColumn("week", F.floor(F.col("at") / F.lit(WEEK)))
    last = changes.groupBy("name_key", *fo.KEY, "week").agg(F.max_by("price", "at").alias("price"))
    last = last.withColumn("until", F.lead("week").over(Window.partitionBy("name_key", *fo.KEY).orderBy("week")))
    weeks = changes.select("name_key", F.col("week").alias("into")).distinct()
    known = last.join(weeks, "name_key").where((F.col("into") > F.col("week")) & (F.col("into") <= F.coalesce("until", "into")))
    return changes.unionByName(known.select(
        "name_key", *fo.KEY, F.lit(None).cast("long").alias("at"), "price", F.col("into").alias("week")))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Changes of stores' lowest prices, with all stores' prices after each, from rows in order."""
    columns = ["name_key", "week", "at", "tienda", "product_id", "price"]
    rows = (r for b in batches for r in zip(*[b[c].tolist() for c in columns]))
    out = []
    for (name, week), own in groupby(rows, key=lambda r: r[:2]):
        prices: dict[tuple[str, str], int] = {}
        heaps: dict[str, list[tuple[int, str]]] = {}
        board: dict[str, int] = {}
        for at, together in groupby(own, key=lambda r: r[2]):
            touched = set()
            for _, _, _, store, product, price in together:
                prices[store, product] = price
                heapq.heappush(heaps.setdefault(store, []), (price, product))
                touched.add(store)
            before = {s: board.get(s) for s in touched}
            for s in touched:
                heap = heaps[s]
                while prices[s, heap[0][1]] != heap[0][0]:  # replaced since
                    heapq.heappop(heap)
                board[s] = heap[0][0]
            if at >= 0:
                now = [{"price": p, "tienda": s} for s, p in board.items()]
                out += [(name, week, at, s, old, board[s], now) for s, old in before.items() if old != board[s]]
        if len(out) > 5000:
            yield _frame(out)
            out = []
    yield _frame(out)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["name_key", "week", "at", "tienda", "old_price", "new_price", "board"])
    return out.astype({"old_price": "Int64"})


def store_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Each change of a store's lowest price of a product that two or more stores have shown:
    ``name_key, week, at, tienda, old_price, new_price, board``, the latter all stores' prices then."""
    changes = written(price_changes(spark, tables), "store_prices", "changes")
    several = changes.groupBy("name_key").agg(F.min("tienda").alias("a"), F.max("tienda").alias("b")).where("a <> b")
    rows = _with_known(changes.join(several.select("name_key"), "name_key", "left_semi"))
    rows = rows.withColumn("at", F.coalesce("at", F.lit(-1)))
    swept = rows.repartition("name_key", "week").sortWithinPartitions("name_key", "week", "at").mapInPandas(_sweep, _BOARD)
    return written(swept, "store_prices", "boards")


def cheapest_store_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """For each product that several stores sell, which of them was the cheapest from when to when.

    A price holds until the store shows another one. Spans leave no gap, and the next one always
    has another leader; of equally cheap stores the first by name leads.
    """
    moments = store_prices(spark, tables).groupBy("name_key", "week", "at").agg(F.first(F.array_min("board")).alias("best"))
    moments = moments.select("name_key", "week", "at", "best.price", F.col("best.tienda").alias("leader"))
    spans = prefix_value(moments, ["name_key"], "at", "leader", "before", "last", WEEK)
    spans = spans.where(~F.col("leader").eqNullSafe(F.col("before")))
    return numbered(spans, ["name_key"], "week", "at", "number", "until").select(
        "name_key", _moment(F.col("at")).alias("since"), _moment(F.col("until")).alias("until"), "leader", "price")


def price_cut_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Each price cut of a store next to each other store with the product, and that store's first
    cut within seven days after, its answer. A store's first price is no cut."""
    cuts = store_prices(spark, tables).where("new_price < old_price")
    asked = cuts.select("name_key", "at", "tienda", "old_price", "new_price", F.explode("board").alias("other")).select(
        "*", F.col("other.tienda").alias("rival"), F.col("other.price").alias("rival_price")).drop("other").where("rival <> tienda")
    # The next cut of a store after a moment is the last one before it when time runs backwards.
    own = cuts.select("name_key", F.col("tienda").alias("rival"), "at", F.struct((-F.col("at")).alias("back"), "new_price").alias("cut"))
    both = own.unionByName(asked.select("name_key", "rival", "at"), allowMissingColumns=True).groupBy("name_key", "rival", "at").agg(
        F.max("cut").alias("cut")).withColumn("back", -F.col("at"))
    answers = prefix_value(both, ["name_key", "rival"], "back", "cut", "answer", "max", WEEK)
    answers = answers.where(-F.col("answer.back") <= F.col("at") + ANSWER).select("name_key", "rival", "at", "answer")
    return asked.join(answers, ["name_key", "rival", "at"], "left").select(
        "name_key", _moment(F.col("at")).alias("cut_at"), "tienda", "old_price", "new_price", "rival", "rival_price",
        _moment(-F.col("answer.back")).alias("answered_at"), F.col("answer.new_price").alias("answer_price"))


def store_head_to_head(spark: SparkSession, tables: str) -> DataFrame:
    """Every two stores compared: products that one or both sell, who is cheaper on those, and the
    median of the first store's price relative to the second's."""
    listed = an.current_priced(spark, tables).where("price is not null").select(
        text.name_key(F.col("nombre")).alias("name_key"), "tienda", "price").where("name_key <> ''")
    prices = written(listed.groupBy("name_key", "tienda").agg(F.min("price").alias("price")), "store_head_to_head", "prices")
    sizes = prices.groupBy("tienda").count()
    # One row of all stores, of which there are few, makes the pairs.
    every = sizes.agg(F.collect_list(F.struct("tienda", "count")).alias("stores"))
    pairs = every.select("stores", F.explode("stores").alias("a")).select("a", F.explode("stores").alias("b")).where("a.tienda < b.tienda").select(
        F.col("a.tienda").alias("store_a"), F.col("b.tienda").alias("store_b"), F.col("a.count").alias("n_a"), F.col("b.count").alias("n_b"))
    a = prices.select("name_key", F.col("tienda").alias("store_a"), F.col("price").alias("a"))
    b = prices.select("name_key", F.col("tienda").alias("store_b"), F.col("price").alias("b"))
    both = a.join(b, "name_key").where("store_a < store_b").withColumn("ratio", F.col("a") / F.col("b"))
    keys = ["store_a", "store_b"]
    counts = both.groupBy(*keys).agg(F.count(F.lit(1)).alias("shared"), *[F.count_if(c).alias(n) for n, c in (
        ("a_cheaper", F.col("a") < F.col("b")), ("b_cheaper", F.col("a") > F.col("b")), ("equal_price", F.col("a") == F.col("b")))])
    rows = pairs.join(counts, keys, "left").fillna(0).join(lower_median(both, keys, "ratio", "median_ratio"), keys, "left")
    return rows.select(*keys, (F.col("n_a") - F.col("shared")).alias("only_a"), (F.col("n_b") - F.col("shared")).alias("only_b"),
                       "shared", "a_cheaper", "b_cheaper", "equal_price", "median_ratio")


STORE_HEAD_TO_HEAD_SQL = "WITH " + sn.SNAPSHOT_CTE.strip() + f""",
p AS (SELECT {q.name_key('nombre')} AS k, tienda, min({q.price_num('precio')}) AS price FROM snapshot
  WHERE {q.price_num('precio')} IS NOT NULL AND nombre IS NOT NULL AND {q.name_key('nombre')} <> '' GROUP BY ALL),
c AS (SELECT tienda, count(*) AS n FROM p GROUP BY ALL),
both_sell AS (SELECT a.tienda AS store_a, b.tienda AS store_b, a.price AS a, b.price AS b FROM p a JOIN p b ON a.k = b.k AND a.tienda < b.tienda)
SELECT x.tienda AS store_a, y.tienda AS store_b, any_value(x.n) - count(a) AS only_a, any_value(y.n) - count(a) AS only_b, count(a) AS shared,
  count(*) FILTER (WHERE a < b) AS a_cheaper, count(*) FILTER (WHERE a > b) AS b_cheaper,
  count(*) FILTER (WHERE a = b) AS equal_price, quantile_disc(a / b, 0.5) AS median_ratio
FROM c x JOIN c y ON x.tienda < y.tienda LEFT JOIN both_sell s ON s.store_a = x.tienda AND s.store_b = y.tienda GROUP BY ALL"""


_STORE_PRICES = "WITH " + sn.SNAPSHOT_CTE.strip() + f""",
named AS (SELECT tienda, product_id, {q.name_key('nombre')} AS name_key FROM snapshot),
seen AS (SELECT name_key, tienda, product_id, scraped_at AS ts,
    arg_max(coalesce({q.price_num('promocion')}, {q.price_num('precio')}), seq) AS price
  FROM valid JOIN named USING (tienda, product_id)
  WHERE name_key <> '' AND coalesce({q.price_num('promocion')}, {q.price_num('precio')}) IS NOT NULL GROUP BY ALL),
several AS (SELECT name_key FROM seen GROUP BY name_key HAVING count(DISTINCT tienda) > 1),
moments AS (SELECT DISTINCT name_key, ts FROM seen JOIN several USING (name_key)),
asked AS (SELECT name_key, m.ts, tienda, product_id FROM moments m JOIN (SELECT DISTINCT name_key, tienda, product_id FROM seen) USING (name_key)),
shown AS (SELECT a.name_key, a.ts, a.tienda, min(s.price) AS price FROM asked a ASOF JOIN seen s
  ON a.name_key = s.name_key AND a.tienda = s.tienda AND a.product_id = s.product_id AND a.ts >= s.ts GROUP BY ALL)"""

CHEAPEST_STORE_TIMELINE_SQL = _STORE_PRICES + """,
best AS (SELECT name_key, ts, arg_min(tienda, (price, tienda)) AS leader, min(price) AS price FROM shown GROUP BY ALL),
spans AS (SELECT * FROM best QUALIFY leader IS DISTINCT FROM lag(leader) OVER (PARTITION BY name_key ORDER BY ts))
SELECT name_key, ts AS since, lead(ts) OVER (PARTITION BY name_key ORDER BY ts) AS until, leader, price FROM spans"""

PRICE_CUT_RESPONSES_SQL = _STORE_PRICES + """,
moved AS (SELECT *, lag(price) OVER (PARTITION BY name_key, tienda ORDER BY ts) AS old_price FROM shown),
cuts AS (SELECT * FROM moved WHERE price < old_price)
SELECT c.name_key, c.ts AS cut_at, c.tienda, c.old_price, c.price AS new_price, r.tienda AS rival, r.price AS rival_price,
  min(a.ts) AS answered_at, arg_min(a.price, a.ts) AS answer_price
FROM cuts c JOIN shown r ON r.name_key = c.name_key AND r.ts = c.ts AND r.tienda <> c.tienda
LEFT JOIN cuts a ON a.name_key = c.name_key AND a.tienda = r.tienda AND a.ts > c.ts AND a.ts <= c.ts + INTERVAL 7 DAY
GROUP BY ALL"""
