"""Daily lowest, highest and last price per product, computed on offers read as a stream.

State is the per-(product, day) aggregate table itself, kept in hash buckets of the day and
product, so no task holds a whole day. Each micro-batch is merged bucket by bucket. Every row
counts once, whatever the order of the files. Days older than the newest day seen minus a grace
period are appended to a table of finished days, and once more for products of which an even
later row comes in.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import money
from vitrina.operators import fold as fo
from vitrina.sources.storage import MIN_BUCKETS, BucketedTable, VersionedTable, written
from vitrina.streaming.common import each_once, previous, read_offer_stream, run_batches

KEY = ["tienda", "product_id", "day"]
COLUMNS = ["tienda", "product_id", "day", "min_price", "max_price", "last_price", "n_obs"]
# What the job reads of an offer.
READ = ["seq", "tienda", "enlace", "categoria", "present", "precio", "scraped_at"]


def daily_partials(rows: DataFrame) -> DataFrame:
    """Per (product, day) partial aggregate of priced, applicable observations."""
    k = fo.keyed(rows).where(F.col("reject").isNull())
    k = k.withColumn("price", money.price_value(F.col("precio"))).where(F.col("price").isNotNull())
    return k.groupBy("tienda", "product_id", F.to_date("scraped_at").alias("day")).agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.max(F.struct(F.col("seq").alias("s"), F.col("price").alias("p"))).alias("last"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def merge(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two partial aggregates (all parts are associative)."""
    return a.unionByName(b).groupBy(*KEY).agg(
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        F.max("last").alias("last"), F.sum("n_obs").alias("n_obs"),
    )


def start_daily_price_stream(
    spark: SparkSession, landing: str, out_root: str, grace_days: int = 3,
    files_per_batch: int | None = 1, until_done: bool = True, n_buckets: int = MIN_BUCKETS,
):
    """Maintain the daily price table from landed offers; versions follow micro-batches.

    The table is kept in ``n_buckets`` hash buckets of product and day: a micro-batch reads
    and rewrites only the buckets its rows fall in.
    """
    aggs = BucketedTable(spark, f"{out_root}/daily", KEY, n_buckets)
    finished = VersionedTable(spark, f"{out_root}/finished_days")
    arrived = VersionedTable(spark, f"{out_root}/arrived")

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if not aggs.is_published(version):
            merge_batch(batch, version)
        # Also when the batch is run again because it stopped right after the table was published.
        done = finished_rows(aggs, version)
        if done is not None:
            finished.publish(done, version)

    def merge_batch(batch: DataFrame, version: int) -> None:
        prev = previous(aggs, version)
        info = aggs.info(prev) if prev is not None else {"horizon": None}
        rows = each_once(batch, arrived, version)
        part = written(daily_partials(rows), "daily_price", "partials")
        newest = rows.agg(F.max(F.to_date("scraped_at"))).first()[0]
        touched = part.agg(F.collect_set(aggs.bucket())).first()[0]
        merged = part if prev is None else merge(aggs.read(prev, sorted(touched)), part)
        old_h = info.get("horizon")
        horizon = old_h
        if newest is not None:
            h = newest - datetime.timedelta(days=grace_days)
            horizon = str(h) if old_h is None or str(h) > old_h else old_h
        aggs.publish_buckets(merged, version, prev, meta={"horizon": horizon})

    return run_batches(read_offer_stream(spark, landing, files_per_batch).select(READ),
                       f"{out_root}/checkpoint", apply, until_done)


def finished_rows(aggs: BucketedTable, version: int) -> DataFrame | None:
    """What a version adds to the finished days: days that its batch finished, and rows of days
    finished before that the batch changed."""
    now, prev = aggs.info(version), previous(aggs, version)
    before = aggs.info(prev) if prev is not None else {"horizon": None, "buckets": {}}
    if now["horizon"] is None:
        return None
    day, end = F.col("day"), F.lit(now["horizon"]).cast("date")
    if before["horizon"] is None:
        return aggs.read(version).where(day <= end)
    start = F.lit(before["horizon"]).cast("date")
    changed = [int(b) for b, path in now["buckets"].items() if before["buckets"].get(b) != path]
    late = aggs.read(version, changed).where(day <= start).exceptAll(aggs.read(prev, changed).where(day <= start))
    return aggs.read(version).where((day > start) & (day <= end)).unionByName(late)


def finished_days(spark: SparkSession, out_root: str) -> DataFrame:
    """Daily prices of the days that are finished, with all late rows so far."""
    table = VersionedTable(spark, f"{out_root}/finished_days")
    rows = spark.read.parquet(*[table.info(v)["path"] for v in table.versions()])
    return rows.groupBy(*KEY).agg(F.max_by(F.struct("min_price", "max_price", F.col("last.p").alias("last_price"), "n_obs"), "n_obs").alias("d")) \
        .select(*KEY, "d.*")


def daily_prices(spark: SparkSession, out_root: str) -> DataFrame:
    """The current daily price table."""
    t = VersionedTable(spark, f"{out_root}/daily").read()
    return t.select("tienda", "product_id", "day", "min_price", "max_price",
                    F.col("last.p").alias("last_price"), "n_obs")
