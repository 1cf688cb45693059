"""Streaming alerts for price drops of at least a given share against the previous price.

A row that arrives after a later price of its product can't change alerts already sent; it is
kept in a table of late rows. Rows of other products, and files in any order, don't matter.

State is one row per product with its last priced observation, in hash buckets of the
product key; each micro-batch reads the buckets of its products, finds its price changes
against that state and within the batch, appends the alerts as the batch's
version of the alert sink (written once, so a replayed batch emits nothing twice) and
publishes the rewritten buckets as the state's next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import money
from vitrina.operators import fold as fo
from vitrina.operators.windows import prefix_value
from vitrina.sources.storage import MIN_BUCKETS, BucketedTable, VersionedTable, written
from vitrina.streaming.common import each_once, previous, read_offer_stream, run_batches

# An alert fires when the new price is at most this share of the previous one.
DROP_SHARE = 0.9
# What the job reads of an offer.
READ = ["seq", "tienda", "enlace", "categoria", "present", "precio"]


def priced_rows(rows: DataFrame) -> DataFrame:
    k = fo.keyed(rows).where(F.col("reject").isNull())
    return k.withColumn("price", money.price_value(F.col("precio"))).where(
        F.col("price").isNotNull()
    ).select("tienda", "product_id", "seq", "price")


def start_price_drop_stream(spark: SparkSession, landing: str, out_root: str,
                            share: float = DROP_SHARE, files_per_batch: int | None = 1,
                            until_done: bool = True, n_buckets: int = MIN_BUCKETS):
    """Start the alert stream. The last-price state is kept in ``n_buckets`` hash buckets of
    the product key; a micro-batch reads and rewrites only the buckets of its products."""
    state = BucketedTable(spark, f"{out_root}/last_price", fo.KEY, n_buckets)
    alerts = VersionedTable(spark, f"{out_root}/alerts")
    late = VersionedTable(spark, f"{out_root}/late")
    arrived = VersionedTable(spark, f"{out_root}/arrived")

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if state.is_published(version):
            return
        prev = previous(state, version)
        rows = written(priced_rows(each_once(batch, arrived, version)), "price_drops", "priced")
        touched = sorted(rows.agg(F.collect_set(state.bucket())).first()[0])
        both = rows.withColumn("is_new", F.lit(True))
        if prev is not None:
            before = state.read(prev, touched)
            rows = rows.join(before.select(*fo.KEY, F.col("seq").alias("last_seq")), fo.KEY, "left")
            is_late = F.coalesce(F.col("seq") < F.col("last_seq"), F.lit(False))
            late.publish(rows.where(is_late).drop("last_seq"), version)
            both = rows.where(~is_late).drop("last_seq").withColumn("is_new", F.lit(True)).unionByName(
                before.withColumn("is_new", F.lit(False)))
        w = prefix_value(both, fo.KEY, "seq", "price", "old_price", "last")
        hit = w.where(F.col("is_new") & F.col("old_price").isNotNull()
                      & (F.col("price") != F.col("old_price"))
                      & (F.col("price") <= F.col("old_price") * F.lit(share)))
        if not alerts.is_published(version):
            alerts.publish(hit.select("seq", "tienda", "product_id", "old_price",
                                      F.col("price").alias("new_price")), version)
        last = both.groupBy(*fo.KEY).agg(F.max(F.struct("seq", "price")).alias("l")).select(
            *fo.KEY, "l.seq", "l.price")
        state.publish_buckets(last, version, prev)

    return run_batches(read_offer_stream(spark, landing, files_per_batch).select(READ),
                       f"{out_root}/checkpoint", apply, until_done)


def _all_versions(table: VersionedTable, schema: str) -> DataFrame:
    paths = [table.info(v)["path"] for v in table.versions()]
    return table.spark.read.schema(schema).parquet(*paths) if paths else table.spark.createDataFrame([], schema)


def emitted_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """Every alert the stream has emitted."""
    return _all_versions(VersionedTable(spark, f"{out_root}/alerts"),
                         "seq bigint, tienda string, product_id string, old_price bigint, new_price bigint")


def late_prices(spark: SparkSession, out_root: str) -> DataFrame:
    """Every price that arrived after a later one of its product, and so raised no alert."""
    return _all_versions(VersionedTable(spark, f"{out_root}/late"),
                         "tienda string, product_id string, seq bigint, price bigint")
