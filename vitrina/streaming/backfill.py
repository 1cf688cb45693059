"""The live snapshot from offers that several crawlers deliver in any order.

The fold's history, one row per product and category, merges by maximum. It is kept by Spark's
own streaming aggregation, so a late or repeated row finds the values it has to beat however
long ago they came. Each micro-batch puts out the history rows it changed. They are appended to
a log, from which any reader gets the current snapshot; the log is merged into a base from time
to time. A batch that runs again after a stop writes the same rows, which change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import fold as fo
from vitrina.sources.storage import VersionedTable
from vitrina.streaming.common import pass_over, read_offer_stream, run_batches

# Batches after which the log becomes part of the base.
MERGE_EVERY = 20


def _tables(spark: SparkSession, out_root: str) -> tuple[VersionedTable, VersionedTable]:
    return VersionedTable(spark, f"{out_root}/base"), VersionedTable(spark, f"{out_root}/changes")


def start_backfill_stream(
    spark: SparkSession, landing: str, state: DataFrame, out_root: str, files_per_batch: int | None = 1,
    until_done: bool = True, merge_every: int = MERGE_EVERY,
):
    """Fold landed offer files, in whatever order and cut, into the stored ``state``.

    Started again with the same ``out_root``, it goes on where it stopped.
    """
    base, changes = _tables(spark, out_root)
    base.publish(fo.state_history(state), 0)

    def apply(changed: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if not changes.publish(changed, version):
            pass_over(changed)
        if version % merge_every == 0:
            base.publish(history(spark, out_root), version)

    def reject(rows: DataFrame, batch_id: int) -> None:
        VersionedTable(spark, f"{out_root}/rejects").publish(rows, batch_id + 1)

    offers = fo.keyed(read_offer_stream(spark, landing, files_per_batch))
    refused = offers.where(F.col("reject").isNotNull()).select("seq", "tienda", F.col("reject").alias("reason"), "scraped_at")
    return (run_batches(fo.observed(offers), f"{out_root}/checkpoint", apply, until_done, mode="update"),
            run_batches(refused, f"{out_root}/checkpoint_rejects", reject, until_done))


def history(spark: SparkSession, out_root: str) -> DataFrame:
    """Base and log together, merged."""
    base, changes = _tables(spark, out_root)
    start = base.latest()
    paths = [changes.info(v)["path"] for v in changes.listed() if v > start and changes.is_published(v)]
    rows = base.read(start)
    return fo.merged(rows.unionByName(spark.read.schema(rows.schema).parquet(*paths)) if paths else rows)


def live_snapshot(spark: SparkSession, out_root: str) -> DataFrame:
    """The snapshot with every batch so far."""
    return fo.settled(history(spark, out_root))


def rejected_offers(spark: SparkSession, out_root: str) -> DataFrame:
    """Offers that can't be applied, each once, and why."""
    table = VersionedTable(spark, f"{out_root}/rejects")
    return spark.read.schema("seq long, tienda string, reason string, scraped_at timestamp_ntz").parquet(
        *[table.info(v)["path"] for v in table.versions()]).dropDuplicates(["seq"])
