"""The keyed fold as a stream: each micro-batch of landed offers publishes a version.

What is kept is the fold's history per product and category. It merges by maximum, so rows
count whatever the order of the files they arrive in, and re-delivered rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import fold as fo
from vitrina.sources.storage import BucketedTable, buckets_for
from vitrina.streaming.common import previous, read_offer_stream, run_batches

# Versions after which the rows added to the buckets are merged.
MERGE_EVERY = 20


def snapshot_table(spark: SparkSession, out_root: str, n_buckets: int = 1) -> BucketedTable:
    """The stream's history; an existing table keeps the bucket count it was created with."""
    return BucketedTable(spark, f"{out_root}/snapshot", fo.KEY, n_buckets)


def start_fold_stream(
    spark: SparkSession,
    landing: str,
    state: DataFrame,
    out_root: str,
    files_per_batch: int | None = 1,
    until_done: bool = True,
    n_buckets: int | None = None,
    merge_every: int = MERGE_EVERY,
):
    """Fold landed offers into ``state`` one micro-batch at a time.

    Version 0 is the stored state; version b+1 is the history after micro-batch b. It is kept in
    hash buckets of the product key: a micro-batch adds its own history to the buckets its
    products fall in, so its cost follows the batch, not the size of the snapshot. Every
    ``merge_every`` versions the buckets are merged. Without ``n_buckets`` the count follows the size of the state
    the stream starts from (``storage.buckets_for``).
    """
    snaps = snapshot_table(spark, out_root)
    if not snaps.is_published(0):
        start = fo.state_history(state)
        snaps.n_buckets = n_buckets or buckets_for(start.count())
        snaps.publish_buckets(start, 0, None)

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if snaps.is_published(version):
            return
        prev = previous(snaps, version)
        if version % merge_every:
            snaps.publish_buckets(fo.observed(fo.keyed(batch)), version, prev, add=True)
        else:
            snaps.publish_buckets(fo.add_offers(snaps.read(prev), batch), version, None)

    return run_batches(read_offer_stream(spark, landing, files_per_batch),
                       f"{out_root}/checkpoint", apply, until_done)


def latest_snapshot(spark: SparkSession, out_root: str) -> DataFrame:
    """The snapshot after the newest version."""
    return fo.settled(fo.merged(snapshot_table(spark, out_root).read()))
