"""Shared pieces of the offer streams."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.sources.storage import VersionedTable
from vitrina.sources.tables import SCHEMAS


def read_offer_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Landed offer files as a stream with the fixed offer schema, oldest files first.

    Without ``files_per_batch`` a micro-batch takes every file that waits."""
    reader = spark.readStream.schema(SCHEMAS["scraped_offers"]).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def each_once(batch: DataFrame, arrived: VersionedTable, version: int) -> DataFrame:
    """The batch without repeated rows and rows of earlier versions, by seq.

    ``arrived`` keeps each version's rows with their range of seqs. Only versions whose range meets
    the batch's are looked up: none of them while offers arrive in order. The result is read from
    there, so later steps run as an ordinary batch job, with partitions that fit its size.
    """
    if not arrived.is_published(version):
        seq = F.coalesce("seq", F.lit(-1))
        low, high = batch.agg(F.min(seq), F.max(seq)).first()
        prev = previous(arrived, version)
        ranges = arrived.info(prev)["ranges"] if prev is not None else []
        arrived.publish(batch, version, meta={"ranges": ranges if low is None else [*ranges, [version, low, high]]})
    info, reader = arrived.info(version), arrived.spark.read
    rows = reader.schema(batch.schema).parquet(info["path"]).dropDuplicates(["seq"])
    mine = [r for r in info["ranges"] if r[0] == version]
    paths = [arrived.info(v)["path"] for v, low, high in info["ranges"]
             if v != version and any(low <= end and high >= start for _, start, end in mine)]
    if not paths:
        return rows
    old = reader.schema("seq long").parquet(*paths).withColumnRenamed("seq", "old_seq")
    return rows.join(old, F.col("seq").eqNullSafe(F.col("old_seq")), "left_anti")


def pass_over(batch: DataFrame) -> None:
    """Compute a batch whose results are there already: its part of the state is saved only then."""
    batch.write.format("noop").mode("overwrite").save()


def run_batches(
    stream: DataFrame,
    checkpoint: str,
    apply: Callable[[DataFrame, int], None],
    until_done: bool = True,
    timeout_seconds: int | None = None,
    mode: str = "append",
):
    """Run ``apply(batch_df, batch_id)`` per micro-batch with the given checkpoint.

    With ``until_done`` the query processes every landed file and stops (availableNow). State
    is kept in RocksDB, outside the executors' heap.
    """
    conf, name = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    writer = stream.writeStream.outputMode(mode).foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if until_done:
        query.awaitTermination(timeout_seconds)
    return query


def previous(table: VersionedTable, version: int) -> int | None:
    """Greatest published version below ``version``."""
    return table.latest(below=version)
