"""Versions of the documents that the fold overwrites, one for each change of chosen terms.

What a product's document holds after an observation is, for each field, the value assigned
last since the product's last change of category. Both are running values in arrival order.
Each key's rows are cut into blocks of ``seq``: running values are taken inside a block, and
a table with one row per block carries in what earlier blocks leave. A product with a huge
number of observations is thus spread over many tasks, and all rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators import fold as fo
from vitrina.operators.windows import SEQ_BLOCK

_FIRST = Window.unboundedPreceding


def _observed(offers: DataFrame, state: DataFrame, fields: list[str]) -> DataFrame:
    """Applicable observations and stored documents, each field with the seq that assigned it or null."""
    def given(field: str, present: Column) -> Column:
        return F.when(present, F.struct(F.col("seq").alias("s"), F.col(field).alias("v"))).alias(field)

    seen = fo.keyed(offers).where(F.col("reject").isNull()).select(
        *fo.KEY, "seq", "cat", "scraped_at", *[given(f, fo.assigned(f)) for f in fields])
    stored = fo.current_state(state).withColumnRenamed("last_seq", "seq").select(
        *fo.KEY, "seq", F.col("categoria").alias("cat"), F.lit(None).cast("timestamp_ntz").alias("scraped_at"),
        *[given(f, F.lit(True)) for f in fields])
    return seen.unionByName(stored)


def term_versions(offers: DataFrame, state: DataFrame, fields: list[str], width: int = SEQ_BLOCK) -> DataFrame:
    """One row for each time a product's category or one of ``fields`` became different.

    Columns: the product key, ``version`` (1, 2, ...), ``categoria``, ``fields``, ``valid_from``
    and ``valid_to`` (seqs, the latter null for the current version) and ``started_at``.
    """
    part = [*fo.KEY, "block"]
    rows = _observed(offers, state, fields).withColumn("block", F.floor(F.col("seq") / F.lit(width)))
    inside = Window.partitionBy(*part).orderBy("seq")
    # Re-delivered rows share their seq and come out once.
    rows = rows.withColumns({"before_seq": F.lag("seq").over(inside), "before_cat": F.lag("cat").over(inside)}).where(
        "before_seq is null or before_seq <> seq")
    rows = rows.withColumn("moved", F.when(F.col("before_cat") != F.col("cat"), F.col("seq")))

    blocks = rows.groupBy(*part).agg(
        F.min("seq").alias("enter_seq"), F.min_by("cat", "seq").alias("enter_cat"), F.max_by("cat", "seq").alias("last_cat"),
        F.max("moved").alias("moved"), *[F.max_by(f, F.col(f)["s"]).alias(f) for f in fields])
    by_block = Window.partitionBy(*fo.KEY).orderBy("block")
    earlier = by_block.rowsBetween(_FIRST, -1)
    blocks = blocks.withColumn("c_cat", F.lag("last_cat").over(by_block))
    blocks = blocks.withColumn("c_enter", F.when(~F.col("c_cat").eqNullSafe(F.col("enter_cat")), F.col("enter_seq")))
    blocks = blocks.withColumn("left", F.coalesce("moved", "c_enter")).select(
        *part, "c_cat", "c_enter", F.last("left", True).over(earlier).alias("c_moved"),
        *[F.last(f, True).over(earlier).alias(f"c_{f}") for f in fields])

    def terms(cat: str, since: Column, held: dict[str, Column]) -> Column:
        return F.struct(F.col(cat).alias("categoria"), *[F.when(v["s"] >= since, v["v"]).alias(f) for f, v in held.items()])

    upto = inside.rowsBetween(_FIRST, Window.currentRow)
    rows = rows.withColumns({"moved": F.max("moved").over(upto), **{f: F.last(f, True).over(upto) for f in fields}}).join(blocks, part)
    now = terms("cat", F.coalesce("moved", "c_enter", "c_moved"), {f: F.coalesce(F.col(f), F.col(f"c_{f}")) for f in fields})
    carried = F.when(F.col("c_cat").isNotNull(), terms("c_cat", F.col("c_moved"), {f: F.col(f"c_{f}") for f in fields}))
    rows = rows.select(*part, "seq", "scraped_at", "before_seq", now.alias("now"), carried.alias("carried"))
    before = F.when(F.col("before_seq").isNull(), F.col("carried")).otherwise(F.lag("now").over(inside))
    changed = rows.withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
    return numbered(changed.select(*part, "seq", "scraped_at", "now"), fo.KEY, "block", "seq", "version", "valid_to").select(
        *fo.KEY, "version", "now.*", F.col("seq").alias("valid_from"), "valid_to", F.col("scraped_at").alias("started_at"))


def numbered(rows: DataFrame, keys: list[str], block: str, order: str, number: str, following: str) -> DataFrame:
    """Add each row's position in its key by ``order``, from 1, and the ``order`` of the next row;
    ``block`` rises with ``order`` and cuts keys into parts that fit a task."""
    part = [*keys, block]
    inside = Window.partitionBy(*part).orderBy(order)
    rows = rows.withColumns({"__at": F.row_number().over(inside), "__next": F.lead(order).over(inside)})
    blocks = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first"))
    by_block = Window.partitionBy(*keys).orderBy(block)
    blocks = blocks.select(*part, F.coalesce(F.sum("n").over(by_block.rowsBetween(_FIRST, -1)), F.lit(0)).alias("__n"),
                           F.lead("first").over(by_block).alias("__later"))
    return rows.join(blocks, part).withColumns({
        number: F.col("__at") + F.col("__n"), following: F.coalesce("__next", "__later")}).drop("__at", "__next", "__n", "__later")
