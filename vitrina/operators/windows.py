"""Ordered per-key windows that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a product that
holds a third of all observations would be sorted by a single core. These operators split
each key's rows into fixed-width blocks of the ordering column, compute the window inside
each (key, block) partition, and carry what earlier blocks contribute through a small
per-(key, block) aggregate. A block never holds more than ``width`` distinct ordering
values, whatever the data size, and the carry table has one row per (key, block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of ordering blocks for arrival sequence numbers.
SEQ_BLOCK = 1 << 20
# Default width in seconds of time blocks; divides a day so day horizons are whole blocks.
TIME_BLOCK_SECONDS = 600

_BLOCK = "__block"


def prefix_value(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    how: str = "last",
    width: int = SEQ_BLOCK,
) -> DataFrame:
    """Add ``out`` = aggregate of ``value`` over the rows of the same key strictly before.

    ``how`` is 'last' (the value of the previous row, as ``lag``), 'max' or 'min'.
    Rows of one key with equal ``order`` are copies of one row and come out once.
    """
    blk = F.floor(F.col(order) / F.lit(width)).cast("long")
    d = df.withColumn(_BLOCK, blk)
    part = keys + [_BLOCK]
    w_in = Window.partitionBy(*part).orderBy(F.col(order))
    prev_order = F.lag(order).over(w_in)
    first = prev_order.isNull() | (prev_order != F.col(order))
    if how == "last":
        within = F.lag(value).over(w_in)
        block_agg = F.max_by(F.col(value), F.col(order))
    else:
        agg = F.max if how == "max" else F.min
        within = agg(F.col(value)).over(w_in.rangeBetween(Window.unboundedPreceding, -1))
        block_agg = agg(F.col(value))
    d = (
        d.withColumn("__within", within)
        .withColumn("__first", first)
        .withColumn("__inside", prev_order.isNotNull())
    )

    blocks = d.groupBy(*part).agg(block_agg.alias("__blk_val"))
    w_blk = Window.partitionBy(*keys).orderBy(F.col(_BLOCK))
    if how == "last":
        carry = F.lag("__blk_val").over(w_blk)
    else:
        agg = F.max if how == "max" else F.min
        carry = agg("__blk_val").over(w_blk.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(*part, carry.alias("__carry"))

    j = d.where(F.col("__first")).join(blocks, on=part, how="left")
    if how == "last":
        res = F.when(F.col("__inside"), F.col("__within")).otherwise(F.col("__carry"))
    elif how == "max":
        res = F.greatest(F.col("__within"), F.col("__carry"))
    else:
        res = F.least(F.col("__within"), F.col("__carry"))
    return j.withColumn(out, res).drop("__within", "__carry", "__first", "__inside", _BLOCK)


def _ticks(c: Column, unit_micros: int) -> Column:
    micros = F.unix_micros(F.to_timestamp(c))
    return micros if unit_micros == 1 else F.floor(micros / F.lit(unit_micros)).cast("long")


def _ends(df: DataFrame, keys: list[str], pos: str, value: str, out: str, width: int, span: int, how: str) -> DataFrame:
    """Add ``out`` = min or max of ``value`` over both cut ends of the frame [pos - span, pos).

    With ranges of ``pos`` of the given width, and ``span`` a whole number of them, the frame
    is the tail of one range, whole ranges, and the head of the row's own. Rows of the tail's
    range are copied into the row's partition, moved by ``span``. Both ends are then running
    aggregates, one in each direction, so the cost of a range is linear in its rows.
    """
    agg, combine = (F.min, F.least) if how == "min" else (F.max, F.greatest)
    rows = df.withColumn("__v", F.col(value)).withColumn("__own", F.lit(True))
    moved = df.select(*keys, (F.col(pos) + F.lit(span)).alias(pos), F.col(value).alias("__v"), F.lit(False).alias("__own"))
    both = rows.unionByName(moved, allowMissingColumns=True).withColumn(
        "__range", F.floor(F.col(pos) / F.lit(width)).cast("long"))
    w = Window.partitionBy(*keys, "__range")
    head = agg(F.when(F.col("__own"), F.col("__v"))).over(
        w.orderBy(F.col(pos)).rangeBetween(Window.unboundedPreceding, -1))
    tail = agg(F.when(~F.col("__own"), F.col("__v"))).over(
        w.orderBy(F.col(pos).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn("__head", head).withColumn("__tail", tail).where(F.col("__own")).withColumn(
        out, combine(F.col("__head"), F.col("__tail"))).drop("__own", "__v", "__range", "__head", "__tail")


def trailing_value(
    df: DataFrame,
    keys: list[str],
    ts: str,
    value: str,
    out: str,
    horizon_seconds: int,
    how: str = "min",
    block_seconds: int = TIME_BLOCK_SECONDS,
    whole_seconds: bool = True,
) -> DataFrame:
    """Add ``out`` = min or max of ``value`` over rows of the same key with time in
    [t - horizon, t), t the row's time, compared in whole seconds.

    With ``whole_seconds`` false times compare to the microsecond.
    The horizon must be a whole number K of blocks. For a row in block b the frame is the
    tail of block b-K, the whole blocks b-K+1 .. b-1 and the head of block b. The two ends
    come from the rows of those blocks. The whole blocks are a trailing frame over one row
    per block, cut in the same way into ranges of K-1 blocks, which leaves only ends.
    """
    if horizon_seconds % block_seconds:
        raise ValueError("horizon must be a whole number of blocks")
    k = horizon_seconds // block_seconds
    unit = 1_000_000 if whole_seconds else 1
    per_second = 1 if whole_seconds else 1_000_000
    block = block_seconds * per_second
    agg, combine = (F.min, F.least) if how == "min" else (F.max, F.greatest)

    base = df.withColumn("__t", _ticks(F.col(ts), unit))
    ends = _ends(base, keys, "__t", value, "__edge", block, horizon_seconds * per_second, how)
    number = F.floor(F.col("__t") / F.lit(block)).cast("long")
    if k == 1:
        return ends.withColumn(out, F.col("__edge")).drop("__t", "__edge")
    blocks = base.groupBy(*keys, number.alias(_BLOCK)).agg(agg(F.col(value)).alias("__bv"))
    blocks = _ends(blocks, keys, _BLOCK, "__bv", "__mid", k - 1, k - 1, how).drop("__bv")
    j = ends.withColumn(_BLOCK, number).join(blocks, on=[*keys, _BLOCK], how="left")
    return j.withColumn(out, combine(F.col("__edge"), F.col("__mid"))).drop("__t", _BLOCK, "__edge", "__mid")
