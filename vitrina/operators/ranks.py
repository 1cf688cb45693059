"""Exact medians of groups of any size, by looking closely only at values near the middle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch misses a rank by a ten-thousandth of the group at most, so these shares of it
# always enclose the middle.
_AROUND, _ACCURACY = (0.499, 0.501), 10_000


def lower_median(rows: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """``keys`` and ``out``, the value of rank ceil(n / 2) in each group; nulls don't count.

    A sketch gives two values around the middle. Rows below them are counted, and only those
    between are put in order, equal values as one row. Both aggregations are combined before
    the shuffle, so no task gets a whole group.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("__v"))
    ends = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.percentile_approx("__v", list(_AROUND), _ACCURACY).alias("__ends"))
    near = rows.join(ends, keys).where(F.col("__v") <= F.col("__ends")[1])
    below = F.col("__v") < F.col("__ends")[0]
    counts = near.groupBy(*keys, F.when(~below, F.col("__v")).alias("__v")).agg(F.count(F.lit(1)).alias("__c"), F.first("__n").alias("__n"))
    upto = F.sum("__c").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("__v")))
    reached = counts.withColumn("__upto", upto).where(F.col("__v").isNotNull() & (2 * F.col("__upto") >= F.col("__n")))
    return reached.groupBy(*keys).agg(F.min("__v").alias(out))
