"""What the corpus operators share: row keys, word arrays and learning folds.

Documents are rows with an id and a text. An id may be null or repeated, so operators that
take a text apart and put results together again key a row by its id and a digest of its
text. Rows equal in both are one document to them and get one result row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.sources.storage import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Runs of anything but ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def remainder(id_col: Column, folds: int) -> Column:
    """crc32 of the id's text modulo ``folds``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % folds


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An array expression used inside a higher-order function is otherwise inlined into the
    lambda and computed again for each element.
    """
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Null-safe equality of the key columns, usable as an equi-join condition."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def attach(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on null-safe key equality, keeping one copy of the key columns."""
    renamed = right.select(*[F.col(k).alias(f"__{k}") if k in keys else F.col(k) for k in right.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"__{k}"])
    return left.join(renamed, cond, how).drop(*[f"__{k}" for k in keys])


def saved(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a fresh folder in the cluster's shared storage, and read from there."""
    spark = rows.sparkSession
    path = run_folder(spark, job)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
