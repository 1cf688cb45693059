"""Fixed schemas of the crawl tables and a reader that applies them.

Reading with an explicit schema keeps a landed file with a drifted type from silently
changing every downstream column, and lets Spark skip schema inference on large folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "crawl_seeds": _schema(
        ("seed_id", _L), ("store", _S), ("origin_category", _S), ("url", _S), ("max_pages", _I)
    ),
    "brand_packs": _schema(("pack", _S), ("rank", _I), ("brand", _S)),
    "category_rules": _schema(
        ("rule_id", _L), ("pack", _S), ("rank", _I), ("label", _S), ("kind", _S),
        ("origin", _S), ("keyword", _S),
    ),
    "listing_pages": _schema(
        ("page_id", _L), ("seed_id", _L), ("run_id", _L), ("store", _S), ("url", _S),
        ("origin_category", _S), ("page_no", _I), ("scraped_at", _TS), ("html", _S),
    ),
    "fetch_failures": _schema(
        ("failure_id", _L), ("seed_id", _L), ("run_id", _L), ("page_no", _I), ("attempt", _I),
        ("failed_at", _TS), ("error", _S),
    ),
    "scraped_offers": _schema(
        ("seq", _L), ("run_id", _L), ("tienda", _S), ("origin_category", _S), ("pos", _I),
        ("nombre", _S), ("marca", _S), ("precio", _S), ("promocion", _S), ("descuento", _S),
        ("imagen", _S), ("enlace", _S), ("categoria", _S), ("calificacion", _D),
        ("vendedor", _S), ("present", T.ArrayType(_S, True)), ("scraped_at", _TS),
    ),
    "offer_state": _schema(
        ("doc_id", _L), ("tienda", _S), ("product_id", _S), ("categoria", _S), ("nombre", _S),
        ("marca", _S), ("precio", _S), ("promocion", _S), ("descuento", _S), ("imagen", _S),
        ("enlace", _S), ("enlace_normalized", _S), ("calificacion", _D), ("vendedor", _S),
        ("saved_at", _TS),
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its fixed schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over every core when its scan yields fewer tasks than there are cores.

    Large inputs arrive in many file splits and come back unchanged, with no shuffle. A small
    input of CPU-heavy rows (whole saved pages) would otherwise run in a few tasks; it is
    spread round-robin. Call it on a plain scan: sizing the plan of a scan runs no job.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
