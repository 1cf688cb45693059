"""The terms that products were offered on, over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators.versions import term_versions
from vitrina.plans import snapshot as sn
from vitrina.sources.storage import written
from vitrina.sources.tables import read_table

TERMS = ["precio", "promocion", "descuento", "vendedor"]


def offer_terms_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every set of terms that each product has had, and from which observation to which.

    The snapshot keeps only the current terms. The versions valid at a seq are the snapshot as
    it stood after that observation; stored documents count from seq -1. The history is
    written under the run's folder and read from there.
    """
    versions = term_versions(read_table(spark, tables, "scraped_offers"), read_table(spark, tables, "offer_state"), TERMS)
    return written(versions, "offer_terms_history", "versions")


_HELD = ",\n    ".join(
    f"(last_value(CASE WHEN list_contains(present, '{f}') THEN struct_pack(v := {f}) END IGNORE NULLS) OVER w).v AS {f}" for f in TERMS)

OFFER_TERMS_HISTORY_SQL = "WITH " + sn.SNAPSHOT_CTE.strip() + f""",
times AS (SELECT seq, any_value(scraped_at) AS scraped_at FROM scraped_offers GROUP BY seq),
held AS (SELECT tienda, product_id, seq, cat AS categoria,
    {_HELD}
  FROM segs WINDOW w AS (PARTITION BY tienda, product_id, sg ORDER BY seq ROWS UNBOUNDED PRECEDING)),
terms AS (SELECT *, struct_pack(a := categoria, b := precio, c := promocion, d := descuento, e := vendedor) AS t FROM held),
started AS (SELECT * FROM terms WINDOW k AS (PARTITION BY tienda, product_id ORDER BY seq)
  QUALIFY row_number() OVER k = 1 OR t IS DISTINCT FROM lag(t) OVER k)
SELECT tienda, product_id, row_number() OVER k AS version, categoria, precio, promocion, descuento, vendedor,
  seq AS valid_from, lead(seq) OVER k AS valid_to, scraped_at AS started_at
FROM started LEFT JOIN times USING (seq) WINDOW k AS (PARTITION BY tienda, product_id ORDER BY seq)"""
