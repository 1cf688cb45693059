"""Jobs around the keyed fold of scraped offers into the product snapshot."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import fold as fo
from vitrina.plans import offers as of
from vitrina.plans import sqlparts as q
from vitrina.sources.storage import VersionedTable, run_folder, write_text
from vitrina.sources.tables import read_table


def snapshot(spark: SparkSession, tables: str, max_seq: int | None = None) -> DataFrame:
    """Snapshot after folding every scraped offer (or those with seq <= max_seq) into the
    stored state; one row per current product."""
    offers = read_table(spark, tables, "scraped_offers")
    if max_seq is not None:
        offers = offers.where(F.col("seq") <= F.lit(max_seq))
    return fo.fold(offers, read_table(spark, tables, "offer_state"))


def outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return fo.outcomes(read_table(spark, tables, "scraped_offers"),
                       read_table(spark, tables, "offer_state"))


def state_key_conflicts_of(state: DataFrame) -> DataFrame:
    return (
        state.groupBy(*fo.KEY)
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.sort_array(F.collect_set("categoria")).alias("categorias"),
            F.max("doc_id").alias("kept_doc_id"),
        )
        .where(F.col("n_docs") >= 2)
    )


def state_key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Products the stored snapshot holds in more than one document."""
    return state_key_conflicts_of(read_table(spark, tables, "offer_state"))


STATE_KEY_CONFLICTS_SQL = """
SELECT tienda, product_id, count(*) AS n_docs, list_sort(list_distinct(list(categoria))) AS categorias,
  max(doc_id) AS kept_doc_id
FROM offer_state GROUP BY tienda, product_id HAVING count(*) >= 2"""


def run_upsert_batch(spark: SparkSession, tables: str, out_root: str, version: int = 1) -> dict:
    """Fold the offers into the state and publish everything the run produces.

    Under ``out_root``: ``snapshot`` (versioned; earlier versions are kept), ``published``
    (the snapshot split by tienda and categoria), ``counters``, ``move_log``, ``rejects``
    and ``state_conflicts``. Returns the paths and the run counters.
    """
    offers = read_table(spark, tables, "scraped_offers")
    state = read_table(spark, tables, "offer_state")
    snap_table = VersionedTable(spark, f"{out_root}/snapshot")
    snap_table.publish(fo.fold(offers, state), version)
    snap = snap_table.read(version)
    snap.write.mode("errorifexists").partitionBy("tienda", "categoria").parquet(
        f"{out_root}/published/v={version:012d}"
    )

    outc = fo.outcomes(offers, state)
    outc.write.mode("errorifexists").parquet(f"{out_root}/outcomes")
    outc = spark.read.parquet(f"{out_root}/outcomes")
    counters = run_counters_of(outc)
    counters.write.mode("errorifexists").parquet(f"{out_root}/counters")
    move_log_of(outc).write.mode("errorifexists").parquet(f"{out_root}/move_log")
    of.rejects(offers.dropDuplicates(["seq"])).write.mode("errorifexists").parquet(
        f"{out_root}/rejects"
    )
    conflicts = state_key_conflicts_of(state)
    conflicts.write.mode("errorifexists").parquet(f"{out_root}/state_conflicts")
    totals = [r.asDict() for r in spark.read.parquet(f"{out_root}/counters").collect()]
    n_conflicts = spark.read.parquet(f"{out_root}/state_conflicts").count()
    report = {"version": version, "counters": totals, "state_keys_held_twice": n_conflicts}
    write_text(spark, f"{out_root}/report.json", json.dumps(report, default=str))
    return {"snapshot": snap_table, "report": report}


def offer_upsert_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Fold all scraped offers into the stored snapshot and publish the run's outputs."""
    res = run_upsert_batch(spark, tables, run_folder(spark, "offer_upsert_batch"))
    return res["snapshot"].read()


_FIELD_LIST = "['nombre','marca','precio','promocion','descuento','imagen','enlace','categoria','calificacion','vendedor']"
_VALUE_FIELDS = ["nombre", "marca", "precio", "promocion", "descuento", "imagen", "enlace",
                 "enlace_normalized", "calificacion", "vendedor"]


def _fold_sql(seq_filter: str = "TRUE") -> str:
    """Sequential fold restated with lag and segment sums (an independent formulation)."""
    picks = ",\n    ".join(
        f"(arg_max(struct_pack(v := {f}), seq) FILTER (WHERE list_contains(present, "
        f"'{'enlace' if f == 'enlace_normalized' else f}'))).v AS {f}"
        for f in _VALUE_FIELDS
    )
    return q.VALID + f""",
state_cur AS (
  SELECT * FROM offer_state
  QUALIFY row_number() OVER (PARTITION BY tienda, product_id ORDER BY doc_id DESC) = 1
),
fold_rows AS (
  SELECT tienda, product_id, -1::BIGINT AS seq, categoria AS cat, nombre, marca, precio,
    promocion, descuento, imagen, enlace, enlace_normalized, calificacion, vendedor,
    {_FIELD_LIST} AS present
  FROM state_cur
  UNION ALL
  SELECT tienda, product_id, seq, cat, nombre, marca, precio, promocion, descuento, imagen,
    enlace, enlace_normalized, calificacion, vendedor, present
  FROM valid WHERE {seq_filter}
),
with_prev AS (
  SELECT *, lag(cat) OVER (PARTITION BY tienda, product_id ORDER BY seq) AS prev FROM fold_rows
),
segs AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> cat THEN 1 ELSE 0 END)
    OVER (PARTITION BY tienda, product_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS sg
  FROM with_prev
),
last_seg AS (
  SELECT * FROM segs QUALIFY sg = max(sg) OVER (PARTITION BY tienda, product_id)
),
snapshot AS (
  SELECT tienda, product_id, arg_max(cat, seq) AS categoria,
    {picks},
    max(seq) AS last_seq
  FROM last_seg GROUP BY tienda, product_id
)"""


SNAPSHOT_CTE = _fold_sql()

OFFER_UPSERT_BATCH_SQL = "WITH " + SNAPSHOT_CTE.strip() + """
SELECT tienda, product_id, categoria, nombre, marca, precio, promocion, descuento, imagen,
  enlace, enlace_normalized, calificacion, vendedor, last_seq FROM snapshot"""

OUTCOMES_CTE = SNAPSHOT_CTE + """,
outcome_rows AS (
  SELECT seq, tienda, product_id,
    CASE WHEN prev IS NULL THEN 'inserted' WHEN prev <> cat THEN 'moved' ELSE 'updated' END AS outcome,
    prev AS prev_categoria, cat AS new_categoria, nombre
  FROM with_prev WHERE seq >= 0
  UNION ALL
  SELECT seq, tienda, CASE WHEN enlace IS NULL THEN NULL ELSE product_id END, 'failed', NULL, NULL, nombre
  FROM keyed WHERE reject IS NOT NULL
)"""


def upsert_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Every observation's fold outcome with the category before and after it."""
    return outcomes(spark, tables).select(
        "seq", "tienda", "product_id", "outcome", "prev_categoria", "new_categoria"
    )


UPSERT_OUTCOMES_SQL = "WITH " + OUTCOMES_CTE.strip() + """
SELECT seq, tienda, product_id, outcome, prev_categoria, new_categoria FROM outcome_rows"""


def run_counters_of(outc: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return outc.groupBy("tienda").agg(
        F.count_if(o == "inserted").alias("inserted"),
        F.count_if(o == "updated").alias("updated"),
        F.count_if(o == "moved").alias("moved"),
        F.count_if(o == "failed").alias("failed"),
        F.count(F.lit(1)).alias("total"),
    )


def upsert_run_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Per store: observations inserted, updated, moved or failed in the fold."""
    return run_counters_of(outcomes(spark, tables))


UPSERT_RUN_COUNTERS_SQL = "WITH " + OUTCOMES_CTE.strip() + """
SELECT tienda, count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
  count(*) FILTER (WHERE outcome = 'updated') AS updated,
  count(*) FILTER (WHERE outcome = 'moved') AS moved,
  count(*) FILTER (WHERE outcome = 'failed') AS failed, count(*) AS total
FROM outcome_rows GROUP BY tienda"""


def move_log_of(outc: DataFrame) -> DataFrame:
    name = F.when(fo.assigned("nombre"), F.substring(F.col("nombre"), 1, 50)).otherwise(F.lit(""))
    return outc.where(F.col("outcome") == "moved").select(
        "seq", "tienda", "product_id", name.alias("name50"),
        F.col("prev_categoria").alias("from_categoria"),
        F.col("new_categoria").alias("to_categoria"),
    )


def upsert_move_log(spark: SparkSession, tables: str) -> DataFrame:
    """One line per category move in the fold."""
    return move_log_of(outcomes(spark, tables))


UPSERT_MOVE_LOG_SQL = "WITH " + OUTCOMES_CTE.strip() + """
SELECT seq, tienda, product_id, coalesce(substring(nombre, 1, 50), '') AS name50,
  prev_categoria AS from_categoria, new_categoria AS to_categoria
FROM outcome_rows WHERE outcome = 'moved'"""


def category_move_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Category moves per store from each category to each other."""
    return (
        move_log_of(outcomes(spark, tables))
        .groupBy("tienda", "from_categoria", "to_categoria")
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("product_id").alias("products"))
    )


CATEGORY_MOVE_MATRIX_SQL = "WITH " + OUTCOMES_CTE.strip() + """
SELECT tienda, prev_categoria AS from_categoria, new_categoria AS to_categoria,
  count(*) AS moves, count(DISTINCT product_id) AS products
FROM outcome_rows WHERE outcome = 'moved' GROUP BY ALL"""


def mid_seq(spark: SparkSession, tables: str) -> int:
    """Middle of the seq range: (min + max) div 2, an audit point inside the data."""
    r = read_table(spark, tables, "scraped_offers").agg(
        ((F.min("seq") + F.max("seq")) / 2).cast("long").alias("s")
    ).first()
    return int(r["s"]) if r["s"] is not None else 0


def snapshot_as_of(spark: SparkSession, tables: str, at_seq: int | None = None) -> DataFrame:
    """The snapshot as it stood after the observation with arrival seq ``at_seq``."""
    s = mid_seq(spark, tables) if at_seq is None else at_seq
    return snapshot(spark, tables, s).select(
        "tienda", "product_id", "categoria", "nombre", "precio", "promocion", "last_seq"
    )


SNAPSHOT_AS_OF_SQL = (
    "WITH mid AS (SELECT ((min(seq) + max(seq)) // 2) AS s FROM scraped_offers), "
    + _fold_sql("seq <= (SELECT s FROM mid)").strip()
    + """
SELECT tienda, product_id, categoria, nombre, precio, promocion, last_seq FROM snapshot"""
)


def upsert_two_phase(spark: SparkSession, tables: str, split_seq: int | None = None) -> DataFrame:
    """Fold offers with seq <= S, publish that snapshot, read it back as the state and fold
    the rest into it. Equal to the one-pass fold for every S."""
    offers = read_table(spark, tables, "scraped_offers")
    state = read_table(spark, tables, "offer_state")
    if split_seq is None:
        r = offers.agg(F.percentile_approx("seq", 0.5, 10000).alias("s")).first()
        split_seq = int(r["s"]) if r["s"] is not None else 0
    out = run_folder(spark, "upsert_two_phase")
    versions = VersionedTable(spark, f"{out}/snapshot")
    versions.publish(fo.fold(offers.where(F.col("seq") <= split_seq), state), 1,
                     meta={"split_seq": split_seq})
    phase_one = versions.read(1)
    versions.publish(fo.fold(offers.where(F.col("seq") > split_seq), phase_one), 2)
    return versions.read(2)


def snapshot_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Change set between the stored snapshot and the snapshot after the fold.

    Writes the change set for downstream consumers under the run folder.
    """
    before = fo.current_state(read_table(spark, tables, "offer_state"))
    after = snapshot(spark, tables)
    b = before.select(*fo.KEY, *[F.col(c).alias(f"b_{c}") for c in _DIFF_COLS])
    a = after.select(*fo.KEY, *[F.col(c).alias(f"a_{c}") for c in _DIFF_COLS])
    j = a.join(b, on=fo.KEY, how="left")
    changed = F.lit(False)
    for c in _DIFF_COLS:
        if c != "categoria":
            changed = changed | ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    change = (
        F.when(F.col("b_categoria").isNull(), F.lit("added"))
        .when(F.col("a_categoria") != F.col("b_categoria"), F.lit("moved"))
        .when(changed, F.lit("changed"))
    )
    res = j.select(
        *fo.KEY, change.alias("change"),
        F.col("b_categoria").alias("categoria_before"), F.col("a_categoria").alias("categoria_after"),
        F.col("b_precio").alias("precio_before"), F.col("a_precio").alias("precio_after"),
    ).where(F.col("change").isNotNull())
    out = run_folder(spark, "snapshot_diff")
    res.write.mode("errorifexists").parquet(f"{out}/changes")
    return spark.read.parquet(f"{out}/changes")


_DIFF_COLS = ["categoria", "nombre", "marca", "precio", "promocion", "descuento", "imagen",
              "enlace", "calificacion", "vendedor"]

SNAPSHOT_DIFF_SQL = "WITH " + SNAPSHOT_CTE.strip() + """,
j AS (
  SELECT a.*, b.categoria AS b_categoria, b.precio AS b_precio,
    (a.nombre IS DISTINCT FROM b.nombre OR a.marca IS DISTINCT FROM b.marca
     OR a.precio IS DISTINCT FROM b.precio OR a.promocion IS DISTINCT FROM b.promocion
     OR a.descuento IS DISTINCT FROM b.descuento OR a.imagen IS DISTINCT FROM b.imagen
     OR a.enlace IS DISTINCT FROM b.enlace OR a.calificacion IS DISTINCT FROM b.calificacion
     OR a.vendedor IS DISTINCT FROM b.vendedor) AS chg
  FROM snapshot a LEFT JOIN state_cur b USING (tienda, product_id)
)
SELECT tienda, product_id,
  CASE WHEN b_categoria IS NULL THEN 'added' WHEN categoria <> b_categoria THEN 'moved' ELSE 'changed' END AS change,
  b_categoria AS categoria_before, categoria AS categoria_after, b_precio AS precio_before, precio AS precio_after
FROM j WHERE b_categoria IS NULL OR categoria <> b_categoria OR chg"""
