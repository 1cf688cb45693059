"""The keyed, order-aware fold of scraped offers into the product snapshot.

Every observation carries an arrival ``seq`` and the list ``present`` of fields it assigned.
Folding by ascending ``seq`` per (tienda, product_id):

* no current document            -> insert: a document of the observation's assigned fields;
* current document, new category -> move: a new document of only the assigned fields;
* same category                  -> update: assigned fields overwrite (null included),
                                    absent fields keep their value.

The final snapshot needs no sequential replay. Only the rows after a key's last category
change survive, so per (key, category) the fold keeps the greatest seq and, per field, the
(seq, value) of the last row that assigned it; per key, the category with the greatest seq
is current and a field survives only if it was assigned after the greatest seq of any other
category. Both steps are aggregations, so a key with a huge number of observations is
combined map-side and never lands whole in one task. Outcomes per observation need the
category just before it, which comes from the block-wise ``prefix_value`` window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.links import canonical_link, product_key
from vitrina.operators.windows import SEQ_BLOCK, prefix_value

KEY = ["tienda", "product_id"]
# Fields an observation may assign (tienda is part of the key).
FIELDS = ["nombre", "marca", "precio", "promocion", "descuento", "imagen", "enlace",
          "categoria", "calificacion", "vendedor"]
# Columns of one snapshot document.
SNAPSHOT_COLUMNS = ["tienda", "product_id", "categoria", "nombre", "marca", "precio",
                    "promocion", "descuento", "imagen", "enlace", "enlace_normalized",
                    "calificacion", "vendedor", "last_seq"]
# Category of an observation that did not assign one.
DEFAULT_CATEGORY = "otros"
_VALUE_FIELDS = [f for f in FIELDS if f != "categoria"] + ["enlace_normalized"]


def assigned(field: str) -> Column:
    return F.array_contains(F.col("present"), F.lit(field))


def reject_reason() -> Column:
    """Why the fold cannot apply an observation, or null when it can."""
    return (
        F.when(F.col("enlace").isNull(), F.lit("null_link"))
        .when(assigned("categoria") & F.col("categoria").isNull(), F.lit("null_category"))
    )


def keyed(offers: DataFrame) -> DataFrame:
    """Offers with their canonical link, product key, effective category and reject reason."""
    canon = canonical_link(F.col("enlace"))
    return (
        offers.withColumn("enlace_normalized", canon)
        .withColumn("product_id", product_key(F.col("enlace"), F.col("enlace_normalized")))
        .withColumn(
            "cat",
            F.when(assigned("categoria"), F.col("categoria")).otherwise(F.lit(DEFAULT_CATEGORY)),
        )
        .withColumn("reject", reject_reason())
    )


def current_state(state: DataFrame) -> DataFrame:
    """One document per key: the greatest doc_id wins when a key is held twice."""
    cols = [c for c in SNAPSHOT_COLUMNS if c not in KEY and c != "last_seq"]
    has_seq = "last_seq" in state.columns
    order = F.col("last_seq") if has_seq else F.col("doc_id")
    doc = F.struct(*[F.col(c) for c in cols + (["last_seq"] if has_seq else [])])
    picked = state.groupBy(*KEY).agg(F.max_by(doc, order).alias("d")).select(*KEY, "d.*")
    if not has_seq:
        picked = picked.withColumn("last_seq", F.lit(-1).cast("long"))
    return picked


def _state_rows(state: DataFrame) -> DataFrame:
    """Snapshot documents as fully assigned observations at their last seq."""
    return state.select(
        *KEY,
        F.col("last_seq").alias("seq"),
        F.col("categoria").alias("cat"),
        *[F.struct(F.col("last_seq").alias("s"), F.col(f).alias("v")).alias(f)
          for f in _VALUE_FIELDS],
    )


def _obs_rows(applied: DataFrame) -> DataFrame:
    cols = []
    for f in _VALUE_FIELDS:
        present = assigned("enlace") if f == "enlace_normalized" else assigned(f)
        cols.append(
            F.when(present, F.struct(F.col("seq").alias("s"), F.col(f).alias("v"))).alias(f)
        )
    return applied.select(*KEY, "seq", "cat", *cols)


def merged(rows: DataFrame) -> DataFrame:
    """Rows per (key, category) brought together: greatest seq, and each field's last (seq, value).

    Everything merges by maximum, so neither the order in which rows arrive nor a row that
    arrives twice changes the result.
    """
    return rows.groupBy(*KEY, "cat").agg(F.max("seq").alias("seq"), *[F.max(f).alias(f) for f in _VALUE_FIELDS])


def state_history(state: DataFrame) -> DataFrame:
    """Stored documents as a history that ``merged`` can add observations to."""
    return merged(_state_rows(current_state(state)))


def observed(keyed_offers: DataFrame) -> DataFrame:
    """The history that the applicable ones of ``keyed_offers`` make by themselves."""
    return merged(_obs_rows(keyed_offers.where(F.col("reject").isNull())))


def add_offers(history: DataFrame, offers: DataFrame) -> DataFrame:
    """``history`` with the applicable ones of ``offers`` (raw scraped rows) merged in."""
    applied = keyed(offers).where(F.col("reject").isNull())
    return merged(_obs_rows(applied).unionByName(history))


def settled(history: DataFrame) -> DataFrame:
    """The snapshot that a history comes to: each key's newest category and what was assigned since."""
    w = Window.partitionBy(*KEY).orderBy(F.col("seq").desc())
    ranked = history.select(
        "*", F.row_number().over(w).alias("rn"), F.lead("seq").over(w).alias("other")
    ).where(F.col("rn") == 1)
    cutoff = F.coalesce(F.col("other"), F.lit(-(1 << 62)))
    out = ranked.select(
        *KEY,
        F.col("cat").alias("categoria"),
        *[F.when(F.col(f)["s"] > cutoff, F.col(f)["v"]).alias(f) for f in _VALUE_FIELDS],
        F.col("seq").alias("last_seq"),
    )
    return out.select(*SNAPSHOT_COLUMNS)


def fold(offers: DataFrame, state: DataFrame) -> DataFrame:
    """The snapshot after applying ``offers`` (raw scraped rows) to ``state``.

    ``state`` is either stored documents (``doc_id`` column; every field counts as assigned,
    last_seq -1) or an earlier snapshot (``last_seq`` column).
    """
    return settled(add_offers(_state_rows(current_state(state)), offers))


def outcomes(offers: DataFrame, state: DataFrame, width: int = SEQ_BLOCK) -> DataFrame:
    """Per distinct seq: outcome, the key's category just before it and the one after.

    Columns: seq, tienda, product_id, outcome, prev_categoria, new_categoria, plus the
    observation's nombre, present and scraped_at for the logs built on top.
    """
    k = keyed(offers)
    applied = k.where(F.col("reject").isNull()).select(
        *KEY, "seq", "cat", "nombre", "present", "scraped_at", F.lit(True).alias("is_obs")
    )
    st = current_state(state).select(
        *KEY,
        F.col("last_seq").alias("seq"),
        F.col("categoria").alias("cat"),
        F.lit(None).cast("string").alias("nombre"),
        F.lit(None).cast("array<string>").alias("present"),
        F.lit(None).cast("timestamp_ntz").alias("scraped_at"),
        F.lit(False).alias("is_obs"),
    )
    both = prefix_value(applied.unionByName(st), KEY, "seq", "cat", "prev", "last", width)
    done = both.where(F.col("is_obs")).select(
        "seq", *KEY,
        F.when(F.col("prev").isNull(), F.lit("inserted"))
        .when(F.col("prev") != F.col("cat"), F.lit("moved"))
        .otherwise(F.lit("updated")).alias("outcome"),
        F.col("prev").alias("prev_categoria"),
        F.col("cat").alias("new_categoria"),
        "nombre", "present", "scraped_at",
    )
    failed = k.where(F.col("reject").isNotNull()).dropDuplicates(["seq"]).select(
        "seq", *KEY,
        F.lit("failed").alias("outcome"),
        F.lit(None).cast("string").alias("prev_categoria"),
        F.lit(None).cast("string").alias("new_categoria"),
        "nombre", "present", "scraped_at",
    )
    return done.unionByName(failed)
