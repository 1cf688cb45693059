"""Connected components of records, by links or by equal attribute values.

The graph is rewritten by alternating large-star and small-star steps: every node hands its
larger, then its smaller neighbours to the smallest node it knows. The number of rounds
grows with the logarithm of the longest chain. A node with very many neighbours is one row
of the table of minimums, so the join that spreads its minimum can be split. Each round is
written to the session's checkpoint folder: lineage stays short, and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.sources.storage import shared_root


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("u"), F.least("a", "m").alias("m"))


def linked(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` -> ``(id, root)`` for every node with a link; root is the smallest
    node it can reach. Nulls and links of a node to itself are skipped."""
    shared_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest(both)
        large = both.join(low, both["a"] == low["u"]).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Every node now points only to smaller ones.
        low = _smallest(large)
        edges = (
            large.join(low, large["a"] == low["u"]).select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(low.select(F.col("u").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct().checkpoint()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes(id)`` and ``links(id, value)`` -> ``(id, group_id)``; group_id is the smallest
    id of the component. Records that share a value are connected through the smallest record
    that holds it, so pairs are never built. Records without links stay alone."""
    links = links.where(F.col("value").isNotNull()).select("id", "value").distinct()
    hub = links.groupBy("value").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    roots = linked(links.join(hub, "value").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    return nodes.select("id").join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("group_id"))
