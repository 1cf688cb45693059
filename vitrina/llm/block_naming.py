"""Exact duplicates by deterministic block naming.

A text is cut into fixed-size byte blocks. The distinct blocks of the corpus are sorted and
each gets an integer name; then the distinct pairs of neighbouring names are sorted and
named, and so on, until every document is down to one name. Two documents get the same name
at the same level exactly when their texts are equal: no step relies on a digest being free
of collisions. Blocks travel by a 128-bit digest, and the naming step, which sees every
distinct block's bytes once, stops the job if two blocks ever shared one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.corpus import attach
from vitrina.sources.storage import shared_root

BLOCK_BYTES = 8192


def _named(rows: DataFrame, cols: list[str]) -> DataFrame:
    """``rows`` with integer ``name``: the place of their ``cols`` among the sorted distinct ones.

    Range partitions of sorted distinct rows number themselves, so names follow the sort
    order without any task seeing all rows. A frequent value is one row of the name table.
    """
    names = (
        rows.select(*cols).distinct().repartitionByRange(*cols).sortWithinPartitions(*cols)
        .withColumn("name", F.monotonically_increasing_id())
    )
    return rows.join(names, cols)


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document: ``id, text_sha256, keep_id, group_size, kept``.

    Texts count as equal when they are identical; a null text equals an empty one. Of equal
    texts the row with the largest id stays; null ids come last. Rows with the same id and
    text are one document. An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    keys = ["doc", "sha"]
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    cut = docs.select(F.col(id_col).alias("doc"), body.alias("body")).select(
        "doc", F.unhex(F.sha2("body", 256)).alias("sha"),
        F.greatest(F.ceil(F.octet_length("body") / block_bytes), F.lit(1)).alias("parts"),
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length("body") / block_bytes), F.lit(1)) - 1),
            lambda i: F.substring(F.col("body"), (i * block_bytes + 1).cast("int"), F.lit(block_bytes)),
        )).alias("at", "block"),
    ).withColumns({"a": F.xxhash64("block"), "b": F.xxhash64("block", F.lit(1))})
    # Every distinct block passes here once; map-side sets keep a frequent one small.
    blocks = cut.groupBy("a", "b").agg(F.size(F.collect_set("block")).alias("texts")).select(
        "a", "b", F.when(F.col("texts") > 1, F.raise_error(F.lit("two blocks share a digest")))
        .otherwise(F.lit(0)).cast("int").alias("proved"))
    names = blocks.repartitionByRange("a", "b").sortWithinPartitions("a", "b").withColumn(
        "name", F.monotonically_increasing_id() + F.col("proved"))
    level = cut.drop("block").join(names, ["a", "b"]).select(*keys, "parts", "at", "name").checkpoint()

    done, depth = [], 0
    while True:
        whole = level.where("parts = 1").select(*keys, F.lit(depth).alias("depth"), "name")
        done.append(whole)
        rest = level.where("parts > 1")
        if rest.isEmpty():
            break
        pairs = rest.groupBy(*keys, F.ceil(F.col("parts") / 2).alias("parts"),
                             F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b"))
        level, depth = _named(pairs, ["a", "b"]).select(*keys, "parts", "at", "name").checkpoint(), depth + 1

    identity = reduce(DataFrame.unionByName, done).distinct()
    groups = identity.groupBy("depth", "name").agg(
        F.max("doc").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return identity.join(groups, ["depth", "name"]).select(
        F.col("doc").alias(id_col), F.lower(F.hex("sha")).alias("text_sha256"), "keep_id", "group_size",
        F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row with a larger id has; columns unchanged."""
    kept = duplicate_groups(docs, id_col, text_col).where("kept").select(
        F.col(id_col), F.col("text_sha256").alias("__sha"))
    keyed = docs.withColumn("__sha", F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
    return attach(keyed, kept, [id_col, "__sha"], "left_semi").dropDuplicates([id_col, "__sha"]).drop("__sha")
