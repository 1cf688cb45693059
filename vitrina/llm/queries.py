"""The corpus jobs over the tables in a folder: each applies one operator to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import (
    block_naming, chunk_bpe, decontaminate, interpolated_lm, language_id, quality_rank, repeat_removal, resampling,
    suffix_merge, toxicity_grammar, whitening,
)
from vitrina.llm.corpus import remainder
from vitrina.sources.tables import read_table


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, and which of them stays."""
    return block_naming.duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and of which."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from labels outside the held-out third."""
    docs, part = read_table(spark, folder, "documents"), remainder(F.col("doc_id"), 3)
    model = quality_rank.fit(docs, read_table(spark, folder, "labels").where(part != 1))
    scored = docs.select("doc_id", (part == 1).alias("held_out"), quality_rank.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from labels outside the held-out quarter."""
    docs, part = read_table(spark, folder, "documents"), remainder(F.col("doc_id"), 4)
    model = toxicity_grammar.fit(docs, read_table(spark, folder, "labels").where(part != 2))
    scored = docs.select("doc_id", (part == 2).alias("held_out"), toxicity_grammar.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from rows outside the held-out quarter."""
    docs, part = read_table(spark, folder, "documents"), remainder(F.col("doc_id"), 4)
    model = language_id.fit(docs.where(part != 2))
    told = docs.select("doc_id", (part == 2).alias("held_out"), language_id.identify(F.col("text"), model).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), F.col("told.score").alias("score"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat passages of earlier ones, and what is left."""
    return repeat_removal.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of each document."""
    coded = chunk_bpe.encode(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_table(spark, folder, "documents").select("doc_id", coded.alias("t")).select(
        "doc_id", "t.n_tokens", F.sha2("t.ids", 256).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document, learned from rows outside the held-out seventh."""
    docs, part = read_table(spark, folder, "documents"), remainder(F.col("doc_id"), 7)
    model, table = interpolated_lm.train(docs.where(part != 2))
    scored = interpolated_lm.score(docs, model, table)
    return scored.select("doc_id", (part == 2).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document repeat strings of earlier ones, and what is left."""
    kept = F.octet_length("kept")
    return suffix_merge.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", F.coalesce(F.col("n_bytes") - kept, F.lit(0)).alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"), "kept_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable embedding along the components of largest variance, one row for each."""
    rows, model = whitening.whiten(read_table(spark, folder, "embeddings"))
    error = whitening.identity_error(rows)
    shares = F.array(*[F.lit(x) for x in model.explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error"))


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark items, ranked by score."""
    scores = resampling.draw(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return resampling.ranked(scores).select("doc_id", "n_features", "weight", "score", "rank")
