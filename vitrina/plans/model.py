"""Category model: learn the category from the product name with Spark ML.

Labels are the snapshot's categories of half the products (an even hash of the product id);
the other half is held out. Names are folded, cut into words and word pairs, numbered and
weighted by IDF; a multinomial logistic regression predicts the
category of every applicable offer. Training, scoring and evaluation all run distributed.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (IDF, CountVectorizer, IndexToString, NGram, RegexTokenizer, SQLTransformer,
                                StringIndexer, StringIndexerModel)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import text
from vitrina.operators import fold as fo
from vitrina.plans import snapshot as sn
from vitrina.sources.storage import run_folder, write_text
from vitrina.sources.tables import read_table

# Terms that the model knows at most, the most frequent ones. Each round of training sums a weight per
# term and category in every task, so only terms that occur take part.
FEATURES = 1 << 18


def _held_out(product_id) -> F.Column:
    return F.pmod(F.xxhash64(product_id), F.lit(2)) == 1


def pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="name_text", outputCol="words", pattern="[^a-z0-9]+", minTokenLength=1)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    both = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=FEATURES, binary=True)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    label = StringIndexer(inputCol="categoria", outputCol="label", handleInvalid="skip")
    lr = LogisticRegression(maxIter=100, regParam=0.001, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[words, pairs, both, tf, idf, label, lr])


def with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("name_text", text.name_key(F.col("nombre")))


def train(snapshot_df: DataFrame) -> PipelineModel:
    train_rows = with_text(snapshot_df.where(~_held_out(F.col("product_id"))))
    return pipeline().fit(train_rows)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    indexer = [m for m in model.stages if isinstance(m, StringIndexerModel)][0]
    scorer = PipelineModel([m for m in model.stages if not isinstance(m, StringIndexerModel)])
    labels = indexer.labels
    out = scorer.transform(with_text(df))
    return IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(out)


def category_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train on half the snapshot, save the model, report held-out accuracy, and predict the
    category of every applicable offer."""
    out = run_folder(spark, "category_model")
    snap = sn.snapshot(spark, tables)
    snap.write.mode("errorifexists").parquet(f"{out}/snapshot")
    snap = spark.read.parquet(f"{out}/snapshot")
    model = train(snap)
    model.write().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")

    offers = read_table(spark, tables, "scraped_offers").dropDuplicates(["seq"])
    obs = fo.keyed(offers).where(F.col("reject").isNull()).select("seq", "tienda", "product_id", "nombre")
    scored = predict(model, obs).select("seq", "tienda", "product_id", "predicted")
    scored.write.mode("errorifexists").parquet(f"{out}/predictions")
    scored = spark.read.parquet(f"{out}/predictions")

    latest = scored.groupBy(*fo.KEY).agg(F.max_by("predicted", "seq").alias("predicted"))
    held = snap.where(_held_out(F.col("product_id"))).select(*fo.KEY, "categoria")
    ev = held.join(latest, fo.KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("categoria")).alias("hits")
    ).first()
    acc = (ev["hits"] / ev["n"]) if ev["n"] else None
    write_text(spark, f"{out}/evaluation.json",
               json.dumps({"held_out_products": ev["n"], "correct": ev["hits"], "accuracy": acc}))
    return scored.select("seq", "predicted")
