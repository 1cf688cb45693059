"""The category model reaches the held-out accuracy it promises."""

import json

from pyspark.sql import functions as F

from vitrina.plans import model as mo
from vitrina.sources.storage import read_text, shared_root


def test_category_model_accuracy(spark, sf001):
    preds = mo.category_model(spark, sf001)
    assert preds.columns == ["seq", "predicted"]
    assert preds.where(F.col("predicted").isNull()).count() == 0
    root = shared_root(spark)
    runs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/vitrina/category_model")
    fs = runs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    latest = max(fs.listStatus(runs), key=lambda st: st.getModificationTime()).getPath().toString()
    ev = json.loads(read_text(spark, f"{latest}/evaluation.json"))
    assert ev["accuracy"] >= 0.85


def test_model_has_no_more_features_than_terms(spark):
    # Made-up listings.
    rows = [(str(k), f"{kind} {k % 5}", kind) for k in range(40) for kind in ("tv", "radio")]
    fitted = mo.train(spark.createDataFrame(rows, "product_id string, nombre string, categoria string"))
    assert fitted.stages[-1].numFeatures <= 2 + 5 + 10
