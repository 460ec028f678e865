"""The forecast job: learn from the earlier candles of every series, score the latest fifth."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import forecast as fc
from candela.operators import metrics as mt
from candela.operators import model as ml
from candela.plans.tables import table, written
from candela.session import fresh_path


def run(candles: DataFrame, out_dir: str | None = None, trees: int = 100, depth: int = 7) -> DataFrame:
    """Key, ``up``, prediction and probability of a higher next close for the latest fifth of every series.

    Below ``out_dir`` go the fitted model, accuracy, confusion matrix, per-class report, importances and
    the predictions. If the earlier examples all went one way, or there are none, no forest is fitted and
    the probability is their share of rises (0.5 without any)."""
    spark = candles.sparkSession
    out = out_dir or fresh_path(spark, "forecast")
    data = written(fc.with_latest(fc.examples(candles)), "forecast-examples")
    train, test = data.filter("NOT latest"), data.filter("latest")
    ways = [row["up"] for row in train.select("up").distinct().collect()]
    if len(ways) == 2:
        model = ml.fit(train, fc.FEATURES, label="up", trees=trees, depth=depth)
        ml.save(model, f"{out}/model")
        ml.importances(model, fc.FEATURES).write.parquet(f"{out}/feature_importances")
        scored = ml.load(f"{out}/model").transform(test).withColumn("probability", vector_to_array("probability")[1])
    else:
        scored = test.withColumn("probability", F.lit(float(*ways or [0.5])))
    (scored.select(*fc.KEY, "up", (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")
     .write.parquet(f"{out}/predictions"))
    predictions = spark.read.parquet(f"{out}/predictions")
    labelled = predictions.withColumnRenamed("up", "label")
    mt.confusion_counts(labelled).write.parquet(f"{out}/confusion_matrix")
    mt.classification_report(labelled).write.parquet(f"{out}/classification_report")
    mt.summary_metrics(labelled).write.parquet(f"{out}/metrics")
    return predictions


def candle_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return run(table(spark, folder, "candles"))
