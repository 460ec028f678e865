"""Forest fit, prediction, importances and save/load on rows made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from candela.operators import metrics as mt
from candela.operators import model as ml
from candela.session import fresh_path

FEATURES = ["a", "b", "noise"]


def made_up_rows(spark, n=4000, seed=7):
    # Invented rows: the class is set by a and b alone; noise carries no signal.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b, noise = rnd.uniform(0, 10), rnd.uniform(0, 10), rnd.uniform(0, 10)
        target = 2 if a > 7 else (1 if a + b > 8 else 0)
        rows.append((i, a, b, noise, target))
    return spark.createDataFrame(rows, "row_id long, a double, b double, noise double, target int")


def test_held_out_accuracy_and_importances(spark):
    rows = made_up_rows(spark)
    train, test = rows.filter(F.col("row_id") % 5 != 0), rows.filter(F.col("row_id") % 5 == 0)
    model = ml.fit(train, FEATURES, trees=30, depth=8)
    pred = ml.predict(model, test)
    assert pred.count() == test.count()
    assert pred.schema["prediction"].dataType == rows.schema["target"].dataType
    acc = pred.select(F.avg((F.col("prediction") == F.col("target")).cast("double"))).first()[0]
    assert acc > 0.9
    imp = ml.importances(model, FEATURES).collect()
    assert [r["rank"] for r in imp] == [1, 2, 3]
    assert imp[-1]["feature"] == "noise"
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    report = {r["row"]: r for r in mt.classification_report(pred.withColumnRenamed("target", "label")).collect()}
    assert abs(report["accuracy"]["f1"] - acc) < 1e-9
    assert report["macro avg"]["support"] == test.count()


def test_saved_model_predicts_the_same(spark):
    rows = made_up_rows(spark, n=1500)
    model = ml.fit(rows, FEATURES, trees=10, depth=6)
    path = fresh_path(spark, "model-test")
    ml.save(model, path)
    a = {r["row_id"]: r["prediction"] for r in ml.predict(model, rows).collect()}
    b = {r["row_id"]: r["prediction"] for r in ml.predict(ml.load(path), rows).collect()}
    assert a == b


def test_rows_of_one_partition_are_spread_for_fitting(spark):
    rows = spark.range(1000).repartition(8, F.lit(1))
    spread = ml.spread(rows, rows_per_partition=100)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 110


def test_many_rows_are_fitted_as_weighted_groups(spark):
    rows = made_up_rows(spark, n=6000)
    train, test = rows.filter(F.col("row_id") % 5 != 0), rows.filter(F.col("row_id") % 5 == 0)
    model = ml.fit(train, FEATURES, drawn_singly=1000, trees=30, depth=8)
    path = fresh_path(spark, "model-test")
    ml.save(model, path)
    accuracy = F.avg((F.col("prediction") == F.col("target")).cast("double"))
    assert ml.predict(ml.load(path), test).select(accuracy).first()[0] > 0.9
    assert [r["feature"] for r in ml.importances(model, FEATURES).collect()][-1] == "noise"


def test_groups_of_alike_rows_stand_for_every_row(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("a"), F.when(F.col("id") > 0, 1.0).alias("b"))
    groups = ml.alike_together(rows, ["a", "b"], rows_per_group=10).collect()
    assert abs(sum(r["weight"] for r in groups) - 1000) < 1e-6
    assert max(r["weight"] for r in groups) <= 10 and len(groups) == 34 + 34 + 34 + 1
