"""The classification job: clean, add features, split 80/20, fit a forest, score the hold-out.

Cleaning runs before the split, as in the original job, so a filled value can
come from a row on the other side of the split.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from candela.operators import metrics as mt
from candela.operators import model as ml
from candela.operators import prepare as pr
from candela.operators import split as sp
from candela.operators.series import envelope, line_series
from candela.plans.tables import table
from candela.plans.training_reports import TRAINING, cleaned
from candela.session import fresh_path

FEATURES = ["column1", "column2", "column3", "feature1", "feature2"]


def prepared(rows: DataFrame) -> DataFrame:
    """Cleaned rows with both features and their split side; rows with a null feature dropped."""
    feats = pr.add_features(cleaned(rows.select(*TRAINING)))
    return sp.assign_side(feats).dropna(subset=FEATURES)


def fit_and_score(rows: DataFrame, trees: int = 100, depth: int = 12):
    """(model, test predictions) for training rows in the standard layout."""
    data = prepared(rows).persist(StorageLevel.MEMORY_AND_DISK)
    model = ml.fit(data.filter("side = 'train'"), FEATURES, trees=trees, depth=depth)
    scored = ml.predict(model, data.filter("side = 'test'"))
    return model, scored, data


def run(spark: SparkSession, rows: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Fits on the train side and writes the confusion matrix, per-class report,
    importances, feature series and their envelope below ``out_dir``.

    Returns accuracy, macro F1 and weighted F1 of the test side with n_test."""
    out = out_dir or fresh_path(spark, "classification")
    model, scored, data = fit_and_score(rows)
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    pred = scored.withColumnRenamed("target", "label")
    mt.confusion_counts(pred).write.parquet(f"{out}/confusion_matrix")
    mt.classification_report(pred).write.parquet(f"{out}/classification_report")
    ml.importances(model, FEATURES).write.parquet(f"{out}/feature_importances")
    series = line_series(data.select("row_id", "feature1", "feature2"), "row_id", ["feature1", "feature2"])
    series.write.parquet(f"{out}/feature_series")
    envelope(spark.read.parquet(f"{out}/feature_series")).write.parquet(f"{out}/feature_envelope")
    summary = mt.summary_metrics(pred)
    summary.write.parquet(f"{out}/metrics")
    scored.unpersist()
    data.unpersist()
    return spark.read.parquet(f"{out}/metrics")


def classification_job(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, table(spark, folder, "training_rows"))


def forest_train_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Test-side predictions from a forest saved after fitting and loaded back."""
    model, _, data = fit_and_score(table(spark, folder, "training_rows"))
    path = fresh_path(spark, "forest")
    ml.save(model, path)
    reloaded = ml.load(path)
    out = fresh_path(spark, "forest-predictions")
    ml.predict(reloaded, data.filter("side = 'test'")).write.parquet(out)
    data.unpersist()
    return spark.read.parquet(out)


def saved_forest(spark: SparkSession, folder: str) -> str:
    """Fits the forest on the training side and saves it; returns where."""
    model, _, data = fit_and_score(table(spark, folder, "training_rows"))
    data.unpersist()
    path = fresh_path(spark, "forest")
    ml.save(model, path)
    return path


def feature_importance_rank(spark: SparkSession, folder: str) -> DataFrame:
    model, _, data = fit_and_score(table(spark, folder, "training_rows"))
    data.unpersist()
    return ml.importances(model, FEATURES)
