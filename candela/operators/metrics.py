"""Classification metrics from a table of (label, prediction) rows.

Everything derives from one grouped count, so the predictions are scanned
once and only a classes x classes table reaches the driver side of any plan.
Rows with a null prediction are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _scored(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    return pred.filter(F.col(prediction).isNotNull()).select(
        F.col(label).alias("label"), F.col(prediction).alias("prediction"))


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n scored rows, correct ones, their share (0 when n = 0) and rows with null prediction."""
    ok = F.col(prediction).isNotNull()
    g = pred.agg(F.count(F.when(ok, 1)).alias("n"),
                 F.count(F.when(ok & (F.col(label) == F.col(prediction)), 1)).alias("correct"),
                 F.count(F.when(~ok, 1)).alias("n_null"))
    return g.select(F.col("n").cast("bigint"), F.col("correct").cast("bigint"),
                    F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("n")), F.lit(0.0)).alias("accuracy"),
                    F.col("n_null").cast("bigint"))


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Count per (label, prediction) over the full grid of classes, zero cells included.

    Classes are the union of label and prediction values present."""
    s = _scored(pred, label, prediction)
    counts = s.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))
    classes = (counts.select(F.col("label").alias("c"))
               .unionByName(counts.select(F.col("prediction").alias("c"))).distinct())
    grid = classes.select(F.col("c").alias("label")).crossJoin(classes.select(F.col("c").alias("prediction")))
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def confusion_wide(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                   columns: list[int] = (0, 1, 2, 3, 4)) -> DataFrame:
    """One row per class (as true label) with a count column ``p<k>`` per predicted class."""
    long = confusion_counts(pred, label, prediction)
    aggs = [F.sum(F.when(F.col("prediction") == k, F.col("count")).otherwise(0)).cast("bigint").alias(f"p{k}")
            for k in columns]
    return long.groupBy("label").agg(*aggs)


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted rows.

    An undefined ratio is 0; class rows carry the class number as text."""
    cm = confusion_counts(pred, label, prediction)
    per = cm.groupBy("label").agg(
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("tp"),
        F.sum("count").alias("support"))
    predicted = cm.groupBy(F.col("prediction").alias("label")).agg(F.sum("count").alias("npred"))
    c = per.join(predicted, "label")
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("npred")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    c = c.select("label", "tp", F.col("support").cast("bigint").alias("support"),
                 p.alias("precision"), r.alias("recall"))
    c = c.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                  2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                     .otherwise(0.0))
    classes = c.select(F.col("label").cast("string").alias("row"), "precision", "recall", "f1", "support",
                       F.lit(0).alias("o"), F.col("label").alias("k"))
    tot = c.agg(F.sum("tp").alias("tp"), F.sum("support").alias("n"),
                F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                F.sum(F.col("precision") * F.col("support")).alias("wp"),
                F.sum(F.col("recall") * F.col("support")).alias("wr"),
                F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n")), F.lit(0.0))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    summary = tot.select(
        F.array(
            F.struct(F.lit("accuracy").alias("row"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                     n.alias("support"), F.lit(1).alias("o")),
            F.struct(F.lit("macro avg").alias("row"), F.coalesce("mp", F.lit(0.0)).alias("precision"),
                     F.coalesce("mr", F.lit(0.0)).alias("recall"), F.coalesce("mf", F.lit(0.0)).alias("f1"),
                     n.alias("support"), F.lit(2).alias("o")),
            F.struct(F.lit("weighted avg").alias("row"),
                     F.coalesce(F.try_divide("wp", "n"), F.lit(0.0)).alias("precision"),
                     F.coalesce(F.try_divide("wr", "n"), F.lit(0.0)).alias("recall"),
                     F.coalesce(F.try_divide("wf", "n"), F.lit(0.0)).alias("f1"),
                     n.alias("support"), F.lit(3).alias("o")),
        ).alias("s")).select(F.explode("s").alias("s")).select("s.*", F.lit(None).cast(c.schema["label"].dataType).alias("k"))
    return (classes.unionByName(summary).orderBy("o", "k")
            .select("row", F.col("precision").cast("double"), F.col("recall").cast("double"),
                    F.col("f1").cast("double"), F.col("support").cast("bigint")))


def summary_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, macro F1 and weighted F1 as (metric, value, n_test) rows."""
    rep = classification_report(pred, label, prediction)
    picks = {"accuracy": "accuracy", "macro avg": "macro_f1", "weighted avg": "weighted_f1"}
    m = F.create_map(*[x for k, v in picks.items() for x in (F.lit(k), F.lit(v))])
    return (rep.filter(F.col("row").isin(*picks)).select(
        m[F.col("row")].alias("metric"), F.col("f1").alias("value"), F.col("support").alias("n_test")))
