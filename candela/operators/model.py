"""Random-forest classification with Spark ML: fit, predict, importances."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 25_000
ROWS_DRAWN_SINGLY = 500_000


def forest(features: list[str], label: str = "target", trees: int = 100, depth: int = 12, bins: int = 32,
           seed: int = 42, on_missing: str = "error", weight: str = "") -> Pipeline:
    """Assembler plus forest: Gini impurity, bootstrap, sqrt(features) per split.

    ``on_missing`` is 'error' (a null feature fails the fit) or 'drop'
    (rows with a null feature are skipped); the label must be a class number.
    ``weight`` names a column that says how many rows each row stands for; one each without it.

    Each row's current tree node is cached on the executors (and checkpointed
    every 10 levels into the session's checkpoint folder), so the trees are not
    shipped to every task on every level: about 3x faster at depth 12."""
    handle = {"error": "error", "drop": "skip"}[on_missing]
    asm = VectorAssembler(inputCols=features, outputCol="features", handleInvalid=handle)
    rf = RandomForestClassifier(featuresCol="features", labelCol="__label", numTrees=trees, maxDepth=depth,
                                maxBins=bins, impurity="gini", bootstrap=True, featureSubsetStrategy="sqrt",
                                seed=seed, probabilityCol="probability", predictionCol="__pred",
                                cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=512, weightCol=weight)
    return Pipeline(stages=[asm, rf])


def spread(rows: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """The rows dealt evenly over partitions of about ``rows_per_partition`` rows; unchanged if one holds them all.

    Fitting costs far more time and memory a row than the steps before it, which may
    leave a million rows in one partition while all other cores idle."""
    partitions = math.ceil(rows.count() / rows_per_partition)
    return rows.repartition(partitions) if partitions > 1 else rows


def alike_together(rows: DataFrame, columns: list[str], rows_per_group: float) -> DataFrame:
    """Rows equal in ``columns`` as groups of at most about ``rows_per_group`` rows, with their number as ``weight``."""
    groups = F.ceil(F.col("count") / F.lit(rows_per_group)).cast("int")
    return (rows.groupBy(*columns).count()
            .select(*columns, (F.col("count") / groups).alias("weight"), F.explode(F.sequence(F.lit(1), groups)))
            .drop("col"))


def fit(train: DataFrame, features: list[str], label: str = "target", drawn_singly: int = ROWS_DRAWN_SINGLY,
        bins: int = 32, on_missing: str = "error", **kw) -> PipelineModel:
    """The forest fitted on all rows of ``train``.

    A tree only sees which of ``bins`` ranges a value falls in. Above ``drawn_singly`` rows,
    the values are therefore replaced by their range first, and rows that are then alike are
    fitted as weighted groups. The trees' bootstrap draws whole groups; these grow with the
    table, so that their number, and with it the time of the fit, does not."""
    data = train.select(*features, F.col(label).cast("double").alias("__label"))
    n_rows = data.count()
    if n_rows <= drawn_singly:
        return forest(features, label, bins=bins, on_missing=on_missing, **kw).fit(spread(data))
    ranges = [f"__range_{c}" for c in features]
    to_ranges = QuantileDiscretizer(numBuckets=bins, inputCols=features, outputCols=ranges,
                                    handleInvalid={"error": "error", "drop": "skip"}[on_missing]).fit(data)
    groups = alike_together(to_ranges.transform(data), [*ranges, "__label"], n_rows / drawn_singly)
    groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
    model = forest(ranges, label, bins=bins, on_missing=on_missing, weight="weight", **kw).fit(spread(groups))
    groups.unpersist()
    return PipelineModel([to_ranges, *model.stages])


def predict(model: PipelineModel, rows: DataFrame, label: str = "target", key: str = "row_id") -> DataFrame:
    """One row per input row: key, label, predicted class and probability of class 1."""
    out = model.transform(rows)
    return out.select(key, label, F.col("__pred").cast(rows.schema[label].dataType).alias("prediction"),
                      vector_to_array("probability")[1].alias("probability"))


def importances(model: PipelineModel, features: list[str]) -> DataFrame:
    """(rank, feature, importance): features by falling importance, ties by name."""
    spark = SparkSession.getActiveSession()
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = sorted(zip(features, imp), key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def save(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
