"""Jobs over the training table and the predictions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import metrics as mt
from candela.operators import prepare as pr
from candela.operators import split as sp
from candela.plans.tables import table

VALUES = ["column1", "column2", "column3", "target"]
FILLED = ["column1", "column2", "column3"]
TRAINING = ["row_id", "column1", "column2", "column3", "target"]


def cleaned(df: DataFrame, bucket_rows: int = pr.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Whole-row duplicates dropped (first in row_id order kept), then forward fill."""
    return pr.clean_rows(df, "row_id", VALUES, FILLED, bucket_rows).select(*TRAINING)


def drop_duplicate_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return pr.drop_duplicate_rows(table(spark, folder, "training_rows"), "row_id", VALUES).select(*TRAINING)


def forward_fill_training(spark: SparkSession, folder: str) -> DataFrame:
    df = pr.nan_to_null(table(spark, folder, "training_rows"), ["column1", "column2"])
    return pr.forward_fill(df, "row_id", FILLED).select(*TRAINING)


def clean_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(table(spark, folder, "training_rows"))


def add_features(spark: SparkSession, folder: str) -> DataFrame:
    return pr.add_features(table(spark, folder, "training_rows"))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return sp.assign_side(cleaned(table(spark, folder, "training_rows"))).select("row_id", "side")


def train_test_split_exact(spark: SparkSession, folder: str) -> DataFrame:
    return sp.assign_side_exact(cleaned(table(spark, folder, "training_rows"))).select("row_id", "side")


def minmax_normalize_training(spark: SparkSession, folder: str) -> DataFrame:
    return pr.minmax_scale(table(spark, folder, "training_rows"), FILLED).select(*TRAINING)


def training_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: rows, nulls, NaNs, distinct values, range; and repeated rows of the table.

    A row repeats when its values equal those of a row with a smaller row_id,
    null equal to null and NaN equal to NaN."""
    df = table(spark, folder, "training_rows")
    types = dict(df.dtypes)
    n_rows = F.count(F.lit(1))
    parts = []
    for i, c in enumerate(VALUES):
        col = F.col(c)
        is_float = types[c] in ("double", "float")
        nan = F.isnan(col) if is_float else F.lit(False)
        val = F.when(~nan, col)
        parts.append(df.agg(
            F.lit(c).alias("column_name"), F.lit(i).alias("o"), n_rows.alias("n_rows"),
            F.count(F.when(col.isNull(), 1)).alias("n_null"),
            F.count(F.when(nan, 1)).alias("n_nan"),
            F.count_distinct(val).alias("n_distinct"),
            F.min(val.cast("double")).alias("min_value"), F.max(val.cast("double")).alias("max_value")))
    stats = parts[0]
    for p in parts[1:]:
        stats = stats.unionByName(p)
    # Spark groups NaN with NaN and null with null, which is the equality wanted here.
    groups = df.groupBy(*VALUES).agg(F.count(F.lit(1)).alias("n"))
    repeated = groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_repeated_rows"))
    return (stats.crossJoin(repeated).orderBy("o")
            .select("column_name", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
                    F.col("n_nan").cast("bigint"), F.col("n_distinct").cast("bigint"), "min_value", "max_value",
                    "n_repeated_rows"))


def prediction_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return mt.accuracy(table(spark, folder, "predictions"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return mt.confusion_counts(table(spark, folder, "predictions"))


def confusion_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    return mt.confusion_wide(table(spark, folder, "predictions"))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return mt.classification_report(table(spark, folder, "predictions"))


def feature_line_series(spark: SparkSession, folder: str) -> DataFrame:
    """feature1 and feature2 of every cleaned row as long-form series with the row's position."""
    from candela.operators.series import line_series
    feats = pr.add_features(cleaned(table(spark, folder, "training_rows")))
    return line_series(feats, "row_id", ["feature1", "feature2"])


def feature_series_envelope(spark: SparkSession, folder: str, bucket: int = 1000) -> DataFrame:
    from candela.operators.series import envelope
    return envelope(feature_line_series(spark, folder), bucket)


# What the jobs above return, restated in SQL (DuckDB dialect) over views named after the
# tables; tests run each job and its statement on the same tables and compare. Timestamps are UTC.

CLEAN_INPUT_SQL = """
    SELECT row_id, CASE WHEN isnan(column1) THEN NULL ELSE column1 END AS column1,
           CASE WHEN isnan(column2) THEN NULL ELSE column2 END AS column2, column3, target
    FROM training_rows"""

KEPT_ROWS_SQL = f"""
    SELECT min(row_id) AS row_id, column1, column2, column3, target
    FROM ({CLEAN_INPUT_SQL}) GROUP BY column1, column2, column3, target"""

FILLED_ROWS_SQL = f"""
    SELECT row_id,
      last_value(column1 IGNORE NULLS) OVER w AS column1,
      last_value(column2 IGNORE NULLS) OVER w AS column2,
      last_value(column3 IGNORE NULLS) OVER w AS column3, target
    FROM ({KEPT_ROWS_SQL})
    WINDOW w AS (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

PREDICTION_ACCURACY_SQL = """
    SELECT CAST(count(prediction) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE prediction = label) AS BIGINT) AS correct,
           coalesce(count(*) FILTER (WHERE prediction = label) / nullif(count(prediction), 0), 0.0) AS accuracy,
           CAST(count(*) FILTER (WHERE prediction IS NULL) AS BIGINT) AS n_null
    FROM predictions"""

CONFUSION_MATRIX_SQL = """
    WITH p AS (SELECT label, prediction FROM predictions WHERE prediction IS NOT NULL),
    c AS (SELECT label AS k FROM p UNION SELECT prediction FROM p)
    SELECT a.k AS label, b.k AS prediction, CAST(count(p.label) AS BIGINT) AS count
    FROM c a CROSS JOIN c b LEFT JOIN p ON p.label = a.k AND p.prediction = b.k GROUP BY a.k, b.k"""

DROP_DUPLICATE_TRAINING_ROWS_SQL = KEPT_ROWS_SQL

FORWARD_FILL_TRAINING_SQL = f"""
    SELECT row_id,
      last_value(column1 IGNORE NULLS) OVER w AS column1,
      last_value(column2 IGNORE NULLS) OVER w AS column2,
      last_value(column3 IGNORE NULLS) OVER w AS column3, target
    FROM ({CLEAN_INPUT_SQL})
    WINDOW w AS (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

CLEAN_TRAINING_ROWS_SQL = FILLED_ROWS_SQL

ADD_FEATURES_SQL = """
    SELECT row_id, column1, column2, column3, target,
      (CASE WHEN isnan(column1) THEN NULL ELSE column1 END) * (CASE WHEN isnan(column2) THEN NULL ELSE column2 END) AS feature1,
      CAST(column3 AS BIGINT) * CAST(column3 AS BIGINT) AS feature2
    FROM training_rows"""

TRAIN_TEST_SPLIT_SQL = f"""
    SELECT row_id, CASE WHEN md5('42:' || CAST(row_id AS VARCHAR)) < '33333333' THEN 'test' ELSE 'train' END AS side
    FROM ({FILLED_ROWS_SQL})"""

TRAIN_TEST_SPLIT_EXACT_SQL = f"""
    SELECT row_id, CASE WHEN rk <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS side FROM (
      SELECT row_id, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) AS rk,
             count(*) OVER () AS n
      FROM ({FILLED_ROWS_SQL}))"""

MINMAX_NORMALIZE_TRAINING_SQL = f"""
    WITH t AS ({CLEAN_INPUT_SQL}),
    s AS (SELECT min(column1) a1, max(column1) b1, min(column2) a2, max(column2) b2,
                 min(column3) a3, max(column3) b3 FROM t)
    SELECT row_id,
      CASE WHEN column1 IS NULL THEN NULL WHEN b1 = a1 THEN 0.0 ELSE (column1 - a1) / (b1 - a1) END AS column1,
      CASE WHEN column2 IS NULL THEN NULL WHEN b2 = a2 THEN 0.0 ELSE (column2 - a2) / (b2 - a2) END AS column2,
      CASE WHEN column3 IS NULL THEN NULL WHEN b3 = a3 THEN 0.0 ELSE (column3 - a3) / (b3 - a3) END AS column3,
      target
    FROM t, s"""
