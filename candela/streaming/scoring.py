"""Scoring rows with a saved forest as their files arrive."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.operators import model as ml
from candela.operators import prepare as pr
from candela.plans.classification import FEATURES
from candela.streaming.common import run

GIVEN = ["column1", "column2", "column3"]


def scored(rows: DataFrame, model_path: str) -> DataFrame:
    """file_name, row_id, target and prediction of every row; null where one of the three columns is null.

    Each row is scored from its own values alone, so batches and their order don't matter."""
    missing = reduce(or_, [F.col(c).isNull() for c in GIVEN])
    filled = pr.add_features(rows.withColumn("missing", missing).fillna(0, subset=GIVEN))
    found = ml.load(model_path).transform(filled.select("file_name", "row_id", "target", "missing", *FEATURES))
    return found.select("file_name", "row_id", "target",
                        F.when(~F.col("missing"), F.col("__pred").cast("int")).alias("prediction"))


def score_arriving(rows: DataFrame, model_path: str, out: str, checkpoint: str,
                   processing_time: str | None = None) -> StreamingQuery:
    """Appends a prediction for every row of a stream to the Parquet table at ``out``.

    The checkpoint holds the files read and the sink commits whole batches, so a restart neither skips nor
    repeats a row."""
    return run(scored(rows, model_path).writeStream.format("parquet").option("path", out), checkpoint, processing_time)
