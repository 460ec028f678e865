"""Refreshed candles and scored exports: stopped, restarted and compared with the expected rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from candela.operators import model as ml
from candela.operators import prepare as pr
from candela.plans.classification import FEATURES
from candela.session import fresh_path
from candela.streaming import scoring

START = dt.datetime(2024, 3, 31, 22, tzinfo=dt.timezone.utc)
PAGE = ("page_id long, request_id long, page_no int, symbol string, interval string, start_ms long, end_ms long, "
        "fetched_at timestamp, status int, body string")


def page(number: int, fetched: int, closes: dict[int, str], symbol: str = "AB") -> tuple:
    """A made-up page with one candle for each hour of `closes`, across the end of a month."""
    at = int(START.timestamp() * 1000)
    body = [[at + h * 3_600_000, "1", "1", "1", c, "1", at + (h + 1) * 3_600_000 - 1, "1", 1, "1", "1", "0"] for h, c in closes.items()]
    return (number, 1, 0, symbol, "1h", 0, 0, START + dt.timedelta(hours=fetched), 200, json.dumps(body))


@pytest.fixture(scope="module")
def forest(spark):
    rows = spark.range(200).select("id", (F.col("id") % 10).cast("double").alias("column1"), F.lit(2.0).alias("column2"),
                                   (F.col("id") % 3).alias("column3"), (F.col("id") % 10 > 4).cast("int").alias("target"))
    path = fresh_path(spark, "test-forest")
    ml.save(ml.fit(pr.add_features(rows), FEATURES, trees=5, depth=3), path)
    return path


@pytest.mark.parametrize("order", [1, -1])
def test_arriving_rows_are_scored_once(spark, forest, order):
    schema = "file_name string, row_id long, column1 double, column2 double, column3 long, target int"
    files = [[("a", 1, 1.0, 2.0, 1, 0), ("a", 1, 1.0, 2.0, 1, 0), ("a", 2, None, 2.0, 1, 1)],
             [("b", 3, 9.0, 2.0, 0, None), ("b", 4, 9.0, 2.0, None, 1)]][::order]
    landing, out, checkpoint = (fresh_path(spark, "test-scores") for _ in range(3))
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        scoring.score_arriving(spark.readStream.schema(schema).parquet(landing), forest, out, checkpoint)
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=repr) == [
        ("a", 1, 0, 0), ("a", 1, 0, 0), ("a", 2, 1, None), ("b", 3, None, 1), ("b", 4, 1, None)]
