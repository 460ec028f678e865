"""The forecast's examples: split by time, and features that don't look ahead."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from candela.operators import forecast as fc
from candela.plans import forecast
from candela.schema import CANDLE_SCHEMA, CLOSE, OPEN_TIME
from candela.session import fresh_path

DRAW = random.Random(3)
START = dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def candles(spark):
    """Made-up closes that jump around a level, of three series: 70, 3 and 1 candles."""
    rows = []
    for symbol, n in (("A", 70), ("B", 3), ("C", 1)):
        for i in range(n):
            at, close = START + dt.timedelta(hours=i), 100 + DRAW.random()
            rows.append((at, 1.0, 1.0, 1.0, close, 1.0, at, 1.0, 1, 1.0, 1.0, symbol, "1h"))
    return spark.createDataFrame(rows + rows[:5], CANDLE_SCHEMA).repartition(3)


def test_latest_fifth_of_every_series(candles):
    split = fc.with_latest(fc.examples(candles)).collect()
    for symbol, n in (("A", 69), ("B", 2)):
        mine = sorted((r[OPEN_TIME], r.latest) for r in split if r.par_cd == symbol)
        k = math.ceil(0.2 * n)
        assert [latest for _, latest in mine] == [False] * (n - k) + [True] * k
    assert len(split) == 71


def test_later_candles_change_no_feature(candles):
    cut = START + dt.timedelta(hours=40)
    changed = candles.withColumn(CLOSE, F.when(F.col(OPEN_TIME) > F.lit(cut), F.col(CLOSE) * 3).otherwise(F.col(CLOSE)))
    before = [fc.examples(df).filter(F.col(OPEN_TIME) <= F.lit(cut)).select(*fc.KEY, *fc.FEATURES).collect()
              for df in (candles, changed)]
    assert len(before[0]) == 43 and sorted(before[0]) == sorted(before[1])


def test_forecast_job(spark, candles):
    out = fresh_path(spark, "test-forecast")
    rows = forecast.run(candles, out, trees=5).collect()
    assert len(rows) == 15 and all(r.prediction == (r.probability > 0.5) for r in rows)
    assert spark.read.parquet(f"{out}/metrics").count() == 3 and spark.read.parquet(f"{out}/feature_importances").count() == 8
    assert forecast.run(candles.filter("par_cd = 'C'")).count() == 0
