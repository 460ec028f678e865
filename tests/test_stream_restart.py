"""Streaming jobs stopped and restarted from their checkpoint, against the batch result."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from candela.operators import candles as cd
from candela.plans.tables import table
from candela.session import fresh_path
from candela.streaming import csvfiles
from candela.streaming import trades as st
from tests.compare import diff, rows_of_spark

SCHEMA = ("trade_id long, symbol string, ts timestamp, price decimal(18,8), quantity decimal(18,8), "
          "taker_buy boolean")
T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def made_up_trades(n=400, seed=3):
    # Invented trades: redelivered copies, trades arriving after later ones, null taker flags.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ts = T0 + dt.timedelta(seconds=rnd.randrange(0, 600))
        taker = None if i % 17 == 0 else rnd.random() < 0.5
        rows.append((i, rnd.choice(["AAA", "BBB", "CCC"]), ts, Decimal(f"{rnd.uniform(1, 100):.8f}"),
                     Decimal(f"{rnd.uniform(0.01, 2):.8f}"), taker))
    rows += [rows[i] for i in range(0, n, 7)]
    rnd.shuffle(rows)
    return rows


def run_in_two_parts(spark, job, rows):
    """Lands the first half, runs the job to completion, lands the rest, runs it again on the
    same checkpoint; returns the table folder."""
    landing, out, ckpt = fresh_path(spark, "landing"), fresh_path(spark, "out"), fresh_path(spark, "ckpt")
    half = len(rows) // 2
    for part in (rows[:half], rows[half:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        job(stream, out, ckpt)
    return out


def test_minute_candles_survive_a_restart(spark):
    rows = made_up_trades()
    out = run_in_two_parts(spark, st.trades_to_candles, rows)
    got = st.read_candles(spark, out)
    want = cd.candles_from_trades(spark.createDataFrame(rows, SCHEMA), "1m")
    a, b = rows_of_spark(got.select(*want.columns)), rows_of_spark(want)
    assert a == b, diff(a, b)


def test_latest_price_survives_a_restart(spark):
    rows = made_up_trades(seed=5)
    out = run_in_two_parts(spark, st.latest_price, rows)
    got = spark.read.parquet(out)
    t = spark.createDataFrame(rows, SCHEMA).dropDuplicates(["trade_id"])
    want = t.groupBy("symbol").agg(F.max("ts").alias("last_ts"),
                                   F.max_by("price", F.struct("ts", "trade_id")).alias("last_price"),
                                   F.count(F.lit(1)).alias("n_trades"))
    a, b = rows_of_spark(got.select(*want.columns)), rows_of_spark(want)
    assert a == b, diff(a, b)


def test_minute_candles_keep_no_trade_in_stream_state(spark):
    landing, out = fresh_path(spark, "landing"), fresh_path(spark, "out")
    spark.createDataFrame(made_up_trades(), SCHEMA).coalesce(1).write.parquet(landing)
    query = st.trades_to_candles(spark.readStream.schema(SCHEMA).parquet(landing), out, fresh_path(spark, "ckpt"))
    assert not query.lastProgress["stateOperators"]


def test_waiting_csv_files_are_taken_up_together(spark):
    landing, out = fresh_path(spark, "landing"), fresh_path(spark, "out")
    # Made-up exports: 30 files of one record each.
    lines = spark.range(30, numPartitions=30).select(F.concat(
        F.lit("row_id,column1,column2,column3,target,note\n"), F.col("id"), F.lit(",1.5,2.5,3,1,x")).alias("value"))
    lines.write.text(landing)
    query = csvfiles.csv_ingest(spark, landing, out, fresh_path(spark, "ckpt"))
    assert query.lastProgress["batchId"] == 0
    assert sorted(r["row_id"] for r in csvfiles.read_table(spark, out).collect()) == list(range(30))
