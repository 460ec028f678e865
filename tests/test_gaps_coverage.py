"""Gap runs and request coverage against brute force, on made-up rows and the sample tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from candela.functions import timefuncs as tf
from candela.operators import candles as cd
from candela.plans.tables import table as read_table
from candela.schema import INTERVAL, OPEN_TIME, SYMBOL

T0_MS = 1704067200000  # 2024-01-01 00:00 UTC
MIN_MS = 60_000
NOW = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def candle(open_ms: int) -> list:
    return [open_ms, "10.0", "12.5", "9.5", "11.0", "4.0", open_ms + 59_999, "43.0", 3, "1.0", "12.5", "0"]


def brute_gaps(rows):
    """Runs of missing grid slots per series, by walking every slot from first to last."""
    series = {}
    for s, i, ms, w in rows:
        if w is not None:
            series.setdefault((s, i, w), set()).add(ms)
    out = set()
    for (s, i, w), times in series.items():
        first, last = min(times), max(times)
        run = None
        for k in range((last - first) // w + 2):
            present = k > (last - first) // w or first + k * w in times
            if not present and run is None:
                run = k
            if present and run is not None:
                out.add((s, i, first + run * w, first + (k - 1) * w, k - run))
                run = None
    return out


def gaps_of(df):
    return {(r[SYMBOL], r[INTERVAL], r["s"], r["e"], r["n_missing"]) for r in
            df.select(SYMBOL, INTERVAL, tf.epoch_ms(F.col("gap_start")).alias("s"),
                      tf.epoch_ms(F.col("gap_end")).alias("e"), "n_missing").collect()}


@pytest.mark.parametrize("bucket", [1, 2, 3, 4096])
def test_gap_report_buckets_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(cd, "GAP_BUCKET_SLOTS", bucket)
    slots = {"AAA": [0, 1, 2, 5, 6, 9, 10, 11, 20], "BBB": [0], "CCC": [3, 4, 7, 7]}
    rows = [(s, "1m", T0_MS + k * MIN_MS) for s, ks in slots.items() for k in ks]
    rows.append(("AAA", "1m", T0_MS + 4 * MIN_MS + 1))  # off the grid: fills no slot
    df = (spark.createDataFrame(rows, "symbol string, interval string, ms long")
          .select(F.col("symbol").alias(SYMBOL), F.col("interval").alias(INTERVAL),
                  tf.from_epoch_ms(F.col("ms")).alias(OPEN_TIME)))
    want = brute_gaps([(s, i, ms, MIN_MS) for s, i, ms in rows])
    assert gaps_of(cd.gap_report(df)) == want
    assert (("AAA", "1m", T0_MS + 3 * MIN_MS, T0_MS + 4 * MIN_MS, 2) in want
            and ("AAA", "1m", T0_MS + 12 * MIN_MS, T0_MS + 19 * MIN_MS, 8) in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gap_report_small_buckets_on_tables(spark, data_root, monkeypatch, folder):
    candles = read_table(spark, os.path.join(data_root, folder), "candles")
    want = gaps_of(cd.gap_report(candles))
    monkeypatch.setattr(cd, "GAP_BUCKET_SLOTS", 5)
    assert gaps_of(cd.gap_report(candles)) == want


def made_up_requests(spark):
    # Invented requests and fetched pages: holes at the start, in the middle, none, and no candles.
    req = [(1, "AAA", "1m", "2024-01-01 00:00", "2024-01-01 00:09", NOW),
           (2, "BBB", "1m", "2024-01-01 00:00", "2024-01-01 00:05", NOW),
           (3, "CCC", "1m", "2024-01-01 00:00", "2024-01-01 00:03", NOW),
           (4, "DDD", "1m", "2024-01-01 00:00", "2024-01-01 00:02", NOW)]
    got = {1: [1, 2, 4, 5, 9], 2: [0, 1, 2, 5], 3: [0, 1, 2, 3], 4: []}
    pages = [(rid, rid, 0, req[rid - 1][1], "1m", 200, json.dumps([candle(T0_MS + k * MIN_MS) for k in ks]),
              NOW, T0_MS, T0_MS + 9 * MIN_MS) for rid, ks in got.items()]
    requests = spark.createDataFrame(req, "request_id long, symbol string, interval string, start_time string, "
                                          "end_time string, requested_at timestamp")
    pages = spark.createDataFrame(pages, "page_id long, request_id long, page_no int, symbol string, "
                                         "interval string, status int, body string, fetched_at timestamp, "
                                         "start_ms long, end_ms long")
    return requests, pages


def coverage_rows(df):
    return {r["request_id"]: (r["expected"], r["received"], r["missing"], r["f"]) for r in
            df.select("request_id", "expected", "received", "missing",
                      tf.epoch_ms(F.col("first_missing")).alias("f")).collect()}
