"""From requests for candles to the stored table: call the service, retry, replace each range."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import timefuncs as tf
from candela.operators import ingest as ig
from candela.operators import pages as pg
from candela.operators.requests import page_slices, resolve_bounds
from candela.plans.ingestion import touched_by
from candela.plans.tables import written
from candela.schema import CANDLE_COLUMNS, INTERVAL, OPEN_TIME, SYMBOL
from candela.sources import candle_table as ct

SLICE = ["request_id", "page_no", "symbol", "interval", "start_ms", "end_ms"]

#: Takes slices and the number of the call, from 1, and returns each slice with its status and body.
Service = Callable[[DataFrame, int], DataFrame]


def called(slices: DataFrame, service: Service, attempts: int, pause: float) -> DataFrame:
    """Every call made for the slices: its slice, attempt, status, reason (null if sound) and candles.

    All slices without a sound reply are called again together, up to ``attempts`` times, after a pause
    (in seconds) that doubles. Each round is written before the next starts, so a lost executor never
    repeats the calls of earlier rounds."""
    rounds, pending = None, slices
    for attempt in range(1, attempts + 1):
        replies = pg.with_reason(service(pending, attempt).select(*SLICE, "status", "body"))
        calls = written(replies.select(*SLICE, F.lit(attempt).alias("attempt"), "status", "reason",
                                       pg.candle_structs(F.col("rows")).alias("candles")), "service-calls")
        rounds = calls if rounds is None else rounds.unionByName(calls)
        pending = calls.filter(F.col("reason").isNotNull()).select(*SLICE)
        if attempt == attempts or pending.isEmpty():
            break
        time.sleep(pause * 2 ** (attempt - 1))
    return rounds


def fetch_into(spark: SparkSession, requests: DataFrame, path: str, service: Service, attempts: int = 5,
               pause: float = 1.0) -> DataFrame:
    """Fetches what the requests ask for and replaces their ranges in the candle table at ``path``.

    ``service`` answers the calls, such as :func:`candela.sources.exchange.service`. A reply is sound if
    its status is 200 and its body an array of whole candles, be it empty. Requests with a sound reply for
    every slice apply in order of (requested_at, request_id); others change nothing. Returns outcome,
    n_calls and rows_written for every request. Running it again with the same replies leaves the table
    unchanged."""
    resolved = written(resolve_bounds(requests), "history-requests")
    calls = called(written(page_slices(resolved), "history-slices"), service, attempts, pause)
    per = calls.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_calls"), F.max("end_ms").alias("last_ms"),
        (F.count_distinct("page_no") == F.count(F.when(F.col("reason").isNull(), 1))).alias("whole"))
    outcome = (F.when(F.col("status").isin("bad_interval", "bad_bounds"), "rejected")
               .when(F.col("status") == "empty", "empty").when(F.col("whole"), "ok").otherwise("failed"))
    found = written(resolved.join(per, "request_id", "left").withColumn("outcome", outcome), "history-outcomes")
    ok = found.filter(F.col("outcome") == "ok").withColumn("end_ms", F.col("last_ms"))
    sound = calls.filter(F.col("reason").isNull()).join(ok.select("request_id"), "request_id", "left_semi")
    candles = (sound.select(*SLICE, F.posexplode("candles").alias("pos", "c"))
               .filter(tf.epoch_ms(F.col(f"c.{OPEN_TIME}")).between(F.col("start_ms"), F.col("end_ms")))
               .groupBy("request_id", "symbol", "interval", F.col(f"c.{OPEN_TIME}").alias("open"))
               .agg(F.max_by("c", "pos").alias("c")))
    named = {SYMBOL: F.col("symbol"), INTERVAL: F.col("interval")}
    new = written(candles.select("request_id", *[named.get(c, F.col(f"c.{c}")).alias(c) for c in CANDLE_COLUMNS]),
                  "history-candles")
    ct.replace_partitions(spark, path, ig.replaced(ct.read(spark, path), new, ok), touched_by(ok))
    rows = new.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows_written"))
    return written(found.join(rows, "request_id", "left").select(
        "request_id", "outcome", F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
        F.coalesce("rows_written", F.lit(0)).alias("rows_written")), "history-report")
