"""Ingestion driven by stored config documents: each names a series and how far back to fetch it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import timefuncs as tf
from candela.operators import ingest as ig
from candela.operators.requests import LOOKBACK_DAYS, REQUEST_INTERVALS
from candela.plans.ingestion import touched_by
from candela.plans.json_reports import configs
from candela.plans.tables import written
from candela.schema import CANDLE_COLUMNS, INTERVAL, OPEN_TIME, SYMBOL
from candela.sources import candle_table as ct

SERIES = ["symbol", "interval"]

#: Takes ranges (request_id, symbol, interval, start_ms, end_ms) and returns request_id and their candles, as
#: :func:`candela.sources.candle_service.read_ranges` does.
Candles = Callable[[DataFrame], DataFrame]


def planned(docs: DataFrame, sink_table: str) -> DataFrame:
    """Every document with the series and days that it asks for, and why it doesn't run (null if it does)."""
    found, others = configs(docs)
    days = F.coalesce("lookback_days", F.lit(LOOKBACK_DAYS))

    def holds(condition):
        return F.coalesce(condition, F.lit(False))

    reason = (F.when(~holds(F.col("enabled")), "disabled")
              .when(~holds(F.col("sink_table") == sink_table), "other_sink")
              .when(~holds(F.col("interval").isin(*REQUEST_INTERVALS)), "bad_interval")
              .when(days <= 0, "bad_lookback"))
    found = found.select("doc_name", F.upper(F.trim("symbol")).alias("symbol"), "interval", days.alias("days"),
                         reason.alias("reason"))
    return found.unionByName(others.select("doc_name", F.lit("no_config").alias("reason")), allowMissingColumns=True)


def run_configs(spark: SparkSession, docs: DataFrame, path: str, candles: Candles, now: dt.datetime,
                sink_table: str = "candles") -> DataFrame:
    """Fetches the series of every enabled config and replaces their last days in the candle table at `path`.

    Configs of one series share one fetch, as far back as the longest of them reaches. Only open times
    from that many days before `now` up to `now` are replaced, whatever the config's sink mode, and a series
    for which nothing is delivered stays as it is. Returns doc_name, ran, reason (null if it ran) and
    rows_written, the candles delivered in the config's own range. Running it again with the same
    candles leaves the table unchanged."""
    plan = written(planned(docs, sink_table), "config-plan")
    end = tf.epoch_ms(F.lit(now))
    # No candle is older than the epoch, which also keeps very long lookbacks in range.
    days = F.least("days", F.floor(end / tf.DAY_MS))
    ranges = (plan.where("reason IS NULL").groupBy(*SERIES).agg(F.max(days).alias("days"))
              .select(F.xxhash64(*SERIES).alias("request_id"), *SERIES, (end - F.col("days") * tf.DAY_MS).alias("start_ms"),
                      end.alias("end_ms"), F.lit(now).alias("requested_at")))
    ranges = written(ranges, "config-ranges")
    fetched = candles(ranges.drop("requested_at")).select("request_id", *CANDLE_COLUMNS)
    fetched = fetched.join(ranges.select("request_id", "start_ms", "end_ms"), "request_id")
    new = written(fetched.where(tf.epoch_ms(F.col(OPEN_TIME)).between(F.col("start_ms"), F.col("end_ms")))
                  .drop("start_ms", "end_ms"), "config-candles")
    ok = ranges.join(new.select("request_id").distinct(), "request_id", "left_semi")
    ct.replace_partitions(spark, path, ig.replaced(ct.read(spark, path), new, ok), touched_by(ok))

    lookbacks = plan.where("reason IS NULL").select(*SERIES, "days").distinct()
    opens = new.select(F.col(SYMBOL).alias("symbol"), F.col(INTERVAL).alias("interval"), tf.epoch_ms(F.col(OPEN_TIME)).alias("ms"))
    counts = (opens.join(lookbacks, SERIES).where(F.col("ms") >= end - days * tf.DAY_MS)
              .groupBy(*SERIES, "days").agg(F.count(F.lit(1)).alias("rows_written")))
    return written(plan.join(counts, [*SERIES, "days"], "left").select(
        "doc_name", F.col("reason").isNull().alias("ran"), "reason",
        F.when(F.col("reason").isNull(), F.coalesce("rows_written", F.lit(0))).otherwise(0).alias("rows_written")), "config-report")
