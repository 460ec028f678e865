"""Extraction requests: normalized symbol and interval, inclusive epoch-ms bounds, page slices.

A request names a symbol, a width code and two optional minute texts. If
either bound is missing both become the 7 days before the request time
(floored to the minute); otherwise each must read as ``Y-M-D H:M``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions import timefuncs as tf

LOOKBACK_DAYS = 7
PAGE_SIZE = 1000
REQUEST_INTERVALS = list(tf.REQUEST_WIDTHS_MS)


def resolve_bounds(requests: DataFrame, zone: str = "UTC", lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """One row per request_id with its normalized symbol, bounds and status.

    status is 'bad_interval', 'bad_bounds', 'empty' (start >= end) or 'ok'.
    Bounds are wall-clock text in ``zone``; the default range counts back
    from the request time. Identical repeated request rows count once."""
    r = requests.dropDuplicates(["request_id"])
    defaulted = F.col("start_time").isNull() | F.col("end_time").isNull()
    end_default = tf.floor_to_minute(F.col("requested_at"))
    start_default = end_default - F.expr(f"INTERVAL {lookback_days} DAYS")
    start = F.when(defaulted, start_default).otherwise(tf.parse_minute(F.col("start_time"), zone))
    end = F.when(defaulted, end_default).otherwise(tf.parse_minute(F.col("end_time"), zone))
    out = r.select(
        "request_id", F.upper(F.trim(F.col("symbol"))).alias("symbol"), "interval", "requested_at",
        tf.epoch_ms(start).alias("start_ms"), tf.epoch_ms(end).alias("end_ms"),
        tf.format_minute(start, zone).alias("start_text"), tf.format_minute(end, zone).alias("end_text"),
        defaulted.alias("defaulted"))
    status = (F.when(~F.coalesce(F.col("interval").isin(*REQUEST_INTERVALS), F.lit(False)), "bad_interval")
              .when(F.col("start_ms").isNull() | F.col("end_ms").isNull(), "bad_bounds")
              .when(F.col("start_ms") >= F.col("end_ms"), "empty")
              .otherwise("ok"))
    return out.withColumn("status", status)


def page_slices(resolved: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Consecutive slices of ``page_size`` candle widths covering each runnable range.

    Slice k is [start + k*page_size*w, min(start + (k+1)*page_size*w - 1, end)],
    inclusive; slices exist while their start is below the end."""
    w = tf.width_ms_of(F.col("interval"))
    span = F.lit(page_size) * w
    ok = resolved.filter(F.col("status") == "ok").withColumn("__span", span)
    n = F.ceil((F.col("end_ms") - F.col("start_ms")) / F.col("__span")).cast("int")
    s = ok.select("request_id", "symbol", "interval", "start_ms", "end_ms", "__span",
                  F.explode(F.sequence(F.lit(0), n - 1)).alias("page_no"))
    lo = F.col("start_ms") + F.col("page_no") * F.col("__span")
    return s.select("request_id", F.col("page_no").cast("int"), "symbol", "interval",
                    lo.alias("start_ms"), F.least(lo + F.col("__span") - 1, F.col("end_ms")).alias("end_ms"))
