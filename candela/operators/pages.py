"""Fetched candle pages: which attempt counts, why a page is unusable, decoded candles.

A page is one HTTP response for one slice of a request. A failed slice is
fetched again under the same page_no; per (request_id, page_no) only the
latest attempt (fetched_at, then page_id) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import jsonvalues as jv
from candela.functions import timefuncs as tf
from candela.schema import (
    CANDLE_COLUMNS, CLOSE_TIME, DECIMAL_FIELDS, DECIMAL_TARGETS, INTERVAL, OPEN_TIME, SYMBOL, TRADES,
)

SLICE = ["request_id", "page_no"]


def with_reason(pages: DataFrame, body: str = "body", status: str | None = "status") -> DataFrame:
    """Adds ``reason`` (null for a usable page) and ``rows`` (candle arrays of a usable page).

    Reasons, first that applies: http_status, not_json, not_array, bad_arity,
    bad_number. All checks are JVM expressions over one VARIANT parse."""
    v = jv.parse(F.col(body))
    p = pages.withColumn("__v", v)
    p = p.withColumn("__items", jv.elements(F.col("__v")))
    p = p.withColumn("__rows", jv.candle_rows(F.col("__items")))
    reason = F.when(F.col("__v").isNull(), "not_json") \
        .when(F.col("__items").isNull(), "not_array") \
        .when(~jv.arity_ok(F.col("__rows")), "bad_arity") \
        .when(~jv.numbers_ok(F.col("__rows")), "bad_number")
    if status is not None:
        reason = F.when(F.col(status) != 200, "http_status").otherwise(reason)
    return (p.withColumn("reason", reason)
            .withColumn("rows", F.when(F.col("reason").isNull(), F.col("__rows")))
            .drop("__v", "__items", "__rows"))


def latest_attempt_order() -> Column:
    return F.struct(F.col("fetched_at"), F.col("page_id"))


def with_counted(pages: DataFrame) -> DataFrame:
    """Adds ``counted``: this attempt is the latest of its (request_id, page_no)."""
    w = Window.partitionBy(*SLICE)
    return pages.withColumn("counted", latest_attempt_order() == F.max(latest_attempt_order()).over(w))


def counted_pages(pages: DataFrame) -> DataFrame:
    """Only the latest attempt of each slice, with ``reason`` and decoded ``rows``.

    The slice bounds are renamed ``slice_start_ms`` and ``slice_end_ms`` so they
    never clash with a request's range."""
    p = with_counted(pages).filter("counted").drop("counted")
    p = p.withColumnsRenamed({"start_ms": "slice_start_ms", "end_ms": "slice_end_ms"})
    return with_reason(p)


def quarantine(pages: DataFrame) -> DataFrame:
    """Every unusable page with its first reason and whether a later attempt superseded it."""
    p = with_reason(with_counted(pages))
    return (p.filter(F.col("reason").isNotNull())
            .select("page_id", "request_id", "page_no", "status", "reason", (~F.col("counted")).alias("superseded")))


def candle_structs(rows: Column) -> Column:
    """Candle arrays to structs in the stored column order (without symbol and interval)."""
    def one(r: Column) -> Column:
        fields = {OPEN_TIME: tf.from_epoch_ms(jv.integer_field(r, 0)),
                  CLOSE_TIME: tf.from_epoch_ms(jv.integer_field(r, 6)),
                  TRADES: jv.integer_field(r, 8)}
        for i, name in zip(DECIMAL_FIELDS, DECIMAL_TARGETS):
            fields[name] = jv.decimal_field(r, i)
        ordered = [c for c in CANDLE_COLUMNS if c in fields]
        return F.struct(*[fields[c].alias(c) for c in ordered])
    return F.transform(rows, one)


def decode(pages_with_rows: DataFrame, symbol: str = "symbol", interval: str = "interval",
           keep: tuple[str, ...] = ("request_id", "page_id")) -> DataFrame:
    """One typed candle row per element of each usable page, tagged with ``keep`` columns."""
    c = pages_with_rows.filter(F.col("rows").isNotNull()).select(
        *keep, F.col(symbol).alias(SYMBOL), F.col(interval).alias(INTERVAL), "fetched_at",
        F.explode(candle_structs(F.col("rows"))).alias("c"))
    return c.select(*keep, "fetched_at", *[F.col(f"c.{x}").alias(x) if x not in (SYMBOL, INTERVAL) else F.col(x)
                                           for x in CANDLE_COLUMNS])


def decode_counted(pages: DataFrame) -> DataFrame:
    """Decoded candles of the counted, usable pages, in the stored schema plus request and page."""
    d = decode(counted_pages(pages))
    return d.select("request_id", "page_id", *CANDLE_COLUMNS)


def decode_closed(pages: DataFrame) -> DataFrame:
    """As :func:`decode_counted`, keeping only candles closed before their page was fetched."""
    d = decode(counted_pages(pages))
    return d.filter(F.col(CLOSE_TIME) < F.col("fetched_at")).select("request_id", "page_id", *CANDLE_COLUMNS)


def request_candles(pages: DataFrame, requests_ok: DataFrame) -> DataFrame:
    """Decoded candles of each request inside its [start, end] range, one per open time.

    The latest counted page (fetched_at, page_id) holding an open time wins."""
    return candles_in_range(decode(counted_pages(pages), keep=("request_id", "page_id")), requests_ok)


def candles_in_range(decoded: DataFrame, requests_ok: DataFrame) -> DataFrame:
    """As :func:`request_candles`, from the decoded candles of the counted pages."""
    r = requests_ok.select("request_id", "start_ms", "end_ms")
    d = decoded.join(r, "request_id")
    d = d.filter(tf.epoch_ms(F.col(OPEN_TIME)).between(F.col("start_ms"), F.col("end_ms")))
    best = F.max_by(F.struct(*CANDLE_COLUMNS), F.struct("fetched_at", "page_id"))
    return (d.groupBy("request_id", OPEN_TIME).agg(best.alias("c"))
            .select("request_id", "c.*"))


def fetch_summary(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Per distinct request: attempts, failures by kind, slices, retries, final successes."""
    reqs = requests.select("request_id").distinct()
    p = with_counted(pages)
    s = F.col("status")
    agg = p.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(s == 429, 1)).alias("n_429"),
        F.count(F.when(s.between(500, 599), 1)).alias("n_5xx"),
        F.count(F.when((s != 200) & (s != 429) & ~s.between(500, 599), 1)).alias("n_other_failed"),
        F.count_distinct("page_no").alias("n_slices"),
        F.count(F.when(F.col("counted") & (s == 200), 1)).alias("n_slices_ok"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    out = reqs.join(agg, "request_id", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "request_id", z("n_attempts").alias("n_attempts"), z("n_429").alias("n_429"), z("n_5xx").alias("n_5xx"),
        z("n_other_failed").alias("n_other_failed"), z("n_slices").alias("n_slices"),
        (z("n_attempts") - z("n_slices")).alias("n_retries"), z("n_slices_ok").alias("n_slices_ok"),
        "first_fetch", "last_fetch",
        ((z("n_slices") > 0) & (z("n_slices_ok") == z("n_slices"))).alias("all_ok"))
