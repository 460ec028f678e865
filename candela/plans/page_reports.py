"""Jobs over extraction requests and the pages fetched for them."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import backfill
from candela.operators import ingest as ig
from candela.operators import pages as pg
from candela.operators import requests as rq
from candela.plans.tables import table

RESOLVED = ["request_id", "symbol", "interval", "start_ms", "end_ms", "start_text", "end_text", "defaulted", "status"]


def resolve_request_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return rq.resolve_bounds(table(spark, folder, "kline_requests")).select(*RESOLVED)


def resolve_request_bounds_zoned(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    return rq.resolve_bounds(table(spark, folder, "kline_requests"), zone=zone).select(*RESOLVED)


def request_page_slices(spark: SparkSession, folder: str) -> DataFrame:
    return rq.page_slices(rq.resolve_bounds(table(spark, folder, "kline_requests")))


def decode_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pg.decode_counted(table(spark, folder, "kline_pages"))


def closed_candles_only(spark: SparkSession, folder: str) -> DataFrame:
    return pg.decode_closed(table(spark, folder, "kline_pages"))


def quarantine_bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pg.quarantine(table(spark, folder, "kline_pages"))


def ingest_request_report(spark: SparkSession, folder: str) -> DataFrame:
    rep = ig.request_report(table(spark, folder, "kline_requests"), table(spark, folder, "kline_pages"))
    return rep.select("request_id", "outcome", "n_pages", "rows_written")


def stream_ingest_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    rep = ig.request_report(table(spark, folder, "kline_requests"), table(spark, folder, "kline_pages"))
    return rep.filter(F.col("outcome") == "ok").select("request_id", "symbol", "interval", "rows_written")


def request_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ig.coverage(table(spark, folder, "kline_requests"), table(spark, folder, "kline_pages"))


def range_page_walk(spark: SparkSession, folder: str) -> DataFrame:
    return ig.page_walk(table(spark, folder, "kline_requests"), table(spark, folder, "kline_pages"))


def request_backfill_plan(spark: SparkSession, folder: str,
                          now: datetime = datetime(2024, 3, 29, tzinfo=timezone.utc)) -> DataFrame:
    """The page slices that each stored series still lacks up to ``now``, for a poller that restarts."""
    return backfill.backfill_slices(table(spark, folder, "candles"), table(spark, folder, "kline_pages"), now)


def fetch_retry_summary(spark: SparkSession, folder: str) -> DataFrame:
    return pg.fetch_summary(table(spark, folder, "kline_requests"), table(spark, folder, "kline_pages"))


# What the jobs above return, restated in SQL (DuckDB dialect) over views named after the
# tables; tests run each job and its statement on the same tables and compare. Timestamps are UTC.

FETCH_RETRY_SUMMARY_SQL = """
    WITH r AS (SELECT DISTINCT request_id FROM kline_requests),
    p AS (SELECT *, row_number() OVER (PARTITION BY request_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS rk
          FROM kline_pages),
    a AS (SELECT request_id, count(*) AS n_attempts, count(*) FILTER (WHERE status = 429) AS n_429,
                 count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx,
                 count(*) FILTER (WHERE status <> 200 AND status <> 429 AND NOT status BETWEEN 500 AND 599) AS n_other_failed,
                 count(DISTINCT page_no) AS n_slices, count(*) FILTER (WHERE rk = 1 AND status = 200) AS n_slices_ok,
                 min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
          FROM p GROUP BY request_id)
    SELECT r.request_id, CAST(coalesce(n_attempts, 0) AS BIGINT) AS n_attempts, CAST(coalesce(n_429, 0) AS BIGINT) AS n_429,
           CAST(coalesce(n_5xx, 0) AS BIGINT) AS n_5xx, CAST(coalesce(n_other_failed, 0) AS BIGINT) AS n_other_failed,
           CAST(coalesce(n_slices, 0) AS BIGINT) AS n_slices,
           CAST(coalesce(n_attempts, 0) - coalesce(n_slices, 0) AS BIGINT) AS n_retries,
           CAST(coalesce(n_slices_ok, 0) AS BIGINT) AS n_slices_ok,
           CAST(first_fetch AS TIMESTAMP) AS first_fetch, CAST(last_fetch AS TIMESTAMP) AS last_fetch,
           coalesce(n_slices, 0) > 0 AND coalesce(n_slices_ok, 0) = coalesce(n_slices, 0) AS all_ok
    FROM r LEFT JOIN a USING (request_id)"""
