"""Request bounds and page slices on small requests made up for the test."""

from __future__ import annotations

import datetime as dt

from candela.operators import requests as rq

NOW = dt.datetime(2024, 1, 8, 12, 0, 30, tzinfo=dt.timezone.utc)
SCHEMA = "request_id long, symbol string, interval string, start_time string, end_time string, requested_at timestamp"


def resolve(spark, rows, zone="UTC"):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["request_id"]: r for r in rq.resolve_bounds(df, zone=zone).collect()}


def test_bounds_cases(spark):
    r = resolve(spark, [
        (1, "aaa", "1m", "2024-01-01 00:00", "2024-01-02 00:00", NOW),
        (2, " aaa ", "1m", "2024-1-1 0:00", "2024-1-2 0:00", NOW),
        (3, "AAA", "1m", None, None, NOW),
        (4, "AAA", "1m", "2020-01-01 00:00", None, NOW),
        (5, "AAA", "1m", "2024-01-01 00:00:01", "2024-01-02 00:00", NOW),
        (6, "AAA", "1H", "2024-01-01 00:00", "2024-01-02 00:00", NOW),
        (7, "AAA", "1m", "2024-01-02 00:00", "2024-01-01 00:00", NOW),
        (8, "AAA", "1m", " 2024-01-01 00:00", "2024-01-02 00:00", NOW),
        (9, "AAA", "1m", "2024-02-30 00:00", "2024-03-01 00:00", NOW),
    ])
    assert (r[1]["start_ms"], r[1]["end_ms"], r[1]["status"], r[1]["symbol"]) == (1704067200000, 1704153600000, "ok", "AAA")
    assert (r[2]["start_ms"], r[2]["end_ms"], r[2]["symbol"]) == (1704067200000, 1704153600000, "AAA")
    assert (r[3]["start_ms"], r[3]["end_ms"], r[3]["defaulted"]) == (1704110400000, 1704715200000, True)
    assert (r[4]["start_ms"], r[4]["end_ms"], r[4]["defaulted"]) == (1704110400000, 1704715200000, True)
    assert r[3]["start_text"] == "2024-01-01 12:00" and r[3]["end_text"] == "2024-01-08 12:00"
    assert r[5]["status"] == "bad_bounds" and r[5]["start_ms"] is None and r[5]["end_ms"] == 1704153600000
    assert r[6]["status"] == "bad_interval"
    assert r[7]["status"] == "empty"
    assert r[8]["status"] == "bad_bounds"
    assert r[9]["status"] == "bad_bounds"


def test_zoned_bounds(spark):
    r = resolve(spark, [(1, "AAA", "1h", "2024-01-01 00:00", "2024-07-01 00:00", NOW),
                        (2, "AAA", "1h", None, None, NOW)], zone="America/Guatemala")
    assert r[1]["start_ms"] == 1704088800000
    assert r[1]["start_text"] == "2024-01-01 00:00" and r[1]["end_text"] == "2024-07-01 00:00"
    assert r[2]["end_ms"] == 1704715200000 and r[2]["end_text"] == "2024-01-08 06:00"


def test_page_slices_cover_range_once(spark):
    for n in (1, 999, 1000, 1001, 2500):
        start = 1704067200000
        end = start + n * 60_000
        df = spark.createDataFrame([(1, "AAA", "1m", None, None, NOW)], SCHEMA)
        res = rq.resolve_bounds(df).selectExpr("request_id", "symbol", "interval", "requested_at",
                                               f"CAST({start} AS BIGINT) AS start_ms", f"CAST({end} AS BIGINT) AS end_ms",
                                               "'ok' AS status")
        s = sorted((r["page_no"], r["start_ms"], r["end_ms"]) for r in rq.page_slices(res).collect())
        k = -(-n // 1000)
        assert len(s) == k
        # Slices are consecutive; the last one stops at the end or at its own width, whichever comes first.
        assert s[0][1] == start and s[-1][2] == min(start + k * 1000 * 60_000 - 1, end)
        for (_, _, e), (_, b, _) in zip(s, s[1:]):
            assert b == e + 1
