"""The candle service as a table and as a stream, against a transport made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from candela.sources import candle_service as cs

HOUR, DAY = 3_600_000, 86_400_000
MARCH = cs.to_ms(dt.datetime(2024, 3, 1))
# First days of the months of an invented monthly series.
MONTHS = [cs.to_ms(dt.datetime(2023, m, 1)) for m in range(1, 13)]


def invented_service(url, params, timeout):
    """Hourly candles of March 1 to 20 for AAA and BBB, monthly ones of 2023; each reply ends with the first
    candle's day or after 7 candles, and half of all hours have no candle."""
    if params["symbol"] == "DOWN":
        return 503, "busy"
    hours = [MARCH + h * HOUR for h in range(20 * 24) if h % 4 < 2]
    opens = {"1h": hours, "1M": MONTHS}[params["interval"]] if params["symbol"] in ("AAA", "BBB") else []
    asked = [t for t in opens if params["startTime"] <= t <= params["endTime"]]
    page = [t for t in asked if t // DAY == asked[0] // DAY][:min(7, params["limit"])]
    return 200, json.dumps([[t, "1.5", "2", "1", str(t / 7), "3", t + HOUR - 1, "4", 2, "1", None, "0"] for t in page])


@pytest.fixture
def service(spark):
    cs.register(spark, invented_service)
    return spark.read.format("candle_service").option("url", "x").option("daysPerPart", 3).option("backoff", 0)


def opens(rows):
    return sorted((r["par_cd"], cs.to_ms(r["t"])) for r in rows.selectExpr(
        "par_cd", "to_timestamp_ntz(cast(fecha_hora_apertura_dt AS string)) AS t").collect())


def test_filters_become_parts_without_gap_or_copy(service):
    rows = service.load().where("par_cd IN ('AAA', 'BBB', 'NONE') AND intervalo_cd = '1h'")
    every = [MARCH + h * HOUR for h in range(480) if h % 4 < 2]
    within = rows.where("fecha_hora_apertura_dt >= '2024-03-02 01:00' AND fecha_hora_apertura_dt < '2024-03-12 05:00'")
    lo, hi = MARCH + 25 * HOUR, MARCH + (11 * 24 + 5) * HOUR
    assert opens(within) == [(s, t) for s in ("AAA", "BBB") for t in every if lo <= t < hi]
    one = within.where("par_cd = 'AAA'").first()
    assert one["monto_cierre_val"] == lo / 7 and one["volumen_moneda_comprado_val"] is None


def test_series_without_fixed_width_and_without_bounds(service):
    rows = service.option("daysPerPart", 100).load().where("par_cd = 'AAA' AND intervalo_cd = '1M'")
    assert opens(rows) == [("AAA", t) for t in MONTHS]


def test_no_series_named_and_failing_service_are_errors(service):
    with pytest.raises(Exception, match="filter by"):
        service.load().where("par_cd = 'AAA'").count()
    bounds = "fecha_hora_apertura_dt BETWEEN '2024-03-01' AND '2024-03-02'"
    with pytest.raises(Exception, match="status 503"):
        service.option("retries", 0).load().where(f"par_cd = 'DOWN' AND intervalo_cd = '1h' AND {bounds}").count()


def test_ranges_of_many_requests(spark):
    ranges = spark.createDataFrame([(1, "AAA", "1h", MARCH, MARCH + 9 * DAY), (2, "AAA", "1h", MARCH + HOUR, MARCH + HOUR),
                                    (3, "AAA", "1M", MONTHS[0], MONTHS[11]), (4, "NONE", "1h", 0, DAY)],
                                   "request_id long, symbol string, interval string, start_ms long, end_ms long")
    for days in (1, 7, 1000):
        found = cs.read_ranges(ranges, cs.Endpoint("x", invented_service), days).groupBy("request_id").count()
        assert dict(found.collect()) == {1: 109, 2: 1, 3: 12}
