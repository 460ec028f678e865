"""Ingestion from config documents, and candles held in documents."""

from __future__ import annotations

import datetime as dt
import json

from candela.plans import json_reports

NOW = dt.datetime(2024, 3, 29, tzinfo=dt.timezone.utc)


def candle(days_ago, close, symbol="AAA", interval="1d"):
    t = NOW - dt.timedelta(days=days_ago)
    return t, 1.0, 1.0, 1.0, close, 1.0, t + dt.timedelta(days=1), 1.0, 1, 1.0, 1.0, symbol, interval


def test_candles_in_documents(spark):
    row = [86_400_000, "1.5", "2", "1", "1.75", "3", 172_799_999, "4", 7, "1", "2", "0"]
    docs = spark.createDataFrame([("good", json.dumps([row, row])), ("short", json.dumps([row[:5]])), ("empty", "[]")],
                                 "doc_name string, content string")
    decoded, quarantine = json_reports.candle_docs(docs)
    assert [(r.doc_name, r.open, r.close, r.number_of_trades) for r in decoded.collect()] == [("good", 1.5, 1.75, 7)] * 2
    assert [tuple(r) for r in quarantine.collect()] == [("short", "bad_arity")]
