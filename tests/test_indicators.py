"""Moving figures of candles against a plain loop over each series."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics

import pytest

from candela.operators.candles import returns
from candela.operators.indicators import indicators
from candela.plans.tables import table
from candela.schema import CANDLE_SCHEMA

START = dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc)


def plain(closes):
    """(close, average, volatility, strength) after each close of a series."""
    def good(values, n):
        return len(values) == n and all(v is not None and math.isfinite(v) for v in values)

    logs = [None] + [math.log(b / a) if a > 0 and b > 0 and math.isfinite(b / a) else None for a, b in zip(closes, closes[1:])]
    moves = [None] + [b - a for a, b in zip(closes, closes[1:])]
    for i, close in enumerate(closes):
        last, returns, changes = (v[max(0, i + 1 - n):i + 1] for v, n in ((closes, 20), (logs, 20), (moves, 14)))
        total = sum(map(abs, changes)) if good(changes, 14) else 0
        yield (close, sum(last) / 20 if good(last, 20) else None, statistics.stdev(returns) if good(returns, 20) else None,
               100 * sum(c for c in changes if c > 0) / total if total else None)


def check(df, series, stretch):
    got = {}
    for r in indicators(df, stretch=stretch).orderBy("par_cd", "intervalo_cd", "fecha_hora_apertura_dt").collect():
        got.setdefault((r.par_cd, r.intervalo_cd), []).append((r.monto_cierre_val, r.sma_20, r.volatility_20, r.rsi_14))
    assert got.keys() == series.keys()
    for name, closes in series.items():
        want = list(plain(closes))
        assert len(got[name]) == len(want)
        for mine, theirs in zip(got[name], want):
            assert mine == pytest.approx(theirs, abs=1e-9, nan_ok=True), name


@pytest.mark.parametrize("stretch", [1, 7, 30, 1 << 16])
def test_odd_series(spark, stretch):
    series = {("UP", "1h"): [100.0 + i * i % 17 for i in range(70)], ("FLAT", "1h"): [5.0] * 40,
              ("GAPS", "1d"): [float(1 + i % 5) if i != 30 else math.nan for i in range(60)],
              ("ZERO", "1h"): [float(i % 9) for i in range(50)], ("NEW", "1h"): [1.0, 2.0]}
    rows = [(START + dt.timedelta(hours=i * 31 + i % 3), 1.0, 1.0, 1.0, c, 1.0, START, 1.0, 1, 1.0, 1.0, *name)
            for name, closes in series.items() for i, c in enumerate(closes)]
    check(spark.createDataFrame(rows + rows[:50], CANDLE_SCHEMA), series, stretch)


def test_stored_candles(spark, data_root):
    df = table(spark, os.path.join(data_root, "sf0.01"), "candles")
    series = {}
    for r in returns(df).orderBy("fecha_hora_apertura_dt").collect():
        series.setdefault((r.par_cd, r.intervalo_cd), []).append(r.monto_cierre_val)
    check(df, series, 1 << 16)
