"""Training features of arriving rows, and the table that follows polls, with stops in between."""

from __future__ import annotations

import datetime as dt
import json

from candela.operators import prepare as pr
from candela.sources import candle_service as cs
from candela.streaming import polls, training

DAY = 86_400_000
ROWS = "row_id long, column1 double, column2 double, column3 int, target int"
NAN = float("nan")


def test_live_features_equal_those_of_the_batch(spark, tmp_path):
    rows = [(0, None, 1.0, 2, 0), (1, 5.0, None, None, 1), (2, None, 1.0, 2, 0), (3, NAN, 1.0, 2, 0),
            (4, 5.0, None, None, 1), (5, NAN, None, None, None), (6, None, 3.0, 100_000, 1), (7, 2.0, 3.0, None, 1),
            (8, 5.0, None, None, 1), (9, None, None, None, 1)]
    df = spark.createDataFrame(rows, ROWS)
    want = pr.add_features(pr.clean_rows(df, "row_id", training.WHOLE_ROW, training.FILLED))
    want = sorted(tuple(r) for r in want.select(*training.ROWS.fieldNames()).collect())
    for name, cuts in (("one", [0, 10]), ("many", [0, 1, 2, 4, 5, 9, 10])):
        landing, out, carry, ckpt = (str(tmp_path / name / part) for part in ("in", "out", "carry", "ckpt"))
        before = []
        for lo, hi in zip(cuts, cuts[1:]):
            df.where(f"row_id >= {lo} AND row_id < {hi}").coalesce(1).write.mode("append").parquet(landing)
            # Each run is a restart from the saved progress.
            training.prepare_arriving(spark.readStream.schema(df.schema).parquet(landing), out, carry, ckpt)
            found = sorted(tuple(r) for r in training.read_prepared(spark, out).collect())
            assert [r for r in found if r in before] == before
            before = found
        assert found == want


def test_arrived_rows_are_filled_from_files(spark, tmp_path, monkeypatch):
    fill, read = pr.forward_fill, []

    def noting(rows, *args):
        read.append(rows.inputFiles())
        return fill(rows, *args)

    monkeypatch.setattr(training.pr, "forward_fill", noting)
    landing, out, carry, ckpt = (str(tmp_path / part) for part in ("in", "out", "carry", "ckpt"))
    df = spark.createDataFrame([(0, 1.0, 2.0, 3, 1), (1, None, 4.0, 5, 0)], ROWS)
    df.write.parquet(landing)
    training.prepare_arriving(spark.readStream.schema(df.schema).parquet(landing), out, carry, ckpt)
    assert read and read[0] and all("arrived-rows" in path for path in read[0])


def start_of(day):
    return cs.to_ms(dt.datetime(2024, 3, day))


def changing_service(url, params, timeout):
    """An invented service with one candle a day at 00:00. That of the 2nd gets a new close on the 4th, that of
    the 3rd is withdrawn on the 5th, and nothing changes any more two days later."""
    now, page = params["endTime"], []
    for day in range(1, 11):
        t = start_of(day)
        gone = day == 3 and now >= start_of(5)
        if params["startTime"] <= t <= now and not gone:
            close = "9" if day == 2 and now >= start_of(4) else "1"
            page.append([t, "1", "1", "1", close, "1", t + DAY - 1, "1", 1, "1", "1", "0"])
    return 200, json.dumps(page[:2])


def test_polled_table_follows_changes_over_restarts(spark, tmp_path):
    cs.register(spark, changing_service)

    def run(name, last):
        stream = (spark.readStream.format("candle_polls").option("url", "x")
                  .options(symbols='["AAA"]', interval="1d", first="2024-03-01T12:00", last=last, everyMinutes=1440,
                           lookbackDays=3).load())
        polls.follow_polls(stream, str(tmp_path / name), str(tmp_path / f"{name}-ckpt"), lookback_days=3)
        rows = polls.read_polled(spark, str(tmp_path / name)).selectExpr(
            "day(fecha_hora_apertura_dt)", "monto_cierre_val", "day(first_poll)", "day(last_change)").collect()
        return sorted(tuple(r) for r in rows)

    want = [(1, 1.0, 1, 1), (2, 9.0, 2, 4), *[(d, 1.0, d, d) for d in range(4, 8)]]
    assert run("at-once", "2024-03-07T12:00") == want
    assert run("in-steps", "2024-03-03T12:00") == [(d, 1.0, d, d) for d in range(1, 4)]
    assert run("in-steps", "2024-03-03T12:00") == [(d, 1.0, d, d) for d in range(1, 4)]
    run("in-steps", "2024-03-04T12:00")
    assert run("in-steps", "2024-03-07T12:00") == want
