"""Page validation, attempt selection and decoding on small pages made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from candela.operators import pages as pg

T0 = dt.datetime(2024, 1, 1, 0, 5, tzinfo=dt.timezone.utc)


def candle(open_ms: int, close: str = "11.0", n: int = 12) -> list:
    row = [open_ms, "10.0", "12.5", "9.5", close, "4.0", open_ms + 59_999, "43.0", 3, "1.0", "12.5", "0"]
    return row[:n]


def pages_df(spark):
    # Invented responses: good pages, a rate-limited attempt retried later, error bodies, bad rows.
    good = json.dumps([candle(1704067200000), candle(1704067260000)])
    rows = [
        (1, 10, 0, "AAA", "1m", 200, good, T0),
        (2, 10, 1, "AAA", "1m", 429, '{"code": -1003}', T0),
        (3, 10, 1, "AAA", "1m", 200, json.dumps([candle(1704127200000)]), T0 + dt.timedelta(minutes=1)),
        (4, 11, 0, "BBB", "1m", 200, '{"code": -1121, "msg": "Invalid symbol."}', T0),
        (5, 12, 0, "BBB", "1m", 502, "<html><body>bad gateway</body></html>", T0),
        (6, 13, 0, "BBB", "1m", 200, "<html>oops</html>", T0),
        (7, 14, 0, "CCC", "1m", 200, json.dumps([candle(1704067200000, n=11)]), T0),
        (8, 15, 0, "CCC", "1m", 200, json.dumps([candle(1704067200000, close="x")]), T0),
        (9, 16, 0, "CCC", "1m", 200, "[]", T0),
        (10, 17, 0, "CCC", "1m", 200, json.dumps([[1704067200000, 10.0] + candle(0)[2:]]), T0),
    ]
    schema = ("page_id long, request_id long, page_no int, symbol string, interval string, status int, "
              "body string, fetched_at timestamp")
    return spark.createDataFrame(rows, schema).withColumns({"start_ms": F.lit(0).cast("long"),
                                                            "end_ms": F.lit(0).cast("long")})


def test_quarantine_reasons(spark):
    q = {r["page_id"]: (r["reason"], r["superseded"]) for r in pg.quarantine(pages_df(spark)).collect()}
    assert q == {
        2: ("http_status", True),
        4: ("not_array", False),
        5: ("http_status", False),
        6: ("not_json", False),
        7: ("bad_arity", False),
        8: ("bad_number", False),
        10: ("bad_number", False),
    }


def test_decode_counted_pages(spark):
    d = pg.decode_counted(pages_df(spark)).orderBy("page_id", "fecha_hora_apertura_dt").collect()
    assert [(r["page_id"], r["fecha_hora_apertura_dt"]) for r in d] == [
        (1, dt.datetime(2024, 1, 1, 0, 0)), (1, dt.datetime(2024, 1, 1, 0, 1)), (3, dt.datetime(2024, 1, 1, 16, 40))]
    first = d[0]
    assert first["fecha_hora_cierre_dt"] == dt.datetime(2024, 1, 1, 0, 0, 59, 999000)
    assert (first["monto_apertura_val"], first["monto_maximo_val"], first["monto_minimo_val"],
            first["monto_cierre_val"]) == (10.0, 12.5, 9.5, 11.0)
    assert first["cantidad_operaciones_val"] == 3 and first["par_cd"] == "AAA"


def test_closed_only_drops_open_candle(spark):
    d = pg.decode_closed(pages_df(spark)).collect()
    # The page fetched at 00:05 holds candles closed at 00:00:59.999 and 00:01:59.999, both closed;
    # the retried page's candle opens at 16:40, after its fetch, so it is still open.
    assert sorted(r["page_id"] for r in d) == [1, 1]
