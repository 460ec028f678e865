"""Cleaning, filling, scaling and features, on small rows and against brute force."""

from __future__ import annotations

import math
import random

from candela.operators import prepare as pr

NAN = float("nan")


def test_clean_case(spark):
    # Position 3 copies 1; position 5 copies 4 once NaN counts as null.
    rows = [(0, None, "x"), (1, 1.0, "y"), (2, 2.0, "z"), (3, 1.0, "y"), (4, NAN, None), (5, None, None)]
    df = spark.createDataFrame(rows, "pos long, a double, b string")
    out = pr.clean_rows(df, "pos", ["a", "b"], ["a", "b"], bucket_rows=8).orderBy("pos").collect()
    assert [(r["pos"], r["a"], r["b"]) for r in out] == [(0, None, "x"), (1, 1.0, "y"), (2, 2.0, "z"), (4, 2.0, "z")]


def brute_fill(rows):
    last, out = None, []
    for k, v in sorted(rows):
        if v is not None:
            last = v
        out.append((k, last))
    return out


def test_forward_fill_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    keys = rng.sample(range(0, 5000), 700)
    rows = [(k, None if rng.random() < 0.6 else rng.randint(0, 9)) for k in keys]
    rows += [(10_000 + i, None) for i in range(30)]  # a long all-null run in fresh buckets
    df = spark.createDataFrame(rows, "k long, v long")
    for bucket in (8, 64, 1 << 20):
        got = sorted((r["k"], r["v"]) for r in pr.forward_fill(df, "k", ["v"], bucket_rows=bucket).collect())
        assert got == brute_fill(rows), bucket


def test_forward_fill_keeps_leading_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, None), (9, 3.0), (12, None)], "k long, v double")
    got = sorted((r["k"], r["v"]) for r in pr.forward_fill(df, "k", ["v"], bucket_rows=8).collect())
    assert got == [(1, None), (2, None), (9, 3.0), (12, 3.0)]


def test_minmax_cases(spark):
    def scale(vals):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, x double")
        return [r["x"] for r in pr.minmax_scale(df, ["x"]).orderBy("i").collect()]
    assert scale([-10.0, 0.0, 30.0]) == [0.0, 0.25, 1.0]
    assert scale([5.0, 5.0, None]) == [0.0, 0.0, None]
    assert scale([1.0, NAN, 3.0]) == [0.0, None, 1.0]


def test_features(spark):
    df = spark.createDataFrame([(2.0, 3.0, -4), (None, 3.0, 50000), (NAN, 1.0, None)], "column1 double, column2 double, column3 int")
    out = pr.add_features(df).collect()
    assert [(r["feature1"], r["feature2"]) for r in out] == [(6.0, 16), (None, 2_500_000_000), (None, None)]
    assert dict(pr.add_features(df).dtypes)["feature2"] == "bigint"
    assert not math.isnan(out[0]["feature1"])
