"""Metrics on a small hand-made prediction table, and the exact split against brute force."""

from __future__ import annotations

import hashlib
import math

import pytest

from candela.operators import metrics as mt
from candela.operators import split as sp

PAIRS = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 1)]


def test_report_case(spark):
    df = spark.createDataFrame(PAIRS + [(3, None)], "label int, prediction int")
    rep = {r["row"]: r for r in mt.classification_report(df).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.5) and rep["accuracy"]["support"] == 6
    assert (rep["0"]["precision"], rep["0"]["recall"], rep["0"]["f1"]) == pytest.approx((1.0, 2 / 3, 0.8))
    assert (rep["1"]["precision"], rep["1"]["recall"], rep["1"]["f1"]) == pytest.approx((1 / 3, 0.5, 0.4))
    assert (rep["2"]["precision"], rep["2"]["f1"], rep["3"]["support"]) == (0.0, 0.0, 0)
    assert (rep["macro avg"]["precision"], rep["macro avg"]["recall"], rep["macro avg"]["f1"]) == pytest.approx((1 / 3, 0.2917, 0.3), abs=1e-4)
    assert (rep["weighted avg"]["precision"], rep["weighted avg"]["recall"], rep["weighted avg"]["f1"]) == pytest.approx((0.6111, 0.5, 0.5333), abs=1e-4)
    cm = {(r["label"], r["prediction"]): r["count"] for r in mt.confusion_counts(df).collect()}
    assert len(cm) == 16 and cm[(0, 0)] == 2 and cm[(2, 1)] == 1 and cm[(3, 3)] == 0
    acc = mt.accuracy(df).first()
    assert (acc["n"], acc["correct"], acc["accuracy"], acc["n_null"]) == (6, 3, 0.5, 1)
    wide = {r["label"]: r for r in mt.confusion_wide(df).collect()}
    assert (wide[0]["p0"], wide[0]["p1"], wide[0]["p4"]) == (2, 1, 0)


@pytest.mark.parametrize("n", [0, 1, 7, 1000])
def test_exact_split_is_the_smallest_hashes(spark, n):
    df = spark.range(n).withColumnRenamed("id", "row_id")
    got = {r["row_id"] for r in sp.assign_side_exact(df, prefix=1, max_rank_rows=8).filter("side = 'test'").collect()}
    keyed = sorted(range(n), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert got == set(keyed[:math.ceil(0.2 * n)])


def test_threshold_split(spark):
    df = spark.range(500).withColumnRenamed("id", "row_id")
    got = {r["row_id"] for r in sp.assign_side(df).filter("side = 'test'").collect()}
    assert got == {i for i in range(500) if hashlib.md5(f"42:{i}".encode()).hexdigest() < "33333333"}
