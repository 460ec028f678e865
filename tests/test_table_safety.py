"""Candle tables, row positions and JSON texts at the edges: made-up rows only."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from candela.functions import jsonvalues as jv
from candela.operators.series import with_position


@pytest.mark.parametrize("bucket_rows", [2, 4, 1 << 20])
def test_positions_are_ranks_with_gaps_in_the_ids(spark, bucket_rows):
    ids = [3 * i * i for i in range(25)]
    got = with_position(spark.createDataFrame([(i,) for i in ids], "row_id long"), "row_id", bucket_rows=bucket_rows)
    assert {r.row_id: r.position for r in got.collect()} == {v: k for k, v in enumerate(ids)}


def test_only_whole_json_values_count(spark):
    whole = ["[1]", ' {"a": 1} ', "null", '"x"', "3.5", "[]"]
    broken = ["[1] x", "1 2", '{"a":1}}', "1, 2", "1], [2", "", "[1"]
    df = spark.createDataFrame([(t,) for t in whole + broken], "t string")
    got = {r.t for r in df.where(jv.parse(F.col("t")).isNotNull()).collect()}
    assert got == set(whole)
