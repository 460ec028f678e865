"""Seeded, repeatable train/test splits keyed on a row id.

A row is hashed as md5("<seed>:<row_id>"); the split of a row depends only on
its own key, never on partitioning or order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_key(key: str, seed: int = 42):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def threshold_for(share: float) -> str:
    """Hex prefix whose lexicographic lower range holds ``share`` of all md5 values."""
    return format(int(share * 16 ** 8), "08x")


def assign_side(df: DataFrame, key: str = "row_id", seed: int = 42, share: float = 0.2) -> DataFrame:
    """Adds ``side`` = 'test' when the row's hash sorts below the share's threshold.

    No shuffle: each row decides alone."""
    return df.withColumn("side", F.when(split_key(key, seed) < F.lit(threshold_for(share)), "test")
                         .otherwise("train"))


def assign_side_exact(df: DataFrame, key: str = "row_id", seed: int = 42, share: float = 0.2,
                      prefix: int = 4, max_rank_rows: int = 1 << 22) -> DataFrame:
    """Adds ``side`` with exactly ceil(share * n) test rows: the smallest hashes.

    Hash-prefix bucket counts (at most 16**prefix rows) locate the bucket that
    holds the cut; rows below it are test, rows above train, and only that one
    bucket is ranked. While the cut bucket holds more than ``max_rank_rows``
    rows the prefix is lengthened inside it, so no task sorts an unbounded
    bucket."""
    h = df.withColumn("__h", split_key(key, seed))
    n = h.count()
    k = math.ceil(share * n)
    lo_prefix, need = "", k
    plen = prefix
    while True:
        scope = h.filter(F.col("__h").startswith(lo_prefix)) if lo_prefix else h
        counts = (scope.groupBy(F.substring("__h", 1, plen).alias("p")).count()
                  .orderBy("p").collect())
        before, cut, cut_count = 0, None, 0
        for r in counts:
            if before + r["count"] >= need:
                cut, cut_count = r["p"], r["count"]
                break
            before += r["count"]
        if cut is None or cut_count <= max_rank_rows or plen >= 32:
            break
        lo_prefix, need, plen = cut, need - before, min(32, plen + prefix)
    if cut is None:
        return h.withColumn("side", F.lit("test")).drop("__h")
    take = need - before
    w = Window.partitionBy(F.lit(cut)).orderBy("__h", key)
    in_cut = h.filter(F.substring("__h", 1, plen) == cut)
    ranked = in_cut.withColumn("side", F.when(F.row_number().over(w) <= take, "test").otherwise("train"))
    rest = h.filter(F.substring("__h", 1, plen) != cut).withColumn(
        "side", F.when(F.col("__h") < F.lit(cut), "test").otherwise("train"))
    return rest.unionByName(ranked).drop("__h")
