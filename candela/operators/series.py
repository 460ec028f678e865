"""Ordered series: global positions without a single-task window, long-form series, envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1 << 20


def exclusive_prefix_sum(df: DataFrame, key: str, value: str, out: str,
                         bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Adds ``out`` = sum of ``value`` over rows with a smaller ``key`` (a unique integer).

    Rows are summed inside buckets of ``key div bucket_rows`` by a window; the
    offset of each bucket is the same sum over the one-row-per-bucket totals,
    computed recursively, so every window partition stays bounded."""
    if bucket_rows < 2:
        raise ValueError("bucket_rows must be at least 2")
    # Named after the key, so that the recursive call on bucket numbers doesn't overwrite its own key.
    bucket, total, offset = f"{key}__bucket", f"{key}__total", f"{key}__offset"
    d = df.withColumn(bucket, F.floor(F.col(key) / F.lit(bucket_rows)).cast("bigint"))
    w = Window.partitionBy(bucket).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = d.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)))
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is None or bounds["lo"] // bucket_rows == bounds["hi"] // bucket_rows:
        return local.drop(bucket)
    totals = d.groupBy(bucket).agg(F.sum(value).alias(total))
    offsets = exclusive_prefix_sum(totals, bucket, total, offset, bucket_rows).select(bucket, offset)
    return local.join(offsets, bucket).withColumn(out, F.col(out) + F.col(offset)).drop(bucket, offset)


def with_position(df: DataFrame, order_by: str, out: str = "position",
                  bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Adds the 0-based rank of each row by a unique integer ``order_by``."""
    one = df.withColumn("__one", F.lit(1).cast("bigint"))
    return exclusive_prefix_sum(one, order_by, "__one", out, bucket_rows).drop("__one") \
        .withColumn(out, F.col(out).cast("bigint"))


def line_series(df: DataFrame, order_by: str, columns: list[str],
                bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Long form (order_by, position, series, value) of ``columns``, value as double."""
    p = with_position(df.select(order_by, *columns), order_by, "position", bucket_rows)
    p = p.select(order_by, "position", *[F.col(c).cast("double").alias(c) for c in columns])
    return p.unpivot([order_by, "position"], columns, "series", "value")


def envelope(series: DataFrame, rows_per_bucket: int = 1000) -> DataFrame:
    """Per (series, position div rows_per_bucket): position span, min and max of non-null values, nulls."""
    b = F.floor(F.col("position") / F.lit(rows_per_bucket)).cast("bigint")
    return (series.withColumn("bucket", b).groupBy("series", "bucket")
            .agg(F.min("position").alias("first_position"), F.max("position").alias("last_position"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.count(F.when(F.col("value").isNull(), 1)).cast("bigint").alias("n_null")))
