"""Table preparation: whole-row de-duplication, forward fill, min-max scaling, features.

Row order is explicit: callers name a unique ordering column (``row_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKET_ROWS = 1 << 20


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN with null in floating columns, so missing values compare alike."""
    cols = columns or [f.name for f in df.schema.fields
                       if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in cols
                           if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))})


def drop_duplicate_rows(df: DataFrame, order_by: str, columns: list[str]) -> DataFrame:
    """Keep the earliest row (by ``order_by``) of each set of rows equal in ``columns``.

    NaN counts as null and nulls equal nulls. The kept row is the group key
    plus the smallest order value, so one partially combined aggregation does
    all the work; a hot group is combined map-side."""
    clean = nan_to_null(df, columns)
    return (clean.groupBy(*columns).agg(F.min(order_by).alias(order_by))
            .select(order_by, *[c for c in df.columns if c != order_by and c in columns]))


def _last_non_null(c: str, order_by: str):
    return F.max(F.struct(F.when(F.col(c).isNotNull(), F.col(order_by)).alias("k"), F.col(c).alias("v")))


def forward_fill(df: DataFrame, order_by: str, columns: list[str],
                 bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Fill each null in ``columns`` with the last non-null value above it in
    ``order_by`` order, over the whole table; leading nulls stay null.

    ``order_by`` must be a unique integer column. Rows are cut into buckets of
    ``order_by div bucket_rows`` (at most ``bucket_rows`` rows each, as keys are
    unique) and filled inside each bucket by a window; the carry into each
    bucket comes from the same procedure applied to the one-row-per-bucket
    table of last values, so no task ever holds more than one bucket.
    Each level shrinks the key range by ``bucket_rows / 2``, so ``bucket_rows``
    must be at least 8."""
    if bucket_rows < 8:
        raise ValueError("bucket_rows must be at least 8")
    bucket = F.floor(F.col(order_by) / F.lit(bucket_rows)).cast("bigint")
    b = df.withColumn("__bucket", bucket)
    w = (Window.partitionBy("__bucket").orderBy(order_by)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in columns})
    bounds = df.agg(F.min(order_by).alias("lo"), F.max(order_by).alias("hi")).first()
    if bounds is None or bounds["lo"] is None or bounds["lo"] // bucket_rows == bounds["hi"] // bucket_rows:
        return local.drop("__bucket")
    # One row per bucket with its last non-null value of each column.
    last = b.groupBy("__bucket").agg(*[_last_non_null(c, order_by).alias(c) for c in columns])
    last = last.select("__bucket", *[F.col(f"{c}.v").alias(c) for c in columns])
    # Probe rows (2b) sort before bucket b's summary (2b+1): their filled value
    # is the last non-null value of all earlier buckets.
    summary = last.select((F.col("__bucket") * 2 + 1).alias("__k"), *columns)
    probes = last.select((F.col("__bucket") * 2).alias("__k"),
                         *[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in columns])
    carried = forward_fill(summary.unionByName(probes), "__k", columns, bucket_rows)
    carry = (carried.filter(F.col("__k") % 2 == 0)
             .select((F.col("__k") / 2).cast("bigint").alias("__bucket"),
                     *[F.col(c).alias(f"__carry_{c}") for c in columns]))
    out = local.join(carry, "__bucket", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"__carry_{c}")) for c in columns}) \
        .select(*df.columns)


def clean_rows(df: DataFrame, order_by: str, columns: list[str], fill: list[str],
               bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """De-duplicate whole rows, then forward-fill the kept rows, in that order."""
    kept = drop_duplicate_rows(df, order_by, columns)
    return forward_fill(kept, order_by, fill, bucket_rows)


def minmax_scale(df: DataFrame, columns: list[str]) -> DataFrame:
    """Scale each column to (x - min) / (max - min) over the whole table, as double.

    min and max skip nulls and NaN; a constant column maps to 0.0; null or
    NaN maps to null. The statistics are one row, joined by broadcast."""
    vals = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns}
    stats = df.agg(*[F.min(vals[c]).alias(f"__lo_{c}") for c in columns],
                   *[F.max(vals[c]).alias(f"__hi_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(stats))
    scaled = {}
    for c in columns:
        lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
        scaled[c] = (F.when(vals[c].isNull(), F.lit(None).cast("double"))
                     .when(hi == lo, F.lit(0.0))
                     .otherwise((vals[c] - lo) / (hi - lo)))
    return joined.withColumns(scaled).select(*df.columns)


def add_features(df: DataFrame, a: str = "column1", b: str = "column2", sq: str = "column3",
                 product: str = "feature1", square: str = "feature2") -> DataFrame:
    """Append ``product = a * b`` (double, NaN as null) and ``square = sq * sq``
    (integers widened to long first, so large values do not overflow)."""
    x = F.nanvl(F.col(a).cast("double"), F.lit(None).cast("double"))
    y = F.nanvl(F.col(b).cast("double"), F.lit(None).cast("double"))
    s = F.col(sq)
    if isinstance(df.schema[sq].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        s = s.cast("bigint")
    return df.withColumns({product: x * y, square: s * s})
