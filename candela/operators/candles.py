"""Candles: building them from trades, and reports and repairs on a stored candle table.

A stored candle table has the 13 columns of :data:`candela.schema.CANDLE_COLUMNS`
and no declared key; its implied key is (symbol, interval, open time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import timefuncs as tf
from candela.schema import (
    CANDLE_COLUMNS, CANDLE_KEY, CLOSE, CLOSE_TIME, HIGH, INTERVAL, LOW, OPEN, OPEN_TIME,
    QUOTE_VOLUME, SYMBOL, TAKER_BASE, TAKER_QUOTE, TRADES, VOLUME,
)

SERIES = [SYMBOL, INTERVAL]
# Grid slots per ordered bucket in the gap report: bounds the rows one window task sorts.
GAP_BUCKET_SLOTS = 1 << 12


def unique_trades(trades: DataFrame) -> DataFrame:
    """One row per trade_id. Redelivered copies are identical rows, so any copy serves.

    The shuffle is on trade_id, which spreads a hot symbol or a burst minute
    evenly; map-side partial aggregation drops copies before they move."""
    return trades.dropDuplicates(["trade_id"])


def candles_from_trades(trades: DataFrame, width: str, dedupe: bool = True) -> DataFrame:
    """Candles of ``width`` from trades, in the stored 13-column schema.

    Open and close are the first and last price by (ts, trade_id); volumes are
    summed as exact decimals and converted to double once. Buckets without
    trades give no row. Aggregation is partial before the shuffle, so a hot
    (symbol, bucket) is combined map-side."""
    t = unique_trades(trades) if dedupe else trades
    start = tf.bucket_start(F.col("ts"), width)
    order = F.struct(F.col("ts"), F.col("trade_id"))
    taker = F.coalesce(F.col("taker_buy"), F.lit(False))
    notional = F.col("price") * F.col("quantity")
    zero = F.lit(0).cast("decimal(38,16)")
    g = (t.select("symbol", "price", "quantity", "ts", "trade_id",
                  start.alias("bucket"), taker.alias("taker"), notional.alias("notional"))
         .groupBy("symbol", "bucket")
         .agg(F.min_by("price", order).alias("o"), F.max("price").alias("h"),
              F.min("price").alias("l"), F.max_by("price", order).alias("c"),
              F.sum("quantity").alias("v"), F.sum("notional").alias("qv"),
              F.count(F.lit(1)).alias("n"),
              F.sum(F.when(F.col("taker"), F.col("quantity"))).alias("tb"),
              F.sum(F.when(F.col("taker"), F.col("notional"))).alias("tq")))
    return g.select(
        F.col("bucket").alias(OPEN_TIME),
        F.col("o").cast("double").alias(OPEN),
        F.col("h").cast("double").alias(HIGH),
        F.col("l").cast("double").alias(LOW),
        F.col("c").cast("double").alias(CLOSE),
        F.col("v").cast("double").alias(VOLUME),
        tf.bucket_end(F.col("bucket"), width).alias(CLOSE_TIME),
        F.col("qv").cast("double").alias(QUOTE_VOLUME),
        F.col("n").cast("bigint").alias(TRADES),
        F.coalesce(F.col("tb"), zero).cast("double").alias(TAKER_BASE),
        F.coalesce(F.col("tq"), zero).cast("double").alias(TAKER_QUOTE),
        F.col("symbol").alias(SYMBOL),
        F.lit(width).alias(INTERVAL),
    )


def in_range(candles: DataFrame, symbol: str, interval: str, start, end) -> DataFrame:
    """Stored rows of one series with ``start <= open time <= end`` (inclusive).

    Built from Columns, so the predicate reaches the Parquet scan."""
    return candles.filter((F.col(SYMBOL) == F.lit(symbol)) & (F.col(INTERVAL) == F.lit(interval))
                          & F.col(OPEN_TIME).between(F.lit(start).cast("timestamp"),
                                                     F.lit(end).cast("timestamp")))


def with_local_time(candles: DataFrame, zone: str = "America/Guatemala") -> DataFrame:
    """Adds the open and close wall-clock times in ``zone`` as timestamp_ntz columns."""
    return candles.withColumns({
        "apertura_local": tf.wall_clock(F.col(OPEN_TIME), zone),
        "cierre_local": tf.wall_clock(F.col(CLOSE_TIME), zone),
    })


def resume_cursor(candles: DataFrame) -> DataFrame:
    """Next fetch start per series: its latest open time in epoch ms plus one."""
    return (candles.groupBy(*SERIES)
            .agg((tf.epoch_ms(F.max(OPEN_TIME)) + 1).alias("next_start_ms"),
                 F.count(F.lit(1)).alias("rows")))


def first_candles(candles: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` distinct open times of each series, oldest first, with rank.

    Several versions of one open time give one row with the largest close.
    The rank filter becomes a per-partition group limit before the shuffle."""
    distinct = candles.groupBy(*CANDLE_KEY).agg(F.max(CLOSE).alias(CLOSE))
    w = Window.partitionBy(*SERIES).orderBy(OPEN_TIME)
    return (distinct.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select(SYMBOL, INTERVAL, OPEN_TIME, F.col("rank").cast("int"), CLOSE))


def key_conflicts(candles: DataFrame) -> DataFrame:
    """Keys stored more than once, with the number of distinct full rows."""
    versions = candles.groupBy(*CANDLE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy(*CANDLE_KEY)
            .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_rows") > 1)
            .select(*CANDLE_KEY, F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint"),
                    (F.col("n_versions") > 1).alias("conflict")))


def table_summary(candles: DataFrame) -> DataFrame:
    """Per series: rows, distinct open times, exact copies, first and last open time,
    and the base volume summed over distinct full rows."""
    versions = candles.groupBy(*CANDLE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (versions.groupBy(*SERIES)
            .agg(F.sum("copies").cast("bigint").alias("n_rows"),
                 F.count_distinct(OPEN_TIME).alias("n_candles"),
                 (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_copies"),
                 F.min(OPEN_TIME).alias("first_open"), F.max(OPEN_TIME).alias("last_open"),
                 F.sum(F.col(VOLUME).cast("decimal(38,12)")).cast("double").alias("total_volume")))


def gap_report(candles: DataFrame) -> DataFrame:
    """Runs of missing open times on each series' grid from its first open time.

    The grid is first + k * width up to the last open time; a stored time off
    the grid fills no slot. Only the distinct on-grid slots of each series are
    sorted, never the raw rows, and never a whole series in one task."""
    width = tf.width_ms_of(F.col(INTERVAL), tf.STORED_WIDTHS_MS)
    t = (candles.select(SYMBOL, INTERVAL, tf.epoch_ms(F.col(OPEN_TIME)).alias("ms"), width.alias("w"))
         .filter(F.col("w").isNotNull()))
    span = t.groupBy(SYMBOL, INTERVAL, "w").agg(F.min("ms").alias("first"), F.max("ms").alias("last"))
    slots = (t.join(span, [SYMBOL, INTERVAL, "w"])
             .filter(F.pmod(F.col("ms") - F.col("first"), F.col("w")) == 0)
             .select(SYMBOL, INTERVAL, "w", "first", ((F.col("ms") - F.col("first")) / F.col("w")).cast("bigint").alias("k"))
             .distinct())
    # A sentinel slot just past the last grid point closes a trailing run.
    ends = span.select(SYMBOL, INTERVAL, "w", "first",
                       (F.floor((F.col("last") - F.col("first")) / F.col("w")) + 1).cast("bigint").alias("k"))
    allk = slots.unionByName(ends).withColumn("b", F.floor(F.col("k") / GAP_BUCKET_SLOTS))
    # lag() runs inside buckets of at most GAP_BUCKET_SLOTS slots; the first slot of a bucket
    # takes the last slot of the previous non-empty bucket from a table of one row per bucket.
    inner = allk.withColumn("prev", F.lag("k").over(Window.partitionBy(SYMBOL, INTERVAL, "b").orderBy("k")))
    last = allk.groupBy(SYMBOL, INTERVAL, "b").agg(F.max("k").alias("last_k"))
    carry = last.select(SYMBOL, INTERVAL, "b",
                        F.lag("last_k").over(Window.partitionBy(SYMBOL, INTERVAL).orderBy("b")).alias("carry"))
    runs = (inner.join(carry, [SYMBOL, INTERVAL, "b"])
            .withColumn("prev", F.coalesce(F.col("prev"), F.col("carry")))
            .filter(F.col("prev").isNotNull() & (F.col("k") - F.col("prev") > 1)))
    return runs.select(
        SYMBOL, INTERVAL,
        tf.from_epoch_ms(F.col("first") + (F.col("prev") + 1) * F.col("w")).alias("gap_start"),
        tf.from_epoch_ms(F.col("first") + (F.col("k") - 1) * F.col("w")).alias("gap_end"),
        (F.col("k") - F.col("prev") - 1).cast("bigint").alias("n_missing"))


CONSISTENCY_INTERVALS = ["1m", "5m", "15m", "1h", "4h", "1d", "1w"]


def _law_flags() -> Column:
    """Array of the names of the candle laws a stored row breaks (nulls removed).

    Laws: known interval; close = open + width - 1 ms; open aligned to the
    width; low <= open, close <= high; positive prices, non-negative volumes
    and count; taker base volume within base volume. A row with an unknown
    interval is checked for that law only."""
    widths = dict(tf.STORED_WIDTHS_MS)
    widths["1w"] = tf.WEEK_MS
    w = tf.width_ms_of(F.col(INTERVAL), widths)
    open_ms = tf.epoch_ms(F.col(OPEN_TIME))
    offset = F.when(F.col(INTERVAL) == "1w", F.lit(tf.MONDAY_OFFSET_MS)).otherwise(F.lit(0))
    good = F.coalesce(F.col(INTERVAL).isin(*CONSISTENCY_INTERVALS), F.lit(False))
    lo, hi, o, c = F.col(LOW), F.col(HIGH), F.col(OPEN), F.col(CLOSE)
    negative = (o <= 0) | (hi <= 0) | (lo <= 0) | (c <= 0)
    for v in (VOLUME, QUOTE_VOLUME, TAKER_BASE, TAKER_QUOTE, TRADES):
        negative = negative | (F.col(v) < 0)
    rules = [
        ("bad_interval", ~good),
        ("close_time", good & (tf.epoch_ms(F.col(CLOSE_TIME)) != open_ms + w - 1)),
        ("misaligned", good & (F.pmod(open_ms - offset, w) != 0)),
        ("price_order", good & ~((lo <= F.least(o, c)) & (F.greatest(o, c) <= hi))),
        ("negative", good & negative),
        ("taker_exceeds", good & (F.col(TAKER_BASE) > F.col(VOLUME))),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def split_by_laws(candles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine: violating rows with their rule, clean: rows breaking no law).

    Both sides come from one per-row flag array, so no join is needed."""
    flagged = candles.select(*CANDLE_COLUMNS, _law_flags().alias("rules"))
    quarantine = flagged.select(*CANDLE_COLUMNS, F.explode("rules").alias("rule"))
    clean = flagged.filter(F.size("rules") == 0).select(*CANDLE_COLUMNS)
    return quarantine, clean


def current_versions(candles: DataFrame) -> DataFrame:
    """One row per key: the version with the largest volume, then trade count, then close.

    Older partial versions of a candle hold fewer trades and less volume than
    the final one, so the largest totals identify the current version."""
    best = F.max_by(F.struct(*CANDLE_COLUMNS), F.struct(F.col(VOLUME), F.col(TRADES), F.col(CLOSE)))
    return (candles.groupBy(*CANDLE_KEY).agg(best.alias("r")).select("r.*"))


def rollup(candles: DataFrame, source: str = "1m", target: str = "1h") -> DataFrame:
    """Roll candles of width ``source`` up into buckets of width ``target``.

    One version per source key counts (largest volume, then trade count, then
    close). Open of the earliest and close of the latest source candle, max
    high, min low, summed volumes and counts; ``n_source`` source candles."""
    kind, tw = tf.parse_width(target)
    _, sw = tf.parse_width(source)
    if kind == "fixed" and tw % sw:
        raise ValueError("target width must be a multiple of the source width")
    src = current_versions(candles.filter(F.col(INTERVAL) == source))
    bucket = tf.bucket_start(F.col(OPEN_TIME), target)
    g = (src.withColumn("bucket", bucket)
         .groupBy(SYMBOL, "bucket")
         .agg(F.min_by(OPEN, OPEN_TIME).alias(OPEN), F.max(HIGH).alias(HIGH), F.min(LOW).alias(LOW),
              F.max_by(CLOSE, OPEN_TIME).alias(CLOSE),
              F.sum(F.col(VOLUME).cast("decimal(38,12)")).cast("double").alias(VOLUME),
              F.sum(F.col(QUOTE_VOLUME).cast("decimal(38,12)")).cast("double").alias(QUOTE_VOLUME),
              F.sum(TRADES).cast("bigint").alias(TRADES),
              F.sum(F.col(TAKER_BASE).cast("decimal(38,12)")).cast("double").alias(TAKER_BASE),
              F.sum(F.col(TAKER_QUOTE).cast("decimal(38,12)")).cast("double").alias(TAKER_QUOTE),
              F.count(F.lit(1)).alias("n_source")))
    return g.select(F.col("bucket").alias(OPEN_TIME), OPEN, HIGH, LOW, CLOSE, VOLUME,
                    tf.bucket_end(F.col("bucket"), target).alias(CLOSE_TIME), QUOTE_VOLUME, TRADES,
                    TAKER_BASE, TAKER_QUOTE, SYMBOL, F.lit(target).alias(INTERVAL),
                    F.col("n_source").cast("bigint"))


def upsert(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows whose key is absent from ``new_rows`` (copies kept), plus all new rows.

    Keys compare exactly; applying the same new rows twice equals once."""
    keys = new_rows.select(*CANDLE_KEY).distinct()
    return stored.join(keys, CANDLE_KEY, "left_anti").select(*CANDLE_COLUMNS) \
        .unionByName(new_rows.select(*CANDLE_COLUMNS))


def returns(candles: DataFrame) -> DataFrame:
    """Simple and log returns of the close over consecutive candles of each series.

    Of several rows for one candle the one with the largest volume, trade count and close counts, NaN
    below every number. Neighbours are found inside a month, and the first candle of a month takes
    the last one of the series' month before, so a long series is never sorted in one task. Returns
    that aren't finite are null."""
    def ranked(name: str) -> list:
        return [~F.isnan(name), F.col(name)]

    best = F.max_by(CLOSE, F.struct(*ranked(VOLUME), F.col(TRADES), *ranked(CLOSE)))
    rows = candles.groupBy(SYMBOL, INTERVAL, OPEN_TIME).agg(best.alias(CLOSE)).withColumn("month", F.trunc(OPEN_TIME, "month"))
    candle = F.struct(F.col(OPEN_TIME).alias("open"), F.col(CLOSE).alias("close"))
    months = rows.groupBy(SYMBOL, INTERVAL, "month").agg(F.max(candle).alias("last"))
    carried = F.lag("last").over(Window.partitionBy(SYMBOL, INTERVAL).orderBy("month"))
    months = months.select(SYMBOL, INTERVAL, "month", carried.alias("carried"))
    near = F.lag(candle).over(Window.partitionBy(SYMBOL, INTERVAL, "month").orderBy(OPEN_TIME))
    rows = rows.withColumn("near", near).join(months, [SYMBOL, INTERVAL, "month"]).withColumn("before", F.coalesce("near", "carried"))

    def finite(value: Column) -> Column:
        return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)

    ratio = F.try_divide(F.col(CLOSE), F.col("before.close"))
    positive = (F.col(CLOSE) > 0) & (F.col("before.close") > 0)
    return rows.select(SYMBOL, INTERVAL, OPEN_TIME, F.col("before.open").alias("prev_open"), CLOSE,
                       finite(ratio - 1).alias("simple_return"), finite(F.when(positive, F.ln(ratio))).alias("log_return"))
