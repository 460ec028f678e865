"""Reports over the raw trades table: copies, daily volumes, rankings and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import timefuncs as tf
from candela.operators.candles import unique_trades


def dedup_report(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day: rows delivered, distinct trades and redelivered copies.

    Copies share their trade's symbol and ts, so distinct trade ids per group
    are counted after a map-side combine on (symbol, day, trade_id)."""
    per_trade = (trades.select("symbol", tf.utc_day(F.col("ts")).alias("day"), "trade_id")
                 .groupBy("symbol", "day", "trade_id").agg(F.count(F.lit(1)).alias("c")))
    return (per_trade.groupBy("symbol", "day")
            .agg(F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_trades"))
            .withColumn("n_copies", F.col("n_rows") - F.col("n_trades")))


def daily_taker_share(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day: volume, quote volume, taker-bought share, VWAP, trade count.

    Sums run as exact decimals; ratios are taken on the exact sums."""
    t = unique_trades(trades)
    notional = F.col("price") * F.col("quantity")
    g = (t.groupBy("symbol", tf.utc_day(F.col("ts")).alias("day"))
         .agg(F.sum("quantity").alias("v"), F.sum(notional).alias("qv"),
              F.sum(F.when(F.col("taker_buy") == F.lit(True), F.col("quantity"))).alias("tb"),
              F.count(F.lit(1)).alias("n_trades")))
    v = F.col("v").cast("double")
    return g.select(
        "symbol", "day", v.alias("volume"), F.col("qv").cast("double").alias("quote_volume"),
        F.try_divide(F.coalesce(F.col("tb"), F.lit(0)).cast("double"), v).alias("taker_share"),
        F.try_divide(F.col("qv").cast("double"), v).alias("vwap"),
        F.col("n_trades").cast("bigint"))


def top_symbols_by_quote_volume(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the largest quote volume, ties by symbol."""
    t = unique_trades(trades)
    g = t.groupBy("symbol").agg(F.sum(F.col("price") * F.col("quantity")).alias("qv"))
    # orderBy + limit plans a per-partition top-k merged on one task (k rows each), so
    # the per-symbol totals are never gathered into a single partition; only the k
    # winners are ranked.
    top = g.orderBy(F.desc("qv"), F.asc("symbol")).limit(k)
    w = Window.orderBy(F.desc("qv"), F.asc("symbol"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "symbol",
                      F.col("qv").cast("double").alias("quote_volume"))


def approx_price_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol and UTC day, the median and 99th percentile price.

    ``percentile_approx`` keeps a mergeable quantile sketch per group whose
    rank error is at most 1 / accuracy of the group size; each result is a
    price present in the group."""
    t = unique_trades(trades)
    return (t.groupBy("symbol", tf.utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.percentile_approx(F.col("price").cast("double"), [0.5, 0.99], accuracy).alias("q"))
            .select("symbol", "day", "n_trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))


def approx_active_minutes(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per symbol, the estimated count of distinct UTC minutes with a trade.

    HyperLogLog++ with relative standard deviation ``rsd``; at 0.01 the
    estimate lies within 5 % of the exact count far more often than 95 %."""
    minute = F.floor(F.unix_micros(F.col("ts")) / F.lit(60_000_000))
    return (trades.groupBy("symbol")
            .agg(F.approx_count_distinct(minute, rsd).cast("bigint").alias("active_minutes")))


def heavy_symbols(trades: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``share`` of all rows (copies included), with counts.

    Counts combine map-side, so only one partial count per symbol and task
    crosses the shuffle; the total is a single extra partial aggregate over
    the same scan. Counts are exact, which meets any error bound."""
    counts = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count").alias("total"))
    return (counts.crossJoin(F.broadcast(total))
            .filter(F.col("est_count") >= F.lit(share) * F.col("total"))
            .select("symbol", F.col("est_count").cast("bigint")))


def latest_price(trades: DataFrame) -> DataFrame:
    """Per symbol, the price of its trade with the largest (ts, trade_id), and distinct trades."""
    t = unique_trades(trades)
    last = F.max(F.struct("ts", "trade_id", "price"))
    return (t.groupBy("symbol").agg(last.alias("m"), F.count(F.lit(1)).alias("n_trades"))
            .select("symbol", F.col("m.ts").alias("last_ts"), F.col("m.price").alias("last_price"),
                    "n_trades"))
