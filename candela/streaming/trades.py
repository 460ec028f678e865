"""Trades as a stream: exactly-once delivery, one-minute candles, latest price per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.functions import timefuncs as tf
from candela.operators.candles import candles_from_trades
from candela.schema import CANDLE_COLUMNS, CANDLE_KEY, INTERVAL, OPEN_DAY, OPEN_TIME, SYMBOL
from candela.session import fresh_path, path_exists, remove_own_path
from candela.streaming.common import rewrite_keyed, run, use_disk_state

TRADE_COLUMNS = ["trade_id", "symbol", "ts", "price", "quantity", "taker_buy"]


def append_new_trades(df: DataFrame, table_path: str) -> list:
    """Appends the trades of a batch that the table at ``table_path`` lacks; returns the UTC days of the batch.

    A redelivered copy is identical to its original, so it lands in the same
    day; the batch is anti-joined with only the days it touches. A replayed
    batch finds its rows already stored and appends nothing, so no state
    store has to hold every trade id."""
    spark = df.sparkSession
    with_day = df.select(*TRADE_COLUMNS).withColumn("day", tf.utc_day(F.col("ts")))
    days = [r["day"] for r in with_day.select("day").distinct().collect()]
    new = with_day.dropDuplicates(["trade_id"])
    if path_exists(spark, table_path):
        stored = spark.read.parquet(table_path).filter(F.col("day").isin(days)).select("trade_id", "day")
        new = new.join(stored, ["trade_id", "day"], "left_anti")
    new.write.mode("append").partitionBy("day").parquet(table_path)
    return days


def trade_dedup(trades_stream: DataFrame, table_path: str, checkpoint: str,
                processing_time: str | None = None) -> StreamingQuery:
    """Appends each trade_id once to a table partitioned by UTC day of ts (see :func:`append_new_trades`)."""
    def batch(df: DataFrame, batch_id: int) -> None:
        append_new_trades(df, table_path)

    return run(trades_stream.writeStream.foreachBatch(batch), checkpoint, processing_time)


def read_trades(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*TRADE_COLUMNS)


def trades_to_candles(trades_stream: DataFrame, table_path: str, checkpoint: str,
                      processing_time: str | None = None) -> StreamingQuery:
    """One-minute candles kept current while trades arrive, late trades included.

    The unique trades are kept beside the stream's progress, in the checkpoint
    folder, by UTC day. Each batch adds its new ones, builds the candles of the
    days it touches anew and replaces their keys in the table's day partitions
    (one partition per UTC day for all symbols, so a batch rewrites a few large
    partitions rather than many small ones). A replayed batch builds the same
    candles again."""
    kept = f"{checkpoint.rstrip('/')}/unique-trades"

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        days = append_new_trades(df, kept)
        touched = spark.read.parquet(kept).filter(F.col("day").isin(days))
        incoming = candles_from_trades(touched, "1m", dedupe=False).withColumn(OPEN_DAY, tf.utc_day(F.col(OPEN_TIME)))
        if path_exists(spark, table_path):
            stored = spark.read.parquet(table_path).filter(F.col(OPEN_DAY).isin(days))
            merged = stored.join(incoming.select(*CANDLE_KEY), CANDLE_KEY, "left_anti") \
                .select(*CANDLE_COLUMNS, OPEN_DAY).unionByName(incoming)
        else:
            merged = incoming
        stage = fresh_path(spark, "minute-stage")
        merged.hint("rebalance", OPEN_DAY).write.partitionBy(OPEN_DAY).parquet(stage)
        (spark.read.parquet(stage).hint("rebalance", OPEN_DAY).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(OPEN_DAY).parquet(table_path))
        remove_own_path(spark, stage)

    return run(trades_stream.writeStream.foreachBatch(batch), checkpoint, processing_time)


def read_candles(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*CANDLE_COLUMNS)


def latest_price(trades_stream: DataFrame, table_path: str, checkpoint: str,
                 processing_time: str | None = None) -> StreamingQuery:
    """Per symbol the price of its latest trade by (ts, trade_id) and its distinct trades.

    Streaming state de-duplicates trade ids and holds one running aggregate per
    symbol; each batch's updated symbols replace their rows in the table."""
    use_disk_state(trades_stream.sparkSession)
    agg = (trades_stream.dropDuplicates(["trade_id"]).groupBy("symbol")
           .agg(F.max(F.struct("ts", "trade_id", "price")).alias("m"), F.count(F.lit(1)).alias("n_trades"))
           .select("symbol", F.col("m.ts").alias("last_ts"), F.col("m.price").alias("last_price"), "n_trades"))

    def batch(df: DataFrame, batch_id: int) -> None:
        rewrite_keyed(df.sparkSession, table_path, df, ["symbol"])

    return run(agg.writeStream.outputMode("update").foreachBatch(batch), checkpoint, processing_time)
