"""Polls of the candle service kept as a table that follows every change of recent candles.

Each poll delivers the last days of a series anew, and what it delivers replaces what was stored for
that time. The table is a log of changes: a candle is written when a poll first delivers it, delivers it
with other values, or no longer delivers it. A batch looks up only the log of the days it covers and
writes only its own part, so a batch that runs again after a stop leaves the same log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candela.operators.requests import LOOKBACK_DAYS
from candela.schema import CANDLE_COLUMNS, CANDLE_KEY, CANDLE_SCHEMA, INTERVAL, OPEN_TIME, SYMBOL
from candela.sources.candle_service import POLL
from candela.streaming.common import append_batch, read_log, run

CANDLE = T.StructType([f for f in CANDLE_SCHEMA.fields if f.name not in CANDLE_KEY])
#: A change: the candle's values from a poll on, null if the poll no longer delivered it.
CHANGES = T.StructType([*[CANDLE_SCHEMA[c] for c in CANDLE_KEY], T.StructField(POLL, T.TimestampType()),
                        T.StructField("candle", CANDLE), T.StructField("batch", T.LongType())])


def changes(delivered: DataFrame, log: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The changes that polls make to the candles of a log, which ends before the first of them.

    `delivered` holds the stored columns and the time of the poll. A poll that delivers nothing for a
    series leaves it as it is."""
    values = F.struct(*CANDLE.fieldNames())
    new = delivered.groupBy(*CANDLE_KEY, POLL).agg(F.max(values).alias("candle"))
    polls = delivered.groupBy(SYMBOL, INTERVAL).agg(F.collect_set(POLL).alias("polls"))
    old = log.groupBy(*CANDLE_KEY).agg(F.max_by(F.struct(POLL, "candle"), POLL).alias("c")).select(*CANDLE_KEY, "c.*")
    covering = F.filter("polls", lambda p: F.col(OPEN_TIME).between(p - F.expr(f"INTERVAL {lookback_days} DAYS"), p))
    asked = (new.select(*CANDLE_KEY).union(old.select(*CANDLE_KEY)).distinct().join(polls, [SYMBOL, INTERVAL])
             .select(*CANDLE_KEY, F.explode(covering).alias(POLL)))
    seen = asked.join(new, [*CANDLE_KEY, POLL], "left").withColumn("fresh", F.lit(True))
    before = F.lag("candle").over(Window.partitionBy(*CANDLE_KEY).orderBy(POLL))
    return (seen.unionByName(old.withColumn("fresh", F.lit(False))).withColumn("before", before)
            .where("fresh AND NOT candle <=> before").select(*CANDLE_KEY, POLL, "candle"))


def follow_polls(polls: DataFrame, out: str, checkpoint: str, lookback_days: int = LOOKBACK_DAYS,
                 processing_time: str | None = None) -> StreamingQuery:
    """Writes the changes that a stream of polls brings to the log at `out`."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        first = batch.agg(F.min(POLL)).first()[0]
        if first is not None:
            since = F.lit(first) - F.expr(f"INTERVAL {lookback_days} DAYS")
            log = read_log(spark, out, CHANGES).where((F.col("batch") < batch_id) & (F.col(OPEN_TIME) >= since))
            append_batch(changes(batch, log, lookback_days), out, batch_id)
        batch.unpersist()

    return run(polls.writeStream.foreachBatch(merge), checkpoint, processing_time)


def read_polled(spark: SparkSession, out: str) -> DataFrame:
    """The stored columns of every candle after the last poll, with first_poll and last_change."""
    found = read_log(spark, out, CHANGES).groupBy(*CANDLE_KEY).agg(
        F.max_by(F.struct("candle"), POLL).alias("now"), F.min(POLL).alias("first_poll"), F.max(POLL).alias("last_change"))
    return found.where("now.candle IS NOT NULL").select(
        *[F.col(c) if c in CANDLE_KEY else F.col(f"now.candle.{c}") for c in CANDLE_COLUMNS], "first_poll", "last_change")
