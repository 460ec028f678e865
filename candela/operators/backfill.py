"""Page slices that stored series still lack, for a poller that restarts.

A slot is the number of a candle width since the epoch, or since the first Monday for weeks. The slots
of each series from its latest stored candle up to now are due; those that a usable page already
covers are left out, and each run that stays is cut into pages.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import timefuncs as tf
from candela.operators import pages as pg
from candela.operators.requests import PAGE_SIZE
from candela.schema import INTERVAL, OPEN_TIME, SYMBOL

SERIES = [SYMBOL, INTERVAL]


def slot_after(ms: Column) -> Column:
    """The first slot that opens later than ms."""
    return F.floor((ms - F.col("offset")) / F.col("width")) + 1


def backfill_slices(candles: DataFrame, pages: DataFrame, now: datetime, page_size: int = PAGE_SIZE) -> DataFrame:
    """par_cd, intervalo_cd, page_no, start_ms, end_ms and n_candles of every slice to fetch.

    A candle counts as fetched if the latest attempt at a page is usable, covers its open time, and came
    after its close. Series of other widths than requests may have give no rows. Pages before a series'
    latest candle drop out before the sort, so a task orders no more than what came in since."""
    now_ms = F.lit(int(now.timestamp() * 1000))
    series = (candles.groupBy(*SERIES).agg(tf.epoch_ms(F.max(OPEN_TIME)).alias("latest"))
              .withColumns({"width": tf.width_ms_of(F.col(INTERVAL)),
                            "offset": F.when(F.col(INTERVAL) == "1w", tf.MONDAY_OFFSET_MS).otherwise(0)})
              .where("width IS NOT NULL")
              .select(*SERIES, "width", "offset", slot_after(F.col("latest")).alias("due"),
                      slot_after(now_ms - 1).alias("end"))
              .where("due < end"))

    usable = pg.counted_pages(pages).where("reason IS NULL").select(
        F.upper(F.trim("symbol")).alias(SYMBOL), F.col("interval").alias(INTERVAL), "slice_start_ms", "slice_end_ms",
        F.ceil(F.unix_micros("fetched_at") / 1000).alias("fetched_ms"))
    closed = slot_after(F.col("fetched_ms") - F.col("width"))
    columns = [*SERIES, "width", "offset", "due"]
    fetched = (usable.join(series, SERIES)
               .select(*columns, F.greatest("due", slot_after(F.col("slice_start_ms") - 1)).alias("first"),
                       F.least("end", slot_after(F.col("slice_end_ms")), closed).alias("after"))
               .where("first < after").groupBy(*columns, "first").agg(F.max("after").alias("after")))

    ends = series.select(*columns, F.col("end").alias("first"), F.col("end").alias("after"))
    earlier = Window.partitionBy(*SERIES).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    holes = (fetched.unionByName(ends)
             .withColumn("start", F.coalesce(F.max("after").over(earlier), F.col("due")))
             .where("start < first")
             .withColumn("n_pages", F.ceil((F.col("first") - F.col("start")) / page_size))
             .withColumn("pages_before", F.coalesce(F.sum("n_pages").over(earlier), F.lit(0))))

    slices = (holes.withColumn("page", F.explode(F.sequence(F.lit(0), F.col("n_pages") - 1)))
              .withColumn("start", F.col("start") + F.col("page") * page_size)
              .withColumn("n_candles", F.least(F.lit(page_size), F.col("first") - F.col("start"))))
    opens = F.col("offset") + F.col("start") * F.col("width")
    return slices.select(*SERIES, (F.col("pages_before") + F.col("page")).cast("int").alias("page_no"),
                         opens.alias("start_ms"), (opens + F.col("n_candles") * F.col("width") - 1).alias("end_ms"),
                         F.col("n_candles").cast("bigint").alias("n_candles"))
