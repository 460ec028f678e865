"""Moving figures of candle series: average close, volatility and relative strength."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.candles import returns
from candela.schema import CLOSE, INTERVAL, OPEN_TIME, SYMBOL

SERIES = [SYMBOL, INTERVAL]
#: Candles of a series that one task works on together.
STRETCH = 1 << 16


def finite(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def numbered(rows: DataFrame) -> DataFrame:
    """Adds `place`, the number of a candle in its series from 0, counted month by month."""
    rows = rows.withColumn("month", F.trunc(OPEN_TIME, "month"))
    earlier = Window.partitionBy(*SERIES).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy(*SERIES, "month").count().select(
        *SERIES, "month", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy(*SERIES, "month").orderBy(OPEN_TIME))
    return (rows.withColumn("within", within).join(months, [*SERIES, "month"])
            .withColumn("place", F.col("earlier") + F.col("within") - 1).drop("month", "within", "earlier"))


def indicators(candles: DataFrame, average: int = 20, volatility: int = 20, strength: int = 14,
               stretch: int = STRETCH) -> DataFrame:
    """The moving average of the close, the standard deviation of log returns and the relative strength index.

    Windows hold the given numbers of candles or changes up to each candle, however long the gaps. A figure
    is null while its window isn't full, or if it needs a value that is null or not finite. The index is
    also null if the close never changed. A series is worked on in stretches of `stretch` candles, each with
    the few before it, so a long one never fills a task. Several stored rows of one candle count as in
    :func:`candela.operators.candles.returns`."""
    reach = max(average, volatility, strength)
    own = F.floor(F.col("place") / stretch)
    stretches = F.sequence(own, F.floor((F.col("place") + reach) / stretch))
    rows = (numbered(returns(candles)).withColumn("own", own).withColumn("stretch", F.explode(stretches))
            .withColumn("usable", finite(F.col(CLOSE))))
    order = Window.partitionBy(*SERIES, "stretch").orderBy("place")
    rows = rows.withColumn("change", finite(F.col("usable") - F.lag("usable").over(order)))

    def moving(size: int, column: str, figure: Column) -> Column:
        frame = order.rowsBetween(1 - size, 0)
        return F.when(F.count(column).over(frame) == size, figure.over(frame))

    rises = moving(strength, "change", F.sum(F.greatest("change", F.lit(0.0))))
    moves = moving(strength, "change", F.sum(F.abs("change")))
    found = rows.select(
        *SERIES, OPEN_TIME, CLOSE, "own", "stretch", finite(moving(average, "usable", F.avg("usable"))).alias(f"sma_{average}"),
        finite(moving(volatility, "log_return", F.stddev_samp("log_return"))).alias(f"volatility_{volatility}"),
        finite(F.try_divide(100 * rises, moves)).alias(f"rsi_{strength}"))
    return found.where("own = stretch").drop("own", "stretch")
