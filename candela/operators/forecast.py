"""Examples for forecasting whether a series' next close is higher, split by time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.candles import returns
from candela.schema import CLOSE, INTERVAL, OPEN_TIME, SYMBOL

KEY = [SYMBOL, INTERVAL, OPEN_TIME]
FEATURES = ["return_0", "return_1", "return_2", "return_3", "above_mean_5", "above_mean_20", "mean_return_5", "spread_20"]


def examples(candles: DataFrame) -> DataFrame:
    """Each candle that has a next one with a return: features and ``up`` (1 if that return is above 0).

    Features come from the candle and those before it in its month, so a long series is never sorted in
    one task, and later candles change none. What a short history can't give is 0."""
    rows = returns(candles).select(*KEY, CLOSE, "prev_open", "simple_return").withColumn("month", F.trunc(OPEN_TIME, "month"))
    after = rows.filter(F.col("simple_return").isNotNull()).select(
        SYMBOL, INTERVAL, F.col("prev_open").alias(OPEN_TIME), (F.col("simple_return") > 0).cast("int").alias("up"))
    past = Window.partitionBy(SYMBOL, INTERVAL, "month").orderBy(OPEN_TIME)

    def last(n: int) -> Window:
        return past.rowsBetween(1 - n, 0)

    def known(value: Column) -> Column:
        return F.when(F.abs(value) < float("inf"), F.when(~F.isnan(value), value)).otherwise(0.0)

    values = {f"return_{i}": F.lag("simple_return", i).over(past) for i in range(4)}
    values |= {f"above_mean_{n}": F.try_divide(F.col(CLOSE), F.avg(CLOSE).over(last(n))) - 1 for n in (5, 20)}
    values |= {"mean_return_5": F.avg("simple_return").over(last(5)), "spread_20": F.stddev("simple_return").over(last(20))}
    featured = rows.select(*KEY, "month", *[F.coalesce(known(v), F.lit(0.0)).alias(k) for k, v in values.items()])
    return featured.join(after, KEY)


def with_latest(examples: DataFrame, share: float = 0.2) -> DataFrame:
    """Adds ``latest``: whether the example is among the latest ceil(share * n) of its series' n.

    Months are counted first, so that only a month is ever ranked in one task."""
    series = Window.partitionBy(SYMBOL, INTERVAL)
    later = series.orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    months = (examples.groupBy(SYMBOL, INTERVAL, "month").agg(F.count(F.lit(1)).alias("n"))
              .select(SYMBOL, INTERVAL, "month", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("later"),
                      F.ceil(F.sum("n").over(series) * F.lit(share).cast("decimal(9,6)")).alias("wanted")))
    rank = F.row_number().over(Window.partitionBy(SYMBOL, INTERVAL, "month").orderBy(F.col(OPEN_TIME).desc()))
    return (examples.withColumn("rank", rank).join(months, [SYMBOL, INTERVAL, "month"])
            .withColumn("latest", F.col("rank") + F.col("later") <= F.col("wanted")).drop("rank", "later", "wanted"))
