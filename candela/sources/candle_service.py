"""The exchange's candle endpoint as a table for ``spark.read`` and as polls for ``spark.readStream``.

A reply may hold fewer candles than the range asked for, however short it is, so every range is read
by a cursor: the next call starts after the last candle delivered, until a reply is empty. That needs no
candle width and so works for ``1M`` as well. Ranges are cut by time and their parts read in parallel.

    register(spark, transport)
    candles = (spark.read.format("candle_service").option("url", url).load()
               .where("par_cd = 'BTCUSDT' AND intervalo_cd = '1h' AND fecha_hora_apertura_dt >= '2024-03-01'"))
    polls = (spark.readStream.format("candle_polls").option("url", url)
             .options(symbols='["BTCUSDT"]', interval="1h", first="2024-03-01T12:30", everyMinutes=1440).load())

A call that keeps failing fails its task, so missing replies never pass for missing candles.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In,
    InputPartition, LessThan, LessThanOrEqual,
)

from candela.functions.timefuncs import DAY_MS
from candela.operators.requests import LOOKBACK_DAYS, PAGE_SIZE
from candela.schema import (
    CANDLE_COLUMNS, CANDLE_SCHEMA, CLOSE_TIME, DECIMAL_FIELDS, DECIMAL_TARGETS, INTERVAL, OPEN_TIME, SYMBOL, TRADES,
)
from candela.sources.exchange import Transport, fetch_slice, urllib_transport

#: Time of the poll that delivered a candle.
POLL = "poll_time"
POLL_SCHEMA = T.StructType([*CANDLE_SCHEMA.fields, T.StructField(POLL, T.TimestampType())])
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
INSTANT = pa.timestamp("us", tz="UTC")


@dataclass
class Endpoint:
    """Where and how candles are asked for."""

    url: str
    transport: Transport = urllib_transport
    timeout: float = 10.0
    retries: int = 3
    backoff: float = 1.0
    limit: int = PAGE_SIZE

    def pages(self, symbol: str, interval: str, start_ms: int, end_ms: int, limit: int | None = None) -> Iterator[list]:
        """The replies for an inclusive range of open times, one after the other, up to the first empty one."""
        while start_ms <= end_ms:
            *_, (_, _, status, body) = fetch_slice(
                self.url, symbol, interval, start_ms, end_ms, transport=self.transport, timeout=self.timeout,
                retries=self.retries, backoff=self.backoff, limit=limit or self.limit)
            if status != 200:
                raise OSError(f"no candles of {symbol} {interval} from {start_ms}: status {status}, {body[:200]}")
            page = [candle for candle in json.loads(body) if start_ms <= candle[0] <= end_ms]
            if not page:
                return
            yield page
            start_ms = max(candle[0] for candle in page) + 1

    def first_open(self, symbol: str, interval: str, end_ms: int) -> int | None:
        """Open time of the oldest candle of a series."""
        page = next(self.pages(symbol, interval, 0, end_ms, limit=1), None)
        return page and page[0][0]


def endpoint(options: dict[str, str], transport: Transport) -> Endpoint:
    """The endpoint that a source's options name."""
    return Endpoint(options["url"], transport, float(options.get("timeout", 10)), int(options.get("retries", 3)),
                    float(options.get("backoff", 1)), int(options.get("limit", PAGE_SIZE)))


def record_batch(page: list, symbol: str, interval: str, **more: pa.Array) -> pa.RecordBatch:
    """The candles of a reply in the stored columns, after those of `more`."""
    def numbers(place: int) -> pa.Array:
        return pa.array([None if c[place] is None else float(c[place]) for c in page], pa.float64())

    def whole(place: int) -> pa.Array:
        return pa.array([c[place] for c in page], pa.int64())

    def instants(place: int) -> pa.Array:
        return whole(place).cast(pa.timestamp("ms", tz="UTC")).cast(INSTANT)

    columns = {OPEN_TIME: instants(0), CLOSE_TIME: instants(6), TRADES: whole(8),
               SYMBOL: pa.array([symbol] * len(page)), INTERVAL: pa.array([interval] * len(page)),
               **{name: numbers(place) for place, name in zip(DECIMAL_FIELDS, DECIMAL_TARGETS)}}
    return pa.RecordBatch.from_pydict({**more, **{name: columns[name] for name in CANDLE_COLUMNS}})


def read_ranges(ranges: DataFrame, service: Endpoint, days: int = 7, parallelism: int | None = None) -> DataFrame:
    """request_id and the candles of every range (request_id, symbol, interval, start_ms, end_ms).

    Bounds are inclusive open times. Parts of `days` days are read in parallel, at most `parallelism` at
    once; a candle lies in one part of each range that holds it."""
    n = parallelism or ranges.sparkSession.sparkContext.defaultParallelism
    span = days * DAY_MS
    parts = (ranges.where("start_ms <= end_ms")
             .withColumn("part_ms", F.explode(F.sequence("start_ms", "end_ms", F.lit(span))))
             .select("request_id", "symbol", "interval", "part_ms",
                     F.least(F.col("part_ms") + span - 1, "end_ms").alias("end_ms"))
             .repartition(n, "request_id", "part_ms"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                for page in service.pages(part["symbol"], part["interval"], part["part_ms"], part["end_ms"]):
                    request = pa.array([part["request_id"]] * len(page), pa.int64())
                    yield record_batch(page, part["symbol"], part["interval"], request_id=request)

    return parts.mapInArrow(read, T.StructType([T.StructField("request_id", T.LongType()), *CANDLE_SCHEMA.fields]))


def to_ms(moment: dt.datetime) -> int:
    """Epoch milliseconds; a time without zone is UTC."""
    moment = moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)


@dataclass
class Range(InputPartition):
    """Inclusive open times of one series, and the poll they are read for, if any."""

    symbol: str
    interval: str
    start_ms: int
    end_ms: int
    poll_ms: int | None = None


class CandleReader(DataSourceReader):
    """Reads the series and times that the query's filters name, in parts of `daysPerPart` days."""

    def __init__(self, options: dict[str, str], transport: Transport):
        self.service, self.days = endpoint(options, transport), int(options.get("daysPerPart", 30))
        self.named: dict[str, set[str]] = {}
        self.start_ms, self.end_ms = None, int(time.time() * 1000)

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Narrows what is asked for. Spark applies all filters again, so bounds may be a little wide."""
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") else None
            if column in (SYMBOL, INTERVAL) and isinstance(f, (EqualTo, In)):
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.named[column] = self.named.get(column, values) & values
            elif column == OPEN_TIME:
                if isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual)):
                    self.start_ms = max(to_ms(f.value), self.start_ms or 0)
                if isinstance(f, (EqualTo, LessThan, LessThanOrEqual)):
                    self.end_ms = min(to_ms(f.value), self.end_ms)
            yield f

    def partitions(self) -> list[Range]:
        if missing := {SYMBOL, INTERVAL} - self.named.keys():
            raise ValueError(f"the service lists no series: filter by {' and '.join(sorted(missing))}")
        found = []
        for symbol in sorted(self.named[SYMBOL]):
            for interval in sorted(self.named[INTERVAL]):
                start = self.start_ms
                if start is None:
                    start = self.service.first_open(symbol, interval, self.end_ms)
                if start is not None:
                    span = self.days * DAY_MS
                    found += [Range(symbol, interval, at, min(at + span - 1, self.end_ms))
                              for at in range(start, self.end_ms + 1, span)]
        return found

    def read(self, partition: Range | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            for page in self.service.pages(partition.symbol, partition.interval, partition.start_ms, partition.end_ms):
                yield record_batch(page, partition.symbol, partition.interval)


class PollReader(DataSourceStreamReader):
    """At each poll time, the candles of the last `lookbackDays` days of every symbol.

    The offset is the time of the last poll read, so a stream that resumes makes up for the polls that it
    missed and repeats none. Polls start at `first` and follow every `everyMinutes` minutes, up to `last`
    if it is given."""

    def __init__(self, options: dict[str, str], transport: Transport):
        self.service, self.interval = endpoint(options, transport), options["interval"]
        self.symbols = json.loads(options["symbols"])
        self.every = int(options["everyMinutes"]) * 60_000
        self.lookback = int(options.get("lookbackDays", LOOKBACK_DAYS)) * DAY_MS
        self.first = to_ms(dt.datetime.fromisoformat(options["first"]))
        self.last = to_ms(dt.datetime.fromisoformat(options["last"])) if "last" in options else None

    def initialOffset(self) -> dict:
        return {"poll": self.first - self.every}

    def latestOffset(self) -> dict:
        now = int(time.time() * 1000)
        until = now if self.last is None else min(now, self.last)
        return {"poll": self.first + max((until - self.first) // self.every, -1) * self.every}

    def partitions(self, start: dict, end: dict) -> list[Range]:
        return [Range(symbol, self.interval, poll - self.lookback, poll, poll)
                for poll in range(start["poll"] + self.every, end["poll"] + 1, self.every) for symbol in self.symbols]

    def read(self, partition: Range) -> Iterator[pa.RecordBatch]:
        for page in self.service.pages(partition.symbol, partition.interval, partition.start_ms, partition.end_ms):
            poll = pa.array([partition.poll_ms * 1000] * len(page), INSTANT)
            yield record_batch(page, partition.symbol, partition.interval).append_column(POLL, poll)


def register(spark: SparkSession, transport: Transport = urllib_transport) -> None:
    """Makes the formats ``candle_service`` and ``candle_polls`` call the service through `transport`."""
    class CandleService(DataSource):
        @classmethod
        def name(cls) -> str:
            return "candle_service"

        def schema(self) -> T.StructType:
            return CANDLE_SCHEMA

        def reader(self, schema: T.StructType) -> CandleReader:
            return CandleReader(self.options, transport)

    class CandlePolls(DataSource):
        @classmethod
        def name(cls) -> str:
            return "candle_polls"

        def schema(self) -> T.StructType:
            return POLL_SCHEMA

        def streamReader(self, schema: T.StructType) -> PollReader:
            return PollReader(self.options, transport)

    spark.conf.set(PUSHDOWN, "true")
    spark.dataSource.register(CandleService)
    spark.dataSource.register(CandlePolls)
