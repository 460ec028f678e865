"""Time expressions for candles and extraction requests.

All helpers work on instants (``TimestampType``) and epoch milliseconds, and
assume a UTC session (see :func:`candela.session.use_utc`) wherever wall-clock
text is produced or parsed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS
# Epoch day 0 (1970-01-01) was a Thursday; Monday-based weeks start 4 days later.
MONDAY_OFFSET_MS = 4 * DAY_MS

# Candle width codes accepted in extraction requests, with their width in ms.
REQUEST_WIDTHS_MS = {
    "1m": 60_000, "5m": 300_000, "15m": 900_000, "1h": 3_600_000,
    "4h": 14_400_000, "1d": 86_400_000, "1w": 604_800_000,
}
# Width codes of stored candles whose width is checked by the candle laws.
STORED_WIDTHS_MS = {k: v for k, v in REQUEST_WIDTHS_MS.items() if k != "1w"}

_CODE = re.compile(r"^([1-9][0-9]*)([smhdwM])$")
_UNIT_MS = {"s": 1_000, "m": 60_000, "h": 3_600_000, "d": 86_400_000}


def parse_width(code: str) -> tuple[str, int]:
    """Split a width code into (kind, milliseconds).

    kind is ``fixed`` for ``Ns``, ``Nm``, ``Nh``, ``Nd``; ``week`` for ``1w``
    (Monday 00:00 UTC start); ``month`` for ``1M`` (calendar month, UTC).
    """
    m = _CODE.match(code or "")
    if not m:
        raise ValueError(f"unsupported width code {code!r}")
    n, unit = int(m.group(1)), m.group(2)
    if unit in _UNIT_MS:
        return "fixed", n * _UNIT_MS[unit]
    if unit == "w" and n == 1:
        return "week", WEEK_MS
    if unit == "M" and n == 1:
        return "month", 0
    raise ValueError(f"unsupported width code {code!r}")


def width_ms_of(code: Column, widths: dict[str, int] = REQUEST_WIDTHS_MS) -> Column:
    """Width in ms of a width-code column, null for codes outside ``widths``."""
    expr = None
    for k, v in widths.items():
        expr = F.when(code == F.lit(k), F.lit(v)) if expr is None else expr.when(code == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(None).cast("bigint"))


def epoch_ms(ts: Column) -> Column:
    """Instant to epoch milliseconds (truncating sub-millisecond digits)."""
    return F.unix_millis(ts)


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds to an instant."""
    return F.timestamp_millis(ms)


def floor_ms(ms: Column, width: int, offset: int = 0) -> Column:
    """Largest ``offset + k * width`` not above ``ms``, for any sign of ms."""
    return ms - F.pmod(ms - F.lit(offset), F.lit(width))


def bucket_start(ts: Column, code: str) -> Column:
    """Start instant of the bucket of ``code`` that holds ``ts``.

    Buckets are computed in microseconds so sub-millisecond trades fall into
    the right bucket.
    """
    kind, width = parse_width(code)
    if kind == "month":
        return F.date_trunc("month", ts)
    us = F.unix_micros(ts)
    offset = MONDAY_OFFSET_MS * 1000 if kind == "week" else 0
    return F.timestamp_micros(us - F.pmod(us - F.lit(offset), F.lit(width * 1000)))


def bucket_end(start: Column, code: str) -> Column:
    """Last millisecond of the bucket that starts at ``start``."""
    kind, width = parse_width(code)
    if kind == "month":
        return from_epoch_ms(epoch_ms(F.add_months(start, 1).cast("timestamp")) - 1)
    return from_epoch_ms(epoch_ms(start) + F.lit(width - 1))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def floor_to_minute(ts: Column) -> Column:
    return from_epoch_ms(floor_ms(epoch_ms(ts), MINUTE_MS))


MINUTE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}$"


def parse_minute(text: Column, zone: str = "UTC") -> Column:
    """Minute text ``Y-M-D H:M`` (one- or two-digit fields, no seconds) read as
    wall-clock time in ``zone``; null when the text does not fit or is no date."""
    wall = F.try_to_timestamp(text, F.lit("yyyy-M-d H:m"))
    inst = wall if zone == "UTC" else F.to_utc_timestamp(wall, zone)
    return F.when(text.rlike(MINUTE_TEXT), inst)


def wall_clock(ts: Column, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone`` as a timestamp without zone.

    The zone's rules for the date apply (not a fixed offset)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def format_minute(ts: Column, zone: str = "UTC") -> Column:
    """Instant as ``yyyy-MM-dd HH:mm`` wall-clock text in ``zone``."""
    return F.date_format(wall_clock(ts, zone), "yyyy-MM-dd HH:mm")
