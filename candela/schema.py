"""Column names and types of the stored candle table and the exchange wire format."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored candle columns in table order, with the wire field each one comes from.
OPEN_TIME = "fecha_hora_apertura_dt"
OPEN = "monto_apertura_val"
HIGH = "monto_maximo_val"
LOW = "monto_minimo_val"
CLOSE = "monto_cierre_val"
VOLUME = "volumen_criptomoneda_negociado_val"
CLOSE_TIME = "fecha_hora_cierre_dt"
QUOTE_VOLUME = "volumen_moneda_negociado_val"
TRADES = "cantidad_operaciones_val"
TAKER_BASE = "volumen_criptomoneda_comprado_val"
TAKER_QUOTE = "volumen_moneda_comprado_val"
SYMBOL = "par_cd"
INTERVAL = "intervalo_cd"

CANDLE_COLUMNS = [
    OPEN_TIME, OPEN, HIGH, LOW, CLOSE, VOLUME, CLOSE_TIME, QUOTE_VOLUME, TRADES,
    TAKER_BASE, TAKER_QUOTE, SYMBOL, INTERVAL,
]
CANDLE_KEY = [SYMBOL, INTERVAL, OPEN_TIME]
VALUE_COLUMNS = [OPEN, HIGH, LOW, CLOSE, VOLUME, QUOTE_VOLUME, TAKER_BASE, TAKER_QUOTE]

CANDLE_SCHEMA = T.StructType([
    T.StructField(OPEN_TIME, T.TimestampType()),
    T.StructField(OPEN, T.DoubleType()),
    T.StructField(HIGH, T.DoubleType()),
    T.StructField(LOW, T.DoubleType()),
    T.StructField(CLOSE, T.DoubleType()),
    T.StructField(VOLUME, T.DoubleType()),
    T.StructField(CLOSE_TIME, T.TimestampType()),
    T.StructField(QUOTE_VOLUME, T.DoubleType()),
    T.StructField(TRADES, T.LongType()),
    T.StructField(TAKER_BASE, T.DoubleType()),
    T.StructField(TAKER_QUOTE, T.DoubleType()),
    T.StructField(SYMBOL, T.StringType()),
    T.StructField(INTERVAL, T.StringType()),
])

# Wire positions that hold integers (times in epoch ms, trade count) and decimal texts.
INTEGER_FIELDS = (0, 6, 8)
DECIMAL_FIELDS = (1, 2, 3, 4, 5, 7, 9, 10)
# Stored column for each decimal wire position, in wire order.
DECIMAL_TARGETS = [OPEN, HIGH, LOW, CLOSE, VOLUME, QUOTE_VOLUME, TAKER_BASE, TAKER_QUOTE]

# Partition column of day-partitioned tables written by this library: the UTC day of the open time.
OPEN_DAY = "open_day"
# Partition column of candle tables: the first UTC day of the open time's month.
OPEN_MONTH = "open_month"
