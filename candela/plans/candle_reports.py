"""Jobs over the stored candle table and the trades table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import candles as cd
from candela.operators.indicators import indicators
from candela.operators import trades as tr
from candela.operators.prepare import minmax_scale
from candela.plans.tables import table, written
from candela.schema import CANDLE_COLUMNS, CLOSE, INTERVAL, OPEN_TIME, SYMBOL, VOLUME


def candles_at_interval(spark: SparkSession, folder: str, width: str = "1m") -> DataFrame:
    """Candles of ``width`` rebuilt from all trades, in the stored schema."""
    return cd.candles_from_trades(table(spark, folder, "trades"), width)


def resume_cursor(spark: SparkSession, folder: str) -> DataFrame:
    return cd.resume_cursor(table(spark, folder, "candles"))


def first_candles_per_series(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    return cd.first_candles(table(spark, folder, "candles"), n)


def candles_local_time(spark: SparkSession, folder: str, zone: str = "America/Guatemala") -> DataFrame:
    return cd.with_local_time(table(spark, folder, "candles"), zone)


def candle_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Writes a clean table and a quarantine of rows that break a law; returns the latter's keys and rules."""
    quarantine, clean = cd.split_by_laws(table(spark, folder, "candles"))
    written(clean, "candles-clean")
    return written(quarantine, "candles-quarantine").select(SYMBOL, INTERVAL, OPEN_TIME, "rule")


def candle_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return cd.key_conflicts(table(spark, folder, "candles"))


def candle_table_summary(spark: SparkSession, folder: str) -> DataFrame:
    return cd.table_summary(table(spark, folder, "candles"))


def candle_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return cd.gap_report(table(spark, folder, "candles"))


def rollup_candles(spark: SparkSession, folder: str, source: str = "1m", target: str = "1h") -> DataFrame:
    return cd.rollup(table(spark, folder, "candles"), source, target)


def minmax_normalize_candles(spark: SparkSession, folder: str,
                             columns: tuple[str, ...] = (CLOSE, VOLUME)) -> DataFrame:
    return minmax_scale(table(spark, folder, "candles"), list(columns)).select(*CANDLE_COLUMNS)


def candle_table_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The candle table repaired to one current version per key."""
    return cd.current_versions(table(spark, folder, "candles")).select(*CANDLE_COLUMNS)


def candles_in_range(spark: SparkSession, folder: str, symbol: str | None = None, interval: str | None = None,
                     start=None, end=None) -> DataFrame:
    """Stored candles of one series in an inclusive open-time range.

    Without arguments, the series with the most rows (ties by name) and the
    7 days from its first open time are used."""
    c = table(spark, folder, "candles")
    if symbol is None or interval is None or start is None or end is None:
        top = (c.groupBy(SYMBOL, INTERVAL).agg(F.count(F.lit(1)).alias("n"), F.min(OPEN_TIME).alias("first"))
               .orderBy(F.desc("n"), SYMBOL, INTERVAL).first())
        symbol, interval = top[SYMBOL], top[INTERVAL]
        start = top["first"]
        end = spark.createDataFrame([(start,)], "t timestamp") \
            .select((F.col("t") + F.expr("INTERVAL 7 DAYS")).alias("e")).first()["e"]
    return cd.in_range(c, symbol, interval, start, end)


def candle_upsert_from_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table with every key rebuilt from trades (1m) replaced by the rebuilt candle."""
    stored = table(spark, folder, "candles")
    new = cd.candles_from_trades(table(spark, folder, "trades"), "1m")
    return cd.upsert(stored, new)


def candles_vs_trades_check(spark: SparkSession, folder: str, rel: float = 1e-9) -> DataFrame:
    """Stored 1m candles against candles rebuilt from trades, per symbol and minute."""
    from candela.schema import VALUE_COLUMNS, TRADES
    stored = table(spark, folder, "candles").filter(F.col(INTERVAL) == "1m")
    rebuilt = cd.candles_from_trades(table(spark, folder, "trades"), "1m")
    versions = stored.groupBy(*CANDLE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    s = versions.select(SYMBOL, OPEN_TIME, "copies", *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS + [TRADES]])
    r = rebuilt.select(SYMBOL, OPEN_TIME, *[F.col(c).alias(f"r_{c}") for c in VALUE_COLUMNS + [TRADES]])
    j = s.join(r, [SYMBOL, OPEN_TIME], "full")

    def close(c: str):
        a, b = F.col(f"s_{c}"), F.col(f"r_{c}")
        return (a == b) | (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))

    same = F.col(f"s_{TRADES}") == F.col(f"r_{TRADES}")
    for c in VALUE_COLUMNS:
        same = same & close(c)
    j = j.withColumn("__match", F.coalesce(same, F.lit(False)))
    g = j.groupBy(SYMBOL, OPEN_TIME).agg(
        F.sum("copies").alias("stored_rows"), F.count("copies").alias("stored_versions"),
        F.max(f"r_{TRADES}").alias("trade_count"), F.bool_or("__match").alias("m"))
    status = (F.when(F.col("trade_count").isNull(), "only_stored")
              .when(F.col("stored_versions") == 0, "only_trades")
              .when(F.col("m"), "match").otherwise("mismatch"))
    return g.select(SYMBOL, OPEN_TIME, F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
                    F.col("stored_versions").cast("bigint"), F.col("trade_count").cast("bigint"),
                    status.alias("status"))


def trade_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    return tr.dedup_report(table(spark, folder, "trades"))


def daily_taker_share(spark: SparkSession, folder: str) -> DataFrame:
    return tr.daily_taker_share(table(spark, folder, "trades"))


def top_symbols_by_quote_volume(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return tr.top_symbols_by_quote_volume(table(spark, folder, "trades"), k)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return tr.approx_price_quantiles(table(spark, folder, "trades"))


def approx_active_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return tr.approx_active_minutes(table(spark, folder, "trades"))


def approx_top_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return tr.heavy_symbols(table(spark, folder, "trades"))


# What the jobs above return, restated in SQL (DuckDB dialect) over views named after the
# tables; tests run each job and its statement on the same tables and compare. Timestamps are UTC.

UNIQUE_TRADES_SQL = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id) AS rn FROM trades) WHERE rn = 1"

MINUTE_CANDLES_SQL = f"""
    SELECT CAST(date_trunc('minute', ts) AS TIMESTAMP) AS fecha_hora_apertura_dt,
      CAST(first(price ORDER BY ts, trade_id) AS DOUBLE) AS monto_apertura_val,
      CAST(max(price) AS DOUBLE) AS monto_maximo_val, CAST(min(price) AS DOUBLE) AS monto_minimo_val,
      CAST(last(price ORDER BY ts, trade_id) AS DOUBLE) AS monto_cierre_val,
      CAST(sum(quantity) AS DOUBLE) AS volumen_criptomoneda_negociado_val,
      CAST(date_trunc('minute', ts) AS TIMESTAMP) + INTERVAL 59999 MILLISECOND AS fecha_hora_cierre_dt,
      CAST(sum(CAST(price AS DECIMAL(38, 8)) * CAST(quantity AS DECIMAL(38, 8))) AS DOUBLE) AS volumen_moneda_negociado_val,
      CAST(count(*) AS BIGINT) AS cantidad_operaciones_val,
      CAST(coalesce(sum(CASE WHEN taker_buy THEN quantity END), 0) AS DOUBLE) AS volumen_criptomoneda_comprado_val,
      CAST(coalesce(sum(CASE WHEN taker_buy THEN CAST(price AS DECIMAL(38, 8)) * CAST(quantity AS DECIMAL(38, 8)) END), 0) AS DOUBLE) AS volumen_moneda_comprado_val,
      symbol AS par_cd, '1m' AS intervalo_cd
    FROM ({UNIQUE_TRADES_SQL}) GROUP BY symbol, date_trunc('minute', ts)"""

RESUME_CURSOR_SQL = """
    SELECT par_cd, intervalo_cd, CAST(epoch_ms(max(fecha_hora_apertura_dt)) + 1 AS BIGINT) AS next_start_ms,
           CAST(count(*) AS BIGINT) AS rows
    FROM candles GROUP BY par_cd, intervalo_cd"""

CANDLE_KEY_CONFLICTS_SQL = """
    SELECT par_cd, intervalo_cd, CAST(fecha_hora_apertura_dt AS TIMESTAMP) AS fecha_hora_apertura_dt,
           CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions, count(*) > 1 AS conflict
    FROM (SELECT *, count(*) AS n FROM candles GROUP BY ALL)
    GROUP BY par_cd, intervalo_cd, fecha_hora_apertura_dt HAVING sum(n) > 1"""

CANDLE_TABLE_SUMMARY_SQL = """
    SELECT par_cd, intervalo_cd, CAST(sum(n) AS BIGINT) AS n_rows,
           CAST(count(DISTINCT fecha_hora_apertura_dt) AS BIGINT) AS n_candles,
           CAST(sum(n) - count(*) AS BIGINT) AS n_copies,
           CAST(min(fecha_hora_apertura_dt) AS TIMESTAMP) AS first_open,
           CAST(max(fecha_hora_apertura_dt) AS TIMESTAMP) AS last_open,
           CAST(sum(CAST(volumen_criptomoneda_negociado_val AS DECIMAL(38, 12))) AS DOUBLE) AS total_volume
    FROM (SELECT *, count(*) AS n FROM candles GROUP BY ALL) GROUP BY par_cd, intervalo_cd"""

FIRST_CANDLES_PER_SERIES_SQL = """
    SELECT par_cd, intervalo_cd, fecha_hora_apertura_dt, CAST(rank AS INTEGER) AS rank, monto_cierre_val FROM (
      SELECT par_cd, intervalo_cd, CAST(fecha_hora_apertura_dt AS TIMESTAMP) AS fecha_hora_apertura_dt,
             max(monto_cierre_val) AS monto_cierre_val,
             row_number() OVER (PARTITION BY par_cd, intervalo_cd ORDER BY fecha_hora_apertura_dt) AS rank
      FROM candles GROUP BY par_cd, intervalo_cd, fecha_hora_apertura_dt) WHERE rank <= 1000"""

CANDLE_GAP_REPORT_SQL = """
    WITH c AS (
      SELECT par_cd, intervalo_cd, epoch_ms(fecha_hora_apertura_dt) AS ms,
             CASE intervalo_cd WHEN '1m' THEN 60000 WHEN '5m' THEN 300000 WHEN '15m' THEN 900000
               WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 END AS w
      FROM candles),
    s AS (SELECT par_cd, intervalo_cd, w, min(ms) AS f, max(ms) AS l FROM c WHERE w IS NOT NULL GROUP BY ALL),
    grid AS (SELECT par_cd, intervalo_cd, w, f, unnest(generate_series(0, (l - f) // w)) AS k FROM s),
    present AS (SELECT DISTINCT c.par_cd, c.intervalo_cd, (c.ms - s.f) // s.w AS k FROM c JOIN s
                USING (par_cd, intervalo_cd) WHERE (c.ms - s.f) % s.w = 0),
    missing AS (SELECT * FROM grid ANTI JOIN present USING (par_cd, intervalo_cd, k)),
    runs AS (SELECT *, k - row_number() OVER (PARTITION BY par_cd, intervalo_cd ORDER BY k) AS g FROM missing)
    SELECT par_cd, intervalo_cd, CAST(make_timestamp((f + min(k) * w) * 1000) AS TIMESTAMP) AS gap_start,
           CAST(make_timestamp((f + max(k) * w) * 1000) AS TIMESTAMP) AS gap_end, CAST(count(*) AS BIGINT) AS n_missing
    FROM runs GROUP BY par_cd, intervalo_cd, f, w, g"""

CANDLES_AT_INTERVAL_SQL = MINUTE_CANDLES_SQL

TRADE_DEDUP_REPORT_SQL = """
    SELECT symbol, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_rows,
           CAST(count(DISTINCT trade_id) AS BIGINT) AS n_trades,
           CAST(count(*) - count(DISTINCT trade_id) AS BIGINT) AS n_copies
    FROM trades GROUP BY symbol, CAST(ts AS DATE)"""

DAILY_TAKER_SHARE_SQL = f"""
    SELECT symbol, CAST(ts AS DATE) AS day, CAST(sum(quantity) AS DOUBLE) AS volume,
           CAST(sum(CAST(price AS DECIMAL(38, 8)) * CAST(quantity AS DECIMAL(38, 8))) AS DOUBLE) AS quote_volume,
           CAST(coalesce(sum(CASE WHEN taker_buy THEN quantity END), 0) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS taker_share,
           CAST(sum(CAST(price AS DECIMAL(38, 8)) * CAST(quantity AS DECIMAL(38, 8))) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS vwap,
           CAST(count(*) AS BIGINT) AS n_trades
    FROM ({UNIQUE_TRADES_SQL}) GROUP BY symbol, CAST(ts AS DATE)"""

TOP_SYMBOLS_BY_QUOTE_VOLUME_SQL = f"""
    SELECT CAST(rank AS INTEGER) AS rank, symbol, quote_volume FROM (
      SELECT symbol, CAST(sum(CAST(price AS DECIMAL(38, 8)) * CAST(quantity AS DECIMAL(38, 8))) AS DOUBLE) AS quote_volume,
             row_number() OVER (ORDER BY sum(CAST(price AS DECIMAL(38, 8)) * CAST(quantity AS DECIMAL(38, 8))) DESC, symbol) AS rank
      FROM ({UNIQUE_TRADES_SQL}) GROUP BY symbol) WHERE rank <= 10"""

CANDLE_UPSERT_FROM_TRADES_SQL = f"""
    WITH n AS ({MINUTE_CANDLES_SQL})
    SELECT CAST(fecha_hora_apertura_dt AS TIMESTAMP) AS fecha_hora_apertura_dt, monto_apertura_val, monto_maximo_val,
           monto_minimo_val, monto_cierre_val, volumen_criptomoneda_negociado_val,
           CAST(fecha_hora_cierre_dt AS TIMESTAMP) AS fecha_hora_cierre_dt, volumen_moneda_negociado_val,
           cantidad_operaciones_val, volumen_criptomoneda_comprado_val, volumen_moneda_comprado_val, par_cd, intervalo_cd
    FROM candles c WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.par_cd = c.par_cd AND n.intervalo_cd = c.intervalo_cd
                                     AND n.fecha_hora_apertura_dt = CAST(c.fecha_hora_apertura_dt AS TIMESTAMP))
    UNION ALL SELECT * FROM n"""


def candle_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Simple and log returns of every stored series, the first step of feature work on prices."""
    return cd.returns(table(spark, folder, "candles"))


def candle_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Moving average, volatility and relative strength of every stored candle, as features for charts and models."""
    return indicators(table(spark, folder, "candles"))
