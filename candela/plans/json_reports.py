"""Jobs over stored JSON documents (doc_name, content): shapes, configs, candle arrays.

Each document is parsed once into a VARIANT inside the JVM, so any content
loads without failing: broken or empty text is classified, not raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import jsonvalues as jv
from candela.operators import pages as pg
from candela.plans.tables import table, written
from candela.schema import (
    CLOSE, CLOSE_TIME, HIGH, LOW, OPEN, OPEN_TIME, QUOTE_VOLUME, TAKER_BASE, TAKER_QUOTE, TRADES, VOLUME,
)


def parsed(docs: DataFrame) -> DataFrame:
    """(doc_name, v, shape, n_items), with each document parsed once into v."""
    v = jv.parse(F.col("content"))
    d = docs.select("doc_name", "content", v.alias("v"))
    kind = jv.shape(F.col("v"))
    shape = (F.when(F.col("content").rlike(r"^\s*$"), "empty")
             .when(F.col("v").isNull(), "invalid")
             .otherwise(kind))
    n = (F.when(shape == "object", F.size(F.try_variant_get("v", "$", "map<string,variant>")))
         .when(shape == "array", F.size(F.try_variant_get("v", "$", "array<variant>"))))
    return d.select("doc_name", "v", shape.alias("shape"), n.cast("bigint").alias("n_items"))


def shapes(docs: DataFrame) -> DataFrame:
    """(doc_name, shape, n_items): empty, invalid, object, array, string, number, boolean or null."""
    return parsed(docs).drop("v")


def _text(v: Column, path: str) -> Column:
    x = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string"))


def _typed(v: Column, path: str, kind: str, t: str) -> Column:
    x = F.try_variant_get(v, path, "variant")
    s = F.schema_of_variant(x)
    ok = (s == kind) if kind != "number" else (s.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | s.startswith("DECIMAL"))
    return F.when(ok, F.try_variant_get(x, "$", t))


def configs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed ingestion configs, quarantine of other documents with their shape).

    A config is a JSON object with a string ``symbol``. Missing keys give
    null, missing tags give []."""
    d = parsed(docs)
    is_cfg = (F.col("shape") == "object") & _text(F.col("v"), "$.symbol").isNotNull()
    d = d.withColumn("is_config", F.coalesce(is_cfg, F.lit(False)))
    v = F.col("v")
    tags = F.try_variant_get(v, "$.tags", "array<string>")
    cfg = d.filter("is_config").select(
        "doc_name", _text(v, "$.symbol").alias("symbol"), _text(v, "$.interval").alias("interval"),
        _typed(v, "$.enabled", "BOOLEAN", "boolean").alias("enabled"),
        _typed(v, "$.lookback_days", "number", "bigint").alias("lookback_days"),
        _text(v, "$.sink.table").alias("sink_table"), _text(v, "$.sink.mode").alias("sink_mode"),
        _typed(v, "$.sink.batch", "number", "bigint").alias("sink_batch"),
        F.coalesce(tags, F.array().cast("array<string>")).alias("tags"),
        _text(v, "$.comment").alias("comment"))
    quarantine = d.filter(~F.col("is_config")).select("doc_name", "shape")
    return cfg, quarantine


def candle_docs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded candles of documents that are candle arrays, quarantine of arrays that are not).

    Quarantine reasons: bad_arity (an element is not an array of 12), else
    bad_number. Empty arrays decode to no rows; non-arrays are not candidates."""
    checked = pg.with_reason(docs, body="content", status=None)
    arrays = checked.filter(F.col("reason").isNull() | F.col("reason").isin("bad_arity", "bad_number"))
    quarantine = arrays.filter(F.col("reason").isNotNull()).select("doc_name", "reason")
    rows = arrays.filter(F.col("rows").isNotNull()).select("doc_name", F.explode(pg.candle_structs(F.col("rows"))).alias("c"))
    wire = [(OPEN_TIME, "open_time"), (OPEN, "open"), (HIGH, "high"), (LOW, "low"), (CLOSE, "close"),
            (VOLUME, "volume"), (CLOSE_TIME, "close_time"), (QUOTE_VOLUME, "quote_asset_volume"),
            (TRADES, "number_of_trades"), (TAKER_BASE, "taker_buy_base_asset_volume"),
            (TAKER_QUOTE, "taker_buy_quote_asset_volume")]
    decoded = rows.select("doc_name", *[F.col(f"c.{a}").alias(b) for a, b in wire])
    return decoded, quarantine


def json_docs_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return shapes(table(spark, folder, "json_docs"))


def json_config_load(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the configs and the quarantine of all other documents as tables; returns the configs."""
    loaded, quarantine = configs(table(spark, folder, "json_docs"))
    written(quarantine, "config-quarantine")
    return written(loaded, "configs")


def json_candle_docs(spark: SparkSession, folder: str) -> DataFrame:
    return candle_docs(table(spark, folder, "json_docs"))[0]


def json_docs_candle_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return candle_docs(table(spark, folder, "json_docs"))[1]
