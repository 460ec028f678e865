"""JSON checks on text columns, evaluated inside the JVM with the VARIANT type.

Exchange candle arrays are ``[open_ms, "open", "high", "low", "close",
"volume", close_ms, "quote_volume", trades, "taker_base", "taker_quote",
"ignore"]``: three integers and eight decimal texts in fixed positions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.schema import DECIMAL_FIELDS, INTEGER_FIELDS

DECIMAL_TEXT = r"^[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
END = "end of the document"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(text: Column) -> Column:
    """Text to VARIANT; null when the text is not exactly one JSON value.

    The parser ignores what follows a value. Set into an array with an end mark, a text that is one
    value leaves exactly two elements."""
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    parts = F.try_variant_get(framed, "$", "array<variant>")
    whole = (F.size(parts) == 2) & (F.try_variant_get(framed, "$[1]", "string") == END)
    return F.when(whole, F.try_variant_get(framed, "$[0]", "variant"))


def shape(v: Column) -> Column:
    """Top-level JSON type of a VARIANT: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (F.when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null")
            .when(s.isNotNull(), "number"))


def elements(v: Column) -> Column:
    """Elements of a JSON array as ``array<variant>``; null when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def candle_rows(items: Column) -> Column:
    """Each element as ``array<variant>``; an element that is no array becomes null."""
    return F.transform(items, lambda x: F.try_variant_get(x, "$", "array<variant>"))


def arity_ok(rows: Column) -> Column:
    """All elements are arrays of exactly 12 fields."""
    return F.forall(rows, lambda r: r.isNotNull() & (F.size(r) == 12))


def _typed(r: Column) -> Column:
    conds = []
    for i in INTEGER_FIELDS:
        conds.append(F.schema_of_variant(F.element_at(r, i + 1)).isin(*INTEGER_TYPES))
    for i in DECIMAL_FIELDS:
        x = F.element_at(r, i + 1)
        conds.append((F.schema_of_variant(x) == "STRING")
                     & F.variant_get(x, "$", "string").rlike(DECIMAL_TEXT))
    return reduce(lambda a, b: a & b, conds)


def numbers_ok(rows: Column) -> Column:
    """Integers at positions 0, 6, 8 and decimal texts at 1-5, 7, 9, 10 in every element.

    Only meaningful once :func:`arity_ok` holds."""
    return F.forall(rows, _typed)


def integer_field(r: Column, i: int) -> Column:
    return F.variant_get(F.element_at(r, i + 1), "$", "bigint")


def decimal_field(r: Column, i: int) -> Column:
    return F.variant_get(F.element_at(r, i + 1), "$", "string").cast("double")
