"""CSV texts read record by record, so that a broken record is set apart instead of stopping the load.

A record ends at a line end outside quotes. What is wrong with a record is its first reason that
applies: ``quote`` (a quoted field never closes, or text follows its closing quote), ``fields`` (their
number) or ``number`` (a text that its column's type can't hold).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.sources.files import MISSING_TOKENS

QUOTED = re.compile(r'"((?:[^"]|"")*+)"')
PLAIN = re.compile(r"[^,\r\n]*")
LINE_END = re.compile(r"\r\n|\n|\r")
INTEGER = re.compile(r"[-+]?[0-9]+")
DECIMAL = re.compile(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?")
#: Largest values of the integer types.
LIMITS = {"bigint": 2 ** 63, "int": 2 ** 31}
TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string()}


def csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """file_name and content of every file below ``path``."""
    return (spark.read.text(path, wholetext=True, recursiveFileLookup=True)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")))


def records(text: str) -> Iterator[tuple[str, list[str], bool]]:
    """Each record's text without its line end, its fields, and whether its quotes are sound. Empty lines are none."""
    at = 0
    while at < len(text):
        start, fields, sound = at, [], True
        while True:
            quoted = QUOTED.match(text, at) if text.startswith('"', at) else None
            if quoted:
                rest = PLAIN.match(text, quoted.end())
                fields.append(quoted[1].replace('""', '"') + rest[0])
                sound, at = sound and not rest[0], rest.end()
            elif text.startswith('"', at):
                fields.append(text[at:])
                sound, at = False, len(text)
            else:
                plain = PLAIN.match(text, at)
                fields.append(plain[0])
                at = plain.end()
            if not text.startswith(",", at):
                break
            at += 1
        if at > start:
            yield text[start:at], fields, sound
        end = LINE_END.match(text, at)
        at = end.end() if end else at


def value(text: str, kind: str) -> int | float | str | None:
    """The text as a value of its column; ValueError if it is none."""
    if text in MISSING_TOKENS:
        return None
    if kind == "string":
        return text
    if kind == "double" and DECIMAL.fullmatch(text):
        return float(text)
    if kind in LIMITS and INTEGER.fullmatch(text) and -LIMITS[kind] <= int(text) < LIMITS[kind]:
        return int(text)
    raise ValueError(text)


def read_records(texts: DataFrame, types: dict[str, str]) -> DataFrame:
    """A row for every record of the texts (file_name, content): file_name, record_no, its columns, reason, record_text.

    ``types`` names the columns in order with their types. Each text starts with a header, which is no
    record; record_no counts from 1. reason and record_text are null for a sound record; the columns are null
    for any other. Null and empty texts have no records."""
    schema = pa.schema([("file_name", pa.string()), ("record_no", pa.int64()), *((c, TYPES[t]) for c, t in types.items()),
                        ("reason", pa.string()), ("record_text", pa.string())])

    def row(file_name: str, number: int, record: tuple[str, list[str], bool]) -> dict:
        text, fields, sound = record
        found = {"file_name": file_name, "record_no": number}
        if not sound:
            return found | {"reason": "quote", "record_text": text}
        if len(fields) != len(types):
            return found | {"reason": "fields", "record_text": text}
        try:
            return found | {c: value(f, t) for f, (c, t) in zip(fields, types.items())}
        except ValueError:
            return found | {"reason": "number", "record_text": text}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"].to_pylist(), batch["content"].to_pylist()):
                rows = []
                for number, record in enumerate(records(content or "")):
                    if number:
                        rows.append(row(file_name, number, record))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    columns = ", ".join(f"{c} {t}" for c, t in types.items())
    return texts.select("file_name", "content").mapInArrow(
        read, f"file_name string, record_no bigint, {columns}, reason string, record_text string")
