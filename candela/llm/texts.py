"""Reading texts and running Arrow-batched work on them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.session import fresh_path

#: Texts of one batch that are worked on together, in characters.
BATCH_CHARS = 4_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_texts(docs: DataFrame) -> DataFrame:
    """doc_id and text alone; a null text becomes empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def kept(df: DataFrame, label: str) -> DataFrame:
    """The rows of df, written once to the shared folder and read from there.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation. The shuffle files behind
    the rows are then of no more use and go at the end of the write.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def by_batch(work: Callable[[list[dict]], Iterator[tuple]], schema: pa.Schema) -> Callable:
    """A mapInArrow function: `work` gets lists of rows of bounded text and yields result rows."""
    def flush(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[] for _ in schema]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                if out := list(work(part.to_pylist())):
                    yield flush(out)
    return run


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that no part holds much more than BATCH_CHARS of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
    start = total = 0
    for i, n in enumerate(sizes):
        total += n
        if total >= BATCH_CHARS:
            yield batch.slice(start, i + 1 - start)
            start, total = i + 1, 0
    if start < len(sizes):
        yield batch.slice(start)


def by_columns(work: Callable[[list[dict]], Iterator[tuple]], schema: pa.Schema) -> Callable:
    """A mapInArrow function for work that yields a tuple of numpy columns for each row it gets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                if found := list(work(part.to_pylist())):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*found), schema)], schema=schema)
    return run
