"""Cleaning training rows and adding their features while they arrive in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candela.operators import prepare as pr
from candela.session import fresh_path, remove_own_path
from candela.streaming.common import append_batch, read_log, run, use_disk_state

FILLED = ["column1", "column2", "column3"]
WHOLE_ROW = [*FILLED, "target"]
ROWS = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("column1", T.DoubleType()),
                     T.StructField("column2", T.DoubleType()), T.StructField("column3", T.LongType()),
                     T.StructField("target", T.IntegerType()), T.StructField("feature1", T.DoubleType()),
                     T.StructField("feature2", T.LongType())])
#: What a batch hands on: the last row_id kept so far and each column's last value.
CARRY = T.StructType([*[f for f in ROWS.fields if f.name in ("row_id", *FILLED)], T.StructField("batch", T.LongType())])


def prepare_arriving(rows: DataFrame, out: str, carry: str, checkpoint: str,
                     processing_time: str | None = None) -> StreamingQuery:
    """Appends the cleaned rows of a stream, with both features, to the table at `out`.

    Rows arrive in order of row_id, in batches of any size. The stream's state holds the smallest row_id
    of each distinct row, so a row is new if its row_id lies above all kept before. Its gaps take the last
    value above them; the table at `carry` has those that earlier batches end with. Both tables have a part for
    each batch, which a batch that runs again writes anew. The new rows of a batch are staged as files first: every
    task that works on the state's own rows reports the figures of all state stores to the driver."""
    use_disk_state(rows.sparkSession)
    typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in ROWS.fields if f.name in ("row_id", *WHOLE_ROW)])
    distinct = pr.nan_to_null(typed).groupBy(*WHOLE_ROW).agg(F.min("row_id").alias("row_id"))

    def fill(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = read_log(spark, carry, CARRY).where(F.col("batch") < batch_id).orderBy(F.desc("batch")).first()
        new = batch if last is None else batch.where(F.col("row_id") > last["row_id"])
        stage = fresh_path(spark, "arrived-rows")
        new.write.parquet(stage)
        new = spark.read.schema(ROWS).parquet(stage).select("row_id", *WHOLE_ROW)
        filled = pr.forward_fill(new, "row_id", FILLED)
        if last is not None:
            filled = filled.withColumns({c: F.coalesce(c, F.lit(last[c]).cast(ROWS[c].dataType)) for c in FILLED})
        append_batch(pr.add_features(filled).select(*ROWS.fieldNames()), out, batch_id)
        ends = new.agg(F.max("row_id").alias("row_id"), *[
            F.max_by(c, F.when(F.col(c).isNotNull(), F.col("row_id"))).alias(c) for c in FILLED])
        if last is not None:
            ends = ends.select(*[F.coalesce(c, F.lit(last[c]).cast(CARRY[c].dataType)).alias(c) for c in ends.columns])
        append_batch(ends.where("row_id IS NOT NULL"), carry, batch_id)
        remove_own_path(spark, stage)

    return run(distinct.writeStream.outputMode("update").foreachBatch(fill), checkpoint, processing_time)


def read_prepared(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, out, ROWS).select(*ROWS.fieldNames())
