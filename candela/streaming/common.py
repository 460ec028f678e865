"""Shared pieces of the streaming jobs: triggers, batch-stamped logs and small keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.session import fresh_path, path_exists, remove_own_path


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keeps streaming state (seen trade ids, running aggregates) in RocksDB on executor disk
    rather than in executor memory, with changelog checkpoints, so state that grows with the
    data does not grow the heap. Applied only where the session still has the in-memory
    default; a provider chosen by the caller is left alone."""
    if spark.conf.get(STATE_PROVIDER, MEMORY_PROVIDER) == MEMORY_PROVIDER:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def start(writer, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Starts a configured DataStreamWriter: one pass over what is available, or polling."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def run(writer, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Starts the query and, for an available-now run, waits until it has drained its input."""
    q = start(writer, checkpoint, processing_time)
    if processing_time is None:
        q.awaitTermination()
    return q


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes a micro-batch under ``batch=<id>``; a replay of the batch overwrites its own part only."""
    (df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """A batch log written by :func:`append_batch`; empty with ``schema`` if nothing was logged."""
    if not path_exists(spark, path) or not _has_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        if it.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def rewrite_keyed(spark: SparkSession, path: str, rows: DataFrame, key: list[str]) -> None:
    """Table at ``path`` := its rows whose key is not in ``rows``, plus ``rows``.

    The new content is staged in a fresh folder before the table is replaced,
    since it is computed from the table itself."""
    if path_exists(spark, path):
        old = spark.read.parquet(path)
        merged = old.join(rows.select(*key).distinct(), key, "left_anti").unionByName(rows)
    else:
        merged = rows
    stage = fresh_path(spark, "keyed-stage")
    merged.write.parquet(stage)
    spark.read.parquet(stage).write.mode("overwrite").parquet(path)
    remove_own_path(spark, stage)
