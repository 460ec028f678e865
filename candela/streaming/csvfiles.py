"""CSV export files picked up as they arrive in a folder, into a typed training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candela.plans.files_jobs import TRAINING_CSV_COLUMNS, TRAINING_CSV_TYPES, relative_name
from candela.sources import files
from candela.streaming.common import run


#: A batch costs about as much as reading hundreds of small files, so waiting files are taken up together.
FILES_PER_BATCH = 1000


def csv_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in TRAINING_CSV_COLUMNS])
    raw = (spark.readStream.options(**files.CSV_OPTIONS).option("maxFilesPerTrigger", files_per_batch)
           .schema(schema).csv(landing))
    raw = raw.withColumn("file_path", F.col("_metadata.file_path"))
    return files.typed(raw, TRAINING_CSV_TYPES).select(relative_name(landing).alias("file_name"),
                                                      *TRAINING_CSV_COLUMNS)


def csv_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
               processing_time: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Each arriving file is parsed once into the Parquet table at ``table_path``.

    The file source records the files it has processed and the Parquet sink
    commits each batch in its own log, so a restart neither skips nor repeats
    a file."""
    rows = csv_stream(spark, landing, files_per_batch)
    return run(rows.writeStream.format("parquet").option("path", table_path), checkpoint, processing_time)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path)
