"""Shared pieces of the streaming jobs: declared source schemas, the file-stream reader and
idempotent per-batch writes.

Every job uses ``foreachBatch`` and writes each micro-batch into its own ``batch_id=N`` folder
with overwrite. Together with the checkpoint (which records a batch as done only after the
function returned) this makes the output exactly-once across restarts and lost executors: a
batch that is replayed after a failure rewrites the same folder with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_description", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<data_dir>/<name>.parquet`` with a declared schema.

    The table may be a folder that keeps receiving files (the usual landing shape) or a single
    file; a single file is read through a one-file glob, which the file source accepts.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("basePath", data_dir.rstrip("/")).parquet(f"{data_dir.rstrip('/')}/{name}.par[q]uet")


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<table_dir>/batch_id=<n>``, replacing a partial retry."""
    df.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType | str) -> DataFrame:
    """All batches of a per-batch table (with a ``batch_id`` column); empty when none exist."""
    if not _is_dir(spark, table_dir):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))
    stored = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int")).schema
    return spark.read.schema(stored).option("basePath", table_dir).parquet(table_dir)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, then stops; wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
