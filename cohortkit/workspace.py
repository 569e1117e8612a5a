"""Where jobs keep the tables they write between steps.

Intermediate tables (the feature folder, quarantine tables, streaming state and sinks) go under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. On a cluster that folder must be
set (it is a distributed file system path every executor can reach). Only a local-mode session
without it gets a fresh private folder, which keeps single-machine runs and tests working.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When unset on a local-mode session, a new folder is created and registered both as the
    setting and as the context's checkpoint directory. On a cluster an unset value is an error,
    because a machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    value = spark.conf.get(CHECKPOINT_KEY, None) or conf.get(CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; set it to a shared folder (for example on HDFS or S3) "
            "that all executors can read and write"
        )
    value = tempfile.mkdtemp(prefix="cohortkit-")
    spark.conf.set(CHECKPOINT_KEY, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """The session setting ``key`` is ``value`` at least, as long as the context lasts."""
    before = spark.conf.get(key)
    spark.conf.set(key, max(value, int(before)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of ``job`` and read back; it may be empty."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
