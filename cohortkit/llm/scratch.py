"""Tables that a job writes and reads again to cut its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortkit.workspace import run_dir


def rewritten(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps then neither repeat the work behind ``df`` nor lose it with an executor, and the
    planner knows the table's size, so it broadcasts the table only if that is small.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
