"""Readers for the raw tables of the workload.

Columns are always selected by name, so extra or reordered columns in the stored files do not
matter, and only the columns a job needs reach the Parquet scan (Catalyst prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_COLUMNS = ["patient_id", "event_id", "event_description", "timestamp", "value", "ingested_at"]
OUTCOME_COLUMNS = ["patient_id", "timestamp", "label", "ingested_at"]
LINE_COLUMNS = ["file_path", "line_no", "line"]
SCORE_COLUMNS = ["model", "patient_id", "score", "label"]


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, optionally selecting ``columns`` by name."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event log: all-text fields plus the arrival time."""
    return read_table(spark, data_dir, "patient_events", EVENT_COLUMNS)


def raw_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw outcome rows: all-text fields plus the arrival time."""
    return read_table(spark, data_dir, "mortality_events", OUTCOME_COLUMNS)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of landing-folder CSV files, one row per line."""
    return read_table(spark, data_dir, "landing_lines", LINE_COLUMNS)


def libsvm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of stored LibSVM feature files, one row per line."""
    return read_table(spark, data_dir, "libsvm_lines", LINE_COLUMNS)


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model scores on a hold-out set."""
    return read_table(spark, data_dir, "holdout_scores", SCORE_COLUMNS)
