"""Headed CSV files read as text columns and exposed as SQL views.

Type inference is off: every column is a string named by the header. Files with equal headers are read
together and the groups are put together by name, so column order and extra columns in a file do not
matter. Typing
(dates, numbers, labels) happens afterwards in ``cohortkit.operators.typing``.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.parsing import VIEW_NAME_PATTERN

_VIEW_NAME = re.compile(VIEW_NAME_PATTERN, re.ASCII)


def default_view_name(path: str) -> str:
    """The view name for a path: the last word before an optional '.csv', else the path itself."""
    m = _VIEW_NAME.search(path)
    return m.group(1) if m else path


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files at ``path``, those with equal first lines together; files without any line are left out.

    Finding the first lines reads the files once as text. File names and distinct headers come to the driver.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"), "value",
    ).where("start = 0")
    first = lines.groupBy("file").agg(F.regexp_replace(F.min_by("value", "place"), "\r$", "").alias("header"))
    grouped = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header")
    return [[unquote(file) for file in row["files"]] for row in grouped.collect()]


def csv_view(spark: SparkSession, path: str, view: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file or folder as all-string columns and register it as a temp view.

    Files may have their columns in any order, and some may lack columns, which are then null. Quoted
    fields may hold line breaks; then a file can't be divided among tasks. If large files have none,
    ``multi_line=False`` lets several tasks read one. Without any line there are no columns.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # An unquoted empty field reads as null and a quoted empty field ("") as ''. Spark maps
        # any field equal to nullValue to null, so nullValue is set to a control character that
        # text fields do not contain, leaving quoted empty fields as empty strings.
        .option("nullValue", "\u0001")
    )
    groups = files_by_header(spark, path)
    # One header needs no list of files, however many there are.
    parts = [reader.csv(path)] if len(groups) < 2 else [reader.csv(files) for files in groups]
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    df.createOrReplaceTempView(view or default_view_name(path))
    return df


def raw_event_csv(spark: SparkSession, folder: str) -> DataFrame:
    """``<folder>/events.csv`` with the five event columns selected by name (no arrival time)."""
    csv_view(spark, f"{folder.rstrip('/')}/events.csv")
    return spark.sql(
        "SELECT patient_id, event_id, event_description, timestamp, value, "
        "CAST(NULL AS TIMESTAMP) AS ingested_at FROM events"
    )


def raw_outcome_csv(spark: SparkSession, folder: str) -> DataFrame:
    """``<folder>/mortality_events.csv`` with its three columns selected by name."""
    csv_view(spark, f"{folder.rstrip('/')}/mortality_events.csv")
    return spark.sql(
        "SELECT patient_id, timestamp, label, CAST(NULL AS TIMESTAMP) AS ingested_at FROM mortality_events"
    )
