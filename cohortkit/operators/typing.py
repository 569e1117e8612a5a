"""Typing of the raw event log and outcome file, with rejected rows set aside.

Every raw row gets exactly one status: ``valid`` or the first reason that applies, in the
order ``missing_subject`` (blank id), ``bad_date`` (day text that is not a real calendar day),
``bad_value`` (event value that is not a number). The status is computed in one projection, so
a single scan can write valid and rejected rows together, partitioned by status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.parsing import is_blank, outcome_label, parse_day, parse_value
from cohortkit.workspace import setting

VALID = "valid"
MISSING_SUBJECT = "missing_subject"
BAD_DATE = "bad_date"
BAD_VALUE = "bad_value"
STATUSES = (VALID, MISSING_SUBJECT, BAD_DATE, BAD_VALUE)
#: The setting for how many files of different partitions a task may write at a time.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

EVENT_FIELDS = ["subject_id", "code", "description", "event_date", "value"]
OUTCOME_FIELDS = ["subject_id", "label", "outcome_date"]


def _status(checks: list[tuple[Column, str]]) -> Column:
    status = None
    for failed, reason in checks:
        status = F.when(failed, F.lit(reason)) if status is None else status.when(failed, F.lit(reason))
    return status.otherwise(F.lit(VALID))


def event_status(raw: DataFrame) -> DataFrame:
    """Raw event rows with typed fields and a ``status`` column; nothing is dropped."""
    event_date = parse_day(F.col("timestamp"))
    value = parse_value(F.col("value"))
    status = _status([
        (is_blank(F.col("patient_id")), MISSING_SUBJECT),
        (event_date.isNull(), BAD_DATE),
        (value.isNull(), BAD_VALUE),
    ])
    return raw.select(
        F.col("patient_id"),
        F.col("event_id"),
        F.col("event_description"),
        F.col("timestamp"),
        F.col("value").alias("raw_value"),
        F.col("ingested_at"),
        event_date.alias("event_date"),
        value.alias("typed_value"),
        status.alias("status"),
    )


def events_from_status(df: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Valid typed events out of ``event_status`` rows."""
    cols = [
        F.col("patient_id").alias("subject_id"),
        F.col("event_id").alias("code"),
        F.col("event_description").alias("description"),
        F.col("event_date"),
        F.col("typed_value").alias("value"),
    ]
    if with_arrival:
        cols.append(F.col("ingested_at"))
    return df.where(F.col("status") == VALID).select(*cols)


def rejected_events(df: DataFrame) -> DataFrame:
    """Rejected raw event rows with their reason, as the raw text arrived."""
    return df.where(F.col("status") != VALID).select(
        "patient_id", "event_id", "event_description", "timestamp",
        F.col("raw_value").alias("value"), "ingested_at", F.col("status").alias("reason"),
    )


def type_events(raw: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Valid typed events: subject_id, code, description, event_date, value (lazy, no writes)."""
    return events_from_status(event_status(raw), with_arrival)


def outcome_status(raw: DataFrame) -> DataFrame:
    """Raw outcome rows with typed fields and a ``status`` column; nothing is dropped."""
    outcome_date = parse_day(F.col("timestamp"))
    status = _status([
        (is_blank(F.col("patient_id")), MISSING_SUBJECT),
        (outcome_date.isNull(), BAD_DATE),
    ])
    return raw.select(
        "patient_id", "timestamp", "label", "ingested_at",
        outcome_label(F.col("label")).alias("typed_label"),
        outcome_date.alias("outcome_date"),
        status.alias("status"),
    )


def outcomes_from_status(df: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Valid typed outcome rows out of ``outcome_status`` rows."""
    cols = [F.col("patient_id").alias("subject_id"), F.col("typed_label").alias("label"), F.col("outcome_date")]
    if with_arrival:
        cols.append(F.col("ingested_at"))
    return df.where(F.col("status") == VALID).select(*cols)


def rejected_outcomes(df: DataFrame) -> DataFrame:
    """Rejected raw outcome rows with their reason."""
    return df.where(F.col("status") != VALID).select(
        "patient_id", "timestamp", "label", "ingested_at", F.col("status").alias("reason"),
    )


def type_outcomes(raw: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Valid typed outcome rows: subject_id, label, outcome_date (lazy, no writes)."""
    return outcomes_from_status(outcome_status(raw), with_arrival)


def quarantine_counts(raw_events: DataFrame, raw_outcomes: DataFrame) -> DataFrame:
    """Rejected rows per (source, reason); sources are the two raw table names."""
    ev = event_status(raw_events).where(F.col("status") != VALID).groupBy("status").count() \
        .select(F.lit("patient_events").alias("source"), F.col("status").alias("reason"), F.col("count"))
    oc = outcome_status(raw_outcomes).where(F.col("status") != VALID).groupBy("status").count() \
        .select(F.lit("mortality_events").alias("source"), F.col("status").alias("reason"), F.col("count"))
    return ev.unionByName(oc).select("source", "reason", F.col("count").cast("bigint").alias("rejected_rows"))


def write_typed(status_df: DataFrame, path: str) -> DataFrame:
    """Write status rows once, partitioned by status, so valid and rejected rows share one scan.

    Valid rows drop their raw text copies (the typed fields carry them), which keeps the stored
    table close to the size of the input. Each task holds one file open per status; otherwise Spark would
    sort all its rows by status first. Returns the stored table, which may be empty.
    """
    raw_text = [c for c in ("timestamp", "raw_value", "label") if c in status_df.columns]
    slim = status_df.select(*[
        F.when(F.col("status") != VALID, F.col(c)).alias(c) if c in raw_text else F.col(c)
        for c in status_df.columns
    ])
    with setting(slim.sparkSession, OPEN_FILES, len(STATUSES)):
        slim.write.mode("overwrite").partitionBy("status").parquet(path)
    return slim.sparkSession.read.schema(slim.schema).parquet(path)
