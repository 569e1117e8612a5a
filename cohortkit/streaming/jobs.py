"""Structured Streaming jobs: typing the event log, merging outcome rows per subject, keeping
window features current, and ingesting landing CSV files.

Each job reads its raw table as a file stream with a declared schema, processes what is
available and stops (``availableNow``); run again, it resumes from its checkpoint and only
processes new files. Outputs are per-batch folders (see ``cohortkit.streaming.common``), and
each job has a reader that returns the current state of its output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import features as fe
from cohortkit.operators import typing as ty
from cohortkit.operators.skew import salted_join
from cohortkit.sources import landing as ld
from cohortkit.streaming.common import (
    EVENT_SCHEMA, LINE_SCHEMA, OUTCOME_SCHEMA, read_batches, read_stream, run_available, write_batch,
)

TYPED_EVENT_SCHEMA = ("subject_id string, code string, description string, event_date date, "
                      "value double, ingested_at timestamp")
SUBJECT_SCHEMA = "subject_id string, label double, outcome_date date, outcome_rows bigint"
FEATURE_SCHEMA = "subject_id string, family string, feature string, value double"
LANDING_ROW_SCHEMA = ("file_path string, line_no bigint, kind string, patient_id string, event_id string, "
                      "event_description string, timestamp string, value string, label string")

# Subjects are stored in this many hash buckets so a batch re-reads only the buckets it touches.
SUBJECT_BUCKETS = 64
# Batches after which the sums behind the window features are merged; it must not change within an output folder.
COMPACT_EVERY = 20
SUMS = {
    "daily": "subject_id string, family string, code string, event_date date, rows bigint, total double",
    "subjects": "subject_id string, last_event_date date, first_positive date, event_rows bigint",
}


def _bucket(col: str = "subject_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(SUBJECT_BUCKETS)).cast("int")


# --- typing the event log ---------------------------------------------------------------------

def stream_event_typing(spark: SparkSession, source_dir: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Type arriving event rows: valid rows (with arrival time) to ``events``, rejected rows
    with their reason to ``quarantine``. Returns the event table."""
    stream = read_stream(spark, source_dir, "patient_events", EVENT_SCHEMA, max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        status = ty.event_status(df).persist()
        write_batch(ty.events_from_status(status, with_arrival=True), f"{out_dir}/events", batch_id)
        write_batch(ty.rejected_events(status), f"{out_dir}/quarantine", batch_id)
        status.unpersist()

    run_available(stream.writeStream.foreachBatch(batch), f"{out_dir}/_checkpoint")
    return typed_event_table(spark, out_dir)


def typed_event_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/events", TYPED_EVENT_SCHEMA).drop("batch_id")


# --- one outcome record per subject -----------------------------------------------------------

def stream_outcome_upsert(spark: SparkSession, source_dir: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving outcome rows into one record per subject, kept in streaming state.

    The per-subject aggregate (largest label, earliest label-1 date, row count) is a streaming
    aggregation in update mode: the state store holds it, and each batch emits the subjects it
    changed, which are written as that batch's upserts. Rejected rows go to ``quarantine``
    through the exactly-once file sink. Max, min and count do not depend on arrival order.
    """
    status = ty.outcome_status(read_stream(spark, source_dir, "mortality_events", OUTCOME_SCHEMA,
                                           max_files_per_trigger))
    run_available(
        ty.rejected_outcomes(status).writeStream.format("parquet").option("path", f"{out_dir}/quarantine"),
        f"{out_dir}/_checkpoint_quarantine",
    )
    merged = ty.outcomes_from_status(status).groupBy("subject_id").agg(
        F.max("label").alias("label"),
        F.min(F.when(F.col("label") == 1.0, F.col("outcome_date"))).alias("outcome_date"),
        F.count(F.lit(1)).alias("outcome_rows"),
    )

    def upsert(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out_dir}/subjects", batch_id)

    run_available(merged.writeStream.outputMode("update").foreachBatch(upsert), f"{out_dir}/_checkpoint")
    return current_subjects(spark, out_dir)


def current_subjects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest record of each subject across the upsert batches."""
    rows = read_batches(spark, f"{out_dir}/subjects", SUBJECT_SCHEMA)
    latest = rows.groupBy("subject_id").agg(
        F.max_by(F.struct("label", "outcome_date", "outcome_rows"), "batch_id").alias("r"))
    return latest.select("subject_id", "r.label", "r.outcome_date", F.col("r.outcome_rows").cast("bigint").alias("outcome_rows"))


# --- window features kept current ---------------------------------------------------------------

def stream_feature_refresh(spark: SparkSession, source_dir: str, out_dir: str, window_days: int = 2000,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every subject's window features equal to a batch build over all rows seen so far.

    Kept are sums per subject, code and day, and each subject's last event day and first outcome day.
    A batch adds its own sums and outcomes, then computes the features of the subjects it touched from
    all sums, because a new event or outcome can move the index date and with it the whole window; no
    event is read twice. The features of a touched subject are replaced as a whole, so features that
    left the window disappear. Every COMPACT_EVERY batches the sums of all batches are merged.
    """
    events = read_stream(spark, source_dir, "patient_events", EVENT_SCHEMA, max_files_per_trigger) \
        .select(F.lit("event").alias("kind"), "patient_id", "event_id", "event_description", "timestamp",
                "value", F.lit(None).cast("string").alias("label"), "ingested_at")
    outcomes = read_stream(spark, source_dir, "mortality_events", OUTCOME_SCHEMA, max_files_per_trigger) \
        .select(F.lit("outcome").alias("kind"), "patient_id", F.lit(None).cast("string").alias("event_id"),
                F.lit(None).cast("string").alias("event_description"), "timestamp",
                F.lit(None).cast("string").alias("value"), "label", "ingested_at")

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        ev = ty.type_events(df.where(F.col("kind") == "event"))
        oc = ty.type_outcomes(df.where(F.col("kind") == "outcome"))
        daily = fe.routed_events(ev).select("*", F.lit(1).cast("long").alias("rows"), F.col("value").alias("total"))
        _add_sums(_daily_sums(daily), out_dir, "daily", batch_id)
        days = ev.select("subject_id", F.col("event_date").alias("last_event_date"), F.lit(None).cast("date").alias("first_positive"),
                         F.lit(1).cast("long").alias("event_rows"))
        deaths = oc.select("subject_id", F.lit(None).cast("date").alias("last_event_date"),
                           F.when(F.col("label") == 1.0, F.col("outcome_date")).alias("first_positive"), F.lit(0).cast("long").alias("event_rows"))
        _add_sums(_subject_days(days.unionByName(deaths)), out_dir, "subjects", batch_id)
        df.unpersist()

        own = _sums(spark, out_dir, "subjects", batch_id, since=batch_id)
        write_batch(own.select("subject_id"), f"{out_dir}/touched", batch_id)
        touched = spark.read.parquet(f"{out_dir}/touched/batch_id={batch_id}")
        buckets = [r[0] for r in touched.select(_bucket().alias("b")).distinct().collect()]

        def of_touched(name: str) -> DataFrame:
            return _sums(spark, out_dir, name, batch_id).where(F.col("bucket").isin(buckets)).join(touched, "subject_id", "left_semi")

        index = _subject_days(of_touched("subjects")).where("last_event_date is not null") \
            .select("subject_id", F.coalesce("first_positive", "last_event_date").alias("index_date"), "event_rows").persist()
        in_window = salted_join(of_touched("daily"), index.drop("event_rows"), "subject_id", fe.hot_subjects(index), ["code", "event_date"], hold_small=True) \
            .where(fe.in_window(window_days=window_days))
        sums = in_window.groupBy("subject_id", "family", "code").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
        write_batch(fe.feature_values(sums), f"{out_dir}/features", batch_id)
        index.unpersist()
        if (batch_id + 1) % COMPACT_EVERY == 0:
            _add_sums(_daily_sums(_sums(spark, out_dir, "daily", batch_id)), out_dir, "daily", batch_id, "merged")
            _add_sums(_subject_days(_sums(spark, out_dir, "subjects", batch_id)), out_dir, "subjects", batch_id, "merged")

    run_available(events.unionByName(outcomes).writeStream.foreachBatch(batch), f"{out_dir}/_checkpoint")
    return current_features(spark, out_dir)


def _daily_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("subject_id", "family", "code", "event_date").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))


def _subject_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy("subject_id").agg(
        F.max("last_event_date").alias("last_event_date"), F.min("first_positive").alias("first_positive"), F.sum("event_rows").alias("event_rows"))


def _add_sums(sums: DataFrame, out_dir: str, name: str, batch_id: int, kind: str = "own") -> None:
    """Write a batch's own sums, or those of all batches up to it as ``merged``; a repeated batch replaces them."""
    sums.withColumn("bucket", _bucket()).write.mode("overwrite").partitionBy("bucket") \
        .parquet(f"{out_dir}/{name}/kind={kind}/batch_id={batch_id}")


def _sums(spark: SparkSession, out_dir: str, name: str, batch_id: int, since: int | None = None) -> DataFrame:
    """The last merged sums before batch ``batch_id`` and the own ones of the batches after them, or from ``since``."""
    merged = batch_id // COMPACT_EVERY * COMPACT_EVERY - 1
    paths = [f"kind=own/batch_id={i}" for i in range(merged + 1 if since is None else since, batch_id + 1)]
    if merged >= 0 and since is None:
        paths.append(f"kind=merged/batch_id={merged}")
    root = f"{out_dir}/{name}"
    return spark.read.schema(SUMS[name] + ", kind string, batch_id int, bucket int").option("basePath", root) \
        .parquet(*(f"{root}/{path}" for path in paths)).drop("kind", "batch_id")


def current_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """Features of each subject from the latest batch that recomputed it."""
    touched = read_batches(spark, f"{out_dir}/touched", "subject_id string")
    latest = touched.groupBy("subject_id").agg(F.max("batch_id").alias("batch_id"))
    feats = read_batches(spark, f"{out_dir}/features", FEATURE_SCHEMA)
    return feats.join(latest, ["subject_id", "batch_id"]).select("subject_id", "feature", "value")


# --- landing CSV files ----------------------------------------------------------------------------

def stream_landing_ingest(spark: SparkSession, source_dir: str, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse each landing line as soon as its file's header is known.

    Headers are kept, one per file. A batch parses its own lines and those that have waited for a
    header it brings; lines whose header is still missing wait in a table that the next batch reads.
    So no file has to be complete, no parsed line is read again, and lines may come in any order. A
    batch that is run again replaces what it wrote.
    """
    stream = read_stream(spark, source_dir, "landing_lines", LINE_SCHEMA, max_files_per_trigger) \
        .select(*LINE_SCHEMA.names)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df.where("line_no = 1"), f"{out_dir}/headers", batch_id)
        headers = read_batches(spark, f"{out_dir}/headers", LINE_SCHEMA).where(F.col("batch_id") <= batch_id).drop("batch_id")
        waited = read_batches(spark, f"{out_dir}/waiting", LINE_SCHEMA).where(F.col("batch_id") == batch_id - 1)
        lines = df.where("line_no > 1").unionByName(waited.drop("batch_id")).persist()
        write_batch(lines.join(headers, "file_path", "left_anti"), f"{out_dir}/waiting", batch_id)
        ready = lines.join(headers, "file_path", "left_semi")
        in_use = headers.join(lines.unionByName(df.where("line_no = 1")), "file_path", "left_semi")
        parsed = ld.parse_landing(ready.unionByName(in_use).dropDuplicates(["file_path", "line_no"]))
        write_batch(parsed.rows, f"{out_dir}/rows", batch_id)
        write_batch(parsed.rejected_files, f"{out_dir}/rejected_files", batch_id)
        write_batch(parsed.rejected_lines, f"{out_dir}/rejected_lines", batch_id)
        lines.unpersist()

    run_available(stream.writeStream.foreachBatch(batch), f"{out_dir}/_checkpoint")
    return landing_rows(spark, out_dir)


def files_without_header(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files whose header has not come; their lines wait."""
    waiting = read_batches(spark, f"{out_dir}/waiting", LINE_SCHEMA)
    headers = read_batches(spark, f"{out_dir}/headers", LINE_SCHEMA)
    return waiting.select("file_path").distinct().join(headers, "file_path", "left_anti")


def landing_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rows", LANDING_ROW_SCHEMA).drop("batch_id").dropDuplicates(["file_path", "line_no"])
