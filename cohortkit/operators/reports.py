"""Data-quality and cohort reports over the typed tables and the built features.

Each report is one or two grouped aggregations. Where a per-group list is collected it is a
set of label values or code spellings, bounded by the code text, never by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.parsing import is_blank, strip_space
from cohortkit.operators import cohort as co
from cohortkit.operators import features as fe
from cohortkit.operators.typing import VALID


def subjects_without_vectors(cohort_rows: DataFrame, events: DataFrame, features: DataFrame) -> DataFrame:
    """Cohort subjects with no feature vector: subject_id, label, reason.

    reason is ``no_events`` for a subject without valid events (so no index date), else
    ``no_window_features``.
    """
    labels = co.subject_labels(cohort_rows)
    with_vectors = features.select("subject_id").distinct()
    with_events = co.event_subjects(events).withColumn("has_events", F.lit(True))
    return (
        labels.join(with_vectors, "subject_id", "left_anti")
        .join(with_events, "subject_id", "left")
        .select(
            "subject_id",
            "label",
            F.when(F.col("has_events"), F.lit("no_window_features")).otherwise(F.lit("no_events")).alias("reason"),
        )
    )


def label_conflicts(outcomes: DataFrame) -> DataFrame:
    """Subjects with two or more valid outcome rows and how their labels and dates disagree."""
    return (
        outcomes.groupBy("subject_id")
        .agg(
            F.count(F.lit(1)).alias("outcome_rows"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            F.min("outcome_date").alias("earliest_date"),
            F.max("outcome_date").alias("latest_date"),
            F.min(F.when(F.col("label") == 1.0, F.col("outcome_date"))).alias("positive_date"),
        )
        .where(F.col("outcome_rows") >= 2)
    )


# Positions of an event relative to its index date d = index_date - event_date (days).
EDGE_POSITIONS = ("after_index", "on_index", "in_window", "before_window", "day_2000", "day_2001")


def window_edge_counts(events: DataFrame, index: DataFrame, hot: DataFrame | None = None,
                       window_days: int = 2000) -> DataFrame:
    """Routed events by position against the index date and window: position, event_rows.

    All six counts come from one aggregation; positions without rows appear with 0.
    """
    joined = fe.join_index(fe.routed_events(events), index, hot)
    d = F.datediff(F.col("index_date"), F.col("event_date"))
    counts = joined.agg(
        F.count_if(d < 0).alias("after_index"),
        F.count_if(d == 0).alias("on_index"),
        F.count_if(d.between(1, window_days)).alias("in_window"),
        F.count_if(d > window_days).alias("before_window"),
        F.count_if(d == window_days).alias(f"day_{window_days}"),
        F.count_if(d == window_days + 1).alias(f"day_{window_days + 1}"),
    )
    cols = counts.columns
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) AS (position, event_rows)")


def code_case_variants(events: DataFrame) -> DataFrame:
    """Codes spelled in more than one letter case: upper_code, spellings, event_rows, subjects."""
    return (
        events.groupBy(F.upper("code").alias("upper_code"))
        .agg(
            F.array_sort(F.collect_set("code")).alias("spellings"),
            F.count(F.lit(1)).alias("event_rows"),
            F.countDistinct("subject_id").alias("subjects"),
        )
        .where(F.size("spellings") >= 2)
    )


RAW_EVENT_TEXT = ["patient_id", "event_id", "event_description", "timestamp", "value"]


def duplicate_events(raw_events: DataFrame) -> DataFrame:
    """Raw rows (valid or not) repeated in their five text fields: the fields, copies, arrivals.

    Nulls group with nulls; the arrival time is ignored for grouping and counted separately.
    """
    return (
        raw_events.groupBy(*RAW_EVENT_TEXT)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("ingested_at").alias("arrivals"))
        .where(F.col("copies") >= 2)
    )


def feature_prevalence(features: DataFrame, labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per feature: subjects having it, positive subjects among them and its mean value."""
    per_feature = (
        features.join(labels.select("subject_id", "label"), "subject_id")
        .groupBy("feature")
        .agg(
            F.count(F.lit(1)).alias("subjects"),
            F.count_if(F.col("label") == 1.0).alias("positive_subjects"),
            F.avg("value").alias("mean_value"),
        )
    )
    return per_feature.join(vocabulary.select("feature", "feature_index"), "feature").select(
        "feature", "feature_index", "subjects", "positive_subjects", "mean_value"
    )


def subject_timelines(events: DataFrame, index: DataFrame, labels: DataFrame) -> DataFrame:
    """Per subject with events: history span and volume, index date and label."""
    spans = events.groupBy("subject_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count(F.lit(1)).alias("event_rows"),
        F.countDistinct("code").alias("distinct_codes"),
    )
    return (
        spans.join(index.select("subject_id", "index_date"), "subject_id", "left")
        .join(labels.select("subject_id", "label"), "subject_id", "left")
        .select("subject_id", "first_date", "last_date", "event_rows", "distinct_codes", "index_date", "label")
    )


def utc_day(ts_col: str):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(events_with_arrival: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per UTC arrival month: valid rows, rows arriving more than ``late_after_days`` late,
    and the largest lateness in days."""
    day = utc_day("ingested_at")
    lateness = F.datediff(day, F.col("event_date"))
    return (
        events_with_arrival.select(F.date_format(day, "yyyy-MM").alias("arrival_month"), lateness.alias("lateness"))
        .groupBy("arrival_month")
        .agg(
            F.count(F.lit(1)).alias("event_rows"),
            F.count_if(F.col("lateness") > late_after_days).alias("late_rows"),
            F.max("lateness").cast("int").alias("max_lateness_days"),
        )
    )


def cohort_balance(cohort_rows: DataFrame, events: DataFrame, features: DataFrame) -> DataFrame:
    """Per label: cohort subjects, those with valid events, those with a feature vector."""
    labels = co.subject_labels(cohort_rows)
    has_events = co.event_subjects(events).withColumn("e", F.lit(True))
    has_vector = features.select("subject_id").distinct().withColumn("v", F.lit(True))
    return (
        labels.join(has_events, "subject_id", "left")
        .join(has_vector, "subject_id", "left")
        .groupBy("label")
        .agg(
            F.count(F.lit(1)).alias("subjects"),
            F.count_if(F.coalesce(F.col("e"), F.lit(False))).alias("with_events"),
            F.count_if(F.coalesce(F.col("v"), F.lit(False))).alias("with_vectors"),
        )
    )


def lab_code_profile(event_status_rows: DataFrame, lab_prefix: str = "LAB") -> DataFrame:
    """Per lab code over all valid lab rows: volume, subjects, blank results and value range.

    Takes ``typing.event_status`` rows, because a blank result is only visible in the raw text.
    """
    labs = event_status_rows.where(
        (F.col("status") == VALID) & F.upper(F.col("event_id")).startswith(lab_prefix)
    ).select(
        F.col("patient_id").alias("subject_id"),
        F.col("event_id").alias("code"),
        F.col("typed_value").alias("value"),
        is_blank(F.col("raw_value")).alias("blank"),
    )
    measured = F.when(~F.col("blank"), F.col("value"))
    return labs.groupBy("code").agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.countDistinct("subject_id").alias("subjects"),
        F.count_if(F.col("blank")).alias("blank_rows"),
        F.min(measured).alias("min_value"),
        F.max(measured).alias("max_value"),
        F.avg(measured).alias("mean_value"),
    )


def window_sensitivity(events: DataFrame, index: DataFrame, hot: DataFrame | None = None,
                       windows=(365, 730, 2000)) -> DataFrame:
    """How the window length changes what the study keeps: window_days, in_window_events,
    feature_rows, vectors.

    One salted join of the routed events with the index dates serves every window. A
    (subject, code) pair is a feature for window W when its nearest earlier event lies at most
    W days before the index date, and a subject gets a vector when any of its pairs does, so
    each count is a conditional count over one aggregate.
    """
    joined = fe.join_index(fe.routed_events(events), index, hot)
    d = F.datediff(F.col("index_date"), F.col("event_date"))
    before = joined.select("subject_id", "code", d.alias("d")).where(F.col("d") >= 1)
    nearest = before.groupBy("subject_id", "code").agg(F.min("d").alias("nearest"))
    per_subject = nearest.groupBy("subject_id").agg(F.min("nearest").alias("nearest"))
    ev = before.agg(*[F.count_if(F.col("d") <= w).alias(f"e{w}") for w in windows])
    ft = nearest.agg(*[F.count_if(F.col("nearest") <= w).alias(f"f{w}") for w in windows])
    vc = per_subject.agg(*[F.count_if(F.col("nearest") <= w).alias(f"v{w}") for w in windows])
    wide = ev.crossJoin(ft).crossJoin(vc)
    rows = ", ".join(f"{w}, CAST(e{w} AS BIGINT), CAST(f{w} AS BIGINT), CAST(v{w} AS BIGINT)" for w in windows)
    return wide.selectExpr(
        f"stack({len(windows)}, {rows}) AS (window_days, in_window_events, feature_rows, vectors)"
    ).withColumn("window_days", F.col("window_days").cast("int"))


# Label texts a looser reading would take as an outcome (compared after trimming, ignoring case).
LENIENT_POSITIVE_TEXTS = ("1", "1.0", "true", "y", "yes")


def label_flip_audit(outcome_status_rows: DataFrame) -> DataFrame:
    """Subjects whose label would change if outcome texts such as '1.0', 'true' or ' 1' counted
    as outcomes: subject_id, label, lenient_label, label_texts (distinct raw texts, sorted).

    Takes ``typing.outcome_status`` rows, because the raw label text is needed; only valid rows
    count, as in the cohort.
    """
    rows = outcome_status_rows.where(F.col("status") == VALID)
    lenient = F.when(F.lower(strip_space(F.col("label"))).isin(*LENIENT_POSITIVE_TEXTS), F.lit(1.0)).otherwise(F.lit(0.0))
    per_subject = rows.groupBy(F.col("patient_id").alias("subject_id")).agg(
        F.max("typed_label").alias("label"),
        F.max(lenient).alias("lenient_label"),
        F.array_sort(F.collect_set(F.coalesce(F.col("label"), F.lit("")))).alias("label_texts"),
    )
    return per_subject.where(F.col("label") != F.col("lenient_label"))


def feature_drift(yearly: DataFrame) -> DataFrame:
    """Each feature's share of subjects in every year: feature, event_year, subjects, year_subjects, prevalence.

    ``yearly`` has the distinct subject_id, feature and event_year of the in-window events. The years,
    one short list, are repeated for each feature, so that a missing year shows as 0.
    """
    per_year = yearly.groupBy("event_year").agg(F.countDistinct("subject_id").alias("year_subjects"))
    years = per_year.agg(F.collect_list(F.struct("event_year", "year_subjects")).alias("years"))
    grid = yearly.select("feature").distinct().crossJoin(F.broadcast(years)).select("feature", F.inline("years"))
    seen = yearly.groupBy("feature", "event_year").agg(F.count(F.lit(1)).alias("subjects"))
    subjects = F.coalesce("subjects", F.lit(0))
    return grid.join(seen, ["feature", "event_year"], "left").select(
        "feature", "event_year", subjects.alias("subjects"), "year_subjects",
        (subjects / F.col("year_subjects")).alias("prevalence"),
    )
