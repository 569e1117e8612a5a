"""Routing of events into feature families, the study cohort and one index date per subject.

Ids are compared as exact text everywhere. All steps are declarative joins and aggregations;
``max``/``min``/``count`` aggregate partially on the map side, so a subject holding a large share
of the rows still shuffles only one partial row per map task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Family:
    """A feature family: events whose upper-cased code starts with ``prefix``."""

    name: str
    prefix: str
    aggregate: str  # "count" of in-window rows or "mean" of their values


# The three families the features are built from, in routing order.
FAMILIES = (
    Family("diagnosis", "DIAG", "count"),
    Family("medication", "DRUG", "count"),
    Family("lab", "LAB", "mean"),
)


def family_of(code: Column, families=FAMILIES) -> Column:
    """Name of the family whose prefix the upper-cased code starts with, else null."""
    upper = F.upper(code)
    expr = None
    for fam in families:
        hit = upper.startswith(fam.prefix)
        expr = F.when(hit, F.lit(fam.name)) if expr is None else expr.when(hit, F.lit(fam.name))
    return expr


def route(events: DataFrame, family: str, families=FAMILIES) -> DataFrame:
    """Typed events of one family: subject_id, event_date, code (+ value for a mean family)."""
    fam = next(f for f in families if f.name == family)
    kept = events.where(F.upper(F.col("code")).startswith(fam.prefix))
    if fam.aggregate == "mean":
        return kept.select("subject_id", "event_date", "code", "value")
    return kept.select("subject_id", "event_date", "code")


def unrouted_summary(events: DataFrame, families=FAMILIES) -> DataFrame:
    """Events of no family, per exact code: rows and distinct subjects."""
    return (
        events.where(family_of(F.col("code"), families).isNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("event_rows"), F.countDistinct("subject_id").alias("subjects"))
    )


def positive_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcome rows with label 1.0: subject_id, outcome_date (repeats kept)."""
    return outcomes.where(F.col("label") == 1.0).select("subject_id", "outcome_date")


def event_subjects(events: DataFrame) -> DataFrame:
    """Distinct subjects with at least one valid event."""
    return events.select("subject_id").distinct()


def outcome_free_subjects(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Subjects with events but no outcome row of any label, labelled 0.0 with a null date."""
    # Both sides are deduplicated first (partial aggregation), so a subject with very many
    # event or outcome rows contributes one row to the anti join.
    return (
        event_subjects(events)
        .join(outcomes.select("subject_id").distinct(), "subject_id", "left_anti")
        .select("subject_id", F.lit(0.0).alias("label"), F.lit(None).cast("date").alias("outcome_date"))
    )


def cohort(events: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every outcome row (repeats kept) plus one label-0 row per outcome-free subject."""
    return outcomes.select(*["subject_id", "label", "outcome_date"]).unionByName(
        outcome_free_subjects(events, outcomes)
    )


def subject_labels(cohort_rows: DataFrame) -> DataFrame:
    """One label per cohort subject: the largest of its rows (1.0 if any outcome row is 1.0)."""
    return cohort_rows.groupBy("subject_id").agg(F.max("label").alias("label"))


def last_event_date(events: DataFrame) -> DataFrame:
    """Latest event day per subject over all its valid events, routed or not."""
    return events.groupBy("subject_id").agg(F.max("event_date").alias("last_event_date"))


def subject_activity(events: DataFrame) -> DataFrame:
    """Per subject: last event day and row count, in one partial aggregation.

    The row count sizes the salting of the feature join for subjects with very many events.
    """
    return events.groupBy("subject_id").agg(
        F.max("event_date").alias("last_event_date"),
        F.count(F.lit(1)).alias("event_rows"),
    )


def first_positive_dates(outcomes: DataFrame) -> DataFrame:
    """Earliest label-1 outcome day per subject (one row per subject, so joins cannot fan out)."""
    return positive_outcomes(outcomes).groupBy("subject_id").agg(F.min("outcome_date").alias("first_positive"))


def index_dates_from(activity: DataFrame, outcomes: DataFrame, gap_days: int = 0) -> DataFrame:
    """Index date for each subject of ``activity`` (a frame with subject_id, last_event_date).

    A subject with a positive outcome is indexed at its earliest positive outcome day minus
    ``gap_days``; any other subject at its last event day. Extra columns of ``activity`` are kept.
    """
    pos = first_positive_dates(outcomes)
    index_date = F.coalesce(F.date_sub(F.col("first_positive"), gap_days), F.col("last_event_date"))
    keep = [c for c in activity.columns if c not in ("subject_id", "last_event_date")]
    return activity.join(pos, "subject_id", "left").select("subject_id", index_date.alias("index_date"), *keep)


def index_dates(events: DataFrame, outcomes: DataFrame, gap_days: int = 0) -> DataFrame:
    """One index date per subject with events (see ``index_dates_from``)."""
    return index_dates_from(last_event_date(events), outcomes, gap_days)
