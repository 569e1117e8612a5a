"""Observation-window features: per subject and code, a count or a mean of in-window events.

An event is in the window when it lies 1 to ``window_days`` calendar days before its subject's
index date (the index day itself is out, day ``window_days`` is in).

Scale notes. The events are joined to one index row per subject. A subject may hold a large
share of all events (a test record, an import artefact), and a plain shuffle join would put all
of them into one task. The join is therefore salted for such *hot* subjects: their events are
spread over several salt values by a hash of the row, and their index row is repeated once per
salt value. Hot subjects are found from the per-subject row counts that the index-date step
computes anyway. The final aggregation is by (subject, code) with map-side partial aggregation, so
the hot subject is spread over its codes there too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.cohort import FAMILIES, family_of
from cohortkit.operators.skew import hot_keys, salted_join

# Events per task a hot subject is split into; subjects above it get ceil(rows / this) salts.
ROWS_PER_SALT = 1_000_000


def routed_events(events: DataFrame, families=FAMILIES) -> DataFrame:
    """Events of any family: subject_id, family, code, event_date, value (null for count families)."""
    family = family_of(F.col("code"), families)
    mean_families = [f.name for f in families if f.aggregate == "mean"]
    return (
        events.select("subject_id", family.alias("family"), "code", "event_date", "value")
        .where(F.col("family").isNotNull())
        .withColumn("value", F.when(F.col("family").isin(mean_families), F.col("value")))
    )


def hot_subjects(activity: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Subjects with more than ``rows_per_salt`` events and their salt count."""
    return hot_keys(activity, "subject_id", "event_rows", rows_per_salt)


def in_window(index_col: str = "index_date", date_col: str = "event_date", window_days: int = 2000):
    """Predicate: the event lies 1 to ``window_days`` days before the index date."""
    return F.datediff(F.col(index_col), F.col(date_col)).between(1, window_days)


def join_index(routed: DataFrame, index: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Routed events joined to their subject's index date (subjects without one drop out).

    With a ``hot`` list (subject_id, salts), a hot subject's events are spread over ``salts``
    join keys by a hash of the row, and its index row is repeated once per salt value.
    """
    return salted_join(routed, index.select("subject_id", "index_date"), "subject_id", hot,
                       ["code", "event_date", "value"], hold_small=True)


def window_join(routed: DataFrame, index: DataFrame, hot: DataFrame | None, window_days: int = 2000) -> DataFrame:
    """Routed events joined to their subject's index date and kept when inside the window."""
    return join_index(routed, index, hot).where(in_window(window_days=window_days))


def observation_window(events: DataFrame, index: DataFrame, hot: DataFrame | None = None,
                       window_days: int = 2000, families=FAMILIES) -> DataFrame:
    """In-window events of every family: subject_id, family, code, event_date, value."""
    return window_join(routed_events(events, families), index, hot, window_days) \
        .select("subject_id", "family", "code", "event_date", "value")


def aggregate_window(window_rows: DataFrame, families=FAMILIES) -> DataFrame:
    """Long-form features from in-window rows: subject_id, family, feature, value.

    Count families give the number of rows as a double; mean families the average value. A code
    tells its family, so rows are moved and grouped without it.
    """
    sums = window_rows.groupBy("subject_id", "code").agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total"))
    return feature_values(sums.withColumn("family", family_of(F.col("code"), families)), families)


def feature_values(sums: DataFrame, families=FAMILIES) -> DataFrame:
    """Features from the number of rows and the total of their values per subject, family and code."""
    value = None
    for fam in families:
        v = F.col("rows").cast("double") if fam.aggregate == "count" else F.col("total") / F.col("rows")
        hit = F.col("family") == fam.name
        value = F.when(hit, v) if value is None else value.when(hit, v)
    return sums.select("subject_id", "family", F.col("code").alias("feature"), value.alias("value"))


def window_features(events: DataFrame, index: DataFrame, hot: DataFrame | None = None,
                    window_days: int = 2000, families=FAMILIES) -> DataFrame:
    """All window features in long form, with their family: subject_id, family, feature, value."""
    rows = window_join(routed_events(events, families), index, hot, window_days)
    return aggregate_window(rows, families)


def family_features(features: DataFrame, family: str) -> DataFrame:
    """The long-form features of one family: subject_id, feature, value."""
    return features.where(F.col("family") == family).select("subject_id", "feature", "value")
