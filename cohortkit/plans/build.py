"""Stage one: raw event log and outcome file to one labelled sparse vector per subject.

The job writes its intermediate tables under one output folder. Each written table cuts the
lineage (a lost executor recomputes from the last table, not from the raw scan) and is read by
several later steps, so nothing is computed twice:

``typed_events``, ``typed_outcomes``  typed rows, partitioned by status (valid or a reject reason)
``index``                            one row per subject: index date and event row count
``features``                         long-form window features with their family
``vocabulary``                       feature name to vector position
``vectors``                          subject_id, label, size, indices, values
``features_libsvm``                  the vectors as LibSVM text (unless another folder is given)

Plan shape: one scan of each raw table; a partial aggregation per subject for the index dates;
one (salted) shuffle join of the routed events with the index rows; one partial aggregation per
(subject, code); the distinct codes sorted and numbered in ranges; one aggregation per subject to
assemble the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import cohort as co
from cohortkit.operators import features as fe
from cohortkit.operators import typing as ty
from cohortkit.operators import vectors as ve
from cohortkit.operators.skew import SHUFFLE_TASKS, tasks_for
from cohortkit.sources.libsvm import write_libsvm
from cohortkit.workspace import setting


@dataclass
class BuiltFeatures:
    """Handles to the tables one feature build wrote."""

    out_dir: str
    libsvm_dir: str
    events: DataFrame
    outcomes: DataFrame
    index: DataFrame
    features: DataFrame
    vocabulary: DataFrame
    vocabulary_rows: int
    vectors: DataFrame
    quarantine_events: DataFrame
    quarantine_outcomes: DataFrame
    stage_counts: DataFrame

    def cohort(self) -> DataFrame:
        return co.cohort(self.events, self.outcomes)


def type_inputs(spark: SparkSession, raw_events: DataFrame, raw_outcomes: DataFrame, out_dir: str):
    """Type both raw tables once, writing valid and rejected rows; return their readers."""
    ev_status = ty.write_typed(ty.event_status(raw_events), f"{out_dir}/typed_events")
    oc_status = ty.write_typed(ty.outcome_status(raw_outcomes), f"{out_dir}/typed_outcomes")
    return ev_status, oc_status


def build_features(
    spark: SparkSession,
    raw_events: DataFrame,
    raw_outcomes: DataFrame,
    out_dir: str,
    libsvm_dir: str | None = None,
    window_days: int = 2000,
    gap_days: int = 0,
    families=co.FAMILIES,
) -> BuiltFeatures:
    """Run stage one and return handles to everything it wrote (see the module docstring)."""
    ev_status, oc_status = type_inputs(spark, raw_events, raw_outcomes, out_dir)
    events = ty.events_from_status(ev_status)
    outcomes = ty.outcomes_from_status(oc_status)

    index = co.index_dates_from(co.subject_activity(events), outcomes, gap_days)
    index.write.mode("overwrite").parquet(f"{out_dir}/index")
    index = spark.read.parquet(f"{out_dir}/index")

    hot = fe.hot_subjects(index)
    feats = fe.window_features(events, index, hot, window_days, families)
    with setting(spark, SHUFFLE_TASKS, tasks_for(index)):
        feats.write.mode("overwrite").parquet(f"{out_dir}/features")
    feats = spark.read.parquet(f"{out_dir}/features")

    ve.feature_vocabulary(feats).write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    vocabulary = spark.read.parquet(f"{out_dir}/vocabulary")
    vocabulary_rows = vocabulary.count()

    labels = co.subject_labels(co.cohort(events, outcomes))
    encoded = ve.encode_features(feats, vocabulary)
    ve.sparse_vectors(encoded, labels, vocabulary_rows).write.mode("overwrite").parquet(f"{out_dir}/vectors")
    vectors = spark.read.parquet(f"{out_dir}/vectors")

    libsvm_dir = libsvm_dir or f"{out_dir}/features_libsvm"
    write_libsvm(vectors, libsvm_dir)

    counts = stage_counts(events, outcomes, index, feats, vocabulary, vectors, families)
    counts.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/stage_counts")

    return BuiltFeatures(
        out_dir=out_dir,
        libsvm_dir=libsvm_dir,
        events=events,
        outcomes=outcomes,
        index=index,
        features=feats,
        vocabulary=vocabulary,
        vocabulary_rows=vocabulary_rows,
        vectors=vectors,
        quarantine_events=ty.rejected_events(ev_status),
        quarantine_outcomes=ty.rejected_outcomes(oc_status),
        stage_counts=spark.read.parquet(f"{out_dir}/stage_counts"),
    )


def stage_counts(events: DataFrame, outcomes: DataFrame, index: DataFrame, features: DataFrame,
                 vocabulary: DataFrame, vectors: DataFrame, families=co.FAMILIES) -> DataFrame:
    """Row counts of each step, as (stage, row_count) rows.

    Stages: routed event rows per family, outcome rows, cohort rows, index dates, features per
    family, vocabulary and vectors. Each input is scanned once; the per-family counts are
    conditional counts inside one aggregation, and the one-row results are stacked.
    """
    fam = co.family_of(F.col("code"), families)
    event_counts = events.agg(*[
        F.count_if(fam == f.name).alias(f"{f.name}_rows") for f in families
    ])
    feature_counts = features.agg(*[
        F.count_if(F.col("family") == f.name).alias(f"{f.name}_features") for f in families
    ])

    def total(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(stage))

    wide = event_counts
    for part in [
        total("outcome_rows", outcomes),
        total("cohort_rows", co.cohort(events, outcomes)),
        total("index_dates", index),
        feature_counts,
        total("vocabulary", vocabulary),
        total("vectors", vectors),
    ]:
        wide = wide.crossJoin(part)
    stages = wide.columns
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in stages)
    return wide.selectExpr(f"stack({len(stages)}, {pairs}) AS (stage, row_count)")
