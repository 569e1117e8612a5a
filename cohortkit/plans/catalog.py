"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as Parquet (``patient_events``, ``mortality_events``,
``landing_lines``, ``libsvm_lines``, ``holdout_scores``). Jobs that only read are lazy plans;
jobs whose purpose is to write (typing with quarantine, the feature build, LibSVM output)
write under a fresh folder inside the shared folder (see ``cohortkit.workspace``) and return
what they wrote, read back.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.parsing import seeded_bucket
from cohortkit.operators import calibration as cal
from cohortkit.operators import cohort as co
from cohortkit.operators import features as fe
from cohortkit.operators import follow_up as fu
from cohortkit.operators import reports as rp
from cohortkit.operators import typing as ty
from cohortkit.operators import vectors as ve
from cohortkit.operators.skew import SHUFFLE_TASKS, tasks_for
from cohortkit.plans import backtest as bt
from cohortkit.plans import build as bd
from cohortkit.sources import tables as tb
from cohortkit.sources.libsvm import write_libsvm
from cohortkit.operators import metrics as me
from cohortkit.operators import models as mo
from cohortkit.operators import scaling as sc
from cohortkit.plans import evaluate as ev
from cohortkit.plans import risk_model as rm
from cohortkit.plans import tuning as tu
from cohortkit.sources.libsvm import parse_libsvm, parse_lines
from cohortkit.sources import csv as cv
from cohortkit.sources import landing as ld
from cohortkit.streaming import jobs as sj
from cohortkit.workspace import run_dir, setting, stored

WINDOW_DAYS = 2000
GAP_DAYS = 30
#: Rows that arrived before this moment train the stored risk model.
KNOWN_BEFORE = datetime(2017, 1, 1, tzinfo=UTC)


class Study:
    """Lazy typed inputs of one data folder and the steps derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str, window_days: int = WINDOW_DAYS,
                 known_before: datetime | None = None):
        self.spark = spark
        self.window_days = window_days
        arrived = F.lit(True) if known_before is None else F.col("ingested_at") < F.lit(known_before)
        self.raw_events = tb.raw_events(spark, data_dir).where(arrived)
        self.raw_outcomes = tb.raw_outcomes(spark, data_dir).where(arrived)
        self.events = ty.type_events(self.raw_events)
        self.outcomes = ty.type_outcomes(self.raw_outcomes)
        self._index: dict[int, DataFrame] = {}

    def index(self, gap_days: int = 0) -> DataFrame:
        """subject_id, index_date, event_rows; computed once per job (one row per subject),
        because both the hot-subject list and the window join read it."""
        if gap_days not in self._index:
            self._index[gap_days] = co.index_dates_from(
                co.subject_activity(self.events), self.outcomes, gap_days).persist(StorageLevel.MEMORY_AND_DISK)
        return self._index[gap_days]

    def features(self, gap_days: int = 0) -> DataFrame:
        """subject_id, family, feature, value."""
        index = self.index(gap_days)
        return fe.window_features(self.events, index, fe.hot_subjects(index), self.window_days)

    def cohort(self) -> DataFrame:
        return co.cohort(self.events, self.outcomes)

    @cached_property
    def stored_features(self) -> DataFrame:
        """The features written once, for jobs that need them in several steps."""
        with setting(self.spark, SHUFFLE_TASKS, tasks_for(self.index())):
            return stored(self.features(), "study_features")

    @cached_property
    def vocabulary(self) -> DataFrame:
        return ve.feature_vocabulary(self.stored_features)

    def labels(self) -> DataFrame:
        """One label per subject with features."""
        return ve.attach_labels(self.features(), co.subject_labels(self.cohort()))

    def encoded(self) -> DataFrame:
        return ve.encode_features(self.stored_features, self.vocabulary)

    def vectors(self) -> DataFrame:
        return ve.sparse_vectors(self.encoded(), co.subject_labels(self.cohort()), self.vocabulary.count())


# --- typing -------------------------------------------------------------------------------

def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the event log: valid rows to a typed table, rejected rows with a reason to a
    quarantine partition of the same table; returns the typed rows."""
    out = run_dir(spark, "load_events")
    return ty.events_from_status(ty.write_typed(ty.event_status(tb.raw_events(spark, data_dir)), out))


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the outcome file, quarantining rows without a usable id or date."""
    out = run_dir(spark, "load_outcomes")
    return ty.outcomes_from_status(ty.write_typed(ty.outcome_status(tb.raw_outcomes(spark, data_dir)), out))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows of both raw tables per (source, reason)."""
    return ty.quarantine_counts(tb.raw_events(spark, data_dir), tb.raw_outcomes(spark, data_dir))


# --- routing, cohort, index dates ----------------------------------------------------------

def diagnosis_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.route(Study(spark, data_dir).events, "diagnosis")


def medication_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.route(Study(spark, data_dir).events, "medication")


def lab_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.route(Study(spark, data_dir).events, "lab")


def unrouted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.unrouted_summary(Study(spark, data_dir).events)


def positive_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.positive_outcomes(Study(spark, data_dir).outcomes)


def outcome_free_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return co.outcome_free_subjects(s.events, s.outcomes)


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).cohort()


def last_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return co.last_event_date(Study(spark, data_dir).events)


def index_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).index(0).select("subject_id", "index_date")


def gap_index_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).index(GAP_DAYS).select("subject_id", "index_date")


# --- window features ----------------------------------------------------------------------

def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    index = s.index()
    return fe.observation_window(s.events, index, fe.hot_subjects(index), s.window_days)


def diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.family_features(Study(spark, data_dir).features(), "diagnosis")


def medication_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.family_features(Study(spark, data_dir).features(), "medication")


def lab_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.family_features(Study(spark, data_dir).features(), "lab")


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).features().select("subject_id", "feature", "value")


def gap_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).features(GAP_DAYS).select("subject_id", "feature", "value")


# --- vocabulary and vectors ----------------------------------------------------------------

def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).vocabulary


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).encoded()


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).labels()


def sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return Study(spark, data_dir).vectors()


def labeled_feature_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ve.vector_entries(Study(spark, data_dir).vectors())


def subject_split(spark: SparkSession, data_dir: str, seed: int = 11, train_below: int = 7000) -> DataFrame:
    """Hash split of the subjects with vectors: subject_id, label, bucket, is_train."""
    bucket = seeded_bucket(F.col("subject_id"), seed)
    return Study(spark, data_dir).vectors().select(
        "subject_id", "label", bucket.alias("bucket"), (bucket < train_below).alias("is_train")
    )


def write_libsvm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vectors as LibSVM text into a fresh feature folder; return the lines."""
    return write_libsvm(Study(spark, data_dir).vectors(), run_dir(spark, "features_libsvm"))


# --- stage one as a job ---------------------------------------------------------------------

def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one with all its outputs written; returns the vectors."""
    built = bd.build_features(spark, tb.raw_events(spark, data_dir), tb.raw_outcomes(spark, data_dir),
                              run_dir(spark, "build_features"))
    return built.vectors


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each step of stage one, as the build reports them."""
    return bd.build_features(spark, tb.raw_events(spark, data_dir), tb.raw_outcomes(spark, data_dir),
                             run_dir(spark, "build_features")).stage_counts


# --- reports ------------------------------------------------------------------------------

def subjects_without_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return rp.subjects_without_vectors(s.cohort(), s.events, s.features())


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.label_conflicts(Study(spark, data_dir).outcomes)


def window_edge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    index = s.index()
    return rp.window_edge_counts(s.events, index, fe.hot_subjects(index), s.window_days)


def code_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.code_case_variants(Study(spark, data_dir).events)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.duplicate_events(tb.raw_events(spark, data_dir))


def feature_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return rp.feature_prevalence(s.stored_features, co.subject_labels(s.cohort()), s.vocabulary)


def subject_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return rp.subject_timelines(s.events, s.index(), co.subject_labels(s.cohort()))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.late_arrivals(ty.type_events(tb.raw_events(spark, data_dir), with_arrival=True))


def cohort_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Study(spark, data_dir)
    return rp.cohort_balance(s.cohort(), s.events, s.features())


def lab_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.lab_code_profile(ty.event_status(tb.raw_events(spark, data_dir)))


# --- stored vectors and learning ------------------------------------------------------------


LINE_KEYS = ["file_path", "line_no"]


def read_libsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored LibSVM lines parsed into sparse vectors of one inferred width."""
    return parse_libsvm(tb.libsvm_lines(spark, data_dir))


def libsvm_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.feature_stats(parse_lines(tb.libsvm_lines(spark, data_dir))).where(F.col("nonzero_rows") > 0)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = parse_lines(tb.libsvm_lines(spark, data_dir)).drop("line_width")
    return sc.scale_by_std(vectors, sc.feature_stats(vectors))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.hash_split(parse_lines(tb.libsvm_lines(spark, data_dir)), sc.line_key()).select(*LINE_KEYS, "bucket", "is_train")


def prepared_lines(lines: DataFrame, scale_on: str = "all") -> ev.Prepared:
    """Stored LibSVM lines, parsed once and made ready for the models."""
    vectors = stored(parse_lines(lines), "libsvm_vectors")
    width = vectors.agg(F.max("line_width")).first()[0] or 0
    return ev.prepare(vectors, LINE_KEYS, sc.line_key(), width, scale_on)


def _prepared(spark: SparkSession, data_dir: str, scale_on: str = "all") -> ev.Prepared:
    return prepared_lines(tb.libsvm_lines(spark, data_dir), scale_on)


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    model = mo.fit("SVM", prep.train(), prep.width)
    return mo.weights_frame(spark, model.coefficients.toArray())


def svm_sgd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    weights, steps = mo.svm_sgd(prep.train(), prep.width)
    return mo.weights_frame(spark, weights, {"steps": steps})


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    model = mo.fit("LR", prep.train())
    return mo.weights_frame(spark, model.coefficients.toArray())


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prepared(spark, data_dir)
    return mo.tree_summary(spark, mo.fit("DT", prep.train()))


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, _ = ev.score_models(_prepared(spark, data_dir))
    return scores


def evaluate_model(spark: SparkSession, data_dir: str, model: str = "LR") -> DataFrame:
    """Stage two for one model; ROC points are written next to the run's other outputs."""
    mo.check_model(model)
    prep = _prepared(spark, data_dir)
    return ev.evaluate(prep, [model], run_dir(spark, "roc"), captions=False)


def evaluate_model_train_scaler(spark: SparkSession, data_dir: str, model: str = "LR") -> DataFrame:
    mo.check_model(model)
    prep = _prepared(spark, data_dir, scale_on="train")
    return ev.evaluate(prep, [model], run_dir(spark, "roc"), captions=False)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.evaluate(_prepared(spark, data_dir), mo.MODELS, run_dir(spark, "roc"))


def build_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three: build vectors from the raw tables, then compare the three models on them."""
    out = run_dir(spark, "build_and_evaluate")
    built = bd.build_features(spark, tb.raw_events(spark, data_dir), tb.raw_outcomes(spark, data_dir), out)
    prep = ev.prepare(built.vectors, ["subject_id"], F.col("subject_id"), built.vocabulary_rows)
    return ev.evaluate(prep, mo.MODELS, f"{out}/roc")


def tune_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean cross-validated area of each regularisation strength, and the chosen one's test area."""
    prep = _prepared(spark, data_dir)
    found = tu.tune_logistic(prep).summary
    prep.rows.unpersist()
    return found


def score_new_subjects(spark: SparkSession, data_dir: str, known_before: datetime = KNOWN_BEFORE) -> DataFrame:
    """Risks of the subjects that came after a day, from a model stored with what was known by then."""
    known, all_rows = Study(spark, data_dir, known_before=known_before), Study(spark, data_dir)
    model = rm.fit_risk_model(known.vectors(), known.vocabulary)
    new = all_rows.stored_features.join(known.events.select("subject_id").distinct(), "subject_id", "left_anti")
    return rm.score_subjects(new, model)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of all earlier years ranks the subjects of each year, by the year of their index date."""
    s = Study(spark, data_dir)
    years = s.index().select("subject_id", F.year("index_date").alias("index_year"))
    return bt.yearly_backtest(s.vectors().join(years, "subject_id"), s.vocabulary.count())


# --- stored hold-out scores -----------------------------------------------------------------

def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.roc_points(tb.holdout_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.roc_auc(tb.holdout_scores(spark, data_dir))


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.binned_roc_auc(tb.holdout_scores(spark, data_dir))


def auc_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    return me.auc_captions(me.roc_auc(tb.holdout_scores(spark, data_dir)))


# --- landing files --------------------------------------------------------------------------

def csv_view_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.view_names(tb.landing_lines(spark, data_dir))


def parse_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landing lines; rejected files and lines are written to a quarantine folder."""
    parsed = ld.parse_landing(tb.landing_lines(spark, data_dir))
    out = run_dir(spark, "landing_quarantine")
    parsed.rejected_files.write.mode("overwrite").parquet(f"{out}/files")
    parsed.rejected_lines.write.mode("overwrite").parquet(f"{out}/lines")
    return parsed.rows


# --- streaming --------------------------------------------------------------------------------

def stream_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.stream_event_typing(spark, data_dir, run_dir(spark, "stream_load_events"))


def stream_outcome_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.stream_outcome_upsert(spark, data_dir, run_dir(spark, "stream_outcome_upsert"))


def stream_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.stream_feature_refresh(spark, data_dir, run_dir(spark, "stream_feature_refresh"))


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return sj.stream_landing_ingest(spark, data_dir, run_dir(spark, "stream_landing_ingest"))


# --- stages as one entry point ---------------------------------------------------------------

def _has_csv_input(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/events.csv")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def raw_inputs(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Raw event and outcome rows of an input folder: CSV files (``events.csv``,
    ``mortality_events.csv``) when present, else the Parquet tables."""
    if _has_csv_input(spark, input_dir):
        return cv.raw_event_csv(spark, input_dir), cv.raw_outcome_csv(spark, input_dir)
    return tb.raw_events(spark, input_dir), tb.raw_outcomes(spark, input_dir)


def feature_folder_lines(spark: SparkSession, feature_dir: str) -> DataFrame:
    """The lines of a feature folder's LibSVM part files: file_path, line_no, line.

    Text files carry no line numbers, so ``line_no`` is a hash of the line's text and ``file_path``
    is empty: the key doesn't depend on how the lines are divided into files, and
    identical lines fall on the same side of a split.
    """
    return spark.read.text(feature_dir).select(
        F.lit("").alias("file_path"),
        F.xxhash64("value").alias("line_no"),
        F.col("value").alias("line"),
    )


def run_stage(spark: SparkSession, input_dir: str, feature_dir: str | None = None, stage: int = 3) -> DataFrame:
    """Run stage 1 (build features into ``feature_dir``), 2 (evaluate the three models on the
    LibSVM files in ``feature_dir``) or 3 (both, the models keyed on subject ids)."""
    if stage not in (1, 2, 3):
        raise ValueError(f"unknown stage {stage!r}; expected 1, 2 or 3")
    out = run_dir(spark, f"stage{stage}")
    feature_dir = feature_dir or f"{out}/features_libsvm"
    if stage == 2:
        return ev.evaluate(prepared_lines(feature_folder_lines(spark, feature_dir)), mo.MODELS, f"{out}/roc")
    raw_ev, raw_oc = raw_inputs(spark, input_dir)
    built = bd.build_features(spark, raw_ev, raw_oc, out, libsvm_dir=feature_dir)
    if stage == 1:
        return built.vectors
    prep = ev.prepare(built.vectors, ["subject_id"], F.col("subject_id"), built.vocabulary_rows)
    return ev.evaluate(prep, mo.MODELS, f"{out}/roc")


def window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, features and vectors kept with 365-, 730- and 2000-day windows."""
    s = Study(spark, data_dir)
    index = s.index()
    return rp.window_sensitivity(s.events, index, fe.hot_subjects(index))


def label_flip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects whose label depends on reading only the exact text '1' as an outcome."""
    return rp.label_flip_audit(ty.outcome_status(tb.raw_outcomes(spark, data_dir)))


# --- change over time -------------------------------------------------------------------------

def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subjects with each feature in every event year, to show codes that appear or vanish."""
    window = observation_window(spark, data_dir)
    yearly = window.select("subject_id", F.col("code").alias("feature"), F.year("event_date").alias("event_year")).distinct()
    return rp.feature_drift(stored(yearly, "feature_years"))


def survival_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival curve after the first occurrence of each diagnosis code."""
    s = Study(spark, data_dir)
    return fu.survival_by_code(co.route(s.events, "diagnosis"), fu.with_deaths(s.index(), s.outcomes))


def monthly_risk_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of an early warning, written as a table: features at each month start, and
    whether the subject dies within the next 30 days."""
    s = Study(spark, data_dir)
    index = s.index()
    panel = fu.monthly_panel(s.events, fu.with_deaths(index, s.outcomes), fe.hot_subjects(index), s.window_days)
    return stored(panel, "monthly_risk_panel")


def auc_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model ranks the hold-out subjects better than another, for every two models."""
    return me.auc_significance(tb.holdout_scores(spark, data_dir))


def calibrated_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of death at each score of each model."""
    return cal.calibrate(tb.holdout_scores(spark, data_dir))


def readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's episodes of care, and whether it came back or died within 30 days of each."""
    s = Study(spark, data_dir)
    return fu.readmissions(s.events, fu.with_deaths(s.index(), s.outcomes))
