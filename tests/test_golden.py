"""A five-subject study worked out by hand, covering the window edges, case-sensitive codes,
blank lab values, label texts other than '1' and subjects without vectors.

All ids, codes and descriptions are made up for the test.
"""

import datetime as dt

import pytest

from cohortkit.operators import cohort as co
from cohortkit.operators import features as fe
from cohortkit.operators import typing as ty
from cohortkit.operators import vectors as ve
from cohortkit.plans import build as bd
from cohortkit.sources.libsvm import libsvm_text, parse_libsvm

EVENTS = [
    ("A", "DIAG10", "day 2000 is in", "2014-07-11", "1"),
    ("A", "DIAG10", "day 2001 is out", "2014-07-10", "1"),
    ("A", "DIAG2", "duplicate", "2019-06-01", "1"),
    ("A", "DIAG2", "duplicate", "2019-06-01", "1"),
    ("A", "DRUG1", "last 30 days, value ignored", "2019-12-20", "5"),
    ("A", "LAB1", "on the index date", "2020-01-01", "99"),
    ("A", "LAB1", "after the index date", "2020-02-01", "99"),
    ("B", "LAB1", None, "2019-01-01", "2"),
    ("B", "LAB1", "plain", "2019-02-01", "4"),
    ("B", "LAB1", "blank counts as zero", "2019-03-01", None),
    ("B", "diag2", "lower case", "2019-03-01", "1"),
    ("B", "PROC1", "unrouted but sets the index date", "2019-04-01", "1"),
    ("C", "DIAG99", "only event", "2018-05-05", "1"),
    ("D", "LAB2", "explicit zero", "2018-01-01", "0"),
    ("D", "DRUG1", "plain", "2018-01-15", "1"),
    ("D", "DRUG1", "last day is dropped", "2018-06-01", "1"),
]
OUTCOMES = [("A", "2020-01-01", "1"), ("D", "2017-01-01", "0"), ("E", "2019-09-09", "1")]

ARRIVAL = dt.datetime(2021, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    ev = spark.createDataFrame(
        [e + (ARRIVAL,) for e in EVENTS],
        "patient_id string, event_id string, event_description string, timestamp string, value string, "
        "ingested_at timestamp",
    )
    oc = spark.createDataFrame([o + (ARRIVAL,) for o in OUTCOMES],
                               "patient_id string, timestamp string, label string, ingested_at timestamp")
    return ev, oc


def _features(events, outcomes, gap_days=0):
    index = co.index_dates_from(co.subject_activity(events), outcomes, gap_days)
    return fe.window_features(events, index, fe.hot_subjects(index))


def test_cohort_and_index_dates(tables):
    ev, oc = (ty.type_events(tables[0]), ty.type_outcomes(tables[1]))
    cohort = {(r.subject_id, r.label, r.outcome_date) for r in co.cohort(ev, oc).collect()}
    assert cohort == {
        ("A", 1.0, dt.date(2020, 1, 1)), ("D", 0.0, dt.date(2017, 1, 1)), ("E", 1.0, dt.date(2019, 9, 9)),
        ("B", 0.0, None), ("C", 0.0, None),
    }
    index = {r.subject_id: r.index_date for r in co.index_dates(ev, oc).collect()}
    assert index == {"A": dt.date(2020, 1, 1), "B": dt.date(2019, 4, 1), "C": dt.date(2018, 5, 5),
                     "D": dt.date(2018, 6, 1)}


def test_window_features(tables):
    ev, oc = (ty.type_events(tables[0]), ty.type_outcomes(tables[1]))
    got = {(r.subject_id, r.feature): r.value for r in _features(ev, oc).collect()}
    assert got == {
        ("A", "DIAG10"): 1.0, ("A", "DIAG2"): 2.0, ("A", "DRUG1"): 1.0,
        ("B", "LAB1"): 2.0, ("B", "diag2"): 1.0,
        ("D", "DRUG1"): 1.0, ("D", "LAB2"): 0.0,
    }


def test_gap_days_move_both_window_ends(tables):
    ev, oc = (ty.type_events(tables[0]), ty.type_outcomes(tables[1]))
    got = {(r.subject_id, r.feature): r.value for r in _features(ev, oc, gap_days=30).collect()}
    assert {k: v for k, v in got.items() if k[0] == "A"} == {("A", "DIAG10"): 2.0, ("A", "DIAG2"): 2.0}
    assert {k: v for k, v in got.items() if k[0] != "A"} == {
        ("B", "LAB1"): 2.0, ("B", "diag2"): 1.0, ("D", "DRUG1"): 1.0, ("D", "LAB2"): 0.0}


def test_vocabulary_vectors_libsvm_and_stage_counts(spark, tables, tmp_path):
    built = bd.build_features(spark, tables[0], tables[1], str(tmp_path / "build"))
    vocab = {r.feature: r.feature_index for r in built.vocabulary.collect()}
    assert vocab == {"DIAG10": 0, "DIAG2": 1, "DRUG1": 2, "LAB1": 3, "LAB2": 4, "diag2": 5}
    lines = sorted(r.line for r in libsvm_text(built.vectors).collect())
    assert lines == sorted(["1.0 1:1.0 2:2.0 3:1.0", "0.0 4:2.0 6:1.0", "0.0 3:1.0 5:0.0"])
    written = sorted(r.value for r in spark.read.text(built.libsvm_dir).collect())
    assert written == lines
    counts = {r.stage: r.row_count for r in bd.stage_counts(
        built.events, built.outcomes, built.index, built.features, built.vocabulary, built.vectors).collect()}
    assert counts == {
        "diagnosis_rows": 6, "medication_rows": 3, "lab_rows": 6, "outcome_rows": 3, "cohort_rows": 5,
        "index_dates": 4, "diagnosis_features": 3, "medication_features": 2, "lab_features": 2,
        "vocabulary": 6, "vectors": 3,
    }


def test_libsvm_round_trip_drops_explicit_zeros(spark, tables, tmp_path):
    built = bd.build_features(spark, tables[0], tables[1], str(tmp_path / "build"))
    lines = libsvm_text(built.vectors).selectExpr("'f' AS file_path", "monotonically_increasing_id() AS line_no", "line")
    back = {(r.label, tuple(r.indices), tuple(r.values)) for r in parse_libsvm(lines).collect()}
    assert back == {(1.0, (0, 1, 2), (1.0, 2.0, 1.0)), (0.0, (3, 5), (2.0, 1.0)), (0.0, (2,), (1.0,))}
    assert {r.num_features for r in parse_libsvm(lines).collect()} == {6}


def test_vector_column_round_trip(spark):
    df = spark.createDataFrame([(4, [0, 3], [1.5, 0.0])], "size int, indices array<int>, values array<double>")
    v = ve.with_ml_vectors(df, 4, "test_vectors").first().features
    assert v.size == 4 and list(v.indices) == [0, 3] and list(v.values) == [1.5, 0.0]
