"""Small hand-checked cases: day and number typing, view names, ROC points and areas, scaling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortkit.functions.parsing import parse_day, parse_value, outcome_label, view_name
from cohortkit.operators import features as fe
from cohortkit.operators import follow_up as fu
from cohortkit.operators import metrics as me
from cohortkit.operators import scaling as sc
from cohortkit.sources.csv import default_view_name


def test_day_typing(spark):
    cases = {
        "2020-01-05": dt.date(2020, 1, 5), "2020-1-5": dt.date(2020, 1, 5),
        "2020-01-05 10:11:12": dt.date(2020, 1, 5), "2020-01-05T10:11": dt.date(2020, 1, 5),
        "2016-02-29": dt.date(2016, 2, 29),
        "2015-02-29": None, "2020-02-30": None, "2020-13-01": None, "junk": None, "31/12/2015": None,
        "": None, "N/A": None, "2020-01-05x": None, "12020-01-05": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.d for r in df.select("t", parse_day(F.col("t")).alias("d")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_value_typing(spark):
    cases = {" 1 ": 1.0, "\t2.5\n": 2.5, "": 0.0, "   ": 0.0, "1e3": 1000.0, "-0.5": -0.5, ".5": 0.5,
             "<0.5": None, "pending": None, "1,2": None, "NaN": None, "Infinity": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r.v: r.x for r in df.select("v", parse_value(F.col("v")).alias("x")).collect()}
    assert got.pop(None) == 0.0
    assert got == cases


def test_label_typing(spark):
    texts = ["1", "0", "1.0", "true", "Y", " 1", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "l string")
    got = [r.x for r in df.select(outcome_label(F.col("l")).alias("x")).collect()]
    assert got == [1.0] + [0.0] * 7


@pytest.mark.parametrize("path,name", [
    ("/d/events.csv", "events"), ("/d/events", "events"), ("/d/my-file.csv", "file"),
    ("/d/lab-results.csv", "results"), ("/d/a.csv.gz", "gz"), ("/d/A.CSV", "CSV"),
    ("/d/events_v2.csv", "events_v2"), ("/d/dir/", "/d/dir/"),
])
def test_view_names(spark, path, name):
    assert default_view_name(path) == name
    df = spark.createDataFrame([(path,)], "p string")
    assert df.select(view_name(F.col("p"))).first()[0] == name


SCORES = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.4, 1.0), (0.3, 0.0), (0.1, 0.0)]


def _scores(spark, rows, model="M"):
    return spark.createDataFrame([(model, s, lab) for s, lab in rows], "model string, score double, label double")


@pytest.mark.parametrize("rows,points,auc", [
    (SCORES, [(0, 0), (0, 1 / 3), (1 / 3, 2 / 3), (1 / 3, 1), (2 / 3, 1), (1, 1), (1, 1)], 5 / 6),
    ([(1.0 if s > 0.5 else 0.0, lab) for s, lab in SCORES], [(0, 0), (1 / 3, 2 / 3), (1, 1), (1, 1)], 2 / 3),
    ([r for r in SCORES if r[1] == 1.0], [(0, 0), (0, 1 / 3), (0, 2 / 3), (0, 1), (1, 1)], 1.0),
    ([r for r in SCORES if r[1] == 0.0], [(0, 0), (1 / 3, 0), (2 / 3, 0), (1, 0), (1, 1)], 0.0),
])
def test_roc_points_and_area(spark, rows, points, auc):
    df = _scores(spark, rows)
    got = [c for r in me.roc_points(df, ranges=3).orderBy("point").collect() for c in (r.fpr, r.tpr)]
    assert got == pytest.approx([float(c) for p in points for c in p])
    assert me.roc_auc(df, ranges=3).first().auc == pytest.approx(auc)
    assert me.binned_roc_auc(df, bins=1000).first().auc == pytest.approx(auc, abs=0.01)


def test_area_is_invariant_to_increasing_score_maps(spark):
    df = _scores(spark, SCORES)
    mapped = df.withColumn("score", F.exp(F.col("score") * 3) - 7)
    assert me.roc_auc(mapped).first().auc == pytest.approx(me.roc_auc(df).first().auc)


def test_range_count_does_not_change_the_curve(spark):
    rows = [(round((i * 37 % 101) / 101, 2), float(i % 3 == 0)) for i in range(400)]
    df = _scores(spark, rows)
    a = [tuple(r) for r in me.roc_points(df, ranges=1).orderBy("point").collect()]
    b = [tuple(r) for r in me.roc_points(df, ranges=50).orderBy("point").collect()]
    assert a == b


def test_captions_round_half_up(spark):
    df = spark.createDataFrame([("LR", 0.7425), ("SVM", 0.5), ("DT", 0.66666)], "model string, auc double")
    got = {r.model: r.caption for r in me.auc_captions(df).collect()}
    assert got == {"LR": "LR: 0.743", "SVM": "SVM: 0.500", "DT": "DT: 0.667"}


def test_scaler(spark):
    dense = [[1.0, 5.0, 0.0], [3.0, 5.0, 2.0], [5.0, 5.0, 0.0]]
    rows = [(i, [j for j, v in enumerate(r) if v != 0], [v for v in r if v != 0]) for i, r in enumerate(dense)]
    df = spark.createDataFrame(rows, "id int, indices array<int>, values array<double>")
    scaled = {r.id: dict(zip(r.indices, r.values)) for r in sc.scale_by_std(df, sc.feature_stats(df)).collect()}
    assert scaled[0] == pytest.approx({0: 0.5})
    assert scaled[1] == pytest.approx({0: 1.5, 2: 1.7320508})
    assert scaled[2] == pytest.approx({0: 2.5})


@pytest.mark.parametrize("line", ["1.0 3:x", "yes 1:2.0", "0.0 0:1.0", "1.0 2"])
def test_malformed_libsvm_line_fails_the_job(spark, line):
    from cohortkit.sources.libsvm import parse_libsvm

    df = spark.createDataFrame([("f", 1, line)], "file_path string, line_no bigint, line string")
    with pytest.raises(Exception, match="malformed LibSVM"):
        parse_libsvm(df).collect()


def test_libsvm_parse_skips_blank_lines_and_zeros(spark):
    from cohortkit.sources.libsvm import parse_libsvm

    rows = [("f", 1, " 1.0 2:0.5 5:0 7:1e-3 "), ("f", 2, "   "), ("f", 3, "0.0")]
    got = {r.line_no: (r.label, r.num_features, r.indices, r.values) for r in parse_libsvm(
        spark.createDataFrame(rows, "file_path string, line_no bigint, line string")).collect()}
    assert got == {1: (1.0, 7, [1, 6], [0.5, 0.001]), 3: (0.0, 7, [], [])}


def test_monthly_landmarks_are_never_grouped(spark):
    """Rows repeated for each month would fill a task's memory if they were grouped."""
    day = dt.date(2012, 1, 5)
    events = spark.createDataFrame([("a", "DIAG1", "x", day, 1.0), ("a", "LAB1", "x", day, 3.0), ("a", "LAB1", "x", dt.date(2012, 2, 9), 5.0)],
                                   "subject_id string, code string, description string, event_date date, value double")
    subjects = spark.createDataFrame([("a", dt.date(2012, 4, 10), True)], "subject_id string, index_date date, died boolean")
    panel = fu.monthly_panel(events, subjects, window_days=60)
    got = {(r.landmark_date.month, r.feature): (r.label, r.value) for r in panel.collect()}
    assert got == {(2, "DIAG1"): (0.0, 1.0), (3, "DIAG1"): (0.0, 1.0), (2, "LAB1"): (0.0, 3.0), (3, "LAB1"): (0.0, 4.0), (4, "LAB1"): (1.0, 5.0)}
    above = panel._jdf.queryExecution().optimizedPlan().toString().split("Generate explode(sequence")[0]
    assert "Aggregate" not in above


def test_events_are_not_sorted_to_find_their_index_date(spark):
    events = spark.createDataFrame([("a", "DIAG1", dt.date(2020, 1, 1), 0.0), ("a", "diag1", dt.date(2020, 1, 2), 0.0), ("a", "LAB1", dt.date(2020, 1, 1), 3.0)],
                                   "subject_id string, code string, event_date date, value double")
    index = spark.createDataFrame([("a", dt.date(2020, 1, 3), 3)], "subject_id string, index_date date, event_rows long")
    for hot in (None, fe.hot_subjects(index), fe.hot_subjects(index, 1)):
        found = fe.window_features(events, index, hot)
        assert sorted(map(tuple, found.collect())) == [("a", "diagnosis", "DIAG1", 1.0), ("a", "diagnosis", "diag1", 1.0), ("a", "lab", "LAB1", 3.0)]
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
