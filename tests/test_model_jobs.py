"""Results of the jobs that fit, choose, store and evaluate models, recomputed in plain Python."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators import calibration
from cohortkit.operators import metrics as me
from cohortkit.plans import catalog as c
from cohortkit.plans import backtest, risk_model, tuning
from cohortkit.sources import tables as tb
from cohortkit.workspace import run_dir


def plain_area(scores, labels):
    """Share of the pairs of both labels that are ranked right, ties half."""
    scores, is_one = np.array(scores), np.array(labels) == 1.0
    ones, zeros = scores[is_one][:, None], scores[~is_one][None, :]
    return float(((ones > zeros) + (ones == zeros) / 2).mean())


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return c._prepared(spark, sf001)


def dense(rows, width):
    x, y = np.zeros((len(rows), width)), np.array([row.label for row in rows])
    for i, row in enumerate(rows):
        x[i, row.indices] = row["values"]
    return x, y


def test_areas_and_sizes_of_evaluated_models(spark, sf001, prepared):
    scores = defaultdict(lambda: ([], []))
    for row in c.score_holdout(spark, sf001).collect():
        scores[row.model][0].append(row.score)
        scores[row.model][1].append(row.label)
    found = {row.model: row for row in c.compare_models(spark, sf001).collect()}
    split = [row.is_train for row in c.train_test_split(spark, sf001).collect()]
    assert found.keys() == scores.keys() == {"SVM", "LR", "DT"}
    for name, row in found.items():
        assert row.auc == pytest.approx(plain_area(*scores[name]), abs=1e-9)
        assert (row.train_rows, row.test_rows) == (sum(split), len(split) - sum(split))
        assert row.caption == f"{name}: {np.floor(row.auc * 1000 + 0.5) / 1000:.3f}"
    alone = c.evaluate_model(spark, sf001).first()
    assert (alone.model, alone.auc) == ("LR", pytest.approx(found["LR"].auc, abs=1e-9))


def test_tuning_without_vectors(spark):
    none = spark.createDataFrame([], "file_path string, line_no long, line string")
    found = tuning.tune_logistic(c.prepared_lines(none), strengths=(0.1, 1.0)).summary.collect()
    assert [tuple(row) for row in found] == [(0.1, None, False, None), (1.0, None, True, None)]


def test_stored_model_scores_subjects_it_has_not_seen(spark):
    # Made-up subjects: those with A have label 1.
    vectors = spark.createDataFrame([(float(i % 2), [0, 2] if i % 2 else [1, 2], [2.0 + i, 1.0]) for i in range(40)],
                                    "label double, indices array<int>, values array<double>")
    vocabulary = spark.createDataFrame([("A", 0), ("B", 1), ("same", 2)], "feature string, feature_index int")
    model = risk_model.fit_risk_model(vectors, vocabulary)
    by_name = {row.feature: row for row in model.collect()}
    assert by_name["A"].weight > 0 > by_name["B"].weight and (by_name["same"].std, by_name["same"].weight) == (0.0, 0.0)
    features = [("s1", "A", 3.0), ("s1", "same", 9.0), ("s1", "new", 5.0), ("s2", "new", 1.0), ("s3", "B", 2.0), ("s3", "A", 1.0)]
    got = {r.subject_id: r for r in risk_model.score_subjects(spark.createDataFrame(features, "subject_id string, feature string, value double"), model).collect()}
    assert (got["s1"].known_features, got["s1"].unknown_features, got["s2"].score, got["s2"].known_features) == (2, 1, 0.5, 0)
    for subject, row in got.items():
        margin = sum(v / by_name[f].std * by_name[f].weight for s, f, v in features if s == subject and f in ("A", "B"))
        assert row.score == pytest.approx(1 / (1 + np.exp(-margin)))
    empty = risk_model.fit_risk_model(vectors.where("false"), vocabulary.where("false"))
    assert {r.score for r in risk_model.score_subjects(spark.createDataFrame(features, "subject_id string, feature string, value double"), empty).collect()} == {0.5}


def test_new_subjects_are_those_without_known_events(spark, sf001):
    scored = {row.subject_id: row for row in c.score_new_subjects(spark, sf001).collect()}
    events = tb.raw_events(spark, sf001)
    known = {row[0] for row in c.Study(spark, sf001, known_before=c.KNOWN_BEFORE).events.select("subject_id").distinct().collect()}
    labelled = {row.subject_id for row in c.attach_labels(spark, sf001).collect()}
    assert scored.keys() == labelled - known and scored
    # The other new subjects' rows are left out of the tables: those of one subject keep its score.
    one = max(scored, key=lambda s: scored[s].known_features)
    folder = run_dir(spark, "test-one-new-subject")
    events.where(F.col("patient_id").isin(sorted(known)) | (F.col("patient_id") == one)).write.parquet(f"{folder}/patient_events.parquet")
    tb.raw_outcomes(spark, sf001).write.parquet(f"{folder}/mortality_events.parquet")
    alone = c.score_new_subjects(spark, folder).collect()
    assert [row.subject_id for row in alone] == [one] and alone[0].score == pytest.approx(scored[one].score, rel=1e-3)


def test_many_models_are_read_once(spark):
    rng = np.random.default_rng(0)
    rows = [(f"m{m}", f"{i}", float(rng.integers(0, 50)) * (m + 1), float(rng.integers(0, 2))) for m in range(40) for i in range(60)]
    found = me.roc_auc(spark.createDataFrame(rows, "model string, patient_id string, score double, label double"), ranges=7)
    want = {f"m{m}": plain_area([r[2] for r in rows if r[0] == f"m{m}"], [r[3] for r in rows if r[0] == f"m{m}"]) for m in range(40)}
    assert {r.model: r.auc for r in found.collect()} == pytest.approx(want)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 3  # tables of counts, never the scores


@pytest.mark.parametrize("ranges", [1, 7])
def test_calibrated_risks_equal_the_min_max_formula(spark, ranges):
    rng = np.random.default_rng(4)
    rows = [(name, float(s), float(rng.random() < s / 30)) for name in ("a", "b") for s in rng.integers(0, 30, 200)]
    got = calibration.calibrate(spark.createDataFrame([*rows, ("c", -0.0, 1.0), ("c", 0.0, 0.0)], "model string, score double, label double"), ranges).collect()
    assert [(r.score, r.subjects, r.positives, r.probability) for r in got if r.model == "c"] == [(0.0, 2, 1, 0.5)]
    for name in ("a", "b"):
        mine = sorted((r for r in got if r.model == name), key=lambda r: r.score)
        by_score = defaultdict(list)
        for model, score, label in rows:
            if model == name:
                by_score[score].append(label)
        labels = [by_score[score] for score in sorted(by_score)]
        assert [(r.subjects, r.positives) for r in mine] == [(len(x), sum(x)) for x in labels]
        for i, row in enumerate(mine):
            means = [min(np.mean(np.concatenate(labels[a:b])) for b in range(i + 1, len(labels) + 1)) for a in range(i + 1)]
            assert row.probability == pytest.approx(max(means))


def test_calibrated_risks_add_up_to_the_deaths(spark, sf001):
    rows = c.calibrated_risks(spark, sf001).orderBy("model", "score").collect()
    for name in {r.model for r in rows}:
        mine = [r for r in rows if r.model == name]
        assert sum(r.subjects * r.probability for r in mine) == pytest.approx(sum(r.positives for r in mine))
        assert all(a.probability <= b.probability for a, b in zip(mine, mine[1:]))


def test_a_backtest_sees_no_later_year(spark):
    """Made-up vectors: position 0 tells the label until the last year, which turns it round."""
    rng = np.random.default_rng(5)
    rows = []
    for year in (2001, 2002, 2003, 2004):
        for label in rng.integers(0, 2, 60).tolist():
            rows.append((year, float(label), [0, 1], [(2.0 * label - 1) * (1 if year < 2004 else -1), float(rng.random())]))
    rows.append((2000, 0.0, [1], [1.0]))
    vectors = spark.createDataFrame(rows, "index_year int, label double, indices array<int>, values array<double>")
    full = {r.index_year: r for r in backtest.yearly_backtest(vectors, 2).collect()}
    short = {r.index_year: r for r in backtest.yearly_backtest(vectors.where("index_year < 2004"), 2).collect()}
    assert set(full) == {2002, 2003, 2004} and set(short) == {2002, 2003}
    assert all(short[y] == full[y] for y in short)
    assert full[2003].auc == 1.0 and full[2004].auc == 0.0
    assert (full[2003].train_subjects, full[2003].test_subjects) == (121, 60)
    assert backtest.yearly_backtest(vectors.where("index_year < 2002"), 2).count() == 0
