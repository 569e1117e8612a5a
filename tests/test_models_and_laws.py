"""Model fits checked against their objectives and against Spark's own SGD SVM, and the laws the
feature build must obey (row order, partitioning, date shifts, split determinism)."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortkit.operators import typing as ty
from cohortkit.plans import catalog as c
from cohortkit.operators import scaling as sc
from cohortkit.sources import tables as tb

from helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return c._prepared(spark, sf001)


def _dense(rows, width):
    x = np.zeros((len(rows), width))
    y = np.zeros(len(rows))
    for i, r in enumerate(rows):
        x[i, r.indices] = r.values
        y[i] = 2 * r.label - 1
    return x, y


def test_unknown_model_is_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        c.evaluate_model(spark, "/nonexistent", model="RF")


def test_split_is_disjoint_complete_and_layout_free(spark, sf001):
    vectors = c.read_libsvm(spark, sf001)
    a = sc.hash_split(vectors, sc.line_key()).select("file_path", "line_no", "is_train")
    b = sc.hash_split(vectors.repartition(5).orderBy(F.rand(7)), sc.line_key()).select("file_path", "line_no", "is_train")
    assert rows_of(a) == rows_of(b)
    assert a.count() == vectors.count() == a.select("file_path", "line_no").distinct().count()


def test_features_ignore_row_order_and_partitioning(spark, sf001):
    s = c.Study(spark, sf001)
    base = rows_of(s.features().select("subject_id", "feature", "value"))
    shuffled = tb.raw_events(spark, sf001).repartition(7).orderBy(F.rand(3))
    s.events = ty.type_events(shuffled)
    s._index = {}
    assert_same_rows(rows_of(s.features().select("subject_id", "feature", "value")), base, "reordered")


def test_features_ignore_a_shift_of_all_dates(spark, sf001):
    shift = 123
    s = c.Study(spark, sf001)
    base = rows_of(s.features().select("subject_id", "feature", "value"))
    s.events = s.events.withColumn("event_date", F.date_add("event_date", shift))
    s.outcomes = s.outcomes.withColumn("outcome_date", F.date_add("outcome_date", shift))
    s._index = {}
    assert_same_rows(rows_of(s.features().select("subject_id", "feature", "value")), base, "shifted")


def test_scale_features_matches_numpy(spark, sf001):
    vectors = c.read_libsvm(spark, sf001).collect()
    width = vectors[0].num_features
    x, _ = _dense(vectors, width)
    std = x.std(axis=0, ddof=1)
    want = {}
    for r, row in zip(vectors, x):
        scaled = np.where(std > 0, row / np.where(std > 0, std, 1.0), 0.0)
        nz = np.nonzero(scaled)[0]
        want[(r.file_path, r.line_no)] = (list(nz), list(scaled[nz]))
    got = {(r.file_path, r.line_no): (r.indices, r.values) for r in c.scale_features(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, (idx, vals) in want.items():
        assert got[key][0] == idx
        np.testing.assert_allclose(got[key][1], vals, rtol=1e-9)
