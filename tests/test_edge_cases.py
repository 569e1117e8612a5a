"""Small made-up inputs at the edges: constant features, long fields, empty tables, odd arrival orders."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortkit.operators import scaling as sc
from cohortkit.operators.skew import hot_keys
from cohortkit.plans import build as bd
from cohortkit.plans import catalog as c
from cohortkit.sources import landing as ld
from cohortkit.streaming import jobs as sj
from cohortkit.streaming.common import EVENT_SCHEMA, LINE_SCHEMA, OUTCOME_SCHEMA


def test_a_constant_feature_scales_to_nothing(spark):
    rows = [(1.0, [0, 1], [0.1, 3.0]), (0.0, [0, 2], [0.1, 0.7]), (1.0, [0, 1], [0.1, 5.0])]
    vectors = spark.createDataFrame(rows, "label double, indices array<int>, values array<double>")
    stats = {r.feature_index: r for r in sc.feature_stats(vectors).collect()}
    assert stats[0].std == 0.0
    assert stats[1].std == pytest.approx(np.std([3.0, 0.0, 5.0], ddof=1))
    scaled = sc.scale_by_std(vectors, sc.feature_stats(vectors)).collect()
    assert all(0 not in r.indices for r in scaled)
    tenth = vectors.withColumn("values", F.transform("values", lambda v: v * 0.1))
    for a, b in zip(scaled, sc.scale_by_std(tenth, sc.feature_stats(tenth)).collect()):
        assert a.indices == b.indices and a.values == pytest.approx(b.values)


def test_every_hot_key_is_listed(spark):
    counts = spark.range(12_000).select(F.col("id").alias("key"), F.lit(25).alias("rows"))
    assert hot_keys(counts, "key", "rows", 10).count() == 12_000


def test_long_quoted_field(spark):
    line = '1,DIAG1,"' + 'a, ""b"" ' * 9000 + '",2012-01-01,1'
    lines = spark.createDataFrame([("/x/e.csv", 1, ",".join(ld.EVENT_HEADER)), ("/x/e.csv", 2, line)], LINE_SCHEMA)
    assert len(ld.parse_landing(lines).rows.first().event_description) == 7 * 9000


@pytest.fixture
def no_outcomes(spark, tmp_path):
    """A folder with one event and an empty outcome table."""
    spark.createDataFrame([("1", "DIAG1", "x", "2012-01-01", "1", None), ("1", "LAB2", "x", "2012-01-03", "2", None)], EVENT_SCHEMA) \
        .write.parquet(f"{tmp_path}/patient_events.parquet")
    spark.createDataFrame([], OUTCOME_SCHEMA).write.parquet(f"{tmp_path}/mortality_events.parquet")
    return str(tmp_path)


def test_empty_tables_load(spark, no_outcomes, tmp_path):
    assert c.load_outcomes(spark, no_outcomes).count() == 0
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(f"{tmp_path}/none/patient_events.parquet")
    assert c.load_events(spark, f"{tmp_path}/none").count() == 0


def test_build_reports_its_row_counts(spark, no_outcomes, tmp_path):
    built = bd.build_features(spark, spark.read.parquet(f"{no_outcomes}/patient_events.parquet"),
                              spark.read.parquet(f"{no_outcomes}/mortality_events.parquet"), f"{tmp_path}/built")
    counts = {r.stage: r.row_count for r in spark.read.parquet(f"{tmp_path}/built/stage_counts").collect()}
    assert len(counts) == 11 and counts["vectors"] == built.vectors.count() == 1 and counts["outcome_rows"] == 0


def test_outcomes_may_arrive_before_events(spark, tmp_path):
    src, out = tmp_path / "src", str(tmp_path / "out")
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(f"{src}/patient_events.parquet")
    spark.createDataFrame([("1", "2012-02-01", "1", None)], OUTCOME_SCHEMA).write.parquet(f"{src}/mortality_events.parquet")
    assert sj.stream_feature_refresh(spark, str(src), out).count() == 0
    spark.createDataFrame([("1", "DIAG1", "x", "2012-01-01", "1", None)], EVENT_SCHEMA) \
        .write.mode("append").parquet(f"{src}/patient_events.parquet")
    assert [tuple(r) for r in sj.stream_feature_refresh(spark, str(src), out).collect()] == [("1", "DIAG1", 1.0)]


def test_landing_lines_in_any_order_and_pieces(spark, tmp_path):
    src, out = f"{tmp_path}/src", f"{tmp_path}/out"
    head = "patient_id,timestamp,label"
    pieces = [
        [("a", 1, head), ("a", 2, "1,2012-01-01,1")], [("b", 3, "3,2012-01-01,0"), ("b", 2, "2,2012-01-01,1")],
        [("a", 3, "4,2012-01-01,1"), ("c", 2, "lost")], [("b", 1, head), ("b", 4, "5,2012-01-01,1")],
    ]
    for piece in pieces:  # each call continues where the one before has stopped
        spark.createDataFrame(piece, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{src}/landing_lines.parquet")
        got = sj.stream_landing_ingest(spark, src, out)
    rows = [(r.file_path, r.line_no, r.patient_id) for r in got.collect()]
    assert sorted(rows) == [("a", 2, "1"), ("a", 3, "4"), ("b", 2, "2"), ("b", 3, "3"), ("b", 4, "5")]
    assert [r.file_path for r in sj.files_without_header(spark, out).collect()] == ["c"]
