"""Tasks get a bounded share of the rows, and typed rows are written without a sort."""

import pytest
from pyspark.sql import DataFrameWriter

from cohortkit.operators import follow_up as fu
from cohortkit.operators import skew
from cohortkit.operators import typing as ty
from cohortkit.plans import catalog as c
from cohortkit.workspace import run_dir


@pytest.fixture
def written(spark, monkeypatch):
    """What the settings were when each table was written, by the job in its path."""
    found, write = {}, DataFrameWriter.parquet

    def recorded(self, path, *args, **kwargs):
        job = next(name for name in ("typed", "study_features", "/features", "episodes", "") if name in path)
        found[job] = [int(spark.conf.get(key)) for key in ("spark.sql.maxConcurrentOutputFileWriters", "spark.sql.shuffle.partitions")]
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    return found


def test_typed_rows_are_written_with_a_file_open_for_each_status(spark, sf0001, written):
    ty.write_typed(ty.event_status(c.tb.raw_events(spark, sf0001)), run_dir(spark, "typed"))
    assert written["typed"][0] == 4
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_features_are_made_in_as_many_tasks_as_the_events_need(spark, sf0001, written, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    study = c.Study(spark, sf0001)
    assert study.stored_features.count() > 0
    assert written["study_features"][1] == -(-study.events.count() // 100) > 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_build_makes_features_in_as_many_tasks_as_the_events_need(spark, sf0001, written, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    built = c.bd.build_features(spark, c.tb.raw_events(spark, sf0001), c.tb.raw_outcomes(spark, sf0001), run_dir(spark, "built"))
    assert written["/features"][1] == -(-built.events.count() // 100) > 8


def test_episodes_are_made_in_as_many_tasks_as_the_events_need(spark, sf0001, written, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    assert c.readmissions(spark, sf0001).count() > 0
    events = c.Study(spark, sf0001).events
    assert written["episodes"][1] == -(-events.count() // 100) > 8
    assert fu.episodes(events, tasks=13).rdd.getNumPartitions() == 13
