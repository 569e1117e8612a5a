"""Landing CSV parsing against a line-by-line Python parser, and the streaming jobs against the
batch jobs, including a restart in the middle of the input."""

import csv
import io
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit.operators import typing as ty
from cohortkit.plans import catalog as c
from cohortkit.sources import csv as cv
from cohortkit.sources import landing as ld
from cohortkit.streaming import jobs as sj

from helpers import assert_same_rows, rows_of

EVENT_COLS = ["patient_id", "event_id", "event_description", "timestamp", "value"]
OUTCOME_COLS = ["patient_id", "timestamp", "label"]
OUT = ["patient_id", "event_id", "event_description", "timestamp", "value", "label"]


def _split(line: str):
    """Fields of one CSV line, or None when its quoting is broken. Empty unquoted is None."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                buf.append(line[j:k])
                if k + 1 < n and line[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(buf))
            if i < n and line[i] != ",":
                return None
        else:
            k = line.find(",", i)
            raw = line[i:] if k < 0 else line[i:k]
            if '"' in raw:
                return None
            fields.append(raw if raw != "" else None)
            i = n if k < 0 else k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def brute_force_landing(pdf):
    out = []
    for path, grp in pdf.groupby("file_path"):
        grp = grp.sort_values("line_no")
        lines = {int(r.line_no): r.line for r in grp.itertuples()}
        if 1 not in lines:
            continue
        names = [(x or "").lower() for x in (_split(lines[1].removesuffix("\r").removeprefix("﻿")) or [])]
        kind = "events" if all(c_ in names for c_ in EVENT_COLS) else (
            "outcomes" if all(c_ in names for c_ in OUTCOME_COLS) else None)
        if kind is None:
            continue
        wanted = EVENT_COLS if kind == "events" else OUTCOME_COLS
        for no, line in lines.items():
            if no == 1:
                continue
            line = line.removesuffix("\r")
            if line == "":
                continue
            fields = _split(line)
            if fields is None or len(fields) != len(names):
                continue
            rec = {name: (fields[names.index(name)] if name in wanted else None) for name in OUT}
            out.append((path, no, kind) + tuple(rec[x] for x in OUT))
    return sorted(out, key=repr)


def test_python_splitter_agrees_with_csv_module_on_well_formed_lines():
    for line in ['a,"b, c",,"d ""e"""', '"",x', "1,2,3"]:
        expected = next(csv.reader(io.StringIO(line)))
        got = [f if f is not None else "" for f in _split(line)]
        assert got == expected


def test_csv_files_with_mixed_headers_and_line_breaks_read_back_unchanged(spark, tmp_path):
    rows = [{"id": str(i), "note": f'line {i}\nnext "one", and\r\nlast', "value": v} for i, v in enumerate(["", "x y", " padded "])]
    folder = tmp_path / "some notes.csv"
    folder.mkdir()
    for name, order in (("a", ["id", "note", "value"]), ("b", ["value", "id", "note"]), ("c", ["note", "id"])):
        with open(folder / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, order, extrasaction="ignore", lineterminator="\n")
            writer.writeheader()
            writer.writerows({**row, "id": name + row["id"]} for row in rows)
    (folder / "empty.csv").touch()
    got = {r.id: (r.note, r.value) for r in cv.csv_view(spark, str(folder), "notes").collect()}
    assert got == {name + row["id"]: (row["note"], row["value"] or None if name != "c" else None) for name in "abc" for row in rows}
    assert spark.table("notes").count() == 9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_parse_matches_line_by_line_parser(spark, folder):
    root = os.environ["TEST_DATA_DIR"].rstrip("/")
    data_dir = f"{root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    lines = spark.read.parquet(f"{data_dir}/landing_lines.parquet")
    expected = brute_force_landing(lines.toPandas())
    assert_same_rows(rows_of(ld.parse_landing(lines).rows), expected, f"landing@{folder}")


def test_landing_rejects(spark):
    # Made-up files: a good events file, an unknown header and broken lines.
    rows = [
        ("/x/events.csv", 1, "﻿PATIENT_ID,event_id,event_description,timestamp,value,source_system\r"),
        ("/x/events.csv", 2, '1,DIAG1,"a, ""b""",2014-01-01,,s1\r'),
        ("/x/events.csv", 3, '2,DIAG1,"unclosed,2014-01-01,1,s1'),
        ("/x/events.csv", 4, "3,DIAG1,too,few"),
        ("/x/events.csv", 5, ""),
        ("/x/events.csv", 6, '4,DRUG2,"",2014-01-02,1,s2'),
        ("/x/other.csv", 1, "a,b,c"),
        ("/x/other.csv", 2, "1,2,3"),
        ("/x/outcomes.csv", 1, "timestamp,label,patient_id"),
        ("/x/outcomes.csv", 2, "2015-01-01,1,9"),
    ]
    parsed = ld.parse_landing(spark.createDataFrame(rows, "file_path string, line_no bigint, line string"))
    got = {(r.file_path, r.line_no): r for r in parsed.rows.collect()}
    assert set(got) == {("/x/events.csv", 2), ("/x/events.csv", 6), ("/x/outcomes.csv", 2)}
    assert got[("/x/events.csv", 2)].event_description == 'a, "b"' and got[("/x/events.csv", 2)].value is None
    assert got[("/x/events.csv", 6)].event_description == ""
    assert got[("/x/outcomes.csv", 2)].patient_id == "9" and got[("/x/outcomes.csv", 2)].label == "1"
    assert {(r.file_path, r.reason) for r in parsed.rejected_files.collect()} == {("/x/other.csv", "unknown_header")}
    assert {(r.line_no, r.reason) for r in parsed.rejected_lines.collect()} == {(3, "bad_quoting"), (4, "field_count")}


def _chunked_copy(spark, data_dir, name, out, order_col, pieces=4):
    """Write a table as ``pieces`` files ordered by ``order_col`` (the arrival order)."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    for p in range(1, pieces + 1):
        ranked.where(F.col("_piece") == p).drop("_piece").coalesce(1).write.mode("overwrite") \
            .parquet(f"{out}/{name}.parquet/piece={p:03d}")


def _half_then_rest(spark, data_dir, tmp_path, names, order_cols, run):
    """Run a stream on the first half of the files, then again after the rest arrives."""
    staged = tmp_path / "all"
    src = tmp_path / "src"
    for name, col in zip(names, order_cols):
        _chunked_copy(spark, data_dir, name, str(staged), col)
    for name in names:
        os.makedirs(src / f"{name}.parquet", exist_ok=True)
        for p in (1, 2):
            os.rename(staged / f"{name}.parquet" / f"piece={p:03d}", src / f"{name}.parquet" / f"piece={p:03d}")
    run(str(src))
    for name in names:
        for p in (3, 4):
            os.rename(staged / f"{name}.parquet" / f"piece={p:03d}", src / f"{name}.parquet" / f"piece={p:03d}")
    return run(str(src))


def test_stream_load_events_survives_restart(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    got = _half_then_rest(spark, sf001, tmp_path, ["patient_events"], ["ingested_at"],
                          lambda src: sj.stream_event_typing(spark, src, out, max_files_per_trigger=1))
    want = ty.type_events(c.Study(spark, sf001).raw_events, with_arrival=True)
    assert_same_rows(rows_of(got), rows_of(want), "stream_load_events")


def test_stream_outcome_upsert_survives_restart(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    got = _half_then_rest(spark, sf001, tmp_path, ["mortality_events"], ["ingested_at"],
                          lambda src: sj.stream_outcome_upsert(spark, src, out, max_files_per_trigger=1))
    oc = c.Study(spark, sf001).outcomes
    want = oc.groupBy("subject_id").agg(
        F.max("label").alias("label"),
        F.min(F.when(F.col("label") == 1.0, F.col("outcome_date"))).alias("outcome_date"),
        F.count(F.lit(1)).alias("outcome_rows"))
    assert_same_rows(rows_of(got), rows_of(want), "stream_outcome_upsert")


@pytest.mark.parametrize("compact_every", [2, 20])
def test_stream_feature_refresh_survives_restart(spark, sf001, tmp_path, monkeypatch, compact_every):
    monkeypatch.setattr(sj, "COMPACT_EVERY", compact_every)
    out = str(tmp_path / "out")
    got = _half_then_rest(spark, sf001, tmp_path, ["patient_events", "mortality_events"],
                          ["ingested_at", "ingested_at"],
                          lambda src: sj.stream_feature_refresh(spark, src, out, max_files_per_trigger=1))
    assert_same_rows(rows_of(got), rows_of(c.all_features(spark, sf001)), "stream_feature_refresh")


def test_stream_landing_ingest_parses_each_file_once(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    got = _half_then_rest(spark, sf001, tmp_path, ["landing_lines"], ["file_path"],
                          lambda src: sj.stream_landing_ingest(spark, src, out, max_files_per_trigger=1))
    assert_same_rows(rows_of(got), rows_of(c.parse_landing_csv(spark, sf001)), "stream_landing_ingest")
