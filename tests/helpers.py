"""Row normalisation and DuckDB execution shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ["patient_events", "mortality_events", "landing_lines", "libsvm_lines", "holdout_scores"]


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "toArray"):
        return tuple(norm(float(v)) for v in value.toArray())
    return value


def _sort_key(row):
    return repr(tuple(float(f"{v:.5g}") if isinstance(v, float) else v for v in row))


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_sort_key)


def duck_rows(data_dir: str, sql: str, tables=RAW_TABLES) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return sorted((tuple(norm(v) for v in r) for r in out), key=_sort_key)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "", rel: float = 1e-9) -> None:
    """Same multiset of rows; floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows vs {len(expected)} expected"
    bad = [(a, e) for a, e in zip(actual, expected) if not _close(a, e, rel)]
    assert not bad, f"{label}: {len(bad)} rows differ, first {bad[:3]}"
