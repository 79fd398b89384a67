"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("incident_reports", "incident_revisions", "export_lines", "holdout_scores")


def duck_connection(base_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    cur = duck_connection(base_dir).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(v):
    if isinstance(v, float):
        return f"{v:.6g}"
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return repr(v)


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple(_sort_key(x) for x in r))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, base_dir: str) -> None:
    got_cols, got = spark_df.columns, spark_df.collect()
    want_cols, want = duck(sql, base_dir)
    assert list(got_cols) == list(want_cols), (got_cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(normalise(got), normalise(want)):
        assert close(a, b), (a, b)
