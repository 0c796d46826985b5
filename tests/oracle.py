"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "tickloom" / "plans" / "sql"

TABLES = [
    "watch_lines", "feed_frames", "tick_records", "replay_records", "series_points",
    "anomaly_specs", "placement_requests", "return_paths", "path_params",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def sort_key(row, key_idx):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (row[i] for i in key_idx))


def compare_rows(spark_rows, duck_rows, columns, key, rel=1e-9):
    key_idx = [columns.index(k) for k in key]
    s = sorted((tuple(norm(x) for x in r) for r in spark_rows), key=lambda r: sort_key(r, key_idx))
    d = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=lambda r: sort_key(r, key_idx))
    assert len(s) == len(d), f"row counts differ: spark {len(s)} duckdb {len(d)}"
    bad = [(a, b) for a, b in zip(s, d) if not close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} duckdb {bad[0][1]}"


def check(df, name: str, tables_dir: str, key, rel=1e-9):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    con = duck(tables_dir)
    d = con.execute(sql)
    dcols = [c[0] for c in d.description]
    drows = d.fetchall()
    assert dcols == df.columns, f"columns differ: {df.columns} vs {dcols}"
    compare_rows(df.collect(), drows, df.columns, key, rel)
