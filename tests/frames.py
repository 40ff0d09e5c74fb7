"""Helpers for tests: compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = ["races", "runs", "race_feed", "runner_feed", "questions", "embeddings"]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(sf_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if math.isinf(v):
            return (1, "inf" if v > 0 else "-inf")
        return (2, round(v, digits) + 0.0)
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, (dt.date, str)):
        return (4, str(v))
    if hasattr(v, "asDict"):
        return (6, tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items())))
    if isinstance(v, dict):
        return (6, tuple(sorted((k, _norm(x, digits)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x, digits) for x in v))
    return (7, str(v))


def normalise(rows, digits: int = 6):
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck_rows, digits: int = 6, show: int = 5):
    """Return '' when equal as multisets (floats rounded), else a short description."""
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only reference: {only_b}"
