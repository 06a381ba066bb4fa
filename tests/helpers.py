"""Comparison helpers: run reference SQL in DuckDB and compare it with a Spark result as multisets.

Values are compared after normalising: floats rounded, NaN and infinities spelled as text, nested
lists and structs flattened to tuples.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

PROJECT_TABLES = ["packets", "capture_files", "flow_records", "broker_records", "services"]


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]


def duck(folder: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, digits)
        return r + 0.0 if r == int(r) else r
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return norm(tuple(v), digits)
    return v


def normalised(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, expected: Result, digits: int = 6):
    """The Spark DataFrame and the expected result hold the same multiset of rows, column by name."""
    cols = expected.columns
    got = normalised([tuple(r) for r in spark_df.select(*cols).collect()], digits)
    want = normalised(expected.rows, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n got {a}\n want {b}"


def parsed(text):
    return None if text is None else json.loads(text)
