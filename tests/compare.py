"""Compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "ratings", "movies", "questions", "question_tags",
    "camera_frames", "detector_outputs", "detection_classes", "class_score_outputs", "frame_images",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict(recursive=False).values())
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df, con, sql: str, digits: int = 4) -> int:
    """Assert a DataFrame equals the DuckDB result (columns by name, rows as a multiset).

    Rows are sorted on values rounded to ``digits`` places and then compared
    with a small relative tolerance, so float noise never flips an order.
    """
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    exp_raw = [tuple(_norm(v, 12) for v in r) for r in rel.fetchall()]
    got_raw = [tuple(_norm(v, 12) for v in r) for r in spark_rows(df, cols)]
    key = lambda r: tuple((x is None, repr(_norm(x, digits) if isinstance(x, float) else x)) for x in r)
    expected = sorted(exp_raw, key=key)
    got = sorted(got_raw, key=key)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for i, (g, e) in enumerate(zip(got, expected)):
        assert _close(g, e), f"row {i}: spark {g} != duckdb {e}"
    return len(got)
