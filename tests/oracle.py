"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

FEED_TABLES = [
    "flight_records", "api_pages", "fetch_requests", "lake_commits", "silver_flights", "status_updates",
]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) and math.isnan(b):
                return True
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _canon_json(text):
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)


def assert_same_rows(spark_df, root: str, sql: str, json_columns=()) -> int:
    """Spark rows equal DuckDB rows as multisets (floats to 1e-9); returns the row count.

    Columns named in ``json_columns`` hold JSON text and compare as parsed values.
    """
    cols, want = duck_rows(root, sql)
    idx = [cols.index(c) for c in json_columns]

    def prep(row):
        row = [_norm(v) for v in row]
        for i in idx:
            row[i] = _canon_json(row[i])
        return tuple(row)

    got = [prep(r) for r in spark_df.collect()]
    want = [prep(r) for r in want]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), (g, w)
    return len(got)
