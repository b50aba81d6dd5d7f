"""Run a Spark job and its DuckDB statement on the same tables and compare rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

from sortfloor.sources.feeds import RAW_TABLES


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x) if not isinstance(x, (int, float)) else x)
                 for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and (math.isinf(a) or math.isinf(b)):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sortable(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((1, round(x, 6), ""))
        elif x is None:
            out.append((2, 0, ""))
        else:
            out.append((0, 0, str(x)))
    return tuple(out)


def assert_same_rows(df, data_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9,
                     ordered: bool = False) -> int:
    """Rows of Spark DataFrame ``df`` equal those of ``sql`` (as multisets, or in order)."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert cols == df.columns, f"columns differ: {df.columns} vs {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs duckdb {len(exp)}"
    if not ordered:
        got.sort(key=_sortable)
        exp.sort(key=_sortable)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert _close(g, e, rel, abs_), f"row {i} differs:\n spark  {g}\n duckdb {e}"
    return len(got)
