"""Run a Spark job and its DuckDB statement over the same tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_result(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(names, rows, columns) -> list[tuple]:
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(sdf):
    """Collect a Spark result as normalized tuples (timestamps as UTC micros)."""
    columns = sdf.columns
    out = [tuple(_norm(x) for x in row) for row in sdf.collect()]
    return columns, sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                                    for x in r))


def compare(sdf, sql: str, tables_dir: str, limit: int = 5):
    """Return a list of differences (empty when equal as multisets)."""
    columns, got = spark_rows(sdf)
    names, rows = duck_result(sql, tables_dir)
    missing = [c for c in columns if c not in names]
    if missing:
        return [f"oracle lacks columns {missing}"]
    want = rows_of(names, rows, columns)
    if got == want:
        return []
    gs, ws = set(got), set(want)
    problems = [f"rows: spark={len(got)} oracle={len(want)}"]
    problems += [f"only spark: {r}" for r in list(gs - ws)[:limit]]
    problems += [f"only oracle: {r}" for r in list(ws - gs)[:limit]]
    if gs == ws:
        problems.append("same distinct rows, different multiplicities")
    return problems
