"""Comparison of Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["scored_feedback", "card_transactions", "request_messages", "response_messages", "result_archive",
          "run_predictions", "model_versions"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for rec in rel.fetchall():
        d = dict(zip(names, rec))
        out.append(d)
    return rows_of(out, columns)


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, float(v))
                 for v in row)


def same_rows(left, right, rel=1e-9, abs_tol=1e-9):
    """Multiset equality with a float tolerance; returns a message or ''."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"rows differ: {x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"rows differ: {x} vs {y}"
            elif u != v:
                return f"rows differ: {x} vs {y}"
    return ""
