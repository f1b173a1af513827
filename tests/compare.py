"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["categories", "departments", "products", "shoppers", "order_lines", "hit_messages", "readings",
          "review_messages", "taxi_trips", "flights", "employees", "file_events", "quiz_answers",
          "quiz_questions", "documents", "embeddings", "pages", "benchmark"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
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
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (bool,)):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(spark_df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    """(equal, explanation): same columns, and the same multiset (or sequence) of rows."""
    cols, expected = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    if len(got) == len(expected) and all(_close(g, e) for g, e in zip(got, expected)):
        return True, ""
    diffs = [(g, e) for g, e in zip(got, expected) if not _close(g, e)][:3]
    return False, f"{len(got)} vs {len(expected)} rows; first differences: {diffs}"
