"""Comparison of Spark results with the plain-SQL statements run on DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("purchases", "offer_history", "offers", "feature_lines", "orders", "lineitem")


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _close(a, b, rel: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rounded(v):
    v = _norm(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(f"{float(v):.10g}")
    return v


def frames_match(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys: list[str], rel: float = 1e-9) -> list[str]:
    """Differences between two results keyed by ``keys`` (empty when they match)."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row counts differ: {len(spark_pdf)} vs {len(duck_pdf)}")
    left = {tuple(_norm(r[k]) for k in keys): r for r in spark_pdf.to_dict("records")}
    right = {tuple(_norm(r[k]) for k in keys): r for r in duck_pdf.to_dict("records")}
    if len(left) != len(spark_pdf):
        problems.append("keys repeat in the Spark result")
    for key in set(left) ^ set(right):
        problems.append(f"key only on one side: {key}")
        if len(problems) > 10:
            return problems
    for key in set(left) & set(right):
        for col in spark_pdf.columns:
            a, b = _norm(left[key][col]), _norm(right[key][col])
            if not _close(a, b, rel):
                problems.append(f"{key} {col}: {a!r} vs {b!r}")
                if len(problems) > 10:
                    return problems
    return problems


def multiset_match(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> list[str]:
    """Differences between two keyless results compared as multisets of rows."""
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]

    def rows(pdf):
        return sorted((tuple(_rounded(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)

    a, b = rows(spark_pdf), rows(duck_pdf)
    if a == b:
        return []
    return [f"row multisets differ: {len(a)} vs {len(b)} rows"]
