"""Comparing a Spark job with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["trade_lines", "cleaned_lines", "price_summaries", "fire_lines"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6) if math.isfinite(v) else str(v)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def close(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(spark_rows: list, duck_rows: list, columns: list[str], rel: float = 1e-9) -> list[str]:
    """Differences between two row lists (order ignored); empty when equal."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} != {len(duck_rows)}")
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"{dict(zip(columns, x))} != {dict(zip(columns, y))}")
            if len(problems) > 5:
                break
    return problems
