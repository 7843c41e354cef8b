"""Cross-check helpers: run a reference SQL text in DuckDB over the same Parquet tables
and compare it with a Spark result as an unordered bag of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "chapter_views", "chapters", "course_titles", "subscribers", "card_txns", "flagged_customers",
    "lost_cards", "customer_master", "trade_ticks", "post_json", "access_lines", "activity_log",
    "region", "nation", "customer", "supplier", "part", "orders", "lineitem", "documents", "embeddings",
    "reviews",
]


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _coarse(row):
    return tuple((round(v, 2) if isinstance(v, float) else ("" if v is None else str(v))) for v in row)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def _tolerant_equal(got: Counter, want: Counter) -> bool:
    a = sorted(got.elements(), key=_coarse)
    b = sorted(want.elements(), key=_coarse)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    got = bag(spark_df.collect())
    want = bag(con.execute(sql).fetchall())
    if got == want or _tolerant_equal(got, want):
        return True, f"{sum(got.values())} rows match"
    extra = list((got - want).items())[:5]
    missing = list((want - got).items())[:5]
    return False, f"spark={sum(got.values())} sql={sum(want.values())} extra={extra} missing={missing}"
