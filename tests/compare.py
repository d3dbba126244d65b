"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "visit_records", "diary_calls", "adverse_events", "prescreens", "assignments", "terminology",
    "codebook", "accrual_goals",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}") + 0.0
    if isinstance(v, int):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(f"{float(v):.10g}") + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def compare(spark_df, con, sql: str, max_show: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    rel = con.sql(sql)
    dcols = [c for c in rel.columns]
    scols = spark_df.columns
    problems = []
    if [c.lower() for c in dcols] != [c.lower() for c in scols]:
        problems.append(f"columns differ: spark={scols} sql={dcols}")
        return problems
    s = rows_of(tuple(r) for r in spark_df.collect())
    d = rows_of(rel.fetchall())
    if s != d:
        only_s = list((s - d).elements())[:max_show]
        only_d = list((d - s).elements())[:max_show]
        problems.append(
            f"rows differ: spark {sum(s.values())}, sql {sum(d.values())}; "
            f"only spark {only_s}; only sql {only_d}"
        )
    return problems
