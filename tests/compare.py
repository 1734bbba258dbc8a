"""Compare a Spark DataFrame with a DuckDB reference statement as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "claims", "members", "providers", "ehr_claims", "ehr_claim_transactions", "ehr_patients", "ehr_providers",
    "pipeline_runs",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "num", round(x, 6)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    ref_cols = [d[0] for d in res.description]
    idx = [ref_cols.index(c) for c in cols] if set(cols) <= set(ref_cols) else list(range(len(cols)))
    want = [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]
    problems = []
    if set(cols) - set(ref_cols):
        problems.append(f"columns differ: spark {cols} reference {ref_cols}")
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} reference {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if len(problems) >= max_report:
            break
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"spark {g} != reference {w}")
    return problems
