"""Comparing a job's rows with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = (
    "claim_lines",
    "diagnosis_codes",
    "service_codes",
    "tenant_rules",
    "batch_queue",
    "summary_log",
    "failure_detail",
    "run_log",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if not hasattr(v, "__len__") or isinstance(v, str):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def differences(spark_df, sql: str, folder: str) -> tuple[list, list]:
    """Rows only the job returned and rows only the SQL returned (as multisets)."""
    columns = spark_df.columns
    ours = _rows([r.asDict() for r in spark_df.collect()], columns)
    theirs = _rows(duck(folder).sql(sql).df().to_dict("records"), columns)
    ours_count, theirs_count = Counter(ours), Counter(theirs)
    return sorted((ours_count - theirs_count).elements(), key=str), sorted((theirs_count - ours_count).elements(), key=str)
