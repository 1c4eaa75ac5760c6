"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb

PROJECT_TABLES = ["bench_runs", "emissions", "sink_acks", "ledger_dump", "savepoints",
                  "consumed_records", "consumer_log", "events"]


def data_root(sf: str) -> str:
    """The folder of one scale factor under TEST_DATA_DIR (required, no default)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / sf)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        if v.tzinfo is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def diff(spark_df, root: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (floats rounded), else a short report."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duckdb_rows(root, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark {scols} duckdb {dcols}"
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"rows spark={len(srows)} duckdb={len(drows)}\n"
            f"only in spark: {only_s}\nonly in duckdb: {only_d}")
