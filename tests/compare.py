"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("order_lines", "campaigns", "campaign_audience", "campaign_products", "staff_rules")


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _round_key(row):
    return tuple((x is None, f"{x:.6f}" if isinstance(x, float) else str(x)) for x in row)


def assert_same(spark_df, sql: str, tables_dir: str, max_report: int = 5):
    """Spark rows equal the DuckDB rows as multisets, floats within tolerance."""
    cols, drows = duck_rows(sql, tables_dir)
    scols = spark_df.columns
    assert list(cols) == list(scols), f"columns differ: spark {scols} duckdb {cols}"
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duckdb {len(drows)}"
    srows.sort(key=_round_key)
    drows.sort(key=_round_key)
    bad = [(s, d) for s, d in zip(srows, drows) if not _close(s, d)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
