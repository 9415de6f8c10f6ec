"""Running a job's SQL statement in DuckDB and comparing it with the Spark job."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["web_events", "company_profiles", "refresh_runs"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, repr(x)) for x in t))


def compare(spark_df, root: str, sql: str) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = canonical(tuple(r) for r in spark_df.collect())
    want = canonical(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
