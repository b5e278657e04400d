"""Compare a Spark result with an independent SQL statement run by DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ("genes", "experiments", "cells", "umi_counts", "matrix_lines")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return _norm(a) == _norm(b)


def assert_same(df, con, sql: str) -> None:
    got = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = [tuple(r) for r in res.fetchall()]
    assert df.columns == cols
    assert len(got) == len(want)
    def key(row):
        return str(tuple((x is None, _norm(x)) for x in row))

    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        assert all(_close(x, y) for x, y in zip(a, b)), (a, b)
