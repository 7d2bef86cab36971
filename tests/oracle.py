"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("card_txns", "txn_scores", "txn_merchants", "model_runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, float):
            out.append((1, f"{x:.3f}"))
        else:
            out.append((2, str(x)))
    return tuple(out)


def rows_of(spark_df):
    return [tuple(_norm(v) for v in r) for r in spark_df.collect()]


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-6):
    con = duck(data_dir)
    expected = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    got = rows_of(spark_df)
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted(got, key=_sort_key)
    exp_s = sorted(expected, key=_sort_key)
    for g, e in zip(got_s, exp_s):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert str(a) == str(b), (g, e)
