"""Compare a Spark job's result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from voltstack.schemas import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every staged table of ``data_dir`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, int, float)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 1)) if isinstance(v, float) else (2, str(v)) for v in row)


def rows_equal(spark_rows: list[tuple], duck_rows: list[tuple], tol: float = 0.011) -> tuple[bool, str]:
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                if abs(va - vb) > tol * max(1.0, abs(vb) * 1e-9):
                    return False, f"value differs: {ra} vs {rb}"
            elif va != vb:
                return False, f"value differs: {ra} vs {rb}"
    return True, ""


def compare(spark_df, sql: str, data_dir: str, tol: float = 0.011) -> None:
    """Assert the Spark frame and the SQL result hold the same rows (numeric tolerance ``tol``)."""
    con = duck(data_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert names == spark_df.columns, f"columns differ: {spark_df.columns} vs {names}"
    spark_rows = [tuple(r) for r in spark_df.collect()]
    ok, msg = rows_equal(spark_rows, duck_rows, tol)
    assert ok, msg
