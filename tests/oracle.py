"""Compare a Spark result with the same result stated in DuckDB SQL over the landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from feedwork.sources.landed import FEEDS, table_path


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = table_path(base_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int(round((v - dt.datetime(1970, 1, 1)).total_seconds() * 1000)))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v if not isinstance(v, float) else round(v, 6))) for v in row)


def compare(spark_df, con, sql: str, ignore_cols: tuple = ()) -> tuple[bool, str]:
    cols = [c for c in spark_df.columns if c not in ignore_cols]
    s_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    rel = con.sql(sql)
    d_cols = rel.columns
    missing = [c for c in cols if c not in d_cols]
    if missing:
        return False, f"SQL lacks columns {missing}"
    d_rows = [tuple(_norm(v) for v in row) for row in rel.select(*[f'"{c}"' for c in cols]).fetchall()]
    if len(s_rows) != len(d_rows):
        return False, f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: spark {a} vs sql {b}"
    return True, f"{len(s_rows)} rows equal"
