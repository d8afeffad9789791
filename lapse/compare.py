"""Compare a job's result with reference SQL run by DuckDB over the same Parquet tables.

Used by the tests: rows are compared as multisets after normalising dates,
structs and floating-point values (relative tolerance).
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

TABLES = (
    "transactions", "user_logs", "members_v3", "train", "plays", "events", "orders", "lineitem", "customer",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with one view per Parquet table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, int):
        try:
            return int(v)
        except (TypeError, ValueError):
            return v
    return v


def _sort_key(row: tuple):
    exact = tuple((0, "") if v is None else (1, str(v)) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 3) for v in row if isinstance(v, float))
    return exact, approx


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(spark_df, folder: str, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    """True when the DataFrame and the SQL return the same multiset of rows.

    Floating-point values match within a relative tolerance ``rel``.
    """
    cols, ref = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in ref), key=_sort_key)
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    if not bad:
        return True, f"{len(want)} rows match"
    return False, f"{len(bad)} rows differ, e.g. {bad[:2]}"
