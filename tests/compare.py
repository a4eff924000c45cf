"""Helpers to compare a Spark result with DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

BANK_TABLES = ("bank_customers", "loans", "deposits", "landing_files", "landing_lines", "ingested_files")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in BANK_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("v", v)


def _key(row):
    # Floats rounded for bucketing; exact closeness is checked afterwards.
    return tuple(("f", round(x[1], 4)) if x[0] == "f" else x for x in map(_norm, row))


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    for x, y in zip(map(_norm, a), map(_norm, b)):
        if x[0] == "f" and y[0] == "f":
            if not math.isclose(x[1], y[1], rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def multiset_diff(spark_rows: list[tuple], sql_rows: list[tuple]) -> list[str]:
    """Differences between two row multisets, doubles compared with a relative tolerance."""
    problems = []
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row count {len(spark_rows)} != {len(sql_rows)}")
    a = sorted(spark_rows, key=lambda r: repr(_key(r)))
    b = sorted(sql_rows, key=lambda r: repr(_key(r)))
    for x, y in zip(a, b):
        if not _close(x, y):
            problems.append(f"spark {x} != sql {y}")
            if len(problems) > 5:
                break
    return problems
