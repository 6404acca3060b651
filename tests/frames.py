"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["ratings", "movies", "movie_lines", "rating_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the service's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _sort_key(row: tuple, digits: int):
    """Exact values first, floats (coarsely rounded) last, so near-equal rows line up."""
    exact = tuple((x is None, str(type(x)), str(x)) for x in row if not isinstance(x, float))
    floats = tuple(round(x, digits - 3) for x in row if isinstance(x, float))
    return exact, floats


def rows_of(records, columns, digits: int) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: _sort_key(t, digits))


class Rows(list):
    """Sorted rows compared as multisets, floats within a tolerance of 10^-digits."""

    tolerance = 1e-6

    def __eq__(self, other):
        if len(self) != len(other):
            return False
        return all(_close_rows(a, b, self.tolerance) for a, b in zip(self, other))

    __hash__ = None


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _close_rows(a: tuple, b: tuple, tol: float) -> bool:
    return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))


def spark_rows(df, digits: int = 6) -> tuple[list[str], Rows]:
    cols = df.columns
    return cols, Rows(rows_of([r.asDict(recursive=False) for r in df.collect()], cols, digits))


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    records = [dict(zip(cols, r)) for r in cur.fetchall()]
    return cols, Rows(rows_of(records, cols, digits))


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    pairs = [(x, y) for x, y in zip(a, b) if not _close_rows(x, y, Rows.tolerance)][:limit]
    return f"{len(a)} vs {len(b)} rows; first differing (spark, sql) pairs: {pairs}"
