"""Compare rows from Spark with rows that DuckDB computes over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "movies",
    "movie_links",
    "ratings",
    "people_lines",
    "accounts",
    "person_json_lines",
    "link_lines",
    "word_lines",
)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list) or isinstance(b, list):
        return list(a or []) == list(b or [])
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Rows equal as multisets (or in order), floats compared with a small tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        assert all(_same(x, y) for x, y in zip(a, e)), f"row {i}: {a} != {e}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
