"""Compare a Spark query with its DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "clustra" / "plans" / "sql"

TABLES = [
    "similarities", "node_values", "point_lines", "query_points", "doc_lines",
    "edge_lines", "sparse_lines", "stop_terms",
]


def normalize(value):
    """A hashable, rounding-tolerant form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def compare(df, sql: str, tables_dir: str) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result (empty when equal)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    problems = []
    if cols != df.columns:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
    got = Counter(normalize(tuple(r)) for r in df.collect())
    want = Counter(normalize(tuple(r)) for r in expected)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        problems.append(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}"
        )
    return problems
