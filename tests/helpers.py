"""Comparison helpers: run expected-result SQL in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "corpus_lines",
    "stopword_lines",
    "ratings",
    "rating_lines",
    "rec_targets",
    "postings",
    "posting_lines",
    "domains",
    "corpus_files",
    "coded_ratings",
)


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalized tuples (a multiset)."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_bag(spark_df, expected_rows) -> None:
    got = bag(spark_df.collect())
    want = bag(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
