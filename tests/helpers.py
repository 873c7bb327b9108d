"""Small helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def same_rows(actual, expected, places=6):
    """Multiset equality with doubles compared to ``places`` decimals."""

    def norm(row):
        return tuple(
            round(v, places) if isinstance(v, float) and not math.isnan(v) else v for v in row
        )

    def key(row):
        return tuple((v is None, str(v)) for v in row)

    return sorted(map(norm, actual), key=key) == sorted(map(norm, expected), key=key)


def duckdb_rows(tables_dir, sql, tables=("product_catalog", "sales_feed", "report_periods")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]
