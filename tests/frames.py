"""Comparison of query results as multisets of rows.

A Spark result is written to Parquet and compared inside DuckDB with the
reference SQL by a two-way ``EXCEPT ALL``: no row may be missing or extra,
repeated rows included, and doubles must be equal.
"""

from __future__ import annotations

import duckdb

INPUT_TABLES = ("holdings", "market_prices", "security_master", "esg_scores", "trades", "fx_rates")


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def compare_with_sql(df, sql: str, con: duckdb.DuckDBPyConnection, scratch: str) -> tuple[int, int, list]:
    """(rows of df, rows of sql, sample of differing rows)."""
    df.write.mode("overwrite").parquet(scratch)
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{scratch}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP TABLE want AS {sql}")
    cols = ", ".join(f'"{c}"' for c in df.columns)
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    diff = con.execute(
        f"""(SELECT 'extra' AS side, * FROM (SELECT {cols} FROM got EXCEPT ALL SELECT {cols} FROM want))
            UNION ALL
            (SELECT 'missing' AS side, * FROM (SELECT {cols} FROM want EXCEPT ALL SELECT {cols} FROM got))
            LIMIT 6"""
    ).fetchall()
    return n_got, n_want, diff
