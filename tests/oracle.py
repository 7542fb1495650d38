"""Comparison of Spark query results with DuckDB statements over the same tables."""

from __future__ import annotations

import duckdb

TABLES = ("socket_lines", "kafka_records", "landed_files", "alarm_lines", "stream_jobs", "job_runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``, UTC clock."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def assert_same_rows(spark_df, sql: str, con: duckdb.DuckDBPyConnection) -> int:
    """Assert the Spark frame and the SQL result hold the same multiset of rows.

    The Spark result moves to DuckDB as Arrow, and both differences are
    taken there with ``EXCEPT ALL`` (columns match by position).
    """
    got = spark_df.toArrow()
    con.register("got", got)
    con.execute(f"CREATE OR REPLACE TEMP TABLE want AS {sql}")
    n_got = got.num_rows
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    only_got = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) LIMIT 5").fetchall()
    only_want = con.execute("SELECT * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got) LIMIT 5").fetchall()
    con.unregister("got")
    if only_got or only_want or n_got != n_want:
        raise AssertionError(
            f"rows differ: spark {n_got} vs sql {n_want}; only spark {only_got}; only sql {only_want}"
        )
    return n_got
