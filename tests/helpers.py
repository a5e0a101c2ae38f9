"""Row normalisation and comparison shared by the tests."""

from __future__ import annotations

import collections
import datetime
import decimal
import math

import duckdb


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value.normalize())
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in row) for row in df.collect())


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("loan_records", "loan_file_lines", "loan_updates", "member_exclusions", "score_policies"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return con


def sql_rows(con, sql: str):
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    rows = collections.Counter(tuple(norm(v) for v in row) for row in result.fetchall())
    return columns, rows
