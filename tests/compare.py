"""Order-insensitive comparison of Spark results with DuckDB or Python results."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("received_lines", "byte_chunks", "console_input", "app_logs", "level_changes", "producers")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", (value - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 6))
    if isinstance(value, Decimal):
        return ("f", round(float(value), 6))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    return ("v", value)


def rows_of(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duck(tables_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def assert_same(spark_df, expected_rows, expected_columns=None):
    if expected_columns is not None:
        assert spark_df.columns == list(expected_columns)
    got = rows_of(spark_df.collect())
    want = rows_of(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"missing {missing} extra {extra}")
