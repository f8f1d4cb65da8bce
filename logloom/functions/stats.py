"""Aggregate expressions of the collector's statistics snapshot.

A snapshot holds the total count, five per-level counts, the trailing-hour
count and the min / max / mean body length in bytes. Empty input gives zeros,
never NULLs. Means are never merged: partial results carry the byte sum and
the count, and the mean is derived at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.levels import LEVEL_NAMES

def one_hour() -> Column:
    """The one-hour interval of the trailing window."""
    return F.expr("INTERVAL 1 HOUR")

ONE_HOUR_US = 3_600_000_000

LEVEL_COUNT_COLUMNS = tuple(f"{n.lower()}_count" for n in LEVEL_NAMES)
COUNTER_COLUMNS = ("total_count",) + LEVEL_COUNT_COLUMNS


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def as_of_literal(as_of) -> Column:
    """An ``as_of`` argument as a TIMESTAMP column (datetime, string or Column)."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of)
    raise TypeError(f"as_of must be a datetime, string or Column, got {type(as_of).__name__}")


def within_last_hour(time: Column | str, as_of: Column) -> Column:
    """True for times in the closed range [as_of - 1 hour, as_of]."""
    t = _c(time)
    return (t >= as_of - one_hour()) & (t <= as_of)


def partial_aggs(rank: str = "rank", length: str = "message_length") -> list[Column]:
    """Mergeable counters: counts per level, min, max and sum of lengths."""
    r = F.col(rank)
    out = [F.count(F.lit(1)).alias("total_count")]
    out += [F.count_if(r == i).alias(col) for i, col in enumerate(LEVEL_COUNT_COLUMNS)]
    out += [
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.sum(length).cast("bigint").alias("length_sum"),
    ]
    return out


def merged_aggs() -> list[Column]:
    """Merge rows of partial counters (as produced by ``partial_aggs``)."""
    out = [F.sum(c).cast("bigint").alias(c) for c in COUNTER_COLUMNS]
    out += [F.min("min_length").alias("min_length"), F.max("max_length").alias("max_length"),
            F.sum("length_sum").cast("bigint").alias("length_sum")]
    return out


def finish_columns(last_hour: Column | None = None) -> list[Column]:
    """Snapshot columns from partial counters: zeros instead of NULLs, mean from sum/count."""
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTER_COLUMNS]
    if last_hour is not None:
        cols.append(F.coalesce(last_hour, F.lit(0)).cast("bigint").alias("last_hour_count"))
    cols += [
        F.coalesce(F.col("min_length"), F.lit(0)).cast("bigint").alias("min_length"),
        F.coalesce(F.col("max_length"), F.lit(0)).cast("bigint").alias("max_length"),
        F.coalesce(F.try_divide(F.col("length_sum").cast("double"), F.col("total_count")), F.lit(0.0))
        .cast("double").alias("avg_length"),
    ]
    return cols


def snapshot_aggs(
    rank: str = "rank",
    length: str = "message_length",
    time: str | None = None,
    as_of: Column | None = None,
) -> list[Column]:
    """Aggregates giving partial counters plus ``last_hour_raw`` when a time is given."""
    out = partial_aggs(rank, length)
    if time is not None and as_of is not None:
        out.append(F.count_if(within_last_hour(time, as_of)).alias("last_hour_raw"))
    return out
