"""Collector statistics over counted rows: snapshots and their time series.

Input is the output of ``parsing.counted_lines`` (or any frame with ``rank``,
``message_length`` and a time column). Every aggregate is a single
``groupBy(*by).agg`` with partial (map-side) aggregation, so a hot producer
never concentrates rows in one task. Time-series variants aggregate raw rows
once into per-hour or per-day buckets; only those bucket tables, whose size is
bounded by the time span and not by the data volume, are ordered globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.stats import (
    COUNTER_COLUMNS,
    one_hour,
    LEVEL_COUNT_COLUMNS,
    as_of_literal,
    finish_columns,
    merged_aggs,
    partial_aggs,
    snapshot_aggs,
)
from logloom.schemas import SNAPSHOT_COLUMNS
from logloom.session import checkpoint_root

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def latest(df: DataFrame, time: str = "arrival_ts") -> Column:
    """Scalar subquery: the latest non-NULL time of ``df`` (the default ``as_of``)."""
    return df.agg(F.max(time)).scalar()


def total_count(counted: DataFrame, by=()) -> DataFrame:
    """Number of counted rows (one row when unkeyed, 0 when empty)."""
    return counted.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("total_count"))


def level_counts(counted: DataFrame, by=()) -> DataFrame:
    """Five per-level counters, always present, summing to the total."""
    r = F.col("rank")
    return counted.groupBy(*by).agg(
        *[F.count_if(r == i).cast("bigint").alias(c) for i, c in enumerate(LEVEL_COUNT_COLUMNS)]
    )


def length_stats(counted: DataFrame, by=()) -> DataFrame:
    """Min, max and mean body bytes; 0, 0 and 0.0 without rows."""
    length = F.col("message_length")
    return counted.groupBy(*by).agg(
        F.coalesce(F.min(length), F.lit(0)).cast("bigint").alias("min_length"),
        F.coalesce(F.max(length), F.lit(0)).cast("bigint").alias("max_length"),
        F.coalesce(F.avg(length), F.lit(0.0)).cast("double").alias("avg_length"),
    )


def last_hour_count(counted: DataFrame, as_of=None, time: str = "arrival_ts", by=()) -> DataFrame:
    """Rows whose time lies in the closed range [as_of - 1 hour, as_of]."""
    if as_of is None:
        return snapshot(counted, None, time, by).select(*by, "last_hour_count")
    at = as_of_literal(as_of)
    t = F.col(time)
    return counted.groupBy(*by).agg(
        F.count_if((t >= at - one_hour()) & (t <= at)).cast("bigint").alias("last_hour_count")
    )


def snapshot(counted: DataFrame, as_of=None, time: str = "arrival_ts", by=()) -> DataFrame:
    """The full statistics snapshot as of an instant, one row per key.

    Rows with a time after ``as_of`` are left out; rows with a NULL time still
    count in every cumulative field but never in the last hour. ``as_of``
    defaults to the latest time of the input (see ``_snapshot_at_latest``).
    """
    if as_of is None:
        return _snapshot_at_latest(counted, time, by)
    t = F.col(time)
    at = as_of_literal(as_of)
    rows = counted.filter(t.isNull() | (t <= at))
    return rows.groupBy(*by).agg(*snapshot_aggs(time=time, as_of=at)).select(
        *by, *finish_columns(F.col("last_hour_raw"))
    )


def _snapshot_at_latest(counted: DataFrame, time: str, by) -> DataFrame:
    """The snapshot as of the latest time, with one full pass over the rows.

    Rows are aggregated once per key and UTC hour of ``time`` (partial
    aggregation), and that small table is checkpointed. The latest time ``M``
    is read from it: every row of ``M``'s hour lies in the last hour, hours
    before the previous one lie outside it, and only rows of the previous
    hour from ``M - 1 hour`` on are read again, through a range filter on
    ``time`` that the scan can use to skip data. The two parts are combined
    by a union and one more aggregate, never a join.
    """
    spark = counted.sparkSession
    checkpoint_root(spark)
    hour = _bucket(time, HOUR_US)
    per_hour = (
        counted.withColumn("_hour", hour)
        .groupBy(*by, "_hour")
        .agg(*partial_aggs(), F.max(F.unix_micros(F.col(time))).alias("_max_us"))
        .checkpoint()
    )
    latest_us = per_hour.agg(F.max("_max_us")).first()[0]
    if latest_us is None:
        parts = per_hour.withColumn("_lh", F.lit(0).cast("bigint"))
    else:
        latest_hour_us = latest_us // HOUR_US * HOUR_US
        in_latest_hour = F.unix_micros(F.col("_hour")) == F.lit(latest_hour_us)
        full = per_hour.withColumn("_lh", F.when(in_latest_hour, F.col("total_count")).otherwise(F.lit(0)))
        t = F.col(time)
        edge = (
            counted.filter((t >= F.timestamp_micros(F.lit(latest_us - HOUR_US))) & (t < F.timestamp_micros(F.lit(latest_hour_us))))
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias("_lh"))
        )
        parts = full.unionByName(edge, allowMissingColumns=True)
    merged = parts.groupBy(*by).agg(*merged_aggs(), F.sum("_lh").alias("last_hour_raw"))
    return merged.select(*by, *finish_columns(F.col("last_hour_raw")))


def _bucket(time: str, width_us: int) -> Column:
    """Start of the fixed UTC bucket holding ``time`` (independent of the session zone)."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(time)) / F.lit(width_us)) * F.lit(width_us))


def _day_of(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def _filled(per_bucket: DataFrame, bucket: str, width_us: int, last: Column | None = None) -> DataFrame:
    """Every bucket from the first one with rows to the last (or to ``last``).

    ``per_bucket`` is a small table of buckets with rows. Each bucket is
    followed by the empty buckets up to the next one, whose other columns are
    NULL; the final bucket is followed by those up to ``last``. The bucket
    table is read once, so its aggregation (and the scan below it) runs once.
    """
    start = F.unix_micros(F.col(bucket))
    nxt = F.unix_micros(F.lead(bucket).over(Window.orderBy(bucket))) - F.lit(width_us)
    end = nxt if last is None else F.coalesce(nxt, F.unix_micros(last))
    # window values first: a generator may not hold window expressions
    ends = per_bucket.withColumn("_end", F.greatest(start, F.coalesce(end, start)))
    spread = ends.withColumn("_g", F.explode(F.sequence(start, F.col("_end"), F.lit(width_us))))
    own = F.col("_g") == start
    others = [c for c in per_bucket.columns if c != bucket]
    return spread.select(
        F.timestamp_micros("_g").alias(bucket), *[F.when(own, F.col(c)).alias(c) for c in others]
    )


def _cumulate(grid: DataFrame, order: str) -> DataFrame:
    """Running totals of partial counters over a small, time-ordered bucket table."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = {c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(w) for c in COUNTER_COLUMNS + ("length_sum",)}
    cols["min_length"] = F.min("min_length").over(w)
    cols["max_length"] = F.max("max_length").over(w)
    return grid.withColumns(cols)


def daily_snapshots(counted: DataFrame, time: str = "arrival_ts") -> DataFrame:
    """Cumulative snapshot at the last microsecond of each UTC day.

    Days run from the earliest to the latest day with rows; days without rows
    still appear. Raw rows are aggregated once per day; the missing days and
    the running totals are then taken over the small day table.
    """
    day_start = _bucket(time, DAY_US)
    # last hour of the day: [day end - 1 hour, day end], day end = next day - 1 microsecond
    last_hour_from = F.timestamp_micros(F.unix_micros(day_start) + F.lit(DAY_US - HOUR_US - 1))
    per_day = (
        counted.withColumn("day_start", day_start)
        .groupBy("day_start")
        .agg(*partial_aggs(), F.count_if(F.col(time) >= last_hour_from).alias("last_hour_raw"))
    )
    return _cumulate(_filled(per_day, "day_start", DAY_US), "day_start").select(
        _day_of(F.col("day_start")).alias("day"), *finish_columns(F.col("last_hour_raw"))
    )


def hourly_snapshots(counted: DataFrame, time: str = "arrival_ts") -> DataFrame:
    """Snapshot at every whole UTC hour after the first row until every row has left the hour.

    Candidates run from the first whole hour after the earliest time to the
    first whole hour at least one hour after the latest one. The snapshot at
    hour H covers rows up to and including H; its last hour is the bucket
    [H - 1h, H) plus the rows exactly at H.
    """
    t = F.col(time)
    exact = t == F.col("hour")
    length = F.col("message_length")
    r = F.col("rank")
    per_hour = (
        counted.withColumn("hour", _bucket(time, HOUR_US))
        .groupBy("hour")
        .agg(
            *partial_aggs(),
            F.max(time).alias("max_time"),
            F.count_if(exact).alias("x_total_count"),
            *[F.count_if(exact & (r == i)).alias("x_" + c) for i, c in enumerate(LEVEL_COUNT_COLUMNS)],
            F.min(F.when(exact, length)).alias("x_min_length"),
            F.max(F.when(exact, length)).alias("x_max_length"),
            F.sum(F.when(exact, length)).alias("x_length_sum"),
        )
        .withColumn("bucket_total", F.col("total_count"))
    )
    # first whole hour at least one hour after the latest time
    latest_us = F.unix_micros(F.max("max_time").over(Window.partitionBy()))
    hi = F.timestamp_micros(F.ceil((latest_us + F.lit(HOUR_US)) / F.lit(HOUR_US)) * F.lit(HOUR_US))
    cum = _cumulate(_filled(per_hour, "hour", HOUR_US, hi), "hour")
    w = Window.orderBy("hour")

    def before(c):
        return F.lag(c).over(w)

    def at_hour(c):
        return F.coalesce(F.col("x_" + c), F.lit(0))

    snap = cum.select(
        F.col("hour").alias("as_of"),
        F.row_number().over(w).alias("_i"),
        *[(F.coalesce(before(c), F.lit(0)) + at_hour(c)).alias(c) for c in COUNTER_COLUMNS + ("length_sum",)],
        F.least(before("min_length"), F.col("x_min_length")).alias("min_length"),
        F.greatest(before("max_length"), F.col("x_max_length")).alias("max_length"),
        (F.coalesce(before(F.coalesce(F.col("bucket_total"), F.lit(0))), F.lit(0)) + at_hour("total_count")).alias("last_hour_raw"),
    )
    return snap.filter(F.col("_i") > 1).select("as_of", *finish_columns(F.col("last_hour_raw")))


def changed_snapshots(snapshots: DataFrame, order: str = "as_of", by=(), tolerance: float = 1e-6) -> DataFrame:
    """Keep snapshots that differ from the previous one (the first is compared with zeros).

    Two snapshots are equal when all nine integer columns match and the means
    differ by less than ``tolerance``.
    """
    w = Window.partitionBy(*by).orderBy(order)
    ints = [c for c in SNAPSHOT_COLUMNS if c != "avg_length"]
    same = F.lit(True)
    for c in ints:
        same = same & (F.col(c) == F.coalesce(F.lag(c).over(w), F.lit(0)))
    same = same & (F.abs(F.col("avg_length") - F.coalesce(F.lag("avg_length").over(w), F.lit(0.0))) < F.lit(tolerance))
    return snapshots.withColumn("_same", same).filter(~F.col("_same")).drop("_same")


def _six_significant(v: Column) -> Column:
    """A non-negative double with 6 significant digits, trailing zeros and point removed.

    Matches C's ``%g`` with precision 6: plain notation for exponents -4..5,
    scientific (``1.5e-05``) otherwise. ``format_number`` rounds the exact value
    of the double, which few decimal fractions hit: 25.03175 lies just below the
    tie and gives 25.0317. Exact ties go to the even digit.
    """
    exp0 = F.floor(F.log10(v))
    scale = F.pow(F.lit(10.0), F.lit(5) - exp0)
    rounded = F.bround(v * scale) / scale
    exp = F.floor(F.log10(rounded))

    def plain(num):
        text = num.cast("decimal(38,12)").cast("string")
        return F.regexp_replace(F.regexp_replace(text, "0+$", ""), "\\.$", "")

    digits = F.greatest(F.lit(5) - exp0, F.lit(0)).cast("int")
    exact = F.replace(F.call_function("format_number", v, digits), F.lit(","), F.lit(""))
    exact = F.regexp_replace(F.regexp_replace(exact, "(\\.[0-9]*?)0+$", "$1"), "\\.$", "")
    mantissa = plain(F.round(rounded / F.pow(F.lit(10.0), exp) * 100000) / 100000)
    sign = F.when(exp < 0, F.lit("-")).otherwise(F.lit("+"))
    exponent = F.concat(sign, F.lpad(F.abs(exp).cast("bigint").cast("string"), 2, "0"))
    return (
        F.when(v.isNull() | (v == 0), F.lit("0"))
        .when((exp >= -4) & (exp < 6), exact)
        .otherwise(F.concat(mantissa, F.lit("e"), exponent))
    )


def render_reports(snapshots: DataFrame, by=("source",)) -> DataFrame:
    """Labelled text report per snapshot row, in the collector's fixed layout."""
    lines = [
        F.lit("\n========== STATS SNAPSHOT ==========\n"),
        F.lit("Total messages:     "), F.col("total_count").cast("string"), F.lit("\n"),
        F.lit("  DEBUG:            "), F.col("debug_count").cast("string"), F.lit("\n"),
        F.lit("  INFO:             "), F.col("info_count").cast("string"), F.lit("\n"),
        F.lit("  WARNING:          "), F.col("warning_count").cast("string"), F.lit("\n"),
        F.lit("  ERROR:            "), F.col("error_count").cast("string"), F.lit("\n"),
        F.lit("  UNKNOWN:          "), F.col("unknown_count").cast("string"), F.lit("\n"),
        F.lit("Last hour messages: "), F.col("last_hour_count").cast("string"), F.lit("\n"),
        F.lit("Message length (min/max/avg): "), F.col("min_length").cast("string"), F.lit(" / "),
        F.col("max_length").cast("string"), F.lit(" / "), _six_significant(F.col("avg_length")), F.lit("\n"),
        F.lit("=" * 37 + "\n"),
    ]
    return snapshots.select(*by, F.concat(*lines).alias("report"))
