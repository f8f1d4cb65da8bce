"""Dashboard and monitoring aggregates over counted rows.

Each is a keyed aggregate with partial (map-side) aggregation. Top-k results
are taken in two steps: a top-k per (key, hash bucket) and then per key, so no
task sorts all distinct values of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.stats import one_hour
from logloom.operators.stats import HOUR_US, latest
from logloom.functions.stats import as_of_literal
from logloom.session import checkpoint_root

TOP_K_BUCKETS = 64


def _floor_time(time: str, width_us: int) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(time)) / F.lit(width_us)) * F.lit(width_us))


def hourly_level_counts(counted: DataFrame, time: str = "arrival_ts") -> DataFrame:
    """Rows and body bytes per source, UTC hour and level."""
    return (
        counted.withColumn("hour", _floor_time(time, HOUR_US))
        .groupBy("source", "hour", "level")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("message_length").cast("bigint").alias("bytes"))
    )


def service_level_counts(counted: DataFrame, producers: DataFrame) -> DataFrame:
    """Rows per service, environment and level of the registered producer.

    Counts are reduced to (source, level) before the join, so only one row per
    pair meets the registry. Unregistered sources form service ``unregistered``
    with a NULL environment.
    """
    per_source = counted.groupBy("source", "level").agg(F.count(F.lit(1)).alias("rows"))
    registry = producers.select("source", "service", "env")
    joined = per_source.join(registry, "source", "left")
    registered = F.col("service").isNotNull() | F.col("env").isNotNull()
    return (
        joined.select(
            F.when(registered, F.col("service")).otherwise(F.lit("unregistered")).alias("service"),
            F.when(registered, F.col("env")).alias("env"),
            "level",
            "rows",
        )
        .groupBy("service", "env", "level")
        .agg(F.sum("rows").cast("bigint").alias("rows"))
    )


def top_k(df: DataFrame, k: int, by: list[str], order: list[Column], bucket_of: Column) -> DataFrame:
    """Exact top ``k`` rows per ``by`` in ``order``, computed per hash bucket first."""
    if int(k) < 1:
        raise ValueError("k must be at least 1")
    staged = df.withColumn("_bucket", bucket_of)
    local = Window.partitionBy(*by, "_bucket").orderBy(*order)
    candidates = staged.withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k)
    final = Window.partitionBy(*by).orderBy(*order)
    return (
        candidates.withColumn("position", F.row_number().over(final).cast("int"))
        .filter(F.col("position") <= k)
        .drop("_bucket", "_r")
    )


def top_error_sources(counted: DataFrame, k: int = 10) -> DataFrame:
    """Producers with the most ERROR and UNKNOWN messages, ties by source."""
    errors = (
        counted.filter(F.col("rank") >= 3)
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("errors"))
    )
    top = errors.orderBy(F.col("errors").desc(), F.col("source")).limit(int(k))
    w = Window.orderBy(F.col("errors").desc(), F.col("source"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "source", "errors")


def length_bucket(length: Column) -> Column:
    """Power-of-two bucket: 0 for length 0, else b with 2^(b-1) <= length < 2^b (exact bit length)."""
    return F.when(length == 0, F.lit(0)).otherwise(F.length(F.bin(length))).cast("int")


def length_histogram(counted: DataFrame) -> DataFrame:
    return (
        counted.withColumn("bucket", length_bucket(F.col("message_length")))
        .groupBy("level", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def error_burst_windows(counted: DataFrame, width_minutes: int = 5, min_errors: int = 20, time: str = "arrival_ts") -> DataFrame:
    """Fixed epoch-aligned windows per source with at least ``min_errors`` ERROR/UNKNOWN rows."""
    width_us = int(width_minutes) * 60_000_000
    return (
        counted.withColumn("window_start", _floor_time(time, width_us))
        .groupBy("source", "window_start")
        .agg(F.count_if(F.col("rank") >= 3).alias("errors"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("errors") >= int(min_errors))
    )


def level_mix_shift(
    counted: DataFrame,
    baseline_hours: int = 24,
    min_rows: int = 20,
    factor: float = 2.0,
    min_rise: float = 0.05,
    time: str = "arrival_ts",
) -> DataFrame:
    """Producer-hours whose share of ERROR and UNKNOWN rows rose well above the producer's own recent share.

    The baseline of an hour is the same producer's rows in the ``baseline_hours``
    UTC hours before it. An hour is reported when both it and its baseline hold
    at least ``min_rows`` rows, its severe share is at least ``factor`` times
    the baseline share and higher by at least ``min_rise``. Raw rows are
    aggregated once per (source, hour) with map-side partial aggregation; the
    trailing baseline is a range window over that table, whose size per source
    is fixed by the time span and not by the data volume.
    """
    hour_idx = F.floor(F.unix_micros(F.col(time)) / F.lit(HOUR_US))
    per_hour = counted.groupBy("source", hour_idx.alias("_h")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("rank") >= 3).alias("severe")
    )
    before = Window.partitionBy("source").orderBy("_h").rangeBetween(-int(baseline_hours), -1)
    with_base = per_hour.select(
        "source", "_h", "rows", "severe",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).cast("bigint").alias("base_rows"),
        F.coalesce(F.sum("severe").over(before), F.lit(0)).cast("bigint").alias("base_severe"),
    )
    share = (F.col("severe") / F.col("rows")).cast("double")
    base_share = F.try_divide("base_severe", "base_rows").cast("double")
    shifted = with_base.withColumns({"share": share, "base_share": base_share}).filter(
        (F.col("rows") >= int(min_rows))
        & (F.col("base_rows") >= int(min_rows))
        & (F.col("share") >= F.col("base_share") * float(factor))
        & (F.col("share") - F.col("base_share") >= float(min_rise))
    )
    return shifted.select(
        "source", F.timestamp_micros(F.col("_h") * F.lit(HOUR_US)).alias("hour"),
        F.col("rows").cast("bigint").alias("rows"), F.col("severe").cast("bigint").alias("severe"), "share",
        "base_rows", "base_severe", "base_share",
    )


def top_messages(counted: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent exact message bodies per level, ties by message bytes."""
    per_message = counted.groupBy("level", "message").agg(F.count(F.lit(1)).alias("rows"))
    bucket = F.abs(F.xxhash64("message")) % TOP_K_BUCKETS
    ranked = top_k(per_message, k, ["level"], [F.col("rows").desc(), F.col("message")], bucket)
    return ranked.select("level", "position", "message", "rows")


def approx_length_quantiles(counted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of body bytes per level from a mergeable quantile sketch."""
    q = F.percentile_approx("message_length", [0.5, 0.9, 0.99], accuracy)
    return (
        counted.groupBy("level")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "level",
            "rows",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_distinct_messages(counted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct message bodies per source (HyperLogLog++ sketch)."""
    return counted.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("message", rsd).cast("bigint").alias("distinct_messages"),
    )


def embedded_ts_skew(counted: DataFrame) -> DataFrame:
    """Arrival time minus written time, in milliseconds, per source."""
    skew = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / F.lit(1000.0)
    return (
        counted.filter(F.col("ts").isNotNull())
        .withColumn("_skew", skew)
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("_skew").cast("double").alias("min_skew_ms"),
            F.max("_skew").cast("double").alias("max_skew_ms"),
            F.avg("_skew").cast("double").alias("avg_skew_ms"),
        )
    )


def silent_producers(counted: DataFrame, producers: DataFrame, as_of=None, time: str = "arrival_ts") -> DataFrame:
    """Registered producers with no counted row in [as_of - 1 hour, as_of]."""
    at = latest(counted, time) if as_of is None else as_of_literal(as_of)
    t = F.col(time)
    activity = (
        counted.filter(t <= at)
        .groupBy("source")
        .agg(F.count_if(t >= at - one_hour()).alias("_recent"), F.max(time).alias("last_arrival_ts"))
    )
    return (
        producers.select("source", "service")
        .join(activity, "source", "left")
        .filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select("source", "service", "last_arrival_ts")
    )


def unregistered_sources(lines: DataFrame, producers: DataFrame) -> DataFrame:
    """Sources that send lines but are missing from the registry (exact match)."""
    per_source = lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.max("arrival_ts").alias("last_arrival_ts")
    )
    return per_source.join(producers.select("source"), "source", "left_anti")


def new_error_patterns(counted: DataFrame, producers: DataFrame, window_hours: int = 24, as_of=None) -> DataFrame:
    """Kinds of ERROR and UNKNOWN message that a service first logged within the last hours.

    A kind is the message with every run of digits replaced by ``#`` and
    without a trailing CR. ``as_of`` defaults to the latest such message.
    Rows are aggregated per source before they meet the registry; sources
    missing there share the service NULL.
    """
    severe = counted.where(F.col("rank") >= 3)
    if as_of is not None:
        severe = severe.where(F.col("arrival_ts") <= F.lit(as_of).cast("timestamp"))
    pattern = F.regexp_replace(F.regexp_replace("message", r"\r\z", ""), "[0-9]+", "#")
    per_source = severe.groupBy("source", pattern.alias("pattern")).agg(
        F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"), F.count(F.lit(1)).alias("rows")
    )
    checkpoint_root(counted.sparkSession)
    per_source = per_source.checkpoint()
    until = per_source.agg(F.max("last")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    kinds = per_source.join(producers.select("source", "service"), "source", "left").groupBy("service", "pattern").agg(
        F.min("first").alias("first_arrival_ts"), F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("sources")
    )
    return kinds.where(F.col("first_arrival_ts") > until - F.make_dt_interval(hours=F.lit(int(window_hours))))
