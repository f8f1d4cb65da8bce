"""Delivery quality of received lines: resends, late arrivals and activity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.plans.ordered import running, time_splits, with_block

SEQ_BLOCK = 65_536


def duplicate_resends(lines: DataFrame) -> DataFrame:
    """(source, seq) pairs delivered more than once, with the number of copies."""
    return (
        lines.groupBy("source", "seq")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def dedupe_received_lines(lines: DataFrame) -> DataFrame:
    """One row per (source, seq); copies are identical, and map-side dedupe drops them before the shuffle."""
    return lines.dropDuplicates(["source", "seq"])


def arrival_lateness(lines: DataFrame, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """Lines that arrived before the latest arrival of an earlier-sent line of the same source.

    Copies are removed first, so a block of ``seq_block`` consecutive sequence
    numbers holds at most that many rows, even for the hottest source. The
    running maximum of earlier arrivals is then a blocked prefix maximum.
    """
    distinct = lines.select("source", "seq", "arrival_ts").dropDuplicates(["source", "seq"])
    blocked = distinct.withColumn("_block", F.floor(F.col("seq") / int(seq_block)))
    with_prev = running(
        blocked,
        ["source"],
        "_block",
        ["seq"],
        {"_prev_max": ("max", F.unix_micros("arrival_ts"))},
        include_current=False,
    )
    late = F.col("_prev_max") - F.unix_micros("arrival_ts")
    return with_prev.filter(late > 0).select("source", "seq", "arrival_ts", late.cast("bigint").alias("lateness_us"))


def producer_activity_sessions(lines: DataFrame, gap_minutes: float = 30, splits=None) -> DataFrame:
    """Activity periods per source: a new period starts after a quiet gap longer than ``gap``.

    The previous arrival of each row is a blocked running maximum, and each
    row's period start a blocked running maximum of period starts, so a hot
    source is spread over many time blocks.
    """
    gap_us = int(round(float(gap_minutes) * 60_000_000))
    rows = lines.filter(F.col("line").isNotNull()).select("source", "arrival_ts")
    # copies at one instant cannot open a period, so count them first
    counted = rows.groupBy("source", "arrival_ts").agg(F.count(F.lit(1)).alias("w"))
    if splits is None:
        splits = time_splits(counted, "arrival_ts")
    blocked = with_block(counted, F.col("arrival_ts"), splits, "_block")
    t_us = F.unix_micros("arrival_ts")
    prev = running(blocked, ["source"], "_block", ["arrival_ts"], {"_prev": ("max", t_us)}, include_current=False)
    starts = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (t_us - F.col("_prev") > gap_us), t_us)
    )
    assigned = running(starts, ["source"], "_block", ["arrival_ts"], {"_period": ("max", F.col("_start"))})
    return (
        assigned.groupBy("source", "_period")
        .agg(
            F.min("arrival_ts").alias("session_start"),
            F.max("arrival_ts").alias("session_end"),
            F.sum("w").cast("bigint").alias("rows"),
        )
        .drop("_period")
    )
