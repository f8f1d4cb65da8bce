"""The logging library's decisions as table operators: level normalisation,
fixed and changing thresholds, the admit outcome and the line format.

A threshold change applies to its source from its ``seq`` onward and is never
retroactive. Changes become non-overlapping ``[from_seq, to_seq)`` ranges
(``threshold_ranges``); messages meet their range through a *binned* range
join: ranges are listed under every fixed-width seq bin they overlap, and the
join is an equi-join on (source, bin) plus a range test. A hot source is thus
spread over many bins, and a row compares against only the ranges of its bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.levels import LEVEL_NAMES, canonical_level, level_name, rank_of, rank_value
from logloom.functions.lines import byte_length, formatted_line

SEQ_BIN = 65_536

OUTCOMES = ("bad_level", "filtered", "invalid", "accepted")


def normalize_levels(logs: DataFrame, col: str = "level") -> DataFrame:
    """Add ``level_name`` (canonical or NULL) and ``rank`` (TINYINT or NULL)."""
    name = level_name(col)
    return logs.withColumns({"level_name": name, "rank": rank_of(name)})


def _normalized(logs: DataFrame) -> DataFrame:
    """Rows with a valid level, ``level`` replaced by its canonical name, plus ``rank``."""
    return (
        normalize_levels(logs)
        .filter(F.col("level_name").isNotNull())
        .withColumn("level", F.col("level_name"))
        .drop("level_name")
    )


def filter_min_level(logs: DataFrame, min_level: str = "DEBUG") -> DataFrame:
    """Rows at or above a fixed threshold; invalid levels are dropped, UNKNOWN always passes."""
    threshold = rank_value(min_level)
    return _normalized(logs).filter(F.col("rank") >= threshold).drop("rank")


def outcome(rank_col, threshold_rank_col, message_col) -> "F.Column":
    """The logger's outcome, tested in order: bad_level, filtered, invalid, accepted."""
    return (
        F.when(rank_col.isNull(), F.lit("bad_level"))
        .when(rank_col < threshold_rank_col, F.lit("filtered"))
        .when(message_col.isNull() | (message_col == ""), F.lit("invalid"))
        .otherwise(F.lit("accepted"))
    )


def admit(logs: DataFrame, min_level: str = "DEBUG") -> DataFrame:
    """Label every row (repeats included) with its outcome under a fixed threshold."""
    threshold = rank_value(min_level)
    norm = normalize_levels(logs)
    return norm.withColumn("outcome", outcome(F.col("rank"), F.lit(threshold), F.col("message")))


def format_lines(logs: DataFrame, time: str | None = "ts") -> DataFrame:
    """``[yyyy-MM-dd HH:mm:ss.SSS] [LEVEL] message`` for rows with a valid level, time and message.

    Without a time column (``time=None``) all lines carry the time at which they are written,
    which is also added as ``ts``; write the result once, as each evaluation reads the clock anew.
    """
    if time is None:
        logs, time = logs.withColumn("ts", F.date_trunc("millisecond", F.current_timestamp())), "ts"
    return (
        _normalized(logs)
        .filter(F.col(time).isNotNull() & F.col("message").isNotNull())
        .withColumn("line", formatted_line(time, "level", "message"))
    )


def threshold_ranges(changes: DataFrame) -> DataFrame:
    """Per source, the seq ranges ``[from_seq, to_seq)`` in which each threshold holds.

    Invalid or NULL thresholds are ignored; among changes with the same source
    and seq the largest ``change_id`` wins. ``to_seq`` is NULL for the last range.
    """
    valid = changes.withColumn("threshold", level_name("min_level")).filter(F.col("threshold").isNotNull())
    latest = (
        valid.groupBy("source", "seq")
        .agg(F.max_by("threshold", "change_id").alias("threshold"))
    )
    w = Window.partitionBy("source").orderBy("seq")
    return latest.select(
        "source",
        F.col("seq").alias("from_seq"),
        F.lead("seq").over(w).alias("to_seq"),
        "threshold",
    )


def with_thresholds(logs: DataFrame, changes: DataFrame, initial: str = "DEBUG", seq_bin: int = SEQ_BIN) -> DataFrame:
    """Add ``threshold`` (canonical name) in force for each row's source and seq.

    Messages are joined by bins of ``seq``, so a hot source spreads over many.
    Only bins that hold messages get ranges: one that goes on from the latest
    change before the bin, and one for each change within it. Gaps in ``seq``
    cost nothing, however wide they are.
    """
    initial = canonical_level(initial)
    rows = logs.withColumn("_bin", F.floor(F.col("seq") / seq_bin))
    bins = rows.select("source", (F.col("_bin") * seq_bin).cast("long").alias("from_seq"), F.lit(None).cast("string").alias("threshold")).distinct()
    points = threshold_ranges(changes).select("source", "from_seq", "threshold").unionByName(bins)
    # a change at the very start of a bin takes the place of the bin's own point
    points = points.groupBy("source", "from_seq").agg(F.max("threshold").alias("threshold"))
    by_source = Window.partitionBy("source").orderBy("from_seq")
    ranges = points.select(
        F.col("source").alias("_r_source"),
        F.floor(F.col("from_seq") / seq_bin).alias("_r_bin"),
        "from_seq",
        F.lead("from_seq").over(by_source).alias("to_seq"),
        F.last("threshold", ignorenulls=True).over(by_source).alias("_r_threshold"),
    )
    inside = (F.col("seq") >= F.col("from_seq")) & (F.col("to_seq").isNull() | (F.col("seq") < F.col("to_seq")))
    joined = rows.join(ranges, (rows["source"] == ranges["_r_source"]) & (rows["_bin"] == ranges["_r_bin"]) & inside, "left")
    return joined.select(*[rows[c] for c in logs.columns], F.coalesce(F.col("_r_threshold"), F.lit(initial)).alias("threshold"))


def apply_level_changes(logs: DataFrame, changes: DataFrame, initial: str = "DEBUG") -> DataFrame:
    """Rows whose level passes the threshold in force for their source at their seq."""
    t = with_thresholds(_normalized(logs), changes, initial)
    return t.filter(F.col("rank") >= rank_of("threshold")).drop("rank")


def filter_by_producer_default(logs: DataFrame, producers: DataFrame) -> DataFrame:
    """Use each registered producer's default level as its threshold (DEBUG otherwise)."""
    defaults = producers.select("source", level_name("default_level").alias("_default"))
    joined = _normalized(logs).join(defaults, "source", "left")
    threshold = F.coalesce(F.col("_default"), F.lit(LEVEL_NAMES[0]))
    return (
        joined.withColumn("threshold", threshold)
        .filter(F.col("rank") >= rank_of("threshold"))
        .drop("_default", "rank")
    )


def admit_with_changes(logs: DataFrame, changes: DataFrame, initial: str = "DEBUG") -> DataFrame:
    """Every row with ``outcome`` under the changing thresholds (bad levels included)."""
    norm = normalize_levels(logs)
    t = with_thresholds(norm, changes, initial)
    return t.withColumn("outcome", outcome(F.col("rank"), rank_of("threshold"), F.col("message")))


def level_outcome_counts(logs: DataFrame, changes: DataFrame, initial: str = "DEBUG") -> DataFrame:
    return (
        admit_with_changes(logs, changes, initial)
        .groupBy("source", "outcome")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def plan_thresholds(logs: DataFrame, changes: DataFrame, budget: int = 5_000, initial: str = "DEBUG") -> DataFrame:
    """Per source, the lowest threshold at which no UTC day's log exceeds ``budget`` bytes.

    Sizes are those of the written lines, each with its LF. Where even UNKNOWN
    writes too much, it is the plan all the same and ``fits`` is false.
    ``current_bytes`` is what the source writes under its changing thresholds.
    """
    lines = format_lines(logs.where("message != ''")).select(
        "source", "seq", "rank", F.to_date("ts").alias("day"), (byte_length("line") + 1).alias("size")
    )
    size, rank = F.col("size"), F.col("rank")
    # one running total per threshold: a day's lines are added up before the shuffle
    written = {name: F.sum(F.when(rank >= k, size).otherwise(0)) for k, name in enumerate(LEVEL_NAMES)}
    written["current"] = F.sum(F.when(rank >= rank_of("threshold"), size).otherwise(0))
    days = with_thresholds(lines, changes, initial).groupBy("source", "day").agg(*[v.alias(name) for name, v in written.items()])
    totals = days.groupBy("source").agg(
        *[F.struct(F.max(name).alias("busiest"), F.sum(name).alias("total")).alias(name) for name in LEVEL_NAMES],
        F.sum("current").alias("current_bytes"),
    )
    plans = F.array(*[F.struct(F.lit(name).alias("level"), (F.col(name)["busiest"] <= int(budget)).alias("fits"), F.col(name).alias("bytes")) for name in LEVEL_NAMES])
    plan = F.coalesce(F.get(F.filter(plans, lambda p: p["fits"]), F.lit(0)), F.element_at(plans, -1))
    return totals.withColumn("_plan", plan).select(
        "source",
        F.col("_plan.level").alias("min_level"),
        F.col("_plan.fits").alias("fits"),
        F.col("_plan.bytes.total").alias("planned_bytes"),
        F.col("_plan.bytes.busiest").alias("busiest_day_bytes"),
        "current_bytes",
    )
