"""Received lines: size guard, formatted-line parsing and quarantine.

All of it is a single narrow projection and filter per row, so it pipelines
with the scan in one stage and works unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.lines import MAX_LINE_BYTES, TOO_LONG, byte_length, is_valid_line, parse_line_columns

PARSED_COLUMNS = ("ts", "level", "rank", "message", "message_length")


def _check_max_bytes(max_bytes: int) -> int:
    if max_bytes is None or int(max_bytes) < 0:
        raise ValueError("max_bytes must be a non-negative integer")
    return int(max_bytes)


def within_size(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES, line: str = "line") -> DataFrame:
    """Rows whose line has at most ``max_bytes`` UTF-8 bytes (NULL lines pass on)."""
    limit = _check_max_bytes(max_bytes)
    size = byte_length(line)
    return lines.filter(size.isNull() | (size <= limit))


def oversized_lines(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES, line: str = "line") -> DataFrame:
    """Rows whose line is longer than ``max_bytes`` bytes, with ``line_bytes``."""
    limit = _check_max_bytes(max_bytes)
    return lines.withColumn("line_bytes", byte_length(line)).filter(F.col("line_bytes") > limit)


def guard_line_size(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES, line: str = "line"):
    """Split lines at the byte cap: ``(within, quarantined)``. Lines of exactly the cap pass."""
    return within_size(lines, max_bytes, line), oversized_lines(lines, max_bytes, line)


def classify_lines(lines: DataFrame, max_bytes: int | None = MAX_LINE_BYTES, line: str = "line") -> DataFrame:
    """Add the parsed columns and ``reject_reason`` (NULL for valid lines).

    With ``max_bytes`` set, lines over the cap get ``too_long`` before any parse check.
    """
    parsed = parse_line_columns(lines, line, (*PARSED_COLUMNS, "reject_reason"))
    if max_bytes is None:
        return parsed
    too_long = byte_length(line) > _check_max_bytes(max_bytes)
    return parsed.withColumn("reject_reason", F.when(too_long, F.lit(TOO_LONG)).otherwise(F.col("reject_reason")))


def parse_log_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Valid formatted lines as typed records; the raw line column is dropped.

    Validity is tested on the raw line first, so only valid lines are parsed
    and the filter never carries a copy of the parser.
    """
    valid = lines.filter(is_valid_line(line))
    return parse_line_columns(valid, line, PARSED_COLUMNS).drop(line)


def split_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """Invalid lines with the first failing check as ``reject_reason``; other columns unchanged."""
    return parse_line_columns(lines, line, ("reject_reason",)).filter(F.col("reject_reason").isNotNull())


def counted_lines(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES, line: str = "line") -> DataFrame:
    """The rows every collector metric counts: within the cap and valid, parsed.

    The cheap byte-length test runs first so oversized lines are never parsed.
    """
    return parse_log_lines(within_size(lines, max_bytes, line).filter(F.col(line).isNotNull()), line)


def quarantine(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES, line: str = "line") -> DataFrame:
    """Rows kept out of every metric, with reason ``too_long`` or the parse reason."""
    return (
        classify_lines(lines, max_bytes, line)
        .filter(F.col("reject_reason").isNotNull())
        .drop(*PARSED_COLUMNS)
    )


def reject_reason_counts(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES, by=("source",)) -> DataFrame:
    """Quarantined rows per key and reason (data-quality monitoring)."""
    return quarantine(lines, max_bytes).groupBy(*by, "reject_reason").agg(F.count(F.lit(1)).alias("rows"))


def roundtrip_failures(formatted: DataFrame, line: str = "line") -> DataFrame:
    """Formatted lines that do not parse back as exactly one valid piece with the same
    level and a message length equal to the message's bytes.

    Each line is split at LF and every piece goes through the real parser;
    pieces are regrouped by a row id assigned before the split.
    """
    rows = formatted.withColumn("_row", F.monotonically_increasing_id())
    pieces = rows.select(
        "_row", F.col("level").alias("_want_level"), byte_length("message").alias("_want_bytes"),
        F.explode(F.split(F.col(line), "\n", -1)).alias("_piece"),
    )
    parsed = classify_lines(pieces, None, "_piece")
    valid = F.col("reject_reason").isNull()
    match = valid & (F.col("level") == F.col("_want_level")) & (F.col("message_length") == F.col("_want_bytes"))
    per_row = parsed.groupBy("_row").agg(
        F.count_if(valid).alias("_valid"), F.count_if(match).alias("_match")
    )
    failed = per_row.filter(~((F.col("_valid") == 1) & (F.col("_match") == 1)))
    return rows.join(failed, "_row", "left_semi").select("source", "seq", line)


def reject_rate_alerts(
    lines: DataFrame,
    max_share: float = 0.05,
    min_lines: int = 20,
    max_bytes: int = MAX_LINE_BYTES,
    time: str = "arrival_ts",
) -> DataFrame:
    """Producer-hours whose share of quarantined lines exceeds ``max_share``.

    Every received row counts in ``received`` (NULL and empty lines included);
    oversized and malformed ones also count in ``quarantined``. Hours with
    fewer than ``min_lines`` rows are too small to assess and are left out.
    Hours are fixed UTC hours of ``time``. One partial aggregate per
    (source, hour), so a hot producer is combined map-side.
    """
    hour_us = 3_600_000_000
    hour = F.timestamp_micros(F.floor(F.unix_micros(F.col(time)) / F.lit(hour_us)) * F.lit(hour_us))
    flagged = classify_lines(lines, max_bytes).select("source", hour.alias("hour"), F.col("reject_reason").isNotNull().alias("_bad"))
    per_hour = flagged.groupBy("source", "hour").agg(
        F.count(F.lit(1)).alias("received"), F.count_if(F.col("_bad")).alias("quarantined")
    )
    share = F.col("quarantined") / F.col("received")
    return per_hour.withColumn("reject_share", share.cast("double")).filter(
        (F.col("received") >= int(min_lines)) & (F.col("reject_share") > float(max_share))
    )

