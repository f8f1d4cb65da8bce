"""The console producer and the logging library as batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.levels import canonical_level, rank_of, rank_value
from logloom.functions.lines import formatted_line
from logloom.functions.stats import finish_columns, partial_aggs
from logloom.operators import console, parsing, thresholds
from logloom.sources.files import append_table, append_text, replace_table


def console_records(console_lines: DataFrame, min_level: str = "DEBUG", cut_at_exit: bool = True) -> DataFrame:
    """Console text to records that pass the threshold (empty messages included).

    The threshold doubles as the default level, so untagged lines always pass.
    """
    level = canonical_level(min_level)
    rows = console.take_until(console_lines) if cut_at_exit else console_lines
    tagged = console.parse_tagged(console.drop_blank(rows), level)
    return tagged.filter(rank_of("level") >= rank_value(level))


def produce_console_logs(console_lines: DataFrame, out_dir: str, min_level: str = "DEBUG", cut_at_exit: bool = True) -> DataFrame:
    """The producer job: cut at exit, skip blanks, tag, threshold, admit and format.

    Appends the lines to ``out_dir/log`` and the per-source count of rows
    rejected for an empty message to ``out_dir/empty_messages``.
    """
    records = console_records(console_lines, min_level, cut_at_exit)
    empty = F.col("message") == ""
    append_table(
        records.filter(empty).groupBy("source").agg(F.count(F.lit(1)).alias("rows")),
        os.path.join(out_dir, "empty_messages"),
    )
    out = records.filter(~empty).select(
        "source", "seq", "level", formatted_line("entered_ts", "level", "message").alias("line")
    )
    append_text(out, os.path.join(out_dir, "log"))
    return out


def console_to_collector(console_lines: DataFrame, out_dir: str, min_level: str = "DEBUG") -> DataFrame:
    """From console text to the collector's statistics of each session, through a written log.

    The lines carry the time at which they are written to ``out_dir/log``; the
    collector reads them back from there. A message with an LF arrives as
    several lines, each judged alone, and oversized and malformed lines go to
    ``out_dir/rejects``. ``last_ts`` is the latest time written on a counted line.
    """
    records = console_records(console_lines, min_level).filter(F.col("message") != "")
    log = os.path.join(out_dir, "log")
    stamped = thresholds.format_lines(records, time=None).select("source", "seq", F.col("ts").alias("stamped_ts"), "line")
    replace_table(stamped, log)
    written = console_lines.sparkSession.read.schema(stamped.schema).parquet(log)
    received = written.withColumn("line", F.explode(F.split("line", "\n", -1)))
    replace_table(parsing.quarantine(received), os.path.join(out_dir, "rejects"))
    totals = parsing.counted_lines(received).groupBy("source").agg(*partial_aggs(), F.max("stamped_ts").alias("last_ts"))
    return totals.select("source", *finish_columns(), "last_ts")


def write_log(logs: DataFrame, path: str, min_level: str = "DEBUG") -> DataFrame:
    """Append the formatted lines of admitted messages to a text folder; return them."""
    if path is None or str(path).strip() == "":
        raise ValueError("an output path is required")
    accepted = thresholds.admit(logs, min_level).filter(F.col("outcome") == "accepted")
    out = thresholds.format_lines(accepted.drop("level_name", "rank", "outcome")).select("source", "seq", "line")
    append_text(out, path)
    return out


def deliver_app_logs(logs: DataFrame, changes: DataFrame, out_dir: str, initial: str = "DEBUG") -> DataFrame:
    """The logging library as a job: changing thresholds, admit, format, append.

    Writes the formatted lines to ``out_dir/log`` (appended) and the
    per-source counts of filtered and invalid rows to ``out_dir/outcomes``.
    """
    if out_dir is None or str(out_dir).strip() == "":
        raise ValueError("an output path is required")
    labelled = _labelled(logs, changes, initial)
    append_table(
        labelled.filter(F.col("outcome").isin("filtered", "invalid"))
        .groupBy("source", "outcome")
        .agg(F.count(F.lit(1)).alias("rows")),
        os.path.join(out_dir, "outcomes"),
    )
    out = _accepted_lines(labelled)
    append_text(out, os.path.join(out_dir, "log"))
    return out


def _labelled(logs: DataFrame, changes: DataFrame, initial: str) -> DataFrame:
    return thresholds.admit_with_changes(logs, changes, initial).filter(F.col("outcome") != "bad_level")


def _accepted_lines(labelled: DataFrame) -> DataFrame:
    accepted = labelled.filter((F.col("outcome") == "accepted") & F.col("ts").isNotNull())
    return accepted.select(
        "source", "seq", F.col("level_name").alias("level"),
        formatted_line("ts", "level_name", "message").alias("line"),
    )


def deliverable_lines(logs: DataFrame, changes: DataFrame, initial: str = "DEBUG") -> DataFrame:
    """The formatted lines of the messages that pass their source's changing threshold."""
    return _accepted_lines(_labelled(logs, changes, initial))
