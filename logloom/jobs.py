"""Ready-to-run jobs over a folder of input tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the result DataFrame (lazily, except
for jobs whose purpose is to write: those write first and return what they
wrote). Outputs that jobs must persist go under the session's shared
checkpoint folder (``logloom.session.job_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import hashlib
import os

from logloom.operators import connections, console, context, delivery, history, parsing, reports, stats, thresholds, timeline
from logloom.plans import collector, producer
from logloom.plans.ordered import large_keys, time_splits
from logloom.session import job_dir
from logloom.sources.files import replace_table
from logloom.sources.frames import frame_lines as _frame_lines
from logloom.sources.tables import read_table, require_schema


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "received_lines")


def _counted(spark, tables_dir):
    return parsing.counted_lines(_lines(spark, tables_dir))


def _splits(spark, tables_dir):
    # block boundaries come from the raw arrival column, which is cheap to scan
    return time_splits(_lines(spark, tables_dir).select("arrival_ts"), "arrival_ts")


def _source_blocks(spark, tables_dir):
    """Block boundaries, and the sources that need them."""
    splits = _splits(spark, tables_dir)
    return {"splits": splits, "large": large_keys(_lines(spark, tables_dir).select("source"), ["source"], splits)}


# --- snapshot family -------------------------------------------------------


def total_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.total_count(_counted(spark, tables_dir))


def level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.level_counts(_counted(spark, tables_dir))


def length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.length_stats(_counted(spark, tables_dir))


def last_hour_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.last_hour_count(_counted(spark, tables_dir))


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.snapshot(_counted(spark, tables_dir))


def archive_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.snapshot(_counted(spark, tables_dir), time="ts")


def daily_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.daily_snapshots(_counted(spark, tables_dir))


def changed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.changed_snapshots(stats.hourly_snapshots(_counted(spark, tables_dir)))


def render_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_source = stats.snapshot(_counted(spark, tables_dir), by=("source",))
    return stats.render_reports(per_source)


# --- dashboards ------------------------------------------------------------


def hourly_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_level_counts(_counted(spark, tables_dir))


def service_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.service_level_counts(_counted(spark, tables_dir), read_table(spark, tables_dir, "producers"))


def top_error_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_error_sources(_counted(spark, tables_dir))


def length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.length_histogram(_counted(spark, tables_dir))


def error_burst_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.error_burst_windows(_counted(spark, tables_dir))


def level_mix_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.level_mix_shift(_counted(spark, tables_dir))


def new_error_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_error_patterns(_counted(spark, tables_dir), read_table(spark, tables_dir, "producers"))


def top_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_messages(_counted(spark, tables_dir))


def approx_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_length_quantiles(_counted(spark, tables_dir))


def approx_distinct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_messages(_counted(spark, tables_dir))


def embedded_ts_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.embedded_ts_skew(_counted(spark, tables_dir))


def silent_producers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.silent_producers(_counted(spark, tables_dir), read_table(spark, tables_dir, "producers"))


def unregistered_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unregistered_sources(_lines(spark, tables_dir), read_table(spark, tables_dir, "producers"))


# --- parsing and quarantine ------------------------------------------------


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsing.parse_log_lines(_lines(spark, tables_dir))
    return parsed.select("source", "seq", "arrival_ts", "ts", "level", "rank", "message", "message_length")


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.split_rejects(_lines(spark, tables_dir))


def guard_line_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(_out(spark, "guard_line_size", tables_dir), "oversized")
    return collector.set_oversized_aside(_lines(spark, tables_dir), path)[1]


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.reject_reason_counts(_lines(spark, tables_dir))


def reject_rate_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.reject_rate_alerts(_lines(spark, tables_dir))


# --- delivery quality ------------------------------------------------------


def duplicate_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.duplicate_resends(_lines(spark, tables_dir))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.arrival_lateness(_lines(spark, tables_dir))


def producer_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.producer_activity_sessions(_lines(spark, tables_dir), splits=_splits(spark, tables_dir))


# --- ordered history -------------------------------------------------------


def running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.running_stats(_counted(spark, tables_dir), splits=_splits(spark, tables_dir))


def trailing_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.trailing_hour(_counted(spark, tables_dir), splits=_splits(spark, tables_dir))


def every_n_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.every_n_reports(_counted(spark, tables_dir), 10, splits=_splits(spark, tables_dir))


def source_every_n_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.every_n_reports(_counted(spark, tables_dir), 10, by=("source",), **_source_blocks(spark, tables_dir))


# --- application logs and thresholds ---------------------------------------


def _app_logs(spark, tables_dir):
    return read_table(spark, tables_dir, "app_logs")


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "level_changes")


def normalize_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return thresholds.normalize_levels(_app_logs(spark, tables_dir)).select("source", "seq", "level", "level_name", "rank")


def filter_min_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return thresholds.filter_min_level(_app_logs(spark, tables_dir)).select("source", "seq", "ts", "level", "message")


def admit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return thresholds.admit(_app_logs(spark, tables_dir)).select("source", "seq", "level_name", "outcome")


def format_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return thresholds.format_lines(_app_logs(spark, tables_dir)).select("source", "seq", "line")


def apply_level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = thresholds.apply_level_changes(_app_logs(spark, tables_dir), _changes(spark, tables_dir))
    return out.select("source", "seq", "level", "message", "threshold")


def threshold_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return thresholds.threshold_ranges(_changes(spark, tables_dir))


def plan_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest threshold of each logger that keeps its daily log within the size budget."""
    return thresholds.plan_thresholds(_app_logs(spark, tables_dir), _changes(spark, tables_dir))


def filter_by_producer_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = thresholds.filter_by_producer_default(_app_logs(spark, tables_dir), read_table(spark, tables_dir, "producers"))
    return out.select("source", "seq", "level", "threshold")


def level_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return thresholds.level_outcome_counts(_app_logs(spark, tables_dir), _changes(spark, tables_dir))


def roundtrip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.roundtrip_failures(thresholds.format_lines(_app_logs(spark, tables_dir)))


# --- console producer ------------------------------------------------------


def _console(spark, tables_dir):
    return read_table(spark, tables_dir, "console_input")


def drop_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return console.drop_blank(_console(spark, tables_dir))


def take_until(spark: SparkSession, tables_dir: str) -> DataFrame:
    return console.take_until(_console(spark, tables_dir))


def parse_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return console.parse_tagged(_console(spark, tables_dir)).select("source", "seq", "level", "message")


def console_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return console.console_session_summary(_console(spark, tables_dir))


# --- jobs that write -------------------------------------------------------


def _out(spark, name, tables_dir):
    """A stable output folder per job and input folder, under the shared checkpoint root."""
    place = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    key = hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, name, key)


def produce_console_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return producer.produce_console_logs(_console(spark, tables_dir), _out(spark, "produce_console_logs", tables_dir))


def write_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(_out(spark, "write_log", tables_dir), "log")
    return producer.write_log(_app_logs(spark, tables_dir), path)


def deliver_app_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return producer.deliver_app_logs(
        _app_logs(spark, tables_dir), _changes(spark, tables_dir), _out(spark, "deliver_app_logs", tables_dir)
    )


def collect_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collector.collect_stats(_lines(spark, tables_dir), _out(spark, "collect_stats", tables_dir))


def collect_stats_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collector.collect_stats(
        _lines(spark, tables_dir), _out(spark, "collect_stats_by_source", tables_dir), by=("source",), archive=False
    )


def collect_stats_from_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    chunks = read_table(spark, tables_dir, "byte_chunks")
    return collector.collect_stats_from_chunks(chunks, _out(spark, "collect_stats_from_chunks", tables_dir))


def ingest_received_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    require_schema(spark, tables_dir, "received_lines")
    typed, _ = collector.ingest(_lines(spark, tables_dir), os.path.join(_out(spark, "ingest_received_lines", tables_dir), "ingest"))
    return typed


def archive_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(_out(spark, "archive_raw_lines", tables_dir), "raw_archive")
    return collector.archive_raw(_lines(spark, tables_dir), path)


def error_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every error with the lines that its producer logged around it."""
    return context.error_context(_lines(spark, tables_dir))


def dedupe_received_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = os.path.join(_out(spark, "dedupe_received_lines", tables_dir), "deduped")
    replace_table(delivery.dedupe_received_lines(_lines(spark, tables_dir)), path)
    return spark.read.parquet(path)


def frame_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame_lines(read_table(spark, tables_dir, "byte_chunks")).select("source", "line_no", "line", "line_bytes")


def connection_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each producer connection lost to the pending-buffer limit or an unfinished last line."""
    return connections.connection_losses(read_table(spark, tables_dir, "byte_chunks"))


def rebuild_multiline_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with the lines that continue them; lines that belong to none are written apart."""
    messages, aside = connections.rebuild_messages(_frame_lines(read_table(spark, tables_dir, "byte_chunks")))
    replace_table(aside, os.path.join(_out(spark, "rebuild_multiline_messages", tables_dir), "aside"))
    return messages


def console_to_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console text, logged with the current time, as the collector counts it per session."""
    return producer.console_to_collector(_console(spark, tables_dir), _out(spark, "console_to_collector", tables_dir))


def timeout_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.timeout_reports(_counted(spark, tables_dir), n=10, timeout_s=600, splits=_splits(spark, tables_dir))


def timeout_reports_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.timeout_reports(
        _counted(spark, tables_dir), n=10, timeout_s=600, by=("source",), **_source_blocks(spark, tables_dir)
    )
