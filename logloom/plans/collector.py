"""The statistics collector as batch jobs: guard, parse, quarantine, archive, report.

Raw text is scanned once per job: one pass classifies every line and writes a
table partitioned by ``status`` (``valid`` rows keep only typed columns,
``rejected`` rows keep the raw line and its reason). Statistics then read the
narrow valid partition back, so computing the default ``as_of`` and the
aggregates never rescans the raw text. Written tables also cut the lineage,
so a lost executor recomputes from them and not from the raw input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.lines import MAX_LINE_BYTES
from logloom.operators import parsing, stats
from logloom.sources.files import append_table, replace_table
from logloom.sources.frames import frame_lines

TYPED_COLUMNS = ("source", "seq", "arrival_ts", "ts", "level", "rank", "message", "message_length")
QUARANTINE_COLUMNS = ("source", "seq", "arrival_ts", "line", "reject_reason")


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def ingest(lines: DataFrame, path: str, max_bytes: int = MAX_LINE_BYTES, keys=("source", "seq", "arrival_ts")):
    """Classify and write ``lines`` to ``path``; return ``(typed, quarantine)`` read back.

    A rerun replaces the folder, so outputs are never duplicated.
    """
    classified = parsing.classify_lines(lines, max_bytes)
    valid = F.col("reject_reason").isNull()
    out = classified.select(
        *keys,
        F.when(~valid, F.col("line")).alias("line"),
        *[c for c in TYPED_COLUMNS if c not in keys],
        "reject_reason",
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )
    replace_table(out, path, partition_by=("status",))
    written = _spark(lines).read.schema(out.schema).parquet(path)  # without rows there are no files to infer it from
    typed = written.filter(F.col("status") == "valid").select(*keys, *[c for c in TYPED_COLUMNS if c not in keys])
    quarantine = written.filter(F.col("status") == "rejected").select(
        *keys, "line", "reject_reason"
    )
    return typed, quarantine


def set_oversized_aside(lines: DataFrame, path: str, max_bytes: int = MAX_LINE_BYTES):
    """Write lines over the byte cap to ``path``; return ``(lines within the cap, quarantine read back)``."""
    within, oversized = parsing.guard_line_size(lines, max_bytes)
    replace_table(oversized, path)
    return within, _spark(lines).read.schema(oversized.schema).parquet(path)


def archive_raw(lines: DataFrame, path: str) -> DataFrame:
    """Append every non-empty line, malformed and oversized ones included, unchanged."""
    kept = lines.filter(F.col("line").isNotNull() & (F.col("line") != ""))
    append_table(kept, path)
    return kept


def collect_stats(lines: DataFrame, out_dir: str, as_of=None, by=(), max_bytes: int = MAX_LINE_BYTES, archive: bool = True) -> DataFrame:
    """The collector job: archive, guard, parse, quarantine, then one snapshot (per key).

    Writes ``raw_archive`` (appended), ``ingest`` (typed and quarantined rows,
    replaced) and ``snapshot`` (replaced) under ``out_dir``; returns the snapshot.
    """
    if archive:
        archive_raw(lines, os.path.join(out_dir, "raw_archive"))
    typed, _ = ingest(lines, os.path.join(out_dir, "ingest"), max_bytes)
    # the written table is narrow: its latest arrival is a cheap one-column subquery
    at = stats.latest(typed, "arrival_ts") if as_of is None else as_of
    snap = stats.snapshot(typed, as_of=at, by=by)
    snap_path = os.path.join(out_dir, "snapshot")
    replace_table(snap, snap_path)
    return _spark(lines).read.parquet(snap_path)


def collect_stats_from_chunks(chunks: DataFrame, out_dir: str, as_of=None, max_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """The collector from raw connection bytes: frame per source, then as ``collect_stats``.

    A framed line arrives with the chunk holding its LF.
    """
    framed = frame_lines(chunks).select(
        "source", F.col("line_no").alias("seq"), "arrival_ts", "line"
    )
    return collect_stats(framed, out_dir, as_of=as_of, max_bytes=max_bytes, archive=False)
