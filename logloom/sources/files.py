"""Plain-text log files: scanning them into a lines table and appending to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """Scan text files into ``source`` (the file path), ``line_no`` and ``line``.

    Lines split on LF only: a CR stays in the line, an unterminated last line
    is kept and a trailing LF adds no empty line. The text source has no line
    numbers, so one scan counts the lines of every file split, and a second one
    adds to each line's place in its split the lines of the splits before it.
    Only the counts are shuffled, never a line.
    """
    raw = spark.read.option("lineSep", "\n").text(paths)
    scanned = raw.select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = scanned.groupBy("source", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("source").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1))
    shifts = splits.select("source", "_split", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # one row for each file split, far fewer than the lines themselves
    placed = scanned.join(F.broadcast(shifts), ["source", "_split"])
    return placed.select("source", (F.col("_row") + F.col("_shift")).cast("bigint").alias("line_no"), "line")


def _require_path(path: str) -> str:
    if path is None or str(path).strip() == "":
        raise ValueError("an output path is required")
    return str(path)


def append_text(lines: DataFrame, path: str, col: str = "line") -> None:
    """Append one text line per row (each followed by LF) to a folder, keeping earlier output."""
    lines.select(F.col(col).alias("value")).write.mode("append").text(_require_path(path))


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a table folder (raw archives, quarantines)."""
    df.write.mode("append").format(fmt).save(_require_path(path))


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> None:
    """Write a table folder, replacing what an earlier run wrote there."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(_require_path(path))
