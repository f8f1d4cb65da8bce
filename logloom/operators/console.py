"""The console producer's treatment of typed text: cut at the exit marker,
skip blank lines and read an optional leading level tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.levels import canonical_level
from logloom.functions.lines import parse_tagged_columns

EXIT_MARKER = "exit"
_NOT_BLANK = "[^ \t]"


def not_blank(col: str = "line"):
    """True when the text holds a character other than space and tab (CR, LF count as content)."""
    return F.col(col).rlike(_NOT_BLANK)


def drop_blank(lines: DataFrame, col: str = "line") -> DataFrame:
    return lines.filter(not_blank(col))


def marker_seqs(lines: DataFrame, marker: str = EXIT_MARKER, col: str = "line") -> DataFrame:
    """Per source, the smallest seq whose text equals the marker exactly."""
    return lines.filter(F.col(col) == F.lit(marker)).groupBy("source").agg(F.min("seq").alias("_exit_seq"))


def mark_after_exit(lines: DataFrame, marker: str = EXIT_MARKER, col: str = "line") -> DataFrame:
    """Add ``after_exit``: the row is the first marker of its source or later."""
    joined = lines.join(marker_seqs(lines, marker, col), "source", "left")
    return joined.withColumn(
        "after_exit", F.coalesce(F.col("seq") >= F.col("_exit_seq"), F.lit(False))
    ).drop("_exit_seq")


def take_until(lines: DataFrame, marker: str = EXIT_MARKER, col: str = "line") -> DataFrame:
    """Rows before each source's first exact marker; sources without one keep every row.

    The marker positions are one small row per source, joined back by source.
    """
    return mark_after_exit(lines, marker, col).filter(~F.col("after_exit")).drop("after_exit")


def parse_tagged(lines: DataFrame, default_level: str = "DEBUG", col: str = "line") -> DataFrame:
    """Add ``level``, ``message`` and ``tagged`` from text with an optional leading tag."""
    return parse_tagged_columns(lines, col, canonical_level(default_level))


def console_session_summary(lines: DataFrame, marker: str = EXIT_MARKER, col: str = "line") -> DataFrame:
    """Per session: all lines, lines cut at exit, blank, tagged, untagged and empty tagged messages."""
    marked = parse_tagged(mark_after_exit(lines, marker, col), "DEBUG", col)
    kept = ~F.col("after_exit")
    blank = ~not_blank(col)
    content = kept & ~blank
    return marked.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("after_exit")).alias("after_exit"),
        F.count_if(kept & blank).alias("blank"),
        F.count_if(content & F.col("tagged")).alias("tagged"),
        F.count_if(content & ~F.col("tagged")).alias("untagged"),
        F.count_if(content & F.col("tagged") & (F.col("message") == "")).alias("empty_messages"),
    )
