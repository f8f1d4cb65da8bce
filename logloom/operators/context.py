"""Errors together with the lines that the same producer logged around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.delivery import SEQ_BLOCK, dedupe_received_lines
from logloom.operators.parsing import classify_lines
from logloom.plans.ordered import running


def error_context(lines: DataFrame, before: int = 3, after: int = 3, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """Every ERROR and UNKNOWN line with the ``before`` lines ahead of it and the ``after`` lines behind it.

    Lines are counted in order of ``seq``, malformed, oversized and empty ones
    included; resent copies count once. A line near several errors appears
    once, and lines without a gap between them share the ``block_seq`` of their
    first. The search runs on sequence numbers alone, in blocks of
    ``seq_block``; text is only joined to the lines that are returned.
    """
    if int(before) < 0 or int(after) < 0:
        raise ValueError("before and after must not be negative")
    severe = F.col("reject_reason").isNull() & (F.col("rank") >= 3)
    marked = classify_lines(lines).groupBy("source", "seq").agg(F.max(severe).alias("is_error"))
    blocked = marked.withColumn("_block", F.floor(F.col("seq") / int(seq_block)))
    numbered = running(blocked, ["source"], "_block", ["seq"], {"_n": ("sum", F.lit(1))})
    error = F.when(F.col("is_error"), F.col("_n"))
    behind = running(numbered, ["source"], "_block", ["seq"], {"_last": ("max", error)}, include_current=False)
    backwards = behind.withColumn("_back", -F.col("_block"))
    around = running(backwards, ["source"], "_back", [F.col("seq").desc()], {"_next": ("min", error)})

    def near(n):
        ahead = F.coalesce(F.col("_next") - n <= int(before), F.lit(False))
        return ahead | F.coalesce(n - F.col("_last") <= int(after), F.lit(False))

    # what lies around the line before this one follows from the same two errors
    follows = (F.col("_n") > 1) & near(F.col("_n") - 1)
    kept = around.where(near(F.col("_n"))).withColumn("_first", F.when(~follows, F.col("seq")))
    context = running(kept, ["source"], "_block", ["seq"], {"block_seq": ("max", "_first")})
    found = lines.join(context.select("source", "seq", "block_seq", "is_error"), ["source", "seq"])
    return dedupe_received_lines(found).select("source", "block_seq", "seq", "arrival_ts", "is_error", "line")
