"""What producer connections lost, and messages that span several of their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.lines import MAX_LINE_BYTES, is_valid_line, parse_line_columns
from logloom.plans.ordered import running
from logloom.sources.frames import chunk_positions, frame_lines

LINE_BIN = 65_536


def connection_losses(chunks: DataFrame, max_pending: int = MAX_LINE_BYTES) -> DataFrame:
    """Bytes that each connection lost, and the lines that came through.

    A connection is closed at the first chunk before which more than
    ``max_pending`` bytes wait for their LF (``closed_seq``); those bytes and
    everything later are lost. An open connection loses only what follows its
    last LF. A long line counts if its LF came in time.
    """
    positions = chunk_positions(chunks)
    closings = positions.where(F.col("pending") > max_pending).groupBy("source").agg(F.min("seq").alias("closed_seq"))
    placed = positions.join(closings, "source", "left")
    in_time = F.col("closed_seq").isNull() | (F.col("seq") < F.col("closed_seq"))
    totals = placed.groupBy("source").agg(
        F.sum("bytes").alias("total_bytes"),
        F.coalesce(F.sum(F.when(in_time, F.col("lines"))), F.lit(0)).cast("bigint").alias("lines"),
        F.max("closed_seq").alias("closed_seq"),
        F.coalesce(F.max(F.when(in_time, F.col("ended_bytes"))), F.lit(0)).alias("_kept"),
    )
    framed = frame_lines(chunks, positions=placed.where(in_time))
    valid = framed.where(is_valid_line("line")).groupBy("source").agg(F.count(F.lit(1)).alias("_valid"))
    return totals.join(valid, "source", "left").select(
        "source",
        "total_bytes",
        "lines",
        F.coalesce("_valid", F.lit(0)).cast("bigint").alias("valid_lines"),
        "closed_seq",
        (F.col("total_bytes") - F.col("_kept")).alias("lost_bytes"),
    )


def rebuild_messages(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES):
    """Rejoin messages whose later lines arrived as lines of their own, such as stack traces.

    ``lines`` has ``source, line_no, line, line_bytes``. A valid log line opens
    a message, and lines that begin with no bracket continue it. Oversized
    lines and broken log lines are damaged: they end the open message, since
    what follows may belong to them. Returns ``(messages, aside)``; every line
    is in exactly one of them. ``aside`` holds the damaged lines and those that
    continue no message.
    """
    valid = F.coalesce(is_valid_line("line"), F.lit(False))
    damaged = (F.col("line_bytes") > max_bytes) | (~valid & F.startswith(F.col("line"), F.lit("[")))
    # the latest line that opened a message or was damaged; odd numbers stand for open messages
    mark = F.when(damaged, F.col("line_no") * 2).when(valid, F.col("line_no") * 2 + 1)
    blocked = lines.select("source", "line_no", "line", "line_bytes", F.floor(F.col("line_no") / LINE_BIN).alias("_block"))
    marked = running(blocked, ["source"], "_block", ["line_no"], {"_mark": ("max", mark)})
    belongs = F.coalesce(F.col("_mark") % 2 == 1, F.lit(False))
    aside = marked.where(~belongs).select("source", "line_no", "line", "line_bytes")

    opened = F.floor(F.col("_mark") / 2).alias("_opened")
    texts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = marked.where(belongs).groupBy("source", opened).agg(F.transform(texts, lambda x: x["line"]).alias("_lines"))
    parsed = parse_line_columns(joined.withColumn("_line", F.element_at("_lines", 1)), "_line", ("level", "message"))
    message = F.array_join(F.concat(F.array("message"), F.slice("_lines", 2, F.size("_lines"))), "\n")
    messages = parsed.select("source", F.col("_opened").alias("line_no"), "level", message.alias("message"), F.size("_lines").cast("bigint").alias("lines"))
    return messages.select("source", "line_no", "level", "message", F.octet_length("message").cast("bigint").alias("message_length"), "lines"), aside
