"""Rebuilding text lines from raw byte chunks read per producer connection.

Bytes are decoded as ISO-8859-1, where one character is one byte, so a UTF-8
character cut between two chunks survives and byte lengths stay exact.

What a line needs to know about earlier chunks follows from a few numbers for
each: its bytes, the place of its last LF and the lines it ends. A scan over
these numbers (``chunk_positions``) tells how many bytes were pending and how
many lines had ended before each chunk. The text is then joined with them once:
lines that lie within a chunk are complete and already numbered, and only the
pieces of lines that cross chunks are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.plans.ordered import running
from logloom.session import checkpoint_root

SEQ_BIN = 65_536
_LATIN1 = "ISO-8859-1"


def chunk_positions(chunks: DataFrame, seq_bin: int = SEQ_BIN) -> DataFrame:
    """Where each chunk stands on its connection: one row with ``source`` and ``seq`` for each.

    ``bytes`` is its length and ``pending`` counts the bytes read since the last LF
    before it. ``lines`` counts the non-empty lines that end in it, ``lines_before``
    those that ended earlier. ``ended_bytes`` is the length of all data up to its last LF,
    NULL without one.
    """
    text = F.decode("data", _LATIN1)
    narrow = chunks.select(
        "source",
        "seq",
        F.floor(F.col("seq") / int(seq_bin)).alias("_block"),
        F.octet_length("data").cast("long").alias("bytes"),
        F.length(F.substring_index(text, "\n", -1)).alias("_tail"),
        F.regexp_count(text, F.lit("[^\n]\n")).alias("_full"),
        F.startswith(text, F.lit("\n")).alias("_lf_first"),
    )
    checkpoint_root(chunks.sparkSession)
    rows = narrow.repartition("source", "_block").checkpoint()

    earlier = Window.partitionBy("source", "_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_at", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)))
    rows = rows.withColumn("_end", F.when(F.col("_tail") < F.col("bytes"), F.col("_at") + F.col("bytes") - F.col("_tail")))
    blocks = rows.groupBy("source", "_block").agg(F.sum("bytes").alias("_bytes"), F.max("_end").alias("_last"))
    before = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_base", F.coalesce(F.sum("_bytes").over(before), F.lit(0)))
    blocks = blocks.select("source", "_block", "_base", F.max(F.col("_base") + F.col("_last")).over(before).alias("_ended"))

    placed = rows.withColumn("_near", F.max("_end").over(earlier)).join(blocks, ["source", "_block"])
    last_end = F.greatest(F.col("_base") + F.col("_near"), F.col("_ended"), F.lit(0))
    pending = F.col("_base") + F.col("_at") - last_end
    # an LF at the very start ends a line only if something of it was pending
    lines = F.col("_full") + (F.col("_lf_first") & (F.col("pending") > 0)).cast("long")
    placed = placed.select("source", "seq", "_block", "bytes", "_full", "_lf_first", pending.alias("pending"), (F.col("_base") + F.col("_end")).alias("ended_bytes"))
    counted = placed.withColumn("lines", lines).drop("_full", "_lf_first")
    return running(counted, ["source"], "_block", ["seq"], {"lines_before": ("sum", "lines")}, include_current=False).drop("_block")


def frame_pieces(chunks: DataFrame, seq_bin: int = SEQ_BIN, positions: DataFrame | None = None):
    """Non-empty terminated lines, numbered from 1 per source, and the unterminated tail of each source.

    Returns ``(lines, tails)``: ``lines`` has ``source, line_no, _text, arrival_ts``
    (``_text`` in ISO-8859-1); ``tails`` has ``source``, ``_text`` and the
    ``arrival_ts`` of its last chunk. Chunks without a row in ``positions`` are left out.
    """
    if positions is None:
        positions = chunk_positions(chunks, seq_bin)
    known = positions.select("source", "seq", "pending", "lines", "lines_before")
    text = chunks.select("source", "seq", "arrival_ts", "data").join(known, ["source", "seq"])
    split = text.withColumn("_pieces", F.split(F.decode("data", _LATIN1), "\n", -1)).drop("data")
    count, crosses = F.size("_pieces"), F.col("pending") > 0
    head = (crosses & (count > 1)).cast("int")

    inside = F.slice("_pieces", head + 1, F.greatest(count - 1 - head, F.lit(0)))
    complete = split.select(
        "source", "arrival_ts", (F.col("lines_before") + head + 1).alias("_first"), F.posexplode(F.filter(inside, lambda x: x != "")).alias("_j", "_text")
    ).select("source", (F.col("_first") + F.col("_j")).alias("line_no"), "_text", "arrival_ts")

    def piece(number, at, ends):
        return F.struct(number.alias("line_no"), F.element_at("_pieces", at).alias("text"), ends.alias("ends"))

    first = F.when(crosses | (count == 1), piece(F.col("lines_before") + 1, 1, count > 1))
    last = F.when((count > 1) & (F.element_at("_pieces", -1) != ""), piece(F.col("lines_before") + F.col("lines") + 1, -1, F.lit(False)))
    edges = split.select("source", "seq", "arrival_ts", F.inline(F.array_compact(F.array(first, last))))
    in_order = F.array_sort(F.collect_list(F.struct("seq", "text")))
    crossing = edges.groupBy("source", "line_no").agg(
        F.array_join(F.transform(in_order, lambda p: p["text"]), "").alias("_text"),
        F.max("ends").alias("_ended"),
        F.max(F.when(F.col("ends"), F.col("arrival_ts"))).alias("_end_ts"),
        F.max("arrival_ts").alias("_last_ts"),
    )
    joined = crossing.filter("_ended").select("source", "line_no", "_text", F.col("_end_ts").alias("arrival_ts"))
    return complete.unionByName(joined), crossing.filter("NOT _ended").select("source", "_text", F.col("_last_ts").alias("arrival_ts"))


def frame_lines(chunks: DataFrame, seq_bin: int = SEQ_BIN, positions: DataFrame | None = None) -> DataFrame:
    """Terminated, non-empty lines per source: ``source, line_no, line, line_bytes, arrival_ts``.

    ``arrival_ts`` is that of the chunk holding the line's LF. The unterminated
    tail after a source's last LF is dropped; a CR before the LF stays.
    """
    lines, _ = frame_pieces(chunks, seq_bin, positions)
    return lines.select(
        "source",
        F.col("line_no").cast("bigint").alias("line_no"),
        decoded_line("_text").alias("line"),
        F.length("_text").cast("bigint").alias("line_bytes"),
        "arrival_ts",
    )


def decoded_line(col: str):
    """The original bytes of an ISO-8859-1 text column, as a string."""
    return F.encode(F.col(col), _LATIN1).cast("string")


def tail_chunks(tails: DataFrame) -> DataFrame:
    """Unterminated tails as chunks that sort before every real chunk of their source."""
    return tails.select(
        "source", F.lit(-(2**62)).cast("bigint").alias("seq"), "arrival_ts", F.encode("_text", _LATIN1).alias("data")
    )
