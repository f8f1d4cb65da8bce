"""Streaming delivery: console production, log writing, live thresholds and line merging.

Outputs are written per micro-batch into a folder named by the batch id and
replaced on replay, so a restart from the checkpoint never writes a line twice;
readers take the union of the batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from logloom.functions.lines import formatted_line
from logloom.operators import thresholds
from logloom.plans.producer import console_records, deliverable_lines
from logloom.sources.delivery import forward_lines, require_sink, write_custom
from logloom.sources.frames import decoded_line, frame_pieces, tail_chunks
from logloom.streaming import state


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def write_lines_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one batch's rows (table) and their text lines (log), replacing on replay."""
    df = df.persist()
    df.select("line").write.mode("overwrite").text(state.version_path(f"{out_dir}/log", batch_id, "batch="))
    state.write_version(df, f"{out_dir}/rows", batch_id)
    df.unpersist()


def read_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line of the text log written by a streaming job."""
    return spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(f"{out_dir}/log")


def read_rows(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    return state.all_versions(spark, f"{out_dir}/rows", schema).drop("batch_id")


def stream_produce_console(console_lines: DataFrame, out_dir: str, min_level: str = "DEBUG", available_now: bool = True):
    """The producer on a live console: tag, threshold, admit and format each line.

    A stream has no end to cut at, so the exit marker is ordinary text here.
    """
    records = console_records(console_lines, min_level, cut_at_exit=False).filter(F.col("message") != "")
    out = records.select("source", "seq", "level", formatted_line("entered_ts", "level", "message").alias("line"))
    writer = out.writeStream.foreachBatch(lambda b, i: write_lines_batch(b, out_dir, i))
    return _start(writer, f"{out_dir}/_checkpoint", available_now)


def stream_write_log(app_logs: DataFrame, out_dir: str, min_level: str = "DEBUG", available_now: bool = True):
    """Continuously append formatted, admitted application messages to a text log."""
    accepted = thresholds.admit(app_logs, min_level).filter(F.col("outcome") == "accepted")
    out = thresholds.format_lines(accepted.drop("level_name", "rank", "outcome")).select("source", "seq", "line")
    writer = out.writeStream.foreachBatch(lambda b, i: write_lines_batch(b, out_dir, i))
    return _start(writer, f"{out_dir}/_checkpoint", available_now)


def stream_apply_level_changes(app_logs: DataFrame, changes_path: str, out_dir: str, initial: str = "DEBUG",
                               available_now: bool = True):
    """Filter a stream by thresholds from a changes table that is re-read for every batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = batch.sparkSession.read.parquet(changes_path)
        kept = thresholds.apply_level_changes(batch, changes, initial)
        state.write_version(kept.select("source", "seq", "level", "message", "threshold"), f"{out_dir}/rows", batch_id)

    writer = app_logs.writeStream.foreachBatch(apply)
    return _start(writer, f"{out_dir}/_checkpoint", available_now)


DELIVERED_SCHEMA = StructType(
    [StructField("source", StringType()), StructField("seq", LongType()), StructField("level", StringType()), StructField("line", StringType())]
)


def stream_deliver_app_logs(app_logs: DataFrame, changes: DataFrame, out_dir: str, *, connect=None, sink_factory=None,
                            initial: str = "DEBUG", available_now: bool = True):
    """The logging library on a live stream: filter, format and deliver messages to a receiver outside.

    Give either ``connect`` (``sources.delivery.socket_connector``, or any
    factory of connections) or ``sink_factory`` (a user's own sink). A batch
    is recorded in ``out_dir/rows`` once all its lines are delivered. If the job
    fails before that, the batch is delivered again after the restart, so no
    line is lost and only a failure makes the receiver see one twice.
    """
    if (connect is None) == (sink_factory is None):
        raise ValueError("either a connection factory or a sink factory is required")
    if sink_factory is not None:
        require_sink(sink_factory)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        lines = deliverable_lines(batch, changes, initial).persist()
        if connect is not None:
            forward_lines(lines, connect)
        else:
            write_custom(lines, sink_factory)
        state.write_version(lines, f"{out_dir}/rows", batch_id)
        lines.unpersist()

    return _start(app_logs.writeStream.foreachBatch(deliver), f"{out_dir}/_checkpoint", available_now)


TAIL_SCHEMA = StructType(
    [StructField("source", StringType()), StructField("_text", StringType()), StructField("arrival_ts", TimestampType())]
)
MERGED_SCHEMA = StructType(
    [StructField("source", StringType()), StructField("arrival_ts", TimestampType()), StructField("line", StringType())]
)


def framed_batch(chunks: DataFrame, batch_id: int, out_dir: str) -> None:
    """Frame one batch of chunks, continuing each source's unterminated tail from earlier batches.

    Chunks of a source must arrive in ``seq`` order across batches.
    """
    spark = chunks.sparkSession
    tails = state.previous(spark, f"{out_dir}/state/tails", batch_id, TAIL_SCHEMA)
    lines, new_tails = frame_pieces(chunks.unionByName(tail_chunks(tails)))
    out = lines.select("source", "arrival_ts", decoded_line("_text").alias("line"))
    state.write_version(out, f"{out_dir}/framed", batch_id)
    # a source without new chunks keeps its old tail
    kept = tails.join(new_tails.select("source"), "source", "left_anti")
    state.write_version(new_tails.unionByName(kept), f"{out_dir}/state/tails", batch_id)


def stream_lines(lines: DataFrame, chunks: DataFrame, out_dir: str, available_now: bool = True):
    """Merge received lines and framed byte streams into one table of lines, repeats kept."""
    received = lines.select("source", "arrival_ts", "line")
    q1 = _start(received.writeStream.format("parquet").option("path", f"{out_dir}/received"),
                f"{out_dir}/_checkpoint/received", available_now)
    q2 = _start(chunks.writeStream.foreachBatch(lambda b, i: framed_batch(b, i, out_dir)),
                f"{out_dir}/_checkpoint/framed", available_now)
    return q1, q2


def read_merged_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    received = spark.read.schema(MERGED_SCHEMA).parquet(f"{out_dir}/received")
    framed = state.all_versions(spark, f"{out_dir}/framed", MERGED_SCHEMA).drop("batch_id")
    return received.unionByName(framed)


