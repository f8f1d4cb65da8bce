"""Trailing-hour counts and error alerts of a live stream, in Spark's keyed state.

A row counts from its arrival until it is an hour old. Time is cut into
buckets, and each bucket (of each share of the sources, for alerts) is one key
of Spark's state store. It holds the changes of the count inside the bucket,
and how many earlier rows are still in the hour when it begins. So a row touches
only the buckets of the hour after it, no key ever holds more than one bucket's
instants, and a late row corrects exactly the counts it belongs to, whatever
the order of delivery. The sources of a share are counted together in whole
arrays: one key per source would hold only an error or two, and calling
Python for each would take most of the time.

What has come due is published through the exactly-once file sink. Timers
publish the rest as the clock reaches it, also while no rows come. A bucket
that changes is published anew with a higher version; readers take the latest.
``keep`` after its last change, a bucket leaves the state. It must exceed how
late rows can come and how long the stream can be down, because rows for a
bucket that has left would count from zero.
"""

from __future__ import annotations

import itertools
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType, TimestampType

from logloom.operators.parsing import counted_lines
from logloom.streaming.stats import run_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000
#: Time of one key of the count. Each key that a batch touches costs some milliseconds, whatever it holds.
WIDTH_US = 10 * MINUTE_US
KEEP_MS = 7 * 24 * 3_600_000
#: How often a running stream looks for new rows and due timers.
CLOCK = "5 seconds"
TIMER_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

#: Parts into which the sources are divided for alerts.
SHARES = 16
#: Rows whose changes are combined before they are sent to their buckets.
ROWS_AT_ONCE = 500_000
#: Stands for an instant that is not known yet.
OPEN = np.iinfo(np.int64).min

#: Changes of one bucket as whole arrays; ``source`` holds positions in ``sources``.
PACKED = [StructField("sources", ArrayType(StringType())), *[StructField(c, BinaryType()) for c in ("source", "at", "change")]]
STATE = StructType([*PACKED, StructField("seen_us", LongType())])

STEPS = StructType([StructField("at", TimestampType()), StructField("last_hour_count", LongType())])
ALERTS = StructType([StructField("opened_ts", TimestampType()), StructField("resolved_ts", TimestampType()), StructField("peak_errors", LongType())])
BUCKET = [StructField("share", LongType()), StructField("bucket", LongType()), StructField("version", LongType())]
SOURCE = StructField("source", StringType())
CHANGES = StructType([*BUCKET[:2], *PACKED])


def summed(source: np.ndarray, at: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The changes by source and instant, each pair once; those that cancel out are left out."""
    order = np.lexsort((at, source))
    source, at = source[order], at[order]
    first = np.flatnonzero(np.append(True, (source[1:] != source[:-1]) | (at[1:] != at[:-1])))
    change = np.add.reduceat(change[order], first)
    kept = change != 0
    return source[first][kept], at[first][kept], change[kept]


def counts(source: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The count of each source after each of its changes."""
    total = np.cumsum(change)
    first = np.searchsorted(source, source)
    return total - total[first] + change[first]


def count_changes(rows: pd.DataFrame, width_us: int) -> pd.DataFrame:
    """The changes that rows of a source arriving at ``at`` (microseconds) make to its count, by bucket.

    Each row adds one at its arrival and removes one when it is more than an
    hour old. In every bucket that begins in between, it is carried in just
    before the start; carried rows are combined, so they stay few.
    """
    own, names = pd.factorize(rows["source"], use_na_sentinel=False)
    at = rows["at"].to_numpy(np.int64)
    leaves = at + HOUR_US + 1
    one = np.ones(len(at), np.int64)
    # how many rows are carried into a bucket changes after their first and after their last one
    source, bucket, change = summed(np.append(own, own), np.append(at, leaves) // width_us + 1, np.append(one, -one))
    count = counts(source, change)
    times = np.where(count > 0, np.append(bucket[1:], 0) - bucket, 0)
    into = np.repeat(bucket - np.cumsum(times) + times, times) + np.arange(times.sum())
    at = np.concatenate([at, leaves, into * width_us - 1])
    return pd.DataFrame({
        "source": names.take(np.concatenate([own, own, np.repeat(source, times)])),
        "bucket": np.concatenate([at[: 2 * len(own)] // width_us, into]),
        "at": at,
        "change": np.concatenate([one, -one, np.repeat(count, times)]),
    })


def packed(changes: pd.DataFrame) -> pd.DataFrame:
    """The changes of each bucket as one row of arrays."""
    number, names = pd.factorize(changes["source"], use_na_sentinel=False)
    names = [None if pd.isna(name) else name for name in names]
    order = np.lexsort((number, changes["bucket"]))
    bucket, number = changes["bucket"].to_numpy()[order], number[order].astype(np.int64)
    at, change = (changes[c].to_numpy(np.int64)[order] for c in ("at", "change"))
    bounds = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
    rows = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        # sorted, so that each source of the bucket begins where the number changes
        new = np.append(True, number[a + 1 : b] != number[a : b - 1])
        here = [names[i] for i in number[a:b][new]]
        rows.append((bucket[a], here, (np.cumsum(new) - 1).tobytes(), at[a:b].tobytes(), change[a:b].tobytes()))
    return pd.DataFrame(rows, columns=["bucket", *[f.name for f in PACKED]])


def packed_changes(batches, width_us: int, rows_at_once: int = ROWS_AT_ONCE):
    """The changes that rows make, by share and bucket, combined over many rows so that carried ones stay few."""
    waiting, n = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            waiting.append(batch)
            n += len(batch)
        if n and (batch is None or n >= rows_at_once):
            for share, rows in pd.concat(waiting).groupby("share"):
                yield packed(count_changes(rows, width_us)).assign(share=share)[CHANGES.fieldNames()]
            waiting, n = [], 0


def unpacked(sources: list, rows: pd.DataFrame) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Packed changes as arrays; ``sources`` keep their numbers, and new ones follow them."""
    numbers = {name: i for i, name in enumerate(sources)}
    source = [np.array([numbers.setdefault(name, len(numbers)) for name in names], np.int64)[np.frombuffer(own, np.int64)]
              for names, own in zip(rows["sources"], rows["source"])]
    at, change = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("at", "change"))
    return list(numbers), np.concatenate(source), at, change


def steps(source: np.ndarray, at: np.ndarray, count: np.ndarray, start: int, end: int, now: int) -> list[np.ndarray]:
    """The instants of a bucket at which the count changes, up to ``now``: source, instant and new count."""
    due = (at >= start) & (at <= now)
    return [source[due], at[due], count[due]]


def alert_spans(source: np.ndarray, at: np.ndarray, count: np.ndarray, start: int, end: int, now: int, least: int) -> list[np.ndarray]:
    """The spans of a bucket, up to ``now``, in which a count is at least ``least``: source, begin, end and peak.

    A span that reaches the end of the bucket ends there; one that is still
    open has no end.
    """
    due = (at <= now) & (now >= start)
    source, begin, count = source[due], np.maximum(at[due], start), count[due]
    other = source[1:] != source[:-1]
    until = np.append(np.where(other, end if now >= end else OPEN, begin[1:]), end if now >= end else OPEN)[: len(begin)]
    # earlier rows carried into the bucket may change again at its very start
    lasting = until != begin
    source, begin, until, count = source[lasting], begin[lasting], until[lasting], count[lasting]
    high = count >= least
    goes_on = high[1:] & high[:-1] & (source[1:] == source[:-1])
    first = np.flatnonzero(high & ~np.append(False, goes_on)[: len(high)])
    last = np.flatnonzero(high & ~np.append(goes_on, False)[: len(high)])
    # what follows a span before the next one is lower than its peak
    peak = np.maximum.reduceat(count, first) if len(first) else count[:0]
    return [source[first], begin[first], until[last], peak]


def _publisher(width_us: int, keep_ms: int, columns: list[str], result):
    """The state function of one bucket: merge its changes, publish what is due, set the next timer."""

    def publish(key, batches, state):
        now_ms = state.getCurrentProcessingTimeMs()
        now = now_ms * 1000
        start = key[-1] * width_us
        end = start + width_us
        sources, seen = [], start - 2
        source = at = change = np.empty(0, np.int64)
        if state.exists:
            sources, *kept, seen = state.get
            source, at, change = (np.frombuffer(values, np.int64) for values in kept)
        if state.hasTimedOut and seen >= end:
            state.remove()
            return
        before = result(source, at, counts(source, change), start, end, seen)
        if not state.hasTimedOut:
            sources, *new = unpacked(sources, pd.concat(batches))
            source, at, change = summed(*map(np.append, (source, at, change), new))
        after = result(source, at, counts(source, change), start, end, now)
        state.update((list(sources), source.tobytes(), at.tobytes(), change.tobytes(), now))
        waiting = [t for t in (at[at > now].min(initial=end), start, end) if t > now]
        state.setTimeoutDuration(math.ceil((int(min(waiting)) - now) / 1000) if waiting else keep_ms)
        if not all(map(np.array_equal, before, after)):
            # a bucket that has nothing to show any more replaces its last version by an empty row
            names, *values = after if len(after[0]) else [np.array([-1]), *[np.array([OPEN])] * len(columns)]
            found = {c: pd.arrays.IntegerArray(v, v == OPEN) for c, v in zip(columns, values)}
            yield pd.DataFrame({**found, "source": np.array([*sources, None], dtype=object)[names], "share": key[0], "bucket": key[1], "version": now_ms})

    return publish


def _stream(rows: DataFrame, shares: int, schema: StructType, width_us: int, keep_ms: int, result, out_dir: str, available_now: bool):
    """Keep the changes of ``rows`` by share of the sources and bucket, and write what ``result`` makes of them to ``out_dir``."""
    if HOUR_US % width_us:
        raise ValueError("an hour must be a whole number of buckets")
    share = F.pmod(F.xxhash64("source"), F.lit(shares))
    times = rows.select("source", F.unix_micros("arrival_ts").alias("at"), share.alias("share"))
    changes = times.mapInPandas(lambda batches: packed_changes(batches, width_us), CHANGES)
    columns = schema.fieldNames()
    published = changes.groupBy("share", "bucket").applyInPandasWithState(
        _publisher(width_us, keep_ms, columns, result),
        StructType([*[StructField(c, LongType()) for c in columns], SOURCE, *BUCKET]),
        STATE, "append", GroupStateTimeout.ProcessingTimeTimeout,
    )
    typed = [F.timestamp_micros(f.name).alias(f.name) if f.dataType == TimestampType() else F.col(f.name) for f in schema]
    writer = published.select("source", *[f.name for f in BUCKET], *typed).writeStream.format("parquet").option("path", f"{out_dir}/published")
    checkpoint = f"{out_dir}/_checkpoint"
    if not available_now:
        return run_stream(writer.trigger(processingTime=CLOCK), checkpoint, False)
    # a query with timers always asks for one more batch, so a run that shall end must take only batches with rows
    conf = rows.sparkSession.conf
    before = conf.get(TIMER_BATCHES)
    conf.set(TIMER_BATCHES, "false")
    try:
        return run_stream(writer, checkpoint, True)
    finally:
        conf.set(TIMER_BATCHES, before)


def _latest(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """The latest version of every bucket; only bucket numbers are grouped, no history is sorted."""
    rows = spark.read.schema(StructType([SOURCE, *BUCKET, *schema])).parquet(f"{out_dir}/published")
    newest = rows.groupBy("share", "bucket").agg(F.max("version").alias("version"))
    return rows.join(newest, ["share", "bucket", "version"], "left_semi").where(F.col(schema.fieldNames()[0]).isNotNull())


def stream_last_hour(lines: DataFrame, out_dir: str, available_now: bool = True, width_us: int = WIDTH_US, keep_ms: int = KEEP_MS):
    """Publish the number of valid messages in the trailing hour whenever it changes, by arrivals or by age.

    ``width_us`` must stay the same when the stream is restarted.
    """
    # all sources count as one
    return _stream(counted_lines(lines).withColumn("source", F.lit("")), 1, STEPS, width_us, keep_ms, steps, out_dir, available_now)


def read_last_hour(spark: SparkSession, out_dir: str) -> DataFrame:
    """The count at each instant (``at``) at which it changed, as published so far."""
    return _latest(spark, out_dir, STEPS).select(*STEPS.fieldNames())


def stream_error_alerts(lines: DataFrame, out_dir: str, min_errors: int = 3, available_now: bool = True,
                        width_us: int = HOUR_US, keep_ms: int = KEEP_MS, shares: int = SHARES):
    """Open an alert when a source has ``min_errors`` ERROR or UNKNOWN messages within an hour; resolve it when it no longer has.

    More ``shares`` keep the state of each key small where very many sources
    log errors. The number must stay the same when the stream is restarted.
    """
    if int(min_errors) < 1:
        raise ValueError("min_errors must be at least 1")
    errors = counted_lines(lines).where("rank >= 3")

    def result(source, at, count, start, end, now):
        return alert_spans(source, at, count, start, end, now, int(min_errors))

    return _stream(errors, shares, ALERTS, width_us, keep_ms, result, out_dir, available_now)


def read_error_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts published so far, one row each; ``resolved_ts`` is NULL while an alert is open.

    Spans that meet at a bucket's edge are one alert. A source has at most
    ``min_errors`` alerts an hour, since each needs an older error to leave
    first, so the window over a source stays small however many errors it logs.
    """
    spans = _latest(spark, out_dir, ALERTS)
    by_time = Window.partitionBy("source").orderBy("opened_ts")
    begins = F.coalesce(F.lag("resolved_ts").over(by_time) != F.col("opened_ts"), F.lit(True))
    numbered = spans.withColumn("_begins", begins.cast("int")).withColumn("_alert", F.sum("_begins").over(by_time))
    alerts = numbered.groupBy("source", "_alert").agg(
        F.min("opened_ts").alias("opened_ts"),
        F.when(F.count("resolved_ts") == F.count(F.lit(1)), F.max("resolved_ts")).alias("resolved_ts"),
        F.max("peak_errors").alias("peak_errors"),
    )
    return alerts.select("source", *ALERTS.fieldNames())
