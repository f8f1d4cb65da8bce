"""Blocked running aggregates with many tiny blocks must equal whole-table windows."""

import pytest
from pyspark.sql import functions as F

from logloom.operators import delivery, parsing, thresholds
from logloom.operators.parsing_sql import ARRIVAL_LATENESS_SQL, PRODUCER_ACTIVITY_SESSIONS_SQL
from logloom.operators.thresholds_sql import APPLY_LEVEL_CHANGES_SQL
from logloom.plans.ordered import large_keys, running, time_splits, with_block
from logloom.sources.tables import read_table
from .compare import assert_same, duck


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def small_splits(spark, odd):
    lines = read_table(spark, odd, "received_lines")
    splits = time_splits(lines.select("arrival_ts"), "arrival_ts", rows_per_block=700)
    assert len(splits) > 20
    return splits


def _counted(spark, folder):
    return parsing.counted_lines(read_table(spark, folder, "received_lines"))


def test_lateness_small_seq_blocks(spark, odd):
    rel = duck(odd).sql(ARRIVAL_LATENESS_SQL)
    got = delivery.arrival_lateness(read_table(spark, odd, "received_lines"), seq_block=16)
    assert_same(got, rel.fetchall(), rel.columns)


def test_sessions_small_blocks(spark, odd, small_splits):
    rel = duck(odd).sql(PRODUCER_ACTIVITY_SESSIONS_SQL)
    got = delivery.producer_activity_sessions(read_table(spark, odd, "received_lines"), splits=small_splits)
    assert_same(got, rel.fetchall(), rel.columns)


def test_thresholds_small_seq_bins(spark, odd):
    rel = duck(odd).sql(APPLY_LEVEL_CHANGES_SQL)
    logs = thresholds._normalized(read_table(spark, odd, "app_logs"))
    joined = thresholds.with_thresholds(logs, read_table(spark, odd, "level_changes"), "DEBUG", seq_bin=8)
    got = joined.filter(F.col("rank") >= thresholds.rank_of("threshold")).select(
        "source", "seq", "level", "message", "threshold"
    )
    assert_same(got, rel.fetchall(), rel.columns)


def test_thresholds_across_wide_gaps(spark):
    seqs = [-(10**15), 0, 5, 7, 10**15, 10**15 + 1, 3 * 10**15]
    logs = spark.createDataFrame([(source, seq) for source in "ab" for seq in seqs], "source string, seq long")
    rows = [(1, "a", 5, "ERROR"), (2, "a", 10**15 + 1, "info"), (3, "a", 4, "loud"), (4, "a", 2 * 10**15, "WARNING"), (5, "c", 0, "ERROR")]
    changes = spark.createDataFrame(rows, "change_id long, source string, seq long, min_level string")
    found = {(r.source, r.seq): r.threshold for r in thresholds.with_thresholds(logs, changes).collect()}
    want = ["DEBUG", "DEBUG", "ERROR", "ERROR", "ERROR", "INFO", "WARNING"]
    assert found == {("a", seq): level for seq, level in zip(seqs, want)} | {("b", seq): "DEBUG" for seq in seqs}


def test_running_totals_store_no_more_than_their_rows(spark, monkeypatch):
    rows = spark.range(100).select("id", (F.col("id") % 3).alias("key"), F.floor(F.col("id") / 10).alias("block"))
    stored, checkpoint = [], type(rows).checkpoint
    monkeypatch.setattr(type(rows), "checkpoint", lambda frame, *args: stored.append(frame.columns) or checkpoint(frame, *args))
    found = running(rows, ["key"], "block", ["id"], {"total": ("sum", "id"), "least": ("min", F.col("id") + 1)})
    assert stored == [["id", "key", "block"]]
    assert {(r.id, r.total, r.least) for r in found.collect()} == {(i, sum(range(i % 3, i + 1, 3)), i % 3 + 1) for i in range(100)}


def test_only_large_keys_are_cut_into_blocks(spark):
    keys = ["large"] * 400 + [f"small {i}" for i in range(50)] * 4 + [None] * 4
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, id long").withColumn("at", F.timestamp_micros("id"))
    splits = [100.0 * i for i in range(1, 6)]
    large = large_keys(rows, ["key"], splits)
    blocks = with_block(rows, F.col("at"), splits, "block", ["key"], large).groupBy("key").agg(F.count_distinct("block").alias("n"))
    assert len(large) == 1
    assert {r.key: r.n for r in blocks.collect()} == {k: 4 if k == "large" else 1 for k in keys}
