"""Trailing-hour counts and error alerts of a live stream; the log lines are made up."""

from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logloom.operators.parsing import counted_lines
from logloom.schemas import RECEIVED_LINES
from logloom.sources.tables import stream_table
from logloom.streaming import trailing

START = datetime(2026, 3, 2)
HOUR, TICK = timedelta(hours=1), timedelta(microseconds=1)


@pytest.fixture(scope="module")
def lines(spark):
    gaps = [7, 0, 900, 1, 1300, 600, 2]
    rows, at = [], START
    for i in range(84):
        # an hour exactly, the last instant of an hour and long silence are the edges of the count
        at += {20: HOUR, 40: timedelta(hours=5), 60: HOUR + TICK}.get(i, timedelta(seconds=gaps[i % 7]))
        rows.append(("ab"[i % 3 == 0], i, at, f"[2026-03-02 00:00:00.000] [{('ERROR', 'unknown', 'INFO', 'oops')[i % 4]}] message {i}"))
    edge = START + 9 * HOUR - TICK
    rows += [("a", 100 + i, edge, "[x] [ERROR] last instant of an hour") for i in range(3)]
    return spark.createDataFrame(rows + [("a", 200, at, None)], RECEIVED_LINES).checkpoint()


def deliver(lines, folder, job):
    """Run a job once for each part of the lines, the latest first, restarting it from its checkpoint."""
    for cut in ("seq >= 50", "seq < 50 AND source = 'b'", "seq < 50 AND source = 'a'"):
        lines.where(cut).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        job(stream_table(lines.sparkSession, f"{folder}/in", "received_lines"), f"{folder}/out")


def counts(times):
    """The trailing-hour count at every instant at which it changes, counted anew each time."""
    found, before = [], 0
    for at in sorted({*times, *(t + HOUR + TICK for t in times)}):
        count = sum(at - HOUR <= t <= at for t in times)
        found += [(at, count)] if count != before else []
        before = count
    return found


def alerts(times, least):
    found, opened = [], None
    for at, count in counts(times):
        if count >= least:
            opened, peak = (at, count) if opened is None else (opened, max(peak, count))
        elif opened is not None:
            found.append((opened, at, peak))
            opened = None
    return found


def test_last_hour_in_any_order_of_delivery(spark, lines, tmp_path):
    deliver(lines, str(tmp_path), trailing.stream_last_hour)
    want = counts([r.arrival_ts for r in counted_lines(lines).collect()])
    assert [tuple(r) for r in trailing.read_last_hour(spark, f"{tmp_path}/out").orderBy("at").collect()] == want


def test_alerts_in_any_order_of_delivery(spark, lines, tmp_path):
    deliver(lines, str(tmp_path), trailing.stream_error_alerts)
    errors = counted_lines(lines).where("rank >= 3").collect()
    want = [(s, *alert) for s in "ab" for alert in alerts([r.arrival_ts for r in errors if r.source == s], 3)]
    assert len(want) > 3
    assert [tuple(r) for r in trailing.read_error_alerts(spark, f"{tmp_path}/out").orderBy("source", "opened_ts").collect()] == want


def test_rows_carried_into_a_bucket_are_combined():
    minute = trailing.MINUTE_US
    rows = pd.DataFrame({"source": ["a", "b", None, "a"], "at": [0, 5, 7, 3 * minute]})
    changes = trailing.count_changes(rows, minute)
    carried = changes[changes["at"] == changes["bucket"] * minute - 1]
    found = {(s, b): n for s, b, n in zip(carried["source"].fillna("none"), carried["bucket"], carried["change"])}
    assert len(found) == len(carried)
    assert found == {(s, b): 2 if s == "a" and 4 <= b <= 60 else 1 for s in ("a", "b", "none") for b in range(1, 64 if s == "a" else 61)}


def test_changes_are_combined_over_many_rows():
    """Rows spread over a day, in small batches: every bucket gets one row of arrays that hold all changes."""
    minute = trailing.MINUTE_US
    rows = pd.DataFrame({"source": [["a", None, "b"][i % 3] for i in range(600)], "at": [i * 144_000_007 for i in range(600)], "share": 0})
    found = pd.concat(trailing.packed_changes((rows[i : i + 10] for i in range(0, 600, 10)), minute))
    assert found["bucket"].is_unique
    whole = trailing.count_changes(rows, minute)
    want = sorted(zip(whole["bucket"], whole["source"].fillna("none"), whole["at"], whole["change"]))
    got = []
    for bucket, changes in found.groupby("bucket"):
        names, source, at, change = trailing.unpacked(["z"], changes)
        got += [(bucket, names[s] or "none", t, c) for s, t, c in zip(source, at, change)]
    assert sorted(got) == want


def test_sources_share_the_keys_of_the_state(spark, tmp_path):
    rows = [(f"source {i}", n, START + n * TICK, "[x] [ERROR] broken") for i in range(200) for n in range(3)]
    spark.createDataFrame(rows, RECEIVED_LINES).write.parquet(f"{tmp_path}/in")
    query = trailing.stream_error_alerts(stream_table(spark, f"{tmp_path}/in", "received_lines"), f"{tmp_path}/out", shares=4)
    assert sum(batch["stateOperators"][0]["numRowsUpdated"] for batch in query.recentProgress if batch["stateOperators"]) == 8
    found = trailing.read_error_alerts(spark, f"{tmp_path}/out").collect()
    assert {tuple(r) for r in found} == {(f"source {i}", START + 2 * TICK, START + HOUR + TICK, 3) for i in range(200)} and len(found) == 200


def test_an_open_alert_resolves_while_no_rows_come(spark, tmp_path):
    """Errors that are almost an hour old: the alert is open at first and resolved by a timer."""
    now = datetime.now(timezone.utc)
    leaves_in = timedelta(seconds=25)
    rows = [("a", i, now - HOUR + leaves_in, "[x] [ERROR] broken") for i in range(3)]
    spark.createDataFrame(rows, RECEIVED_LINES).write.parquet(f"{tmp_path}/in")
    query = trailing.stream_error_alerts(stream_table(spark, f"{tmp_path}/in", "received_lines"), f"{tmp_path}/out", available_now=False)
    seen = []
    try:
        while not (seen and seen[-1]) and datetime.now(timezone.utc) < now + timedelta(seconds=90):
            query.awaitTermination(1)
            if query.lastProgress:
                seen += [r.resolved_ts for r in trailing.read_error_alerts(spark, f"{tmp_path}/out").collect()]
    finally:
        query.stop()
    assert seen[0] is None and seen[-1] == (now + leaves_in + TICK).replace(tzinfo=None)
