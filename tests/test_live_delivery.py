"""Live delivery to receivers that fail, and the console chain, on rows made up for the tests."""

import datetime as dt
import os
import uuid

import pytest

from logloom.plans import producer
from logloom.schemas import TABLES
from logloom.sources.delivery import socket_connector
from logloom.sources.tables import stream_table
from logloom.streaming import delivery

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


class FolderSink:
    """Writes to a folder; fails at a certain line for as long as the file ``failing`` exists."""

    def __init__(self, folder, failing=None, opens=True):
        self.folder, self.failing, self.opens = folder, failing, opens
        self.file = None

    def open(self):
        if self.opens:
            self.file = open(os.path.join(self.folder, uuid.uuid4().hex), "a")

    def is_open(self):
        return self.file is not None

    def write(self, line):
        if self.failing and os.path.exists(self.failing) and "number 13" in line:
            raise OSError("the receiver is gone")
        self.file.write(line + "\n")

    def close(self):
        self.file.close()


@pytest.fixture()
def stream(spark, tmp_path):
    """Application messages in three files, and the changes of their thresholds."""
    levels = ["DEBUG", "info", "WARN", "ERROR", None]
    rows = [(f"s{i % 3}", i, NOON + dt.timedelta(seconds=i), levels[i % 5], f"number {i}" if i % 7 else "") for i in range(60)]
    logs = spark.createDataFrame(rows, TABLES["app_logs"])
    for part in range(3):
        logs.where(f"seq % 3 = {part}").coalesce(1).write.mode("append").parquet(str(tmp_path / "logs"))
    changes = spark.createDataFrame([(1, "s0", 20, "ERROR", NOON)], TABLES["level_changes"])
    return stream_table(spark, str(tmp_path / "logs"), "app_logs", 1), logs, changes


def received(folder):
    return [line for name in os.listdir(folder) for line in open(os.path.join(folder, name)).read().splitlines()]


def test_a_failed_send_loses_no_line(spark, stream, tmp_path):
    source, logs, changes = stream
    want = sorted(map(tuple, producer.deliverable_lines(logs, changes).collect()))
    out, sunk, failing = str(tmp_path / "out"), tmp_path / "sunk", tmp_path / "failing"
    sunk.mkdir()
    failing.touch()
    factory = lambda: FolderSink(str(sunk), str(failing))
    with pytest.raises(Exception):
        delivery.stream_deliver_app_logs(source, changes, out, sink_factory=factory)
    assert set(received(sunk)) < {row[3] for row in want}
    failing.unlink()
    delivery.stream_deliver_app_logs(source, changes, out, sink_factory=factory)
    assert sorted(map(tuple, delivery.read_rows(spark, out, delivery.DELIVERED_SCHEMA).collect())) == want
    assert set(received(sunk)) == {row[3] for row in want} and len(received(sunk)) >= len(want)


def test_bad_receivers_are_refused_before_any_row(stream, tmp_path):
    source, _, changes = stream
    for arguments in ({}, {"sink_factory": lambda: None}, {"sink_factory": lambda: FolderSink(str(tmp_path), opens=False)}):
        with pytest.raises(ValueError):
            delivery.stream_deliver_app_logs(source, changes, str(tmp_path / "out"), **arguments)
    for host, port, timeout in (("", 80, 3), ("a.example.test", 0, 3), ("a.example.test", 65536, 3), ("a.example.test", 80, 0.5)):
        with pytest.raises(ValueError):
            socket_connector(host, port, timeout)
    assert not (tmp_path / "out").exists()


class Connection:
    """A receiver's connection that breaks once, in the middle of a line."""

    broken = False

    def __init__(self, folder):
        self.file = open(os.path.join(folder, uuid.uuid4().hex), "ab")

    def send(self, data):
        if b"number 13" in data and not Connection.broken:
            Connection.broken = True
            self.file.write(data[:5] + b"\n")
            raise OSError("connection reset")
        self.file.write(data)

    def close(self):
        self.file.close()


def test_a_broken_line_is_sent_again_whole(spark, stream, tmp_path):
    source, logs, changes = stream
    sunk = tmp_path / "sunk"
    sunk.mkdir()
    delivery.stream_deliver_app_logs(source, changes, str(tmp_path / "out"), connect=lambda: Connection(str(sunk)))
    want = [row.line for row in producer.deliverable_lines(logs, changes).collect()]
    assert sorted(line for line in received(sunk) if len(line) > 5) == sorted(want)


def test_console_to_collector(spark, tmp_path):
    texts = [("a", 1, "[info] one"), ("a", 2, "two\n[x] [ERROR] in it\nlost"), ("a", 3, " \t"), ("a", 4, "exit"), ("a", 5, "late"), ("b", 1, "[WARNING] é"), ("b", 2, "x" * 70_000), ("c", 1, "[DEBUG]")]
    console = spark.createDataFrame([(source, seq, NOON, line) for source, seq, line in texts], "source string, seq long, entered_ts timestamp, line string")
    begin = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(milliseconds=1)
    found = {r.source: r for r in producer.console_to_collector(console, str(tmp_path / "out")).collect()}
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert set(found) == {"a", "b"}
    a, b = found["a"], found["b"]
    assert (a.total_count, a.debug_count, a.info_count, a.error_count, a.min_length, a.max_length) == (3, 1, 1, 1, 3, 5)
    assert (b.total_count, b.warning_count, b.avg_length) == (1, 1, 2.0)
    assert all(begin <= r.last_ts <= end for r in found.values())
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()
    assert sorted((r.source, r.reject_reason) for r in rejects) == [("a", "no_prefix"), ("b", "too_long")]
    written = spark.read.parquet(str(tmp_path / "out" / "log")).where("source = 'b' AND seq = 1").first()
    assert written.line == f"[{written.stamped_ts:%Y-%m-%d %H:%M:%S}.{written.stamped_ts.microsecond // 1000:03}] [WARNING] é"
