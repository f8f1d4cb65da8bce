"""Worked examples of levels, tagged text, formatted lines, thresholds, snapshots and sinks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from logloom.functions.lines import format_utc
from logloom.operators import console, parsing, stats, thresholds
from logloom.plans import collector, producer
from logloom.schemas import APP_LOGS, CONSOLE_INPUT, LEVEL_CHANGES, RECEIVED_LINES
from logloom.sources import delivery
from logloom.sources.files import append_text

LEVELS = ["DEBUG", "INFO", "WARNING", "ERROR", "UNKNOWN"]
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def lines_df(spark, texts):
    rows = [("p", i, T0 + dt.timedelta(seconds=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, RECEIVED_LINES)


def test_level_names(spark):
    df = spark.createDataFrame(
        [(n,) for n in ["DEBUG", "info", "WarnIng", "ERROR", "Unknown", "INVALID", "", "WARN", " INFO", "ınfo", None]],
        "level string",
    )
    out = [(r.level_name, r.rank) for r in thresholds.normalize_levels(df).collect()]
    assert out == [("DEBUG", 0), ("INFO", 1), ("WARNING", 2), ("ERROR", 3), ("UNKNOWN", 4)] + [(None, None)] * 6


def test_a_known_tag_sets_the_level_and_leaves_the_text(spark):
    tags = {f"[{name}]": name.upper() for level in LEVELS for name in (level, level.lower(), level.title())}
    typed = [(f"{pad}{tag}{gap}disk {i} is full", level, f"disk {i} is full") for i, (tag, level) in enumerate(tags.items()) for pad in ("", "\t ") for gap in ("", "  ")]
    # anything else is text of the default level
    plain = [(text, "WARNING", text) for text in ("disk is full", "[NOTICE] disk", "[ DEBUG] disk", "(DEBUG) disk", "[DEBUG disk", "disk [DEBUG]")]
    rows = [("c", i, T0, text) for i, (text, _, _) in enumerate(typed + plain)]
    found = console.parse_tagged(spark.createDataFrame(rows, CONSOLE_INPUT), "warning").orderBy("seq").collect()
    assert [(r.level, r.message) for r in found] == [(level, message) for _, level, message in typed + plain]


def test_producer_cuts_at_exit_and_thresholds(spark):
    texts = ["a", "[INFO] b", "[ERROR]", " exit", "exit", "[ERROR] c"]
    df = spark.createDataFrame([("c", i, T0, t) for i, t in enumerate(texts)], CONSOLE_INPUT)
    recs = producer.console_records(df, "WARNING").filter(F.col("message") != "").orderBy("seq").collect()
    assert [(r.level, r.message) for r in recs] == [("WARNING", "a"), ("WARNING", " exit".lstrip())]


def test_each_missing_part_of_a_line_has_its_reason(spark):
    whole = "[2026-03-05 08:30:00.250] [ERROR] fan 3 stopped"
    damaged = {
        whole: None,
        whole.replace("ERROR", "error"): None,
        whole.replace("2026-03-05 08:30:00.250", "no time"): None,
        whole[:0]: "empty",
        whole.replace("]", ""): "no_prefix",
        whole.replace("[ERROR]", "ERROR]"): "no_level_open",
        whole.replace("ERROR]", "ERROR"): "no_level_close",
        whole.replace("ERROR", "FATAL"): "bad_level",
    }
    found = parsing.classify_lines(lines_df(spark, list(damaged)), None).orderBy("seq").collect()
    assert [r.reject_reason for r in found] == list(damaged.values())
    assert {(r.level, r.message_length) for r in found if r.reject_reason is None} == {("ERROR", len("fan 3 stopped"))}


def test_length_counts_bytes(spark):
    bodies = ["", "è", "日本", "a\tb", "end\r"]
    found = parsing.classify_lines(lines_df(spark, [f"[t] [DEBUG] {body}" for body in bodies]), None).orderBy("seq").collect()
    assert [r.message_length for r in found] == [len(body.encode()) for body in bodies]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_written_time_is_utc_in_every_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:30 on this day does not exist in New York
        instants = spark.createDataFrame([(1772937000123456,), (-1,)], "micros long").select(format_utc(F.timestamp_micros("micros")).alias("ts"))
        assert [r.ts for r in instants.collect()] == ["2026-03-08 02:30:00.123", "1969-12-31 23:59:59.999"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ingest_without_rows(spark, tmp_path):
    typed, quarantine = collector.ingest(lines_df(spark, []), str(tmp_path / "log"))
    assert typed.collect() == [] and quarantine.collect() == []


def test_report_rounds_ties_to_even(spark):
    means = [100.0625, 25.03125, 33.3, 7.0]
    rows = spark.createDataFrame([(m,) for m in means], "mean double").select(stats._six_significant(F.col("mean")).alias("text"))
    assert [r.text for r in rows.collect()] == [f"{m:g}" for m in means]


def test_written_time_is_read_as_utc(spark):
    row = parsing.classify_lines(lines_df(spark, ["[2026-03-01 00:00:07.179] [INFO] x"]), None).first()
    assert row.ts == dt.datetime(2026, 3, 1, 0, 0, 7, 179000)
    bad = parsing.classify_lines(lines_df(spark, ["[2026-02-30 00:00:07.179] [INFO] x"]), None).first()
    assert bad.ts is None and bad.reject_reason is None


def test_parsed_and_rejected_partition_the_input(spark, data_root):
    from logloom.sources.tables import read_table

    lines = read_table(spark, f"{data_root}/odd", "received_lines")
    assert parsing.parse_log_lines(lines).count() + parsing.split_rejects(lines).count() == lines.count()


def _logs(spark, levels, messages=None, ts=T0):
    messages = messages or [f"m{i}" for i in range(len(levels))]
    return spark.createDataFrame([("s", i, ts, lv, m) for i, (lv, m) in enumerate(zip(levels, messages))], APP_LOGS)


def test_fixed_and_changing_thresholds(spark):
    logs = _logs(spark, ["DEBUG", "INFO", "WARNING", "ERROR", "DEBUG", "INFO", "WARNING", "ERROR", "UNKNOWN"])
    kept = [r.level for r in thresholds.filter_min_level(logs.filter("seq < 4"), "warning").orderBy("seq").collect()]
    assert kept == ["WARNING", "ERROR"]
    changes = spark.createDataFrame(
        [(1, "s", 0, "WARNING", T0), (2, "s", 4, "ERROR", T0), (3, "s", 4, "verbose", T0)], LEVEL_CHANGES
    )
    out = thresholds.apply_level_changes(logs, changes).orderBy("seq").collect()
    assert [(r.seq, r.threshold) for r in out] == [(2, "WARNING"), (3, "WARNING"), (7, "ERROR"), (8, "ERROR")]


def test_admit_order_of_checks(spark):
    logs = _logs(spark, ["INFO", "INFO", "nope"], ["", "x", "y"])
    at_debug = [r.outcome for r in thresholds.admit(logs, "DEBUG").orderBy("seq").collect()]
    at_error = [r.outcome for r in thresholds.admit(logs, "ERROR").orderBy("seq").collect()]
    assert at_debug == ["invalid", "accepted", "bad_level"]
    assert at_error == ["filtered", "filtered", "bad_level"]


def test_line_layout_truncates_milliseconds(spark):
    logs = _logs(spark, ["INFO"], ["hello"], ts=dt.datetime(2026, 3, 1, 0, 0, 7, 179975))
    assert thresholds.format_lines(logs).first().line == "[2026-03-01 00:00:07.179] [INFO] hello"


def _parsed(spark, rows):
    schema = "rank tinyint, message_length bigint, arrival_ts timestamp"
    return spark.createDataFrame(rows, schema)


def test_snapshot_of_nothing_is_zeros(spark):
    snap = stats.snapshot(_parsed(spark, [])).first()
    assert tuple(snap) == (0, 0, 0, 0, 0, 0, 0, 0, 0, 0.0)


def test_the_last_hour_includes_both_its_ends(spark):
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    arrivals = [T0 - hour - tick, T0 - hour, T0 - hour + tick, T0]
    snap = stats.snapshot(_parsed(spark, [(3, 7, at) for at in arrivals]), as_of=T0).first()
    assert (snap.total_count, snap.error_count, snap.last_hour_count) == (4, 4, 3)


def test_changed_snapshots_tolerance(spark):
    cols = "as_of int, " + ", ".join(f"{c} bigint" for c in stats.SNAPSHOT_COLUMNS[:-1]) + ", avg_length double"
    base = (1, 1, 0, 0, 0, 0, 1, 3, 3)
    rows = [(0, *base, 3.0), (1, *base, 3.0000005), (2, *base, 3.1)]
    kept = [r.as_of for r in stats.changed_snapshots(spark.createDataFrame(rows, cols)).collect()]
    assert sorted(kept) == [0, 2]


def test_report_writes_means_as_c_does(spark):
    means = [25.03175, 17.00005, 1.5, 2 / 3, 999999.5, 99999.95, 1234567.0, 0.00012345675, 0.000012345, 100.0, 4096.03125, 0.0, 7.0000001]
    means += [total / count for total in range(1, 4000, 37) for count in (3, 8, 64, 7001)]
    zeros = ", ".join(f"{i} AS {c}" for i, c in enumerate(stats.SNAPSHOT_COLUMNS[:-1]))
    rows = spark.createDataFrame(list(enumerate(means)), "source int, avg_length double").selectExpr("*", *zeros.split(", "))
    for row in stats.render_reports(rows).collect():
        assert row.report.split("(min/max/avg): ")[1].split("\n")[0] == f"7 / 8 / {means[row.source]:.6g}"


def test_file_sink_appends_and_refuses_empty_path(spark, tmp_path):
    df = spark.createDataFrame([("one",), ("two",)], "line string")
    path = str(tmp_path / "log")
    append_text(df, path)
    append_text(df, path)
    got = sorted(r.value for r in spark.read.text(path).collect())
    assert got == ["one", "one", "two", "two"]
    with pytest.raises(ValueError):
        append_text(df, "")
    with pytest.raises(ValueError):
        delivery.write_custom(df, None)


class FlakyConnection:
    """A made-up receiver for the test: fails the first ``fail`` sends of its life."""

    def __init__(self, folder, fail):
        self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.out")
        self.fail = fail

    def send(self, data):
        if self.fail > 0:
            self.fail -= 1
            raise OSError("made-up send failure")
        with open(self.path, "ab") as f:
            f.write(data)

    def close(self):
        pass


def test_forward_resends_whole_line_once(spark, tmp_path):
    folder = str(tmp_path)
    df = spark.createDataFrame([(f"line {i}",) for i in range(40)], "line string").repartition(4)
    attempts = []

    def connect():
        attempts.append(1)
        # the first connection of each partition fails once; the reconnect works
        return FlakyConnection(folder, 1 if len(attempts) == 1 else 0)

    delivery.forward_lines(df, connect)
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder))
    assert sorted(text.splitlines()) == sorted(f"line {i}" for i in range(40))

    def always_failing():
        return FlakyConnection(folder, 10**9)

    with pytest.raises(Exception):
        delivery.forward_lines(df.limit(1), always_failing)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_validity_filter_agrees_with_the_parser(spark, data_root, folder):
    from logloom.functions.lines import is_valid_line
    from logloom.sources.tables import read_table

    lines = read_table(spark, f"{data_root}/{folder}", "received_lines")
    odd_lines = lines_df(spark, ["", "]", "[", "][", "x]y[INFO]", "a]\n[INFO]b", "[t] [INFO", "[t]] [INFO] x", None])
    for frame in (lines, odd_lines):
        classified = parsing.classify_lines(frame, None).withColumn("_fast", is_valid_line("line"))
        disagree = classified.filter(F.col("_fast") != F.col("reject_reason").isNull())
        assert disagree.count() == 0


def test_latest_snapshot_edges(spark):
    """The default as-of path (one pass plus the boundary hour) against an explicit instant."""
    latest = dt.datetime(2026, 3, 5, 10, 20, 0, 5)
    hour = dt.timedelta(hours=1)
    us = dt.timedelta(microseconds=1)
    times = [latest, latest - hour, latest - hour - us, dt.datetime(2026, 3, 5, 10, 0), dt.datetime(2026, 3, 5, 9, 59, 59),
             latest - 3 * hour, None, latest]
    rows = [(src, t, i % 5, i * 3) for i, t in enumerate(times) for src in ("a", "b")] + [("c", None, 1, 7)]
    counted = spark.createDataFrame(rows, "source string, arrival_ts timestamp, rank tinyint, message_length bigint")
    for by in ((), ("source",)):
        got = stats.snapshot(counted, by=by)
        want = stats.snapshot(counted, as_of=latest, by=by)
        assert sorted(got.collect()) == sorted(want.collect())
    first = stats.snapshot(counted).first()
    assert first.last_hour_count == 2 * 5 and first.total_count == len(rows)
    empty = stats.snapshot(counted.limit(0)).first()
    assert empty.total_count == 0 and empty.last_hour_count == 0 and empty.avg_length == 0.0
    no_times = stats.snapshot(counted.filter(F.col("arrival_ts").isNull())).first()
    assert no_times.total_count == 3 and no_times.last_hour_count == 0
