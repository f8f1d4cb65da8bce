"""Framing, file scanning, the format round trip and sketch accuracy against exact Python."""

import os

import pytest
from pyspark.sql import functions as F

from logloom.operators import parsing, reports, thresholds
from logloom.sources.files import read_lines
from logloom.sources.frames import frame_lines
from logloom.sources.tables import read_table

from .brute import frame, parse_line


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("seq_bin", [65536, 3])
def test_frame_lines_matches_concatenation(spark, data_root, folder, seq_bin):
    chunks = read_table(spark, f"{data_root}/{folder}", "byte_chunks")
    expected = frame([(r.source, r.seq, bytes(r.data)) for r in chunks.collect()])
    got = frame_lines(chunks, seq_bin=seq_bin).select(
        "source", "line_no", F.col("line").cast("binary").alias("b"), "line_bytes"
    ).collect()
    framed = {}
    for r in sorted(got, key=lambda r: (r.source, r.line_no)):
        framed.setdefault(r.source, []).append(bytes(r.b))
        assert len(bytes(r.b)) == r.line_bytes
    assert framed == {k: v for k, v in expected.items() if v}
    for lines in framed.values():
        assert all(lines)


def test_read_lines_keeps_cr_empty_lines_and_unterminated_tail(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "a.log").write_bytes(b"one\r\n\ntwo\nthree")
    (folder / "b.log").write_bytes(b"x\n")
    got = sorted((os.path.basename(r.source), r.line_no, r.line) for r in read_lines(spark, str(folder)).collect())
    assert got == [("a.log", 1, "one\r"), ("a.log", 2, ""), ("a.log", 3, "two"), ("a.log", 4, "three"), ("b.log", 1, "x")]


def test_read_lines_numbers_across_file_splits(spark, tmp_path):
    path = tmp_path / "big.log"
    path.write_text("".join(f"line {i}\n" for i in range(20000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_lines(spark, str(path))
        splits = spark.read.text(str(path)).select("_metadata.file_block_start").distinct().count()
        assert splits > 1
        got = [(r.line_no, r.line) for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == [(i + 1, f"line {i}") for i in range(20000)]


def test_roundtrip_failures_match_python_parser(spark, data_root):
    logs = read_table(spark, f"{data_root}/odd", "app_logs")
    formatted = thresholds.format_lines(logs)
    rows = formatted.select("source", "seq", "level", "message", "line").collect()
    expected = []
    for r in rows:
        pieces = [parse_line(p) for p in r.line.split("\n")]
        valid = [p for p in pieces if p is not None]
        want = (r.level, len(r.message.encode("utf-8", "surrogatepass")))
        if not (len(valid) == 1 and valid[0] == want):
            expected.append((r.source, r.seq, r.line))
    got = [tuple(r) for r in parsing.roundtrip_failures(formatted).collect()]
    assert sorted(got) == sorted(expected)
    assert expected


def test_sketches_within_their_bounds(spark, data_root):
    counted = parsing.counted_lines(read_table(spark, f"{data_root}/sf0.01", "received_lines")).cache()
    exact = {r.source: r.d for r in counted.groupBy("source").agg(F.countDistinct("message").alias("d")).collect()}
    for r in reports.approx_distinct_messages(counted).collect():
        assert abs(r.distinct_messages - exact[r.source]) <= 0.05 * exact[r.source]
    lengths = {}
    for r in counted.select("level", "message_length").collect():
        lengths.setdefault(r.level, []).append(r.message_length)
    for r in reports.approx_length_quantiles(counted).collect():
        values = sorted(lengths[r.level])
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)
    counted.unpersist()
