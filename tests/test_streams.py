"""Live jobs: any order of delivery, restarts and second streams; the log lines are made up."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from logloom.operators.parsing import counted_lines, reject_reason_counts
from logloom.operators.reports import new_error_patterns
from logloom.plans.collector import set_oversized_aside
from logloom.schemas import RECEIVED_LINES
from logloom.sources.tables import require_schema, stream_table
from tests.compare import assert_same

START = datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def lines(spark):
    levels = ["INFO", "error", "oops", "DEBUG"]
    gaps = [7, 0, 900, 1, 4000]
    rows, at = [], START
    for i in range(75):
        at += timedelta(seconds=gaps[i % 5])
        rows.append(("ab"[i % 2], i, at, f"[{levels[i % 4]}] message {i}" if i % 4 != 2 else f"lost {i}"))
    prefix = "[2026-03-02 00:00:00.000] "
    return spark.createDataFrame([(s, q, t, prefix + x) for s, q, t, x in rows] + [("a", 99, at, None)], RECEIVED_LINES).checkpoint()


def deliver(lines, folder, cuts, job):
    """Run a job once for each part of the lines, restarting it from its checkpoint."""
    for cut in cuts:
        lines.where(cut).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        job(stream_table(lines.sparkSession, f"{folder}/in", "received_lines"), f"{folder}/out")


def test_oversized_lines_are_written_apart(lines, tmp_path):
    within, oversized = set_oversized_aside(lines, f"{tmp_path}/oversized", max_bytes=43)
    assert 0 < oversized.count() < lines.count()
    assert_same(within.unionByName(oversized.drop("line_bytes")), lines.collect())


def test_a_renamed_or_retyped_column_is_refused(spark, lines, tmp_path):
    lines.write.parquet(f"{tmp_path}/good/received_lines.parquet")
    require_schema(spark, f"{tmp_path}/good", "received_lines")
    lines.select("source", F.col("seq").cast("string"), "arrival_ts", F.col("line").alias("text")).write.parquet(f"{tmp_path}/bad/received_lines.parquet")
    with pytest.raises(ValueError, match="seq bigint, line string"):
        require_schema(spark, f"{tmp_path}/bad", "received_lines")


def test_new_error_patterns(spark):
    def row(source, hours, message, rank=3):
        return source, START + timedelta(hours=hours), rank, message

    counted = spark.createDataFrame(
        [row("a", 0, "disk 1 full"), row("b", 30, "disk 22 full\r"), row("b", 30, "net 5"), row("c", 40, "net 6"), row("x", 48, "net 7"), row("a", 47, "fine", 1)],
        "source string, arrival_ts timestamp, rank int, message string",
    )
    producers = spark.createDataFrame([("a", "s"), ("b", "s"), ("c", "s")], "source string, service string")
    found = {(r.service, r.pattern, r.first_arrival_ts, r.rows, r.sources) for r in new_error_patterns(counted, producers).collect()}
    assert found == {("s", "net #", START + timedelta(hours=30), 2, 2), (None, "net #", START + timedelta(hours=48), 1, 1)}
