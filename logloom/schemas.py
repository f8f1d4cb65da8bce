"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    ByteType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RECEIVED_LINES = _schema(
    ("source", StringType()),
    ("seq", LongType()),
    ("arrival_ts", TimestampType()),
    ("line", StringType()),
)

BYTE_CHUNKS = _schema(
    ("source", StringType()),
    ("seq", LongType()),
    ("arrival_ts", TimestampType()),
    ("data", BinaryType()),
)

CONSOLE_INPUT = _schema(
    ("source", StringType()),
    ("seq", LongType()),
    ("entered_ts", TimestampType()),
    ("line", StringType()),
)

APP_LOGS = _schema(
    ("source", StringType()),
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("level", StringType()),
    ("message", StringType()),
)

LEVEL_CHANGES = _schema(
    ("change_id", LongType()),
    ("source", StringType()),
    ("seq", LongType()),
    ("min_level", StringType()),
    ("changed_ts", TimestampType()),
)

PRODUCERS = _schema(
    ("source", StringType()),
    ("service", StringType()),
    ("host", StringType()),
    ("env", StringType()),
    ("default_level", StringType()),
    ("registered_ts", TimestampType()),
)

TABLES = {
    "received_lines": RECEIVED_LINES,
    "byte_chunks": BYTE_CHUNKS,
    "console_input": CONSOLE_INPUT,
    "app_logs": APP_LOGS,
    "level_changes": LEVEL_CHANGES,
    "producers": PRODUCERS,
}

# A received line after parsing: one typed log record.
PARSED_LINES = _schema(
    ("source", StringType()),
    ("seq", LongType()),
    ("arrival_ts", TimestampType()),
    ("ts", TimestampType()),
    ("level", StringType()),
    ("rank", ByteType()),
    ("message", StringType()),
    ("message_length", LongType()),
)

# The collector's statistics snapshot; every column is non-null.
SNAPSHOT_COLUMNS = (
    "total_count",
    "debug_count",
    "info_count",
    "warning_count",
    "error_count",
    "unknown_count",
    "last_hour_count",
    "min_length",
    "max_length",
    "avg_length",
)

SNAPSHOT = StructType(
    [StructField(c, LongType(), False) for c in SNAPSHOT_COLUMNS[:-1]]
    + [StructField("avg_length", DoubleType(), False)]
)
