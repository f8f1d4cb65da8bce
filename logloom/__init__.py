"""logloom: log collection and log statistics as Spark DataFrame jobs.

The package turns raw producer text into typed log records, sets malformed
lines aside with a reason, filters messages by fixed or changing severity
thresholds, formats and delivers log lines, and computes collector statistics
(total, per-level and trailing-hour counts, message-length min/max/mean) as
snapshots, histories, report timelines and streams.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in column expressions, so the same row logic serves batch tables and
Structured Streaming.
"""

__version__ = "0.1.0"
