"""Structured Streaming jobs: live statistics, report timelines and delivery.

Jobs either use Spark's own state store (streaming aggregations, file sinks
with exactly-once commits) or keep custom state as small tables versioned by
micro-batch id inside ``foreachBatch``. A replayed batch rewrites the same
version from the same previous version, so a restart from the checkpoint never
counts a batch twice.
"""
