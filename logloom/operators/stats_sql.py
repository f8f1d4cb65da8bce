"""DuckDB SQL stating what the snapshot and dashboard queries return (test oracles)."""

from logloom.operators.parsing_sql import PARSED_LINES_CTE, WITH_COUNTED

# Snapshot columns over rows r (rank, message_length), with last-hour flag column _lh.
SNAPSHOT_SELECT = """
  CAST(count(*) AS BIGINT) AS total_count,
  CAST(count_if(rank = 0) AS BIGINT) AS debug_count,
  CAST(count_if(rank = 1) AS BIGINT) AS info_count,
  CAST(count_if(rank = 2) AS BIGINT) AS warning_count,
  CAST(count_if(rank = 3) AS BIGINT) AS error_count,
  CAST(count_if(rank = 4) AS BIGINT) AS unknown_count,
  CAST(count_if(_lh) AS BIGINT) AS last_hour_count,
  CAST(coalesce(min(message_length), 0) AS BIGINT) AS min_length,
  CAST(coalesce(max(message_length), 0) AS BIGINT) AS max_length,
  CAST(coalesce(avg(message_length), 0) AS DOUBLE) AS avg_length
"""

_AS_OF = ", a AS (SELECT max(arrival_ts) AS as_of FROM counted)"
_LAST_HOUR = "arrival_ts BETWEEN as_of - INTERVAL 1 HOUR AND as_of"

TOTAL_COUNT_SQL = WITH_COUNTED + "SELECT CAST(count(*) AS BIGINT) AS total_count FROM counted"

LEVEL_COUNTS_SQL = WITH_COUNTED + """
SELECT CAST(count_if(rank = 0) AS BIGINT) AS debug_count, CAST(count_if(rank = 1) AS BIGINT) AS info_count,
       CAST(count_if(rank = 2) AS BIGINT) AS warning_count, CAST(count_if(rank = 3) AS BIGINT) AS error_count,
       CAST(count_if(rank = 4) AS BIGINT) AS unknown_count FROM counted
"""

LENGTH_STATS_SQL = WITH_COUNTED + """
SELECT CAST(coalesce(min(message_length), 0) AS BIGINT) AS min_length,
       CAST(coalesce(max(message_length), 0) AS BIGINT) AS max_length,
       CAST(coalesce(avg(message_length), 0) AS DOUBLE) AS avg_length FROM counted
"""

LAST_HOUR_COUNT_SQL = WITH_COUNTED + _AS_OF + f"""
SELECT CAST(count_if({_LAST_HOUR}) AS BIGINT) AS last_hour_count FROM counted, a
"""

SNAPSHOT_SQL = WITH_COUNTED + _AS_OF + f"""
SELECT {SNAPSHOT_SELECT} FROM (SELECT *, {_LAST_HOUR} AS _lh FROM counted, a)
"""

COLLECT_STATS_SQL = SNAPSHOT_SQL

COLLECT_STATS_BY_SOURCE_SQL = WITH_COUNTED + _AS_OF + f"""
SELECT source, {SNAPSHOT_SELECT} FROM (SELECT *, {_LAST_HOUR} AS _lh FROM counted, a) GROUP BY source
"""

ARCHIVE_SNAPSHOT_SQL = WITH_COUNTED + """, a AS (SELECT max(ts) AS as_of FROM counted)
SELECT """ + SNAPSHOT_SELECT + """ FROM (
  SELECT *, coalesce(ts BETWEEN as_of - INTERVAL 1 HOUR AND as_of, false) AS _lh FROM counted, a
  WHERE ts IS NULL OR ts <= as_of)
"""

STREAM_STATS_SQL = WITH_COUNTED + """
SELECT * EXCLUDE (last_hour_count) FROM (SELECT """ + SNAPSHOT_SELECT + """ FROM (SELECT *, false AS _lh FROM counted))
"""

STREAM_STATS_BY_SOURCE_SQL = WITH_COUNTED + """
SELECT * EXCLUDE (last_hour_count) FROM (
  SELECT source, """ + SNAPSHOT_SELECT + """ FROM (SELECT *, false AS _lh FROM counted) GROUP BY source)
"""

UPSERT_SOURCE_STATS_SQL = WITH_COUNTED + """
SELECT * EXCLUDE (last_hour_count) FROM (
  SELECT source, """ + SNAPSHOT_SELECT + """, max(arrival_ts) AS last_arrival_ts
  FROM (SELECT *, false AS _lh FROM counted) GROUP BY source)
"""

DAILY_SNAPSHOTS_SQL = WITH_COUNTED + """,
c AS (SELECT *, CAST(timezone('UTC', arrival_ts) AS DATE) AS _d FROM counted),
days AS (SELECT CAST(unnest(generate_series(min(_d), max(_d), INTERVAL 1 DAY)) AS DATE) AS day FROM c)
SELECT day, """ + SNAPSHOT_SELECT + """ FROM (
  SELECT days.day, c.*,
         epoch_us(c.arrival_ts) >= epoch_us(timezone('UTC', CAST(days.day AS TIMESTAMP))) + 86400000000 - 1 - 3600000000 AS _lh
  FROM days JOIN c ON c._d <= days.day)
GROUP BY day
"""

HOURLY_LEVEL_COUNTS_SQL = WITH_COUNTED + """
SELECT source, to_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600) AS hour, level,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum(message_length) AS BIGINT) AS bytes
FROM counted GROUP BY ALL
"""

SERVICE_LEVEL_COUNTS_SQL = WITH_COUNTED + """
SELECT CASE WHEN p.source IS NULL THEN 'unregistered' ELSE p.service END AS service,
       p.env AS env, c.level, CAST(count(*) AS BIGINT) AS rows
FROM counted c LEFT JOIN producers p ON c.source = p.source GROUP BY ALL
"""

TOP_ERROR_SOURCES_SQL = WITH_COUNTED + """
SELECT CAST(row_number() OVER (ORDER BY errors DESC, source) AS INTEGER) AS position, source, errors
FROM (SELECT source, CAST(count(*) AS BIGINT) AS errors FROM counted WHERE rank >= 3 GROUP BY source)
QUALIFY position <= 10
"""

LENGTH_HISTOGRAM_SQL = WITH_COUNTED + """
SELECT level, CAST(CASE WHEN message_length = 0 THEN 0 ELSE length(bin(message_length)) END AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS rows FROM counted GROUP BY ALL
"""

ERROR_BURST_WINDOWS_SQL = WITH_COUNTED + """
SELECT source, to_timestamp(epoch_us(arrival_ts) // 300000000 * 300) AS window_start,
       CAST(count_if(rank >= 3) AS BIGINT) AS errors, CAST(count(*) AS BIGINT) AS rows
FROM counted GROUP BY ALL HAVING count_if(rank >= 3) >= 20
"""

LEVEL_MIX_SHIFT_SQL = WITH_COUNTED + """,
_hours AS (
  SELECT source, epoch_us(arrival_ts) // 3600000000 AS h,
         count(*) AS rows, count_if(rank >= 3) AS severe
  FROM counted GROUP BY ALL),
_based AS (
  SELECT a.source, a.h, a.rows, a.severe,
         (SELECT coalesce(sum(b.rows), 0) FROM _hours b WHERE b.source = a.source AND b.h BETWEEN a.h - 24 AND a.h - 1) AS base_rows,
         (SELECT coalesce(sum(b.severe), 0) FROM _hours b WHERE b.source = a.source AND b.h BETWEEN a.h - 24 AND a.h - 1) AS base_severe
  FROM _hours a)
SELECT source, to_timestamp(h * 3600) AS hour, CAST(rows AS BIGINT) AS rows, CAST(severe AS BIGINT) AS severe,
       CAST(severe AS DOUBLE) / rows AS share, CAST(base_rows AS BIGINT) AS base_rows,
       CAST(base_severe AS BIGINT) AS base_severe, CAST(base_severe AS DOUBLE) / base_rows AS base_share
FROM _based
WHERE rows >= 20 AND base_rows >= 20
  AND CAST(severe AS DOUBLE) / rows >= 2.0 * (CAST(base_severe AS DOUBLE) / base_rows)
  AND CAST(severe AS DOUBLE) / rows - CAST(base_severe AS DOUBLE) / base_rows >= 0.05
"""

TOP_MESSAGES_SQL = WITH_COUNTED + """
SELECT level, CAST(row_number() OVER (PARTITION BY level ORDER BY rows DESC, encode(message)) AS INTEGER) AS position,
       message, rows
FROM (SELECT level, message, CAST(count(*) AS BIGINT) AS rows FROM counted GROUP BY ALL)
QUALIFY position <= 20
"""

EMBEDDED_TS_SKEW_SQL = WITH_COUNTED + """
SELECT source, CAST(count(*) AS BIGINT) AS rows,
       min(_s) AS min_skew_ms, max(_s) AS max_skew_ms, avg(_s) AS avg_skew_ms
FROM (SELECT source, (epoch_us(arrival_ts) - epoch_us(ts)) / 1000.0 AS _s FROM counted WHERE ts IS NOT NULL)
GROUP BY source
"""

SILENT_PRODUCERS_SQL = WITH_COUNTED + _AS_OF + """,
act AS (SELECT source, count_if(arrival_ts >= as_of - INTERVAL 1 HOUR) AS recent, max(arrival_ts) AS last_arrival_ts
        FROM counted, a WHERE arrival_ts <= as_of GROUP BY source)
SELECT p.source, p.service, act.last_arrival_ts
FROM producers p LEFT JOIN act ON p.source = act.source WHERE coalesce(act.recent, 0) = 0
"""

RENDER_REPORTS_SQL = "WITH s AS (" + COLLECT_STATS_BY_SOURCE_SQL + """)
SELECT source, chr(10) || '========== STATS SNAPSHOT ==========' || chr(10)
  || 'Total messages:     ' || total_count || chr(10)
  || '  DEBUG:            ' || debug_count || chr(10)
  || '  INFO:             ' || info_count || chr(10)
  || '  WARNING:          ' || warning_count || chr(10)
  || '  ERROR:            ' || error_count || chr(10)
  || '  UNKNOWN:          ' || unknown_count || chr(10)
  || 'Last hour messages: ' || last_hour_count || chr(10)
  || 'Message length (min/max/avg): ' || min_length || ' / ' || max_length || ' / ' || printf('%.6g', avg_length) || chr(10)
  || repeat('=', 37) || chr(10) AS report
FROM s
"""

__all__ = [n for n in dir() if n.endswith("_SQL")] + ["PARSED_LINES_CTE"]

COLLECT_STATS_STREAM_SQL = SNAPSHOT_SQL
