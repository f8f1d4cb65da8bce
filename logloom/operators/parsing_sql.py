"""DuckDB SQL stating what the parsing and quarantine queries return.

Used as independent test oracles over views named after the input tables.
``COUNTED_LINES_CTE`` parses every received line the same way the Spark
operators do, but with DuckDB's own string functions.
"""

LEVELS_IN = "('DEBUG', 'INFO', 'WARNING', 'ERROR', 'UNKNOWN')"
ASCII_UPPER = "translate({x}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
RANK_OF = (
    "CAST(CASE {x} WHEN 'DEBUG' THEN 0 WHEN 'INFO' THEN 1 WHEN 'WARNING' THEN 2 "
    "WHEN 'ERROR' THEN 3 WHEN 'UNKNOWN' THEN 4 END AS TINYINT)"
)
TS_TEXT_SHAPE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}'"

# Parse received_lines: positions of the first ']', the next '[' and the next ']'.
PARSED_LINES_CTE = f"""
_p0 AS (SELECT *, strpos(line, ']') AS _c1 FROM received_lines),
_p1 AS (
  SELECT *, CASE WHEN _c1 > 0 AND strpos(substr(line, _c1 + 1), '[') > 0
                 THEN _c1 + strpos(substr(line, _c1 + 1), '[') ELSE 0 END AS _o2 FROM _p0),
_p2 AS (
  SELECT *, CASE WHEN _o2 > 0 AND strpos(substr(line, _o2 + 1), ']') > 0
                 THEN _o2 + strpos(substr(line, _o2 + 1), ']') ELSE 0 END AS _c2 FROM _p1),
_p3 AS (
  SELECT *,
    CASE WHEN _c2 > 0 THEN {ASCII_UPPER.format(x="substr(line, _o2 + 1, _c2 - _o2 - 1)")} END AS _lv,
    CASE WHEN _c2 > 0 THEN ltrim(substr(line, _c2 + 1), ' ' || chr(9)) END AS _msg
  FROM _p2),
parsed AS (
  SELECT source, seq, arrival_ts, line,
    CASE WHEN line IS NULL OR line = '' THEN 'empty'
         WHEN _c1 = 0 THEN 'no_prefix'
         WHEN _o2 = 0 THEN 'no_level_open'
         WHEN _c2 = 0 THEN 'no_level_close'
         WHEN _lv NOT IN {LEVELS_IN} THEN 'bad_level' END AS reject_reason,
    _lv AS level,
    {RANK_OF.format(x="_lv")} AS rank,
    _msg AS message,
    CAST(strlen(_msg) AS BIGINT) AS message_length,
    CASE WHEN starts_with(line, '[') AND regexp_full_match(substr(line, 2, _c1 - 2), {TS_TEXT_SHAPE})
         THEN timezone('UTC', try_strptime(substr(line, 2, _c1 - 2), '%Y-%m-%d %H:%M:%S.%g')) END AS ts,
    CAST(strlen(line) AS BIGINT) AS line_bytes
  FROM _p3),
counted AS (
  SELECT * FROM parsed WHERE reject_reason IS NULL AND line_bytes <= 65536)
"""

WITH_COUNTED = "WITH " + PARSED_LINES_CTE

PARSE_LOG_LINES_SQL = WITH_COUNTED + """
SELECT source, seq, arrival_ts, ts, level, rank, message, message_length
FROM parsed WHERE reject_reason IS NULL
"""

SPLIT_REJECTS_SQL = WITH_COUNTED + """
SELECT source, seq, arrival_ts, line, reject_reason FROM parsed WHERE reject_reason IS NOT NULL
"""

GUARD_LINE_SIZE_SQL = """
SELECT source, seq, arrival_ts, line, CAST(strlen(line) AS BIGINT) AS line_bytes
FROM received_lines WHERE strlen(line) > 65536
"""

REJECT_REASON_COUNTS_SQL = WITH_COUNTED + """
SELECT source, CASE WHEN line_bytes > 65536 THEN 'too_long' ELSE reject_reason END AS reject_reason,
       CAST(count(*) AS BIGINT) AS rows
FROM parsed WHERE line_bytes > 65536 OR reject_reason IS NOT NULL
GROUP BY ALL
"""

REJECT_RATE_ALERTS_SQL = WITH_COUNTED + """
SELECT source, to_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600) AS hour,
       CAST(count(*) AS BIGINT) AS received,
       CAST(count(*) FILTER (WHERE line_bytes > 65536 OR reject_reason IS NOT NULL) AS BIGINT) AS quarantined,
       CAST(count(*) FILTER (WHERE line_bytes > 65536 OR reject_reason IS NOT NULL) AS DOUBLE) / count(*) AS reject_share
FROM parsed GROUP BY ALL
HAVING count(*) >= 20 AND reject_share > 0.05
"""

INGEST_RECEIVED_LINES_SQL = WITH_COUNTED + """
SELECT source, seq, arrival_ts, ts, level, rank, message, message_length FROM counted
"""

ARCHIVE_RAW_LINES_SQL = """
SELECT source, seq, arrival_ts, line FROM received_lines WHERE line IS NOT NULL AND line <> ''
"""

DUPLICATE_RESENDS_SQL = """
SELECT source, seq, CAST(count(*) AS BIGINT) AS copies FROM received_lines GROUP BY ALL HAVING count(*) > 1
"""

DEDUPE_RECEIVED_LINES_SQL = """
SELECT DISTINCT source, seq, arrival_ts, line FROM received_lines
"""

ARRIVAL_LATENESS_SQL = """
WITH d AS (SELECT DISTINCT source, seq, arrival_ts FROM received_lines),
w AS (SELECT *, max(arrival_ts) OVER (PARTITION BY source ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM d)
SELECT source, seq, arrival_ts, CAST(epoch_us(prev_max) - epoch_us(arrival_ts) AS BIGINT) AS lateness_us
FROM w WHERE prev_max > arrival_ts
"""

PRODUCER_ACTIVITY_SESSIONS_SQL = """
WITH r AS (SELECT source, arrival_ts FROM received_lines WHERE line IS NOT NULL),
g AS (SELECT *, lag(arrival_ts) OVER (PARTITION BY source ORDER BY arrival_ts) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(arrival_ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY source ORDER BY arrival_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT source, min(arrival_ts) AS session_start, max(arrival_ts) AS session_end, CAST(count(*) AS BIGINT) AS rows
FROM s GROUP BY source, sid
"""

UNREGISTERED_SOURCES_SQL = """
SELECT source, CAST(count(*) AS BIGINT) AS rows, max(arrival_ts) AS last_arrival_ts
FROM received_lines WHERE source NOT IN (SELECT source FROM producers) GROUP BY source
"""

ERROR_CONTEXT_SQL = WITH_COUNTED + """,
once AS (SELECT source, seq, any_value(arrival_ts) AS arrival_ts, any_value(line) AS line,
                coalesce(bool_or(reject_reason IS NULL AND line_bytes <= 65536 AND rank >= 3), false) AS is_error
         FROM parsed GROUP BY source, seq),
near AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY seq) AS n,
                bool_or(is_error) OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS kept
         FROM once),
grouped AS (SELECT *, n - row_number() OVER (PARTITION BY source ORDER BY seq) AS g FROM near WHERE kept)
SELECT source, min(seq) OVER (PARTITION BY source, g) AS block_seq, seq, arrival_ts, is_error, line FROM grouped
"""
