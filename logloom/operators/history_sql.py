"""DuckDB SQL stating what the ordered-history queries return (test oracles).

Written with plain whole-table windows, which is fine for an oracle at test
scale; the trailing hour uses a time-range frame instead of expiry events.
"""

from logloom.operators.parsing_sql import WITH_COUNTED
from logloom.operators.stats_sql import SNAPSHOT_SELECT

_STATE = """
  CAST(count_if(rank = 0) OVER w AS BIGINT) AS debug_count,
  CAST(count_if(rank = 1) OVER w AS BIGINT) AS info_count,
  CAST(count_if(rank = 2) OVER w AS BIGINT) AS warning_count,
  CAST(count_if(rank = 3) OVER w AS BIGINT) AS error_count,
  CAST(count_if(rank = 4) OVER w AS BIGINT) AS unknown_count,
  CAST(min(message_length) OVER w AS BIGINT) AS min_length,
  CAST(max(message_length) OVER w AS BIGINT) AS max_length,
  CAST(sum(message_length) OVER w AS DOUBLE) / position AS avg_length,
  position - count(*) OVER (PARTITION BY {part} ORDER BY arrival_ts
                            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '1 hour 1 microsecond' PRECEDING) AS _expired
"""


def _running(part: str, order: str) -> str:
    return WITH_COUNTED + f""",
o AS (SELECT *, 1 AS _all, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS position FROM counted),
r AS (SELECT *, {_STATE.format(part=part)} FROM o
      WINDOW w AS (PARTITION BY {part} ORDER BY position ROWS UNBOUNDED PRECEDING))
"""


_COLS = """CAST(position AS BIGINT) AS total_count, debug_count, info_count, warning_count, error_count, unknown_count,
  CAST(_expired AS BIGINT) AS last_hour_count, min_length, max_length, avg_length"""

RUNNING_STATS_SQL = _running("_all", "arrival_ts, source, seq") + f"""
SELECT CAST(position AS BIGINT) AS position, source, seq, arrival_ts, {_COLS} FROM r
"""

TRAILING_HOUR_SQL = _running("_all", "arrival_ts, source, seq") + """
SELECT CAST(position AS BIGINT) AS position, source, seq, CAST(_expired AS BIGINT) AS last_hour_count FROM r
"""

EVERY_N_REPORTS_SQL = _running("_all", "arrival_ts, source, seq") + f"""
SELECT CAST(position AS BIGINT) AS position, arrival_ts, {_COLS} FROM r WHERE position % 10 = 0
"""

STREAM_COUNT_REPORTS_SQL = EVERY_N_REPORTS_SQL

SOURCE_EVERY_N_REPORTS_SQL = _running("source", "arrival_ts, seq") + f"""
SELECT source, CAST(position AS BIGINT) AS position, arrival_ts, {_COLS} FROM r WHERE position % 10 = 0
"""

STREAM_LAST_HOUR_SQL = WITH_COUNTED + """,
d AS (SELECT arrival_ts AS "at", 1 AS delta FROM counted
      UNION ALL SELECT arrival_ts + INTERVAL '1 hour 1 microsecond', -1 FROM counted),
g AS (SELECT "at", sum(delta) AS delta FROM d GROUP BY "at")
SELECT "at", CAST(sum(delta) OVER (ORDER BY "at" ROWS UNBOUNDED PRECEDING) AS BIGINT) AS last_hour_count
FROM g QUALIFY delta <> 0
"""

CHANGED_SNAPSHOTS_SQL = WITH_COUNTED + """,
b AS (SELECT to_timestamp(epoch_us(min(arrival_ts)) // 3600000000 * 3600 + 3600) AS lo,
             to_timestamp(ceil((epoch_us(max(arrival_ts)) + 3600000000) / 3600000000.0) * 3600) AS hi FROM counted),
h AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS as_of FROM b),
s AS (
  SELECT as_of, """ + SNAPSHOT_SELECT + """
  FROM (SELECT h.as_of, c.*, c.arrival_ts >= h.as_of - INTERVAL 1 HOUR AS _lh
        FROM h JOIN counted c ON c.arrival_ts <= h.as_of)
  GROUP BY as_of),
l AS (SELECT *, lag(total_count, 1, 0) OVER o AS p0, lag(debug_count, 1, 0) OVER o AS p1,
             lag(info_count, 1, 0) OVER o AS p2, lag(warning_count, 1, 0) OVER o AS p3,
             lag(error_count, 1, 0) OVER o AS p4, lag(unknown_count, 1, 0) OVER o AS p5,
             lag(last_hour_count, 1, 0) OVER o AS p6, lag(min_length, 1, 0) OVER o AS p7,
             lag(max_length, 1, 0) OVER o AS p8, lag(avg_length, 1, 0.0) OVER o AS p9
      FROM s WINDOW o AS (ORDER BY as_of))
SELECT as_of, total_count, debug_count, info_count, warning_count, error_count, unknown_count,
       last_hour_count, min_length, max_length, avg_length
FROM l
WHERE NOT (total_count = p0 AND debug_count = p1 AND info_count = p2 AND warning_count = p3 AND error_count = p4
           AND unknown_count = p5 AND last_hour_count = p6 AND min_length = p7 AND max_length = p8
           AND abs(avg_length - p9) < 1e-6)
"""
