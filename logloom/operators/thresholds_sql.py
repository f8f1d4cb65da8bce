"""DuckDB SQL stating what the application-log threshold queries return (test oracles)."""

from logloom.operators.parsing_sql import ASCII_UPPER, LEVELS_IN, RANK_OF

_NAME = f"CASE WHEN {ASCII_UPPER.format(x='level')} IN {LEVELS_IN} THEN {ASCII_UPPER.format(x='level')} END"

NORMALIZED_CTE = f"""
norm AS (SELECT *, {_NAME} AS level_name FROM app_logs),
normr AS (SELECT *, {RANK_OF.format(x='level_name')} AS rank FROM norm),
ranges AS (
  SELECT source, seq AS from_seq, lead(seq) OVER (PARTITION BY source ORDER BY seq) AS to_seq, threshold FROM (
    SELECT source, seq, arg_max(t, change_id) AS threshold FROM (
      SELECT *, {ASCII_UPPER.format(x='min_level')} AS t FROM level_changes)
    WHERE t IN {LEVELS_IN} GROUP BY source, seq)),
with_t AS (
  SELECT l.*, coalesce(r.threshold, 'DEBUG') AS threshold
  FROM normr l LEFT JOIN ranges r
    ON l.source = r.source AND l.seq >= r.from_seq AND (r.to_seq IS NULL OR l.seq < r.to_seq)),
labelled AS (
  SELECT *, CASE WHEN rank IS NULL THEN 'bad_level'
                 WHEN rank < {RANK_OF.format(x='threshold')} THEN 'filtered'
                 WHEN message IS NULL OR message = '' THEN 'invalid'
                 ELSE 'accepted' END AS outcome FROM with_t)
"""

_LINE = "'[' || strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S.%g') || '] [' || level_name || '] ' || message"

NORMALIZE_LEVELS_SQL = "WITH " + NORMALIZED_CTE + "SELECT source, seq, level, level_name, rank FROM normr"

FILTER_MIN_LEVEL_SQL = "WITH " + NORMALIZED_CTE + """
SELECT source, seq, ts, level_name AS level, message FROM normr WHERE rank IS NOT NULL
"""

ADMIT_SQL = "WITH " + NORMALIZED_CTE + """
SELECT source, seq, level_name,
       CASE WHEN rank IS NULL THEN 'bad_level' WHEN message IS NULL OR message = '' THEN 'invalid'
            ELSE 'accepted' END AS outcome FROM normr
"""

FORMAT_LINES_SQL = "WITH " + NORMALIZED_CTE + f"""
SELECT source, seq, {_LINE} AS line FROM normr WHERE rank IS NOT NULL AND ts IS NOT NULL AND message IS NOT NULL
"""

WRITE_LOG_SQL = "WITH " + NORMALIZED_CTE + f"""
SELECT source, seq, {_LINE} AS line FROM normr
WHERE rank IS NOT NULL AND ts IS NOT NULL AND message IS NOT NULL AND message <> ''
"""

STREAM_WRITE_LOG_SQL = WRITE_LOG_SQL

THRESHOLD_RANGES_SQL = "WITH " + NORMALIZED_CTE + "SELECT source, from_seq, to_seq, threshold FROM ranges"

APPLY_LEVEL_CHANGES_SQL = "WITH " + NORMALIZED_CTE + f"""
SELECT source, seq, level_name AS level, message, threshold FROM with_t
WHERE rank IS NOT NULL AND rank >= {RANK_OF.format(x='threshold')}
"""

STREAM_APPLY_LEVEL_CHANGES_SQL = APPLY_LEVEL_CHANGES_SQL

FILTER_BY_PRODUCER_DEFAULT_SQL = "WITH " + NORMALIZED_CTE + f""",
d AS (SELECT source, CASE WHEN {ASCII_UPPER.format(x='default_level')} IN {LEVELS_IN}
                     THEN {ASCII_UPPER.format(x='default_level')} ELSE 'DEBUG' END AS threshold FROM producers)
SELECT l.source, l.seq, l.level_name AS level, coalesce(d.threshold, 'DEBUG') AS threshold
FROM normr l LEFT JOIN d ON l.source = d.source
WHERE l.rank IS NOT NULL AND l.rank >= {RANK_OF.format(x="coalesce(d.threshold, 'DEBUG')")}
"""

LEVEL_OUTCOME_COUNTS_SQL = "WITH " + NORMALIZED_CTE + """
SELECT source, outcome, CAST(count(*) AS BIGINT) AS rows FROM labelled GROUP BY ALL
"""

DELIVER_APP_LOGS_SQL = "WITH " + NORMALIZED_CTE + f"""
SELECT source, seq, level_name AS level, {_LINE} AS line FROM labelled
WHERE outcome = 'accepted' AND ts IS NOT NULL
"""

PLAN_THRESHOLDS_SQL = "WITH " + NORMALIZED_CTE + f""",
l AS (SELECT source, CAST(timezone('UTC', ts) AS DATE) AS day, rank, outcome, strlen({_LINE}) + 1 AS size
      FROM labelled WHERE rank IS NOT NULL AND ts IS NOT NULL AND message <> ''),
days AS (SELECT source, day, k, coalesce(sum(size) FILTER (WHERE rank >= k), 0) AS bytes
         FROM l, range(5) t(k) GROUP BY ALL),
plans AS (SELECT source, k, max(bytes) AS busiest, sum(bytes) AS total FROM days GROUP BY ALL),
chosen AS (SELECT source, coalesce(min(k) FILTER (WHERE busiest <= 5000), 4) AS k FROM plans GROUP BY source)
SELECT source, ['DEBUG', 'INFO', 'WARNING', 'ERROR', 'UNKNOWN'][k + 1] AS min_level, busiest <= 5000 AS fits,
       CAST(total AS BIGINT) AS planned_bytes, CAST(busiest AS BIGINT) AS busiest_day_bytes,
       CAST((SELECT coalesce(sum(size), 0) FROM l WHERE l.source = plans.source AND outcome = 'accepted') AS BIGINT) AS current_bytes
FROM plans JOIN chosen USING (source, k)
"""
