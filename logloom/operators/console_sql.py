"""DuckDB SQL stating what the console producer queries return (test oracles)."""

from logloom.operators.parsing_sql import ASCII_UPPER, LEVELS_IN

_TAB = "chr(9)"

TAGGED_CTE = f"""
cut AS (
  SELECT c.*, coalesce(c.seq >= m.exit_seq, false) AS after_exit
  FROM console_input c LEFT JOIN (SELECT source, min(seq) AS exit_seq FROM console_input WHERE line = 'exit' GROUP BY source) m
    ON c.source = m.source),
s AS (SELECT *, ltrim(line, ' ' || {_TAB}) AS _s, regexp_matches(line, '[^ \\t]') AS not_blank FROM cut),
t AS (
  SELECT *, CASE WHEN starts_with(_s, '[') AND strpos(_s, ']') > 0
                 THEN {ASCII_UPPER.format(x="substr(_s, 2, strpos(_s, ']') - 2)")} END AS _tag FROM s),
tagged AS (
  SELECT *, coalesce(_tag IN {LEVELS_IN}, false) AS is_tagged,
         CASE WHEN _tag IN {LEVELS_IN} THEN _tag ELSE 'DEBUG' END AS level,
         CASE WHEN _tag IN {LEVELS_IN} THEN ltrim(substr(_s, strpos(_s, ']') + 1), ' ' || {_TAB}) ELSE _s END AS message
  FROM t)
"""

DROP_BLANK_SQL = "SELECT source, seq, entered_ts, line FROM console_input WHERE regexp_matches(line, '[^ \\t]')"

TAKE_UNTIL_SQL = "WITH " + TAGGED_CTE + "SELECT source, seq, entered_ts, line FROM cut WHERE NOT after_exit"

PARSE_TAGGED_SQL = "WITH " + TAGGED_CTE + "SELECT source, seq, level, message FROM tagged"

CONSOLE_SESSION_SUMMARY_SQL = "WITH " + TAGGED_CTE + """
SELECT source, CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(after_exit) AS BIGINT) AS after_exit,
       CAST(count_if(NOT after_exit AND NOT not_blank) AS BIGINT) AS blank,
       CAST(count_if(NOT after_exit AND not_blank AND is_tagged) AS BIGINT) AS tagged,
       CAST(count_if(NOT after_exit AND not_blank AND NOT is_tagged) AS BIGINT) AS untagged,
       CAST(count_if(NOT after_exit AND not_blank AND is_tagged AND message = '') AS BIGINT) AS empty_messages
FROM tagged GROUP BY source
"""

_LINE = "'[' || strftime(timezone('UTC', entered_ts), '%Y-%m-%d %H:%M:%S.%g') || '] [' || level || '] ' || message"

PRODUCE_CONSOLE_LOGS_SQL = "WITH " + TAGGED_CTE + f"""
SELECT source, seq, level, {_LINE} AS line FROM tagged WHERE NOT after_exit AND not_blank AND message <> ''
"""

STREAM_PRODUCE_CONSOLE_SQL = "WITH " + TAGGED_CTE + f"""
SELECT source, seq, level, {_LINE} AS line FROM tagged WHERE not_blank AND message <> ''
"""

__all__ = [n for n in dir() if n.endswith("_SQL")]
