"""Every DuckDB oracle statement by query name.

Each statement reads views named after the input tables and states what the
query of the same name returns; tests compare the two.
"""

from logloom.operators import console_sql, history_sql, parsing_sql, stats_sql, thresholds_sql


def oracle_statements() -> dict[str, str]:
    out = {}
    for module in (parsing_sql, stats_sql, thresholds_sql, console_sql, history_sql):
        for name in dir(module):
            if name.endswith("_SQL"):
                out[name[: -len("_SQL")].lower()] = getattr(module, name)
    return out
