"""Expressions over log line text: the formatted-line parser, the tag parser,
byte lengths and the fixed timestamp layout.

A formatted line is ``[yyyy-MM-dd HH:mm:ss.SSS] [LEVEL] message``. The parser
finds the first ``]``, the next ``[`` and the next ``]``; the text between the
last two must be a level name. Any text may precede the level bracket, the
timestamp is optional, and the body starts after spaces and tabs and runs to
the end of the line (a trailing CR and embedded LF belong to it). Positions
are found with ``instr``/``locate`` rather than a regular expression, each in
its own projection, which keeps the parser inside whole-stage code generation
with every search done once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.levels import LEVEL_NAMES, ascii_upper, level_name, rank_of

# Layout of the timestamp written into formatted lines (UTC, milliseconds truncated).
TS_LAYOUT = "yyyy-MM-dd HH:mm:ss.SSS"
# The same layout as a shape check, so that only exactly three fraction digits parse.
TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"

SPACE_TAB = " \t"

# Reasons a received line is not a valid log record, in the order they are tested.
REJECT_REASONS = ("empty", "no_prefix", "no_level_open", "no_level_close", "bad_level")
TOO_LONG = "too_long"

MAX_LINE_BYTES = 65536


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def byte_length(col: Column | str) -> Column:
    """UTF-8 byte length (``length`` would count characters)."""
    return F.octet_length(_c(col)).cast("bigint")


def strip_leading_blanks(col: Column | str) -> Column:
    """Remove leading spaces and tabs only."""
    return F.ltrim(_c(col), F.lit(SPACE_TAB))


def parse_utc(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss.SSS`` as a UTC instant; NULL if absent or not a real time.

    The explicit zone suffix makes the result independent of the session time zone.
    """
    return F.when(text.rlike(TS_SHAPE), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(TS_LAYOUT + "X")))


def format_utc(ts: Column | str) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC, truncating to milliseconds.

    Counts from the epoch without a zone, so clock changes of the session zone do not matter.
    """
    since = F.make_dt_interval(secs=F.unix_seconds(_c(ts)).cast("decimal(18,6)"))
    seconds = (F.expr("timestamp_ntz'1970-01-01 00:00:00'") + since).cast("string")
    millis = F.pmod(F.floor(F.unix_micros(_c(ts)) / 1000), F.lit(1000)).cast("string")
    return F.concat(seconds, F.lit("."), F.lpad(millis, 3, "0"))


def formatted_line(ts: Column | str, level: Column | str, message: Column | str) -> Column:
    """``[ts] [LEVEL] message`` with nothing escaped."""
    return F.concat(F.lit("["), format_utc(ts), F.lit("] ["), _c(level), F.lit("] "), _c(message))


# Helper columns holding the parser's bracket positions (1-based, 0 when absent).
_CLOSE1, _OPEN2, _CLOSE2, _FOLDED = "_lp_close1", "_lp_open2", "_lp_close2", "_lp_folded"
LINE_PARTS = (_CLOSE1, _OPEN2, _CLOSE2, _FOLDED)


def with_line_parts(df: DataFrame, line: str) -> DataFrame:
    """Add the bracket positions of the formatted line in column ``line``.

    Each position is its own projection and refers to the previous one by
    name, so every ``instr``/``locate`` runs once per row; a single nested
    expression would repeat them in every branch and grow the generated code.
    Drop ``LINE_PARTS`` once the parsed columns are added.
    """
    q = f"`{line}`"
    return (
        df.withColumn(_CLOSE1, F.expr(f"instr({q}, ']')"))
        .withColumn(_OPEN2, F.expr(f"CASE WHEN {_CLOSE1} > 0 THEN locate('[', {q}, {_CLOSE1} + 1) ELSE 0 END"))
        .withColumn(_CLOSE2, F.expr(f"CASE WHEN {_OPEN2} > 0 THEN locate(']', {q}, {_OPEN2} + 1) ELSE 0 END"))
        .withColumn(_FOLDED, ascii_upper(F.expr(f"substring({q}, {_OPEN2} + 1, {_CLOSE2} - {_OPEN2} - 1)")))
    )


def parse_line_exprs(line: str) -> dict[str, Column]:
    """Parsed columns of the formatted line in ``line``; needs ``with_line_parts`` first."""
    q = f"`{line}`"
    folded = F.col(_FOLDED)
    level = F.when(folded.isin(*LEVEL_NAMES), folded)
    body = strip_leading_blanks(F.expr(f"substring({q}, {_CLOSE2} + 1)"))
    ts_text = F.expr(f"CASE WHEN startswith({q}, '[') THEN substring({q}, 2, {_CLOSE1} - 2) END")
    reason = (
        F.when(F.col(line).isNull() | (F.col(line) == ""), F.lit("empty"))
        .when(F.col(_CLOSE1) == 0, F.lit("no_prefix"))
        .when(F.col(_OPEN2) == 0, F.lit("no_level_open"))
        .when(F.col(_CLOSE2) == 0, F.lit("no_level_close"))
        .when(level.isNull(), F.lit("bad_level"))
    )
    return {
        "reject_reason": reason,
        "level": level,
        "rank": rank_of(level),
        "message": body,
        "message_length": byte_length(body),
        "ts": parse_utc(ts_text),
    }


# The first "]", the next "[" and the next "]"; group 1 is the text between the last two.
LEVEL_FIELD_PATTERN = r"(?s)\A[^\]]*\][^\[]*\[([^\]]*)\]"


def is_valid_line(line: Column | str) -> Column:
    """True when the line is a valid formatted log line (``reject_reason`` would be NULL).

    One regular-expression pass up to the level's closing bracket; used as a
    filter before parsing, where it stays a single cheap test instead of the
    parser's expressions being copied into the filter.
    """
    c = _c(line)
    return c.isNotNull() & level_name(F.regexp_extract(c, LEVEL_FIELD_PATTERN, 1)).isNotNull()


def parse_line_columns(df: DataFrame, line: str, names=None) -> DataFrame:
    """``df`` with the parsed columns (all, or ``names``) of the formatted line in ``line``."""
    exprs = parse_line_exprs(line)
    wanted = exprs if names is None else {k: exprs[k] for k in names}
    return with_line_parts(df, line).withColumns(wanted).drop(*LINE_PARTS)


def parse_tagged_columns(df: DataFrame, text: str, default_level: str) -> DataFrame:
    """Add ``level``, ``message`` and ``tagged`` for free console text in column ``text``.

    Leading spaces and tabs are stripped. When the rest starts with ``[`` and
    the text up to the first ``]`` is a level name, that is the level and the
    message is what follows, left-stripped again; otherwise the level is
    ``default_level`` (a canonical name) and the message is the whole stripped
    text. Trailing white space is kept. ``tagged`` tells whether a tag was found.
    The stripped text and the tag position are computed once each, in their
    own projections.
    """
    stripped, close, tag = "_pt_stripped", "_pt_close", "_pt_tag"
    staged = (
        df.withColumn(stripped, strip_leading_blanks(text))
        .withColumn(close, F.expr(f"instr({stripped}, ']')"))
        .withColumn(
            tag,
            level_name(F.expr(f"CASE WHEN startswith({stripped}, '[') AND {close} > 0 THEN substring({stripped}, 2, {close} - 2) END")),
        )
    )
    after_tag = strip_leading_blanks(F.expr(f"substring({stripped}, {close} + 1)"))
    tagged = F.col(tag).isNotNull()
    return staged.withColumns(
        {
            "tagged": tagged,
            "level": F.coalesce(F.col(tag), F.lit(default_level)),
            "message": F.when(tagged, after_tag).otherwise(F.col(stripped)),
        }
    ).drop(stripped, close, tag)
