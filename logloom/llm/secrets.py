"""Finding secrets in texts with column functions only.

Passwords, access keys and long hexadecimal strings have a fixed syntax. Other
keys betray themselves by randomness: a window slides over every long
candidate string, and the Shannon entropy inside it is kept up to date from
the counts of the character that enters and of the one that leaves. Each
character class has its own limit, and an allow-list suppresses strings that
only look random.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.components import with_computed

#: Fixed syntax, in the order of spans that begin together. Access keys have 16 characters or
#: more, hexadecimal strings 32; an assigned value must have LEAST_VALUE.
SYNTAX = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "(?<![0-9a-f])[0-9a-f]{32,}",
}
LEAST_VALUE = 8
#: Characters in the sliding window; shorter strings are no candidates.
WINDOW = 20
_CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"


@dataclass(frozen=True)
class CharacterClass:
    """Candidates of some characters are secrets from this entropy (bits a character) on."""

    pattern: str
    entropy: float


#: The first class that a whole candidate matches decides.
CLASSES = [
    CharacterClass(r"[0-9+/_=-]+", 2.6),
    CharacterClass(r"[A-Za-z+/_=-]+", 3.4),
    CharacterClass(r"[0-9a-fA-F-]+", 3.0),
    CharacterClass(r".*", 3.8),
]
#: Strings that are random or varied but no secrets: UUIDs, alphabets, paths and hyphenated
#: words, long words and identifiers that can be spoken, dates and grouped numbers, and times without separators.
#: Repeated groups are possessive (``++``): others take a stack frame for each repetition.
ALLOWED = [
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(?i).*(abcdefgh|qwertyui|12345678|example).*",
    r"/?([A-Za-z]+[0-9]{0,4}[/_=-]+)++[A-Za-z]*[0-9]{0,4}",
    r"(?!.*(?i:[b-df-hj-np-tv-xz]{7}))([A-Z]?[a-z]{2,}+|[A-Z]{2,})++",
    r"[+/_=-]*[0-9]{1,8}([+/_=-]+[0-9]{1,8})++[+/_=-]*",
    r"(19|20)[0-9]{2}(0[1-9]|1[0-2])([0-2][0-9]|3[01])([01][0-9]|2[0-3])([0-5][0-9]){2}[0-9]{6,9}",
]

# marks around matches; texts hold no such characters once they are replaced
_OPEN, _CLOSE, _OTHER = "\x01", "\x02", "\x03"


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, as structs of start, end and the matched text."""
    pieces = F.split(F.regexp_replace(text, f"({pattern})", f"{_OPEN}$1{_CLOSE}"), _OPEN)
    nothing = F.array().cast("array<struct<start:int,end:int,text:string>>")

    def step(state: Column, piece: Column) -> Column:
        matched = piece.contains(_CLOSE)
        own = F.substring_index(piece, _CLOSE, 1)
        span = F.struct(state.at.alias("start"), (state.at + F.length(own)).alias("end"), own.alias("text"))
        found = F.when(matched, F.array_append(state.found, span)).otherwise(state.found)
        return F.struct((state.at + F.length(piece) - matched.cast("int")).alias("at"), found.alias("found"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("found")), step, lambda state: state.found)
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def _stretches(text: Column, size: int) -> Column:
    """The text in stretches that overlap, so that each window lies whole in one of them."""
    last = F.greatest(F.length(text) - WINDOW + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last, F.lit(size)), lambda begin: F.substring(text, begin, F.lit(size + WINDOW - 1)))


def highest_entropy(text: Column) -> Column:
    """The highest Shannon entropy of any ``WINDOW`` characters in a row, in bits a character.

    Reaching a place in a text takes longer the farther in it lies, so long
    texts are cut twice before the window slides.
    """
    short = F.flatten(F.transform(_stretches(text, 8192), lambda stretch: _stretches(stretch, 128)))
    return F.array_max(F.transform(short, _highest_entropy))


def _highest_entropy(text: Column) -> Column:

    def count(character: Column, begin: Column) -> Column:
        inside = F.substring(text, begin, WINDOW)
        return F.lit(WINDOW) - F.length(F.replace(inside, character, F.lit("")))

    first = F.array_distinct(F.split(F.substring(text, 1, WINDOW), ""))
    total = F.aggregate(first, F.lit(0.0), lambda sum_, c: sum_ + F.when(c == "", 0.0).otherwise(_weight(count(c, F.lit(1)))))

    def slide(state: Column, begin: Column) -> Column:
        # the window moves from begin - 1 to begin: one character leaves, one enters
        leaves, enters = F.substring(text, begin - 1, F.lit(1)), F.substring(text, begin + WINDOW - 1, F.lit(1))
        before, after = count(leaves, begin - 1), count(enters, begin)
        change = _weight(before - 1) - _weight(before) + _weight(after) - _weight(after - 1)
        now = F.when(leaves == enters, state.now).otherwise(state.now + change)
        return F.struct(now.alias("now"), F.least(state.least, now).alias("least"))

    begins = F.when(F.length(text) > WINDOW, F.sequence(F.lit(2), F.length(text) - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(begins, F.struct(total.alias("now"), total.alias("least")), slide, lambda state: state.least)
    return F.log2(F.lit(float(WINDOW))) - least / WINDOW


def _is_random(text: Column, allowed: list[str]) -> Column:
    limit = F.lit(float("inf"))
    for kind in reversed(CLASSES):
        limit = F.when(text.rlike(f"^(?:{kind.pattern})$"), kind.entropy).otherwise(limit)
    known = F.lit(False)
    for pattern in allowed:
        known = known | text.rlike(f"^(?:{pattern})$")
    return F.when((limit == float("inf")) | known, False).otherwise(highest_entropy(text) >= limit)


def find(docs: DataFrame, text_col: str = "text", allowed: list[str] = ALLOWED) -> DataFrame:
    """Add the secrets found in every text.

    Adds ``n_assign``, ``n_access`` and ``n_hex`` (spans of fixed syntax),
    ``base_sha256`` (digest of their list) and ``spans`` (the list of all
    spans; those found by entropy alone have the kind ``random``). A list has
    ``kind:start:end`` by start, then by kind, joined by commas; positions
    count code points, and the end is exclusive. NULL counts as an empty
    text. All rows and columns are kept; columns with the names of the added
    ones are replaced.
    """
    names = [f"n_{kind}" for kind in SYNTAX]
    docs = docs.drop(*names, "base_sha256", "spans")
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), _OPEN + _CLOSE, _OTHER * 2)
    kept = docs.columns
    out = with_computed(docs, _text=text)
    found = {f"_{kind}": _matches(F.col("_text"), pattern) for kind, pattern in SYNTAX.items()}
    out = with_computed(out, **found, _random=_matches(F.col("_text"), _CANDIDATE))

    def spans(kind: str, order: int, holds) -> Column:
        valid = F.filter(f"_{kind}", holds)
        return F.transform(valid, lambda m: F.struct(m.start.alias("start"), F.lit(order).alias("order"), m.end.alias("end"), F.lit(kind).alias("kind")))

    def long_enough(m: Column) -> Column:
        return F.length(F.regexp_extract(m.text, SYNTAX["assign"], 2)) >= LEAST_VALUE

    holds = {"assign": long_enough}
    base = [spans(kind, order, holds.get(kind, lambda m: F.lit(True))) for order, kind in enumerate(SYNTAX)]
    out = with_computed(out, _base=F.array_sort(F.concat(*base)))
    apart = lambda m: ~F.exists("_base", lambda b: (b.start < m.end) & (m.start < b.end)) & _is_random(m.text, allowed)
    out = with_computed(out, _all=F.array_sort(F.concat("_base", spans("random", len(SYNTAX), apart))))

    def written(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def of(kind: str):
        return lambda s: s.kind == kind

    counts = [F.size(F.filter("_base", of(kind))).cast("long").alias(f"n_{kind}") for kind in SYNTAX]
    return out.select(*kept, *counts, F.sha2(written("_base"), 256).alias("base_sha256"), written("_all").alias("spans"))
