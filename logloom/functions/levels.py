"""Severity levels: names, ranks and ASCII-only case folding.

Levels are ordered DEBUG 0, INFO 1, WARNING 2, ERROR 3, UNKNOWN 4. UNKNOWN is a
real level ranked above ERROR, so it passes every threshold. A name matches
when it equals one of the five ignoring ASCII case only: no trimming, no
aliases, and no Unicode folding (a dotless ``ı`` never becomes ``I``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical level names in severity order; a level's rank is its index.
LEVEL_NAMES = ("DEBUG", "INFO", "WARNING", "ERROR", "UNKNOWN")

_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_upper(col: Column | str) -> Column:
    """Upper-case ASCII letters only (``upper`` would also fold Unicode)."""
    return F.translate(F.col(col) if isinstance(col, str) else col, _ASCII_LOWER, _ASCII_UPPER)


def level_name(col: Column | str) -> Column:
    """Canonical upper-case level name, or NULL when the text is not a level."""
    folded = ascii_upper(col)
    return F.when(folded.isin(*LEVEL_NAMES), folded)


def rank_of(name: Column | str) -> Column:
    """TINYINT rank of a canonical level name; NULL for anything else."""
    c = F.col(name) if isinstance(name, str) else name
    expr = None
    for rank, level in enumerate(LEVEL_NAMES):
        expr = (F.when(c == level, F.lit(rank)) if expr is None else expr.when(c == level, F.lit(rank)))
    return expr.cast("tinyint")


def name_of(rank: Column | str) -> Column:
    """Level name of a rank; ranks outside 0..3 are named UNKNOWN, NULL stays NULL."""
    c = F.col(rank) if isinstance(rank, str) else rank
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for r, level in enumerate(LEVEL_NAMES[:-1]):
        expr = expr.when(c == r, F.lit(level))
    return expr.otherwise(F.lit(LEVEL_NAMES[-1]))


def canonical_level(name: str) -> str:
    """Validate a level name given as a Python argument and return its canonical form."""
    if name is None:
        raise ValueError("a level name is required")
    folded = name.translate(str.maketrans(_ASCII_LOWER, _ASCII_UPPER))
    if folded not in LEVEL_NAMES:
        raise ValueError(f"not a level name: {name!r}; expected one of {', '.join(LEVEL_NAMES)}")
    return folded


def rank_value(name: str) -> int:
    """Rank of a level name given as a Python argument."""
    return LEVEL_NAMES.index(canonical_level(name))
