"""Text predicates and normalizations.

Trimming removes spaces only, never tabs or other white space, so that a value
with a leading tab stays visible to the checks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: str | Column) -> Column:
    """NULL, empty or all spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def unclean(c: str | Column) -> Column:
    """Blank, or with a leading or trailing space."""
    c = _col(c)
    return blank(c) | (c != F.trim(c))


def rtrim_length(c: str | Column) -> Column:
    """Length in characters without trailing spaces; NULL stays NULL."""
    return F.length(F.rtrim(_col(c)))


def clean_text(c: str | Column) -> Column:
    """Outer spaces removed; empty text becomes NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != "", trimmed)


def canonical(c: str | Column, spellings: Iterable[str]) -> Column:
    """The canonical spelling of a value equal to one ignoring case, else the value."""
    c = _col(c)
    lowered = F.lower(c)
    out = c
    for s in reversed(list(spellings)):
        out = F.when(lowered == s.lower(), F.lit(s)).otherwise(out)
    return out


def title_words(c: str | Column) -> Column:
    """Each space-separated word capitalized, the rest lower case."""
    return F.initcap(F.lower(_col(c)))


# Text spellings of a yes/no flag, compared after trimming and lower-casing.
TRUE_SPELLINGS = ("true", "t", "yes", "y", "1")
FALSE_SPELLINGS = ("false", "f", "no", "n", "0")


def parse_flag(c: str | Column) -> Column:
    """Boolean from a text flag; anything unrecognized, empty included, is NULL."""
    v = F.lower(F.trim(_col(c)))
    return (F.when(v.isin(*TRUE_SPELLINGS), F.lit(True))
            .when(v.isin(*FALSE_SPELLINGS), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))
