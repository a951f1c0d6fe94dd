"""Text tests and keys used by validation, profiling and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as the Java regex engine defines it in Unicode mode.
_TRIM_RE = r"(?U)^\s+|\s+$"
_INNER_WS_RE = r"(?U)\s+"


def is_missing(c: Column) -> Column:
    """A required field is missing when it is null or exactly empty; blanks pass."""
    return c.isNull() | (c == "")


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(c, _TRIM_RE, "")


def is_blank_text(c: Column) -> Column:
    """Non-null text that is empty once white space at both ends is removed."""
    return c.isNotNull() & (strip_ws(c) == "")


def canonical_key(c: Column) -> Column:
    """Trim both ends, collapse inner white-space runs to one space, lower-case."""
    return F.lower(F.regexp_replace(strip_ws(c), _INNER_WS_RE, " "))


def canonical_location(c: Column) -> Column:
    """Trim both ends and lower-case; null when nothing is left."""
    k = F.lower(strip_ws(c))
    return F.when(k != "", k)


def missing_fields(fields: list[str]) -> Column:
    """The names of the missing fields among ``fields``, in the given order."""
    return F.array_compact(F.array(*[
        F.when(is_missing(F.col(f)), F.lit(f)) for f in fields
    ]))


def char_ngrams(c: Column, n: int = 3) -> Column:
    """The distinct character n-grams of a text (empty for texts shorter than n)."""
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(c) - (n - 1), F.lit(1))),
        lambda i: F.substring(c, i, n),
    )
    return F.array_distinct(F.filter(grams, lambda g: F.length(g) == n))
