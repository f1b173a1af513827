"""Text, key and date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail shape accepted by the customer feed (ASCII word characters, case kept).
EMAIL_PATTERN = r"^\w+([-+.']\w+)*@\w+([-.]\w+)*\.\w+([-.]\w+)*$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (a trailing newline does not pass).

    ``pattern`` may carry its own ``^``/``$`` anchors.  NULL input gives NULL.
    """
    body = pattern
    if body.startswith("^"):
        body = body[1:]
    if body.endswith("$") and not body.endswith("\\$"):
        body = body[:-1]
    return col_(c).rlike(f"^(?:{body})\\z")


def strip_leading_zeros(c: Column | str) -> Column:
    """Remove leading zeros of a numeric key; a lone zero stays ``'0'``."""
    return F.regexp_replace(col_(c), r"^0+(?!$)", "")


def strict_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text with a real calendar date, else NULL."""
    c = col_(c)
    return F.when(full_match(c, r"\d{4}-\d{2}-\d{2}"), F.try_to_date(c, "yyyy-MM-dd"))


def lenient_date(c: Column | str) -> Column:
    """``yyyy-M-d`` or ``yyyy-MM-dd`` text with a real calendar date, else NULL."""
    c = col_(c)
    return F.when(full_match(c, r"\d{4}-\d{1,2}-\d{1,2}"), F.try_to_date(c, "yyyy-M-d"))


def words(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters, case and punctuation kept."""
    return F.filter(F.split(col_(c), r"\s+"), lambda w: F.length(w) > 0)


def char_signature(c: Column | str) -> Column:
    """The characters of a word sorted by code point and joined (anagram key)."""
    return F.array_join(F.array_sort(F.split(col_(c), "")), "")


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp; sessions run in UTC (see ``tessera.session.utc``)."""
    return F.to_date(col_(c))
