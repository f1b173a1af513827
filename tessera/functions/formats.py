"""Small column helpers with semantics that need more than one built-in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_


def capitalize_words(c: Column | str) -> Column:
    """Whitespace runs collapsed to one space, ends trimmed, each word capitalised."""
    return F.initcap(F.trim(F.regexp_replace(col_(c), r"\s+", " ")))


def strip_chars(c: Column | str, chars: str = " \t\r\n") -> Column:
    """Remove any of ``chars`` from both ends (like ``str.strip``)."""
    import re
    cls = "[" + re.escape(chars) + "]"
    return F.regexp_replace(col_(c), f"^{cls}+|{cls}+$", "")


def reverse_email(c: Column | str) -> Column:
    """``user@host.tld`` → ``tld_host_user``: the parts split on ``@`` and ``.``, reversed."""
    return F.array_join(F.reverse(F.split(col_(c), r"[@.]")), "_")


def two_decimals(c: Column | str) -> Column:
    """Text with exactly two decimals (half-up)."""
    return F.format_string("%.2f", F.round(col_(c).cast("double"), 2))


def merge_maps(left: Column | str, right: Column | str) -> Column:
    """Right-biased merge: keys of ``right`` win (``map_concat`` alone rejects duplicates)."""
    lc, rc = col_(left), col_(right)
    return F.map_concat(F.map_filter(lc, lambda k, v: ~F.array_contains(F.map_keys(rc), k)), rc)


def sorted_keys(c: Column | str) -> Column:
    return F.array_sort(F.map_keys(col_(c)))
