"""Feature expressions: bands, vocabulary one-hots, hashed one-hots and crosses.

All are SQL expressions so they run inside whole-stage code generation and can be
saved with a model as a ``SQLTransformer`` stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def boundaries(low: float, high: float, n: int) -> list[float]:
    """``n`` evenly spaced boundaries from ``low`` to ``high`` inclusive."""
    return [low + (high - low) * i / (n - 1) for i in range(n)]


def band(c: Column | str, bounds: list[float]) -> Column:
    """Number of boundaries less than or equal to the value (0..n); NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return sum(((col >= b).cast("int") for b in bounds), F.lit(0)).cast("int") \
        if bounds else F.lit(0)


def band_sql(c: str, bounds: list[float]) -> str:
    return "(" + " + ".join(f"CAST({c} >= {b!r} AS INT)" for b in bounds) + ")"


def one_hot_sql(index_expr: str, size: int) -> str:
    """A dense one-hot array of ``size`` slots for an integer index expression."""
    return f"transform(sequence(0, {size - 1}), i -> IF(i = ({index_expr}), 1.0D, 0.0D))"


def vocab_index_sql(c: str, vocab: list[str]) -> str:
    """0-based position in ``vocab``; unknown values share slot ``len(vocab)``."""
    items = ", ".join("'" + v.replace("'", "''") + "'" for v in vocab)
    return f"(CASE WHEN array_position(array({items}), {c}) > 0 THEN array_position(array({items}), {c}) - 1 " \
           f"ELSE {len(vocab)} END)"


def hash_index_sql(expr: str, buckets: int) -> str:
    """A stable hash bucket of a value (or of several values joined) in [0, buckets)."""
    return f"pmod(xxhash64({expr}), {buckets})"
