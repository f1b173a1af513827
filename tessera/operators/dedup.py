"""Row deduplication by key.

``latest_per_key`` and ``first_per_key`` are aggregations (``max``/``min`` of a struct whose
leading fields are the ordering), not ``row_number`` windows: the partial aggregate
combines repeats map-side, so a key with millions of versions never lands whole in
one sort buffer, and the result is deterministic because the whole row takes part in
the comparison (fully equal rows are interchangeable).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str | Column], order: list[Column], agg) -> DataFrame:
    cols = df.columns
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       F.struct(*[F.col(c) for c in cols]).alias("_row"))
    picked = df.groupBy(*key_cols).agg(agg(ordered).alias("_best"))
    computed = [c for c in picked.columns if c != "_best" and c not in cols]
    return picked.select(*computed, "_best._row.*")


def latest_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` (NULL sorts lowest).  Source columns kept."""
    return _pick(df, keys, order, F.max)


def latest_of_few(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the greatest by ``order``, for keys that seldom repeat.

    Rows are shuffled and sorted once.  ``latest_per_key`` is better where a key has many
    versions, because it drops most of them before the shuffle.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_version", F.row_number().over(newest)).where("_version = 1").drop("_version")


def first_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """One row per key: the smallest by ``order`` (NULL sorts first).  Source columns kept."""
    return _pick(df, keys, order, F.min)


def any_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One arbitrary whole row per key (map-side combined, no ordering cost)."""
    return df.dropDuplicates(keys)
