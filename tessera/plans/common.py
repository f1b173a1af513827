"""Pieces several jobs share: amounts, the current customer row, order dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import strip_leading_zeros
from tessera.operators.dedup import first_per_key, latest_per_key


def amount() -> Column:
    """quantity × unit_price; NULL when either is NULL."""
    return F.col("quantity") * F.col("unit_price")


def order_date() -> Column:
    """UTC calendar date of ``order_ts``."""
    return F.to_date("order_ts")


def customer_key() -> Column:
    return strip_leading_zeros("customer_id")


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """Newest shopper row per customer key: greatest updated_at, then city, email, name.

    Returns ``customer_key`` followed by the shopper columns, unchanged.
    """
    return latest_per_key(shoppers, [customer_key().alias("customer_key")],
                          [F.col("updated_at"), F.col("city"), F.col("email"), F.col("name")])


def first_shoppers(shoppers: DataFrame) -> DataFrame:
    """First delivered shopper row per customer key: smallest updated_at, city, email, name."""
    return first_per_key(shoppers, [customer_key().alias("customer_key")],
                         [F.col("updated_at"), F.col("city"), F.col("email"), F.col("name")])


def with_customer_number(dim: DataFrame) -> DataFrame:
    """Add ``customer_number``, the customer key read as a number (NULL if not numeric)."""
    return dim.withColumn("customer_number", F.col("customer_key").try_cast("bigint"))
