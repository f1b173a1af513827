"""Product catalogue jobs: category lookup, derived features, category means, name prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import group_mean_join, lookup
from tessera.session import Tables


def product_category_lookup(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Category name per product, 'Unknown' when missing; ``strict`` fails on a miss."""
    t = Tables(spark, data_dir)
    out = lookup(t("products"), t("categories"), "category_id", "category_id", "category_name", "category_name",
                 default=None if strict else "Unknown", strict=strict)
    return out.select("product_id", "category_id", "category_name")


def derive_features(products: DataFrame) -> DataFrame:
    """Fill, flag, square and label, computed before any column is dropped."""
    price = F.coalesce(F.col("list_price"), F.lit(0.0))
    return products.select("product_id", price.alias("list_price"), (price > 0).alias("has_price"),
                           F.pow(price, 2).alias("price_squared"),
                           F.concat(F.col("product_name"), F.lit(" "), F.col("product_type")).alias("label"))


def product_feature_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing prices with 0, flag priced products, square the price and label name + type."""
    return derive_features(Tables(spark, data_dir)("products"))


def category_price_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean list price of each product's category on every product row."""
    p = Tables(spark, data_dir)("products").select("product_id", "category_id", "list_price")
    return group_mean_join(p, "category_id", "list_price", "category_avg_price") \
        .select("product_id", "category_id", "list_price", "category_avg_price")


def product_name_prefix_groups(spark: SparkSession, data_dir: str, length: int = 3) -> DataFrame:
    """Ascending product ids per name prefix; names shorter than the prefix are left out."""
    p = Tables(spark, data_dir)("products").where(F.length("product_name") >= length)
    return p.groupBy(F.substring("product_name", 1, length).alias("prefix")) \
        .agg(F.array_sort(F.collect_list("product_id")).alias("product_ids"))


# Reference SQL (DuckDB) for the jobs above, over tables registered under their names.
PRODUCT_CATEGORY_LOOKUP_SQL = """
SELECT p.product_id, p.category_id, coalesce(c.category_name, 'Unknown') AS category_name
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
"""

PRODUCT_FEATURE_DERIVE_SQL = """
SELECT product_id, coalesce(list_price, 0.0) AS list_price, coalesce(list_price, 0.0) > 0 AS has_price,
       coalesce(list_price, 0.0) * coalesce(list_price, 0.0) AS price_squared,
       product_name || ' ' || product_type AS label
FROM products
"""

CATEGORY_PRICE_AVERAGE_SQL = """
SELECT product_id, category_id, list_price, avg(list_price) OVER (PARTITION BY category_id) AS category_avg_price
FROM products
"""

PRODUCT_NAME_PREFIX_GROUPS_SQL = """
SELECT substr(product_name, 1, 3) AS prefix, list(product_id ORDER BY product_id) AS product_ids
FROM products WHERE length(product_name) >= 3 GROUP BY 1
"""
