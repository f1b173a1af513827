"""Loads of quoted text exports: typed customers with their orders, and means of valid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.lines import mean_between
from tessera.sources.readers import read_export
from tessera.sources.sinks import write_csv, write_table

ORDERS_PER_CUSTOMER = """
SELECT customer_id AS number, count(DISTINCT order_id) AS order_count FROM {orders}
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def load_customer_export(spark: SparkSession, files: str, orders: DataFrame, target: str) -> DataFrame:
    """Replace the table ``target`` with an export of customers and their numbers of orders.

    ``files`` hold a header and the fields customer_id, addressee, year, email; text stays
    as exported and an empty email is ``''``.  The order counts are the result of a query on
    the stored table ``orders``, one row per customer, so no record is dropped or repeated.
    """
    records = read_export(spark, files, "customer_id string, addressee string, year string, email string")
    counts = spark.sql(ORDERS_PER_CUSTOMER, orders=orders)
    loaded = records.withColumn("number", F.col("customer_id").try_cast("bigint")).join(counts, "number", "left").select(
        "customer_id", "addressee", F.make_date(F.col("year").try_cast("int"), F.lit(1), F.lit(1)).alias("feed_year"),
        F.coalesce("email", F.lit("")).alias("email"), F.coalesce("order_count", F.lit(0)).alias("order_count"))
    write_table(loaded, target, "truncate")
    return spark.read.parquet(target)


def line_means(spark: SparkSession, files: str, start: str, end: str, target: str) -> DataFrame:
    """Mean value per name of exported ``date,name,value`` records dated strictly between two days.

    Records with too few or too many fields or with a bad value are dropped.  The means are
    also written to ``target`` as text files with a header.
    """
    rows = read_export(spark, files, "date string, name string, value string")
    means = mean_between(rows, start, end)
    write_csv(means, target)
    return means
