"""Upkeep of stored tables: deduplication by a manifest, and erasure of customers on request."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_per_key
from tessera.plans.common import customer_key
from tessera.session import workspace
from tessera.sources.sinks import write_table


@dataclass(frozen=True)
class DedupEntry:
    """A stored table, the columns in which duplicates agree, and the column whose greatest value stays."""

    table: str
    keys: tuple[str, ...]
    order: str


def dedup_stored(spark: SparkSession, path: str, keys: tuple[str, ...], order: str) -> tuple[int, int]:
    """Keep one row per key in the table at ``path``; returns rows kept and rows dropped.

    The rows that stay are written elsewhere first, so a failure up to then leaves the table as
    it was, and a table without duplicates is not written again.  Both counts come from the
    files' footers: no second pass over the rows, and nothing that repeated tasks could count twice.
    """
    if not keys:
        raise ValueError("no key columns")
    rows = spark.read.parquet(path)
    staging = workspace(spark, "dedup")
    latest_per_key(rows, list(keys), [F.col(order)]).select(*rows.columns).write.parquet(staging)
    kept = spark.read.schema(rows.schema).parquet(staging)
    processed, total = kept.count(), rows.count()
    if processed < total:
        write_table(kept, path, "truncate")
    return processed, total - processed


def dedup_by_manifest(spark: SparkSession, manifest: list[DedupEntry], folder: str) -> DataFrame:
    """Deduplicate every table of the manifest under ``folder``, past entries that fail.

    Returns ``table_name, processed_count, duplicate_count, error``.  An entry that fails, for
    instance because its table or a column is missing, has an error and no counts.
    """
    report = []
    for entry in manifest:
        try:
            report.append((entry.table, *dedup_stored(spark, f"{folder}/{entry.table}", entry.keys, entry.order), None))
        except (PySparkException, ValueError) as error:
            report.append((entry.table, None, None, str(error).partition("\n")[0] or type(error).__name__))
    return spark.createDataFrame(report, "table_name string, processed_count bigint, duplicate_count bigint, error string")


def erase_customers(shoppers: DataFrame, order_lines: DataFrame, requests: DataFrame, out: str) -> DataFrame:
    """Write both tables to ``out`` without the customers who asked for it; returns the receipts.

    ``requests`` has a ``customer_key``.  All versions of these customers go from ``shoppers``,
    with or without leading zeros.  Their order lines stay for the accounts, without the
    customer's id.  A receipt has ``customer_key, shopper_rows, order_lines``, the rows deleted
    and the lines that lost their id.  Erasing the same customers from the result changes nothing.
    """
    requests = requests.select("customer_key").where("customer_key is not null").distinct()
    asked = requests.select(F.col("customer_key").alias("erased"))
    buyer = F.col("customer_id").cast("string")
    write_table(shoppers.join(asked, customer_key() == F.col("erased"), "left_anti"), f"{out}/shoppers", "truncate")
    write_table(order_lines.join(asked, buyer == F.col("erased"), "left")
                .withColumn("customer_id", F.when(F.col("erased").isNull(), F.col("customer_id"))).select(*order_lines.columns),
                f"{out}/order_lines", "truncate")
    # counted per customer before the join, so a customer with very many rows is one row in it
    deleted = shoppers.groupBy(customer_key().alias("customer_key")).agg(F.count("*").alias("shopper_rows"))
    cleared = order_lines.groupBy(buyer.alias("customer_key")).agg(F.count("*").alias("order_lines"))
    return requests.join(deleted, "customer_key", "left").join(cleared, "customer_key", "left").na.fill(0, ["shopper_rows", "order_lines"])
