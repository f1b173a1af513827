"""Tables that follow changes: daily sales kept current batch by batch, and customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_per_key
from tessera.plans.common import amount, customer_key, order_date
from tessera.plans.sales import latest_order_lines
from tessera.session import Tables, workspace
from tessera.sources.readers import read_if_present
from tessera.sources.sinks import write_table
from tessera.streaming.runner import latest_versions

LINE_KEY = ["order_id", "line_number"]
LINE_VERSIONS = ("order_id bigint, line_number int, ingested_at timestamp, order_date date, amount double, "
                 "old_date date, old_amount double, batch_id int")
DAY_VERSIONS = "order_date date, line_count bigint, total_amount double"


def apply_order_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Bring the daily sales in ``store`` up to date with one delivered batch of order lines.

    ``lines`` gains the versions that are newer than the stored ones, each with the date
    and amount it replaces; ``days`` gains new figures for the dates that these touch.
    Both go to folders named by ``batch_id``, so an interrupted batch can simply run again,
    and a batch delivered twice finds nothing newer.  Usable with ``foreachBatch``.
    """
    spark = batch.sparkSession
    new = latest_order_lines(batch).select(*LINE_KEY, "ingested_at", order_date().alias("order_date"),
                                           amount().alias("amount"))
    stored = read_if_present(spark, f"{store}/lines")
    stored = spark.createDataFrame([], LINE_VERSIONS) if stored is None else stored.where(F.col("batch_id") < batch_id)
    old = stored.join(new.select(*LINE_KEY), LINE_KEY, "left_semi").groupBy(*LINE_KEY) \
        .agg(F.max(F.struct("ingested_at", "order_date", "amount")).alias("old"))
    newer = new.join(old, LINE_KEY, "left").where(F.col("old").isNull() | (F.col("ingested_at") > F.col("old.ingested_at")))
    lines = f"{store}/lines/batch_id={batch_id}"
    newer.select(*LINE_KEY, "ingested_at", "order_date", "amount", F.col("old.order_date").alias("old_date"),
                 F.col("old.amount").alias("old_amount")).write.mode("overwrite").parquet(lines)

    written = spark.read.parquet(lines)
    changes = written.select("order_date", F.lit(1).alias("n"), "amount").unionByName(
        written.select(F.col("old_date").alias("order_date"), F.lit(-1).alias("n"), (-F.col("old_amount")).alias("amount"))) \
        .where(F.col("amount").isNotNull()).groupBy("order_date").agg(F.sum("n").alias("n"), F.sum("amount").alias("change"))
    before = latest_versions(spark, f"{store}/days", ["order_date"], DAY_VERSIONS, before=batch_id)
    count = F.coalesce("line_count", F.lit(0)) + F.col("n")
    total = F.when(count == 0, 0.0).otherwise(F.coalesce("total_amount", F.lit(0.0)) + F.col("change"))
    changes.join(before, "order_date", "left").select("order_date", count.alias("line_count"), total.alias("total_amount")) \
        .write.mode("overwrite").parquet(f"{store}/days/batch_id={batch_id}")


def daily_sales(spark: SparkSession, store: str) -> DataFrame:
    """The current figures of every date that has an amount."""
    return latest_versions(spark, f"{store}/days", ["order_date"], DAY_VERSIONS).where("line_count > 0") \
        .withColumn("mean_amount", F.col("total_amount") / F.col("line_count"))


def incremental_daily_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            period: str = "quarter") -> DataFrame:
    """Daily sales after all order lines have come in, applied in one batch per ``period`` of arrival.

    Late lines and corrections change the days they belong to.  The result does not depend
    on how the lines are cut into batches.
    """
    store = out_dir or workspace(spark, "incremental_daily_sales")
    lines = Tables(spark, data_dir)("order_lines")
    arrived = F.date_trunc(period, "ingested_at")
    for number, row in enumerate(lines.select(arrived.alias("start")).distinct().orderBy("start").collect()):
        apply_order_batch(lines.where(arrived == F.lit(row["start"])), number, store)
    return daily_sales(spark, store)


def customer_versions(shoppers: DataFrame) -> DataFrame:
    """Every version of every customer's record and how long it was in force.

    Rows that share customer and ``updated_at`` are one version; the greatest row counts.
    ``valid_to`` is the start of the customer's next version, NULL for the current one.
    """
    versions = latest_per_key(shoppers, [customer_key().alias("customer_key"), F.col("updated_at")],
                              [F.col("city"), F.col("email"), F.col("name")])
    following = F.lead("updated_at").over(Window.partitionBy("customer_key").orderBy("updated_at"))
    return versions.select("customer_key", F.col("updated_at").alias("valid_from"), following.alias("valid_to"),
                           "country", "city")


def customer_history_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer history with the order lines placed while each version was in force.

    A customer's version starts travel as one array, so the join keeps one row per order
    line; lines are then summed per version before they meet the history again.
    """
    t = Tables(spark, data_dir)
    target = f"{out_dir or workspace(spark, 'customer_history_sales')}/customer_history"
    write_table(customer_versions(t("shoppers")), target, "truncate")
    history = spark.read.parquet(target)
    starts = history.groupBy("customer_key").agg(F.collect_list("valid_from").alias("starts"))
    lines = latest_order_lines(t("order_lines").select(*LINE_KEY, "customer_id", "order_ts", "quantity", "unit_price", "ingested_at")) \
        .select(F.col("customer_id").cast("string").alias("customer_key"), "order_ts", amount().alias("amount"))
    in_force = F.array_max(F.filter("starts", lambda s: s <= F.col("order_ts")))
    sums = lines.join(starts, "customer_key").groupBy("customer_key", in_force.alias("valid_from")) \
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("amount").alias("total_amount"))
    return history.join(sums, ["customer_key", "valid_from"], "left") \
        .select(*history.columns, F.coalesce("line_count", F.lit(0)).alias("line_count"),
                F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"))


# Reference SQL (DuckDB) for the jobs above, over tables registered under their names.
_LATEST_LINES = """(SELECT * FROM order_lines QUALIFY row_number() OVER (
                    PARTITION BY order_id, line_number ORDER BY ingested_at DESC) = 1)"""

INCREMENTAL_DAILY_SALES_SQL = f"""
SELECT CAST(timezone('UTC', order_ts) AS DATE) AS order_date, count(*) AS line_count,
       sum(quantity * unit_price) AS total_amount, avg(quantity * unit_price) AS mean_amount
FROM {_LATEST_LINES} WHERE quantity * unit_price IS NOT NULL GROUP BY 1
"""

CUSTOMER_HISTORY_SALES_SQL = f"""
WITH k AS (SELECT regexp_replace(customer_id, '^0+(.)', '\\1') AS customer_key, * FROM shoppers),
v AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY customer_key, updated_at ORDER BY
        city DESC NULLS LAST, email DESC NULLS LAST, name DESC NULLS LAST, customer_id DESC NULLS LAST,
        age DESC NULLS LAST, signup_date DESC NULLS LAST, country DESC NULLS LAST, source_file DESC NULLS LAST) = 1),
h AS (SELECT customer_key, updated_at AS valid_from,
             lead(updated_at) OVER (PARTITION BY customer_key ORDER BY updated_at) AS valid_to, country, city FROM v)
SELECT h.*, count(l.order_id) AS line_count, coalesce(sum(l.quantity * l.unit_price), 0) AS total_amount
FROM h LEFT JOIN {_LATEST_LINES} l ON CAST(l.customer_id AS VARCHAR) = h.customer_key AND l.order_ts >= h.valid_from
                                  AND (l.order_ts < h.valid_to OR h.valid_to IS NULL)
GROUP BY ALL
"""
