"""Order-line analytics: rankings, running totals, marts, audits and summaries.

Aggregations are pushed below joins wherever the result allows it: order lines are
first reduced per product or customer (map-side combined, so a Zipf-hot product or a
customer placing a tenth of all lines costs nothing extra), and only the reduced rows
meet the dimension tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.dedup import any_per_key, latest_of_few
from tessera.operators.relational import denormalize
from tessera.operators.windows import global_positions, id_gaps
from tessera.plans.common import (amount, current_shoppers, first_shoppers, order_date,
                                  with_customer_number)
from tessera.session import Tables, workspace
from tessera.sources.sinks import write_csv, write_parquet, write_table

ORDER_LINE_COLUMNS = ["order_id", "line_number", "customer_id", "product_id", "quantity", "unit_price",
                      "discount", "order_ts", "ship_date", "status", "channel", "ingested_at", "note"]


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or workspace(spark, job)


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` best-selling products of each category (sales = Σ quantity × unit_price).

    Ties are cut by product id, so a category yields at most ``n`` rows.
    """
    t = Tables(spark, data_dir)
    sales = (t("order_lines").where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
             .groupBy("product_id").agg(F.round(F.sum(amount()), 2).alias("total_sales")))
    products = t("products").select("product_id", "product_name", "category_id")
    categories = t("categories").select("category_id", "category_name")
    joined = (sales.join(products, "product_id")
                   .join(categories, "category_id"))
    w = Window.partitionBy("category_id").orderBy(F.col("total_sales").desc(), F.col("product_id"))
    return (joined.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
                  .select("category_name", "product_id", "product_name", "total_sales"))


def top_spend_customers(spark: SparkSession, data_dir: str, ranks: int = 3) -> DataFrame:
    """Every customer whose total spend is among the ``ranks`` highest distinct levels.

    The global dense rank is filtered right beside the window, so Spark inserts a
    partial group limit: each partition forwards only its own top levels and the final
    single-partition window sees a handful of rows, not every customer.
    """
    t = Tables(spark, data_dir)
    totals = (t("order_lines").where(F.col("customer_id").isNotNull() & F.col("quantity").isNotNull()
                                     & F.col("unit_price").isNotNull())
              .groupBy("customer_id").agg(F.sum(amount()).alias("total_spend")))
    ranked = totals.withColumn("spend_rank", F.dense_rank().over(Window.orderBy(F.col("total_spend").desc())))
    return ranked.where(F.col("spend_rank") <= ranks).select("customer_id", "total_spend",
                                                             F.col("spend_rank").cast("int"))


def daily_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of line amounts per product in order-date order (same date, same total).

    Daily totals per product are aggregated first; the running sum runs over days, and
    the result is joined back to the lines on (product, date).
    """
    t = Tables(spark, data_dir)
    lines = t("order_lines").select("order_id", "line_number", "product_id",
                                    order_date().alias("order_date"), amount().alias("amount"))
    daily = lines.groupBy("product_id", "order_date").agg(F.sum("amount").alias("_day"))
    w = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("product_id", "order_date", F.sum("_day").over(w).alias("running_total"))
    return lines.join(running, ["product_id", "order_date"], "left") \
        .select("order_id", "line_number", "product_id", "order_date", "amount", "running_total")


def sales_by_product_type(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Σ list_price once per sale in ``year``, by product type, largest first."""
    t = Tables(spark, data_dir)
    start = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
    end = dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc)
    per_product = (t("order_lines").where((F.col("order_ts") >= F.lit(start)) & (F.col("order_ts") < F.lit(end)))
                   .groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")))
    products = t("products").select("product_id", "product_type", "list_price")
    return (per_product.join(products, "product_id")
            .groupBy("product_type")
            .agg(F.sum(F.col("list_price") * F.col("_n")).alias("total_list_price"),
                 F.sum("_n").cast("long").alias("sales_count"))
            .orderBy(F.col("total_list_price").desc()))


def channel_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean of line amounts per channel as stored, largest sum first."""
    t = Tables(spark, data_dir)
    return (t("order_lines").groupBy("channel")
            .agg(F.sum(amount()).alias("total_amount"), F.avg(amount()).alias("mean_amount"))
            .orderBy(F.col("total_amount").desc()))


def latest_order_lines(lines: DataFrame) -> DataFrame:
    """The latest received version of every (order_id, line_number)."""
    return latest_of_few(lines, ["order_id", "line_number"], "ingested_at")


def order_line_latest_version(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the curated order-line table with the latest version of every line."""
    t = Tables(spark, data_dir)
    target = f"{_out(spark, out_dir, 'order_line_latest_version')}/order_lines_curated"
    write_table(latest_order_lines(t("order_lines")).select(*ORDER_LINE_COLUMNS), target, "truncate")
    return spark.read.parquet(target)


def order_line_any_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One arbitrary whole row per (order_id, line_number)."""
    t = Tables(spark, data_dir)
    cols = ["order_id", "line_number", "customer_id", "product_id", "quantity", "unit_price",
            "order_ts", "ingested_at"]
    return any_per_key(t("order_lines").select(*cols), ["order_id", "line_number"])


MART_COLUMNS = ["order_id", "line_number", "customer_id", "product_id", "quantity", "unit_price"]
CUSTOMER_ATTRS = ["name", "email", "country", "city"]


def order_mart_denormalize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order lines with the current customer's attributes; unmatched lines are kept.

    The customer side is one row per key and is broadcast only when the raw shopper
    table (an upper bound on it) is proven small; otherwise the join shuffles.
    """
    t = Tables(spark, data_dir)
    shoppers = t("shoppers")
    dim = with_customer_number(current_shoppers(shoppers)).where(F.col("customer_number").isNotNull())
    lines = t("order_lines").select(*MART_COLUMNS)
    mart = denormalize(lines, dim, lines["customer_id"], "customer_number", CUSTOMER_ATTRS)
    target = f"{_out(spark, out_dir, 'order_mart_denormalize')}/order_mart"
    write_table(mart, target, "truncate")
    return spark.read.parquet(target)


def order_mart_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffled mart join: lines without a customer drop out; the first shopper row is used."""
    t = Tables(spark, data_dir)
    dim = with_customer_number(first_shoppers(t("shoppers"))) \
        .where(F.col("customer_number").isNotNull()) \
        .select(F.col("customer_number").alias("customer_id"), *CUSTOMER_ATTRS)
    return t("order_lines").select(*MART_COLUMNS).join(dim, "customer_id") \
        .select(*MART_COLUMNS, *CUSTOMER_ATTRS)


def clean_order_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curated sales mart: latest valid line versions with customer country, product and category.

    Written partitioned by order month with dynamic partition overwrite, so a rerun over
    the same input replaces exactly the months it produces.
    """
    t = Tables(spark, data_dir)
    lines = latest_order_lines(t("order_lines")).where(
        F.col("customer_id").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
        & (F.col("quantity") > 0) & (F.upper(F.trim(F.col("status"))) != "CANCELLED"))
    customers = with_customer_number(current_shoppers(t("shoppers"))) \
        .where(F.col("customer_number").isNotNull()) \
        .select(F.col("customer_number").alias("customer_id"), F.upper(F.trim("country")).alias("country"))
    products = t("products").select("product_id", "product_name", "category_id")
    categories = t("categories").select("category_id", "category_name")
    products = products.join(categories, "category_id", "left").drop("category_id")
    mart = (lines.join(customers, "customer_id", "left")
                 .join(products, "product_id", "left")
                 .select("order_id", "line_number", order_date().alias("order_date"), "customer_id", "country",
                         "product_id", "product_name", "category_name", "quantity", "unit_price",
                         amount().alias("amount"))
                 .withColumn("order_month", F.date_format("order_date", "yyyy-MM")))
    target = f"{_out(spark, out_dir, 'clean_order_mart')}/sales_mart"
    # Rebalance by month: adaptive execution splits big months and merges small ones, so
    # each month is written as a few well-sized files rather than one file per task.
    mart.hint("rebalance", "order_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("order_month").parquet(target)
    return spark.read.parquet(target).drop("order_month")


def skewed_union_regroup(spark: SparkSession, data_dir: str, hot_customer: int = 1,
                         hot_cap: int = 1_000_000, rest_cap: int = 1_000) -> DataFrame:
    """Union of two capped branches (the dominant account and everyone else), regrouped.

    Rows are numbered across partitions to apply the caps, and the regroup uses a rebalance
    hint on the customer key: no task holds a whole branch or the whole dominant account.
    """
    t = Tables(spark, data_dir)
    cols = ["order_id", "line_number", "customer_id", "product_id", "quantity", "unit_price", "ingested_at"]
    lines = t("order_lines").select(*cols)
    order = ["order_id", "line_number", "ingested_at"]
    hot = global_positions(lines.where(F.col("customer_id") == hot_customer), order).where(F.col("position") <= hot_cap) \
        .withColumn("branch", F.lit("hot"))
    rest = lines.where(F.col("customer_id") != hot_customer).orderBy(*order).limit(rest_cap) \
        .withColumn("branch", F.lit("rest"))
    both = hot.drop("position").unionByName(rest).hint("rebalance", "customer_id")
    return both.select("branch", *[c for c in cols])


def customer_first_last_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order date per customer and the days between them."""
    t = Tables(spark, data_dir)
    return (t("order_lines").where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min(order_date()).alias("first_order_date"), F.max(order_date()).alias("last_order_date"))
            .withColumn("span_days", F.datediff("last_order_date", "first_order_date").cast("int")))


def missing_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gap in the sequence of present order ids, as ranges."""
    t = Tables(spark, data_dir)
    return id_gaps(t("order_lines"), "order_id")


def order_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival date: rows, NULLs in critical columns and repeated line keys."""
    t = Tables(spark, data_dir)
    per_key = (t("order_lines").withColumn("batch_date", F.to_date("ingested_at"))
               .groupBy("batch_date", "order_id", "line_number")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("customer_id").isNull()).alias("nc"),
                    F.count_if(F.col("quantity").isNull()).alias("nq"),
                    F.count_if(F.col("unit_price").isNull()).alias("np")))
    out = per_key.groupBy("batch_date").agg(
        F.sum("n").cast("long").alias("row_count"), F.sum("nc").cast("long").alias("null_customer_id"),
        F.sum("nq").cast("long").alias("null_quantity"), F.sum("np").cast("long").alias("null_unit_price"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"))
    return out.withColumn("passed", (F.col("null_customer_id") == 0) & (F.col("null_quantity") == 0)
                          & (F.col("null_unit_price") == 0) & (F.col("duplicate_rows") == 0))


def type_filtered_sales(spark: SparkSession, data_dir: str, min_value: float = 10.0,
                        out_dir: str | None = None) -> DataFrame:
    """Σ unit_price of lines priced above ``min_value`` per product type; written as CSV."""
    t = Tables(spark, data_dir)
    per_product = (t("order_lines").where(F.col("unit_price") > min_value)
                   .groupBy("product_id").agg(F.sum("unit_price").alias("_s"), F.count(F.lit(1)).alias("_n")))
    products = t("products").select("product_id", "product_type")
    result = (per_product.join(products, "product_id").groupBy("product_type")
              .agg(F.sum("_s").alias("total_unit_price"), F.sum("_n").cast("long").alias("line_count")))
    write_csv(result, f"{_out(spark, out_dir, 'type_filtered_sales')}/type_sales_csv")
    return result


def purchase_metrics_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Positive purchases: spend per customer, purchases per country and overall metrics.

    All three results are written as Parquet; the metrics table is returned.
    """
    t = Tables(spark, data_dir)
    out = _out(spark, out_dir, "purchase_metrics_job")
    countries = with_customer_number(current_shoppers(t("shoppers"))) \
        .where(F.col("customer_number").isNotNull()) \
        .select(F.col("customer_number").alias("customer_id"), F.upper(F.trim("country")).alias("country"))
    spend = t("order_lines").select("customer_id", amount().alias("amount")).where(F.col("amount") > 0) \
        .groupBy("customer_id").agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("purchase_count"))
    write_parquet(spend, f"{out}/spend_per_customer", "overwrite")
    # One row per customer meets the shopper table, whatever the number of lines.
    spend = spark.read.parquet(f"{out}/spend_per_customer").join(countries, "customer_id", "left")
    write_parquet(spend.groupBy("country").agg(F.sum("purchase_count").alias("purchase_count")),
                  f"{out}/purchases_per_country", "overwrite")
    metrics = spend.agg(F.sum("total_amount").alias("total_amount"),
                        (F.sum("total_amount") / F.sum("purchase_count")).alias("mean_amount"),
                        F.coalesce(F.sum("purchase_count"), F.lit(0)).cast("double").alias("purchase_count"),
                        F.count("customer_id").cast("double").alias("customer_count"),
                        F.count_distinct("country").cast("double").alias("country_count"))
    metrics = metrics.unpivot([], ["total_amount", "mean_amount", "purchase_count", "customer_count",
                                   "country_count"], "metric", "value")
    write_parquet(metrics, f"{out}/metrics", "overwrite")
    return spark.read.parquet(f"{out}/metrics")


def ship_delay_report(spark: SparkSession, data_dir: str, cuts: tuple[int, int] = (3, 6),
                      out_dir: str | None = None) -> DataFrame:
    """Lines, quantity and sales per shipping-delay class (Low, Medium, High)."""
    t = Tables(spark, data_dir)
    delay = F.datediff("ship_date", order_date())
    cls = F.when(delay <= cuts[0], "Low").when(delay <= cuts[1], "Medium").otherwise("High")
    report = (t("order_lines").withColumn("delay_class", cls).groupBy("delay_class")
              .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("long").alias("total_quantity"),
                   F.sum(amount()).alias("total_sales")))
    target = f"{_out(spark, out_dir, 'ship_delay_report')}/ship_delay_report"
    write_table(report, target, "truncate")
    return spark.read.parquet(target)


def customer_category_totals(spark: SparkSession, data_dir: str, min_total: float = 1000.0) -> DataFrame:
    """Total, mean and count of line amounts per (customer, category) above ``min_total``."""
    t = Tables(spark, data_dir)
    per_product = (t("order_lines").groupBy("customer_id", "product_id")
                   .agg(F.sum(amount()).alias("_s"), F.count(amount()).alias("_c")))
    products = t("products").select("product_id", "category_id")
    out = (per_product.join(products, "product_id", "left")
           .groupBy("customer_id", "category_id")
           .agg(F.sum("_s").alias("total_amount"), F.sum("_c").cast("long").alias("line_count")))
    return (out.where(F.col("total_amount") > min_total)
            .withColumn("mean_amount", F.col("total_amount") / F.col("line_count"))
            .select("customer_id", "category_id", "total_amount", "mean_amount", "line_count")
            .orderBy(F.col("total_amount").desc()))


def sales_analysis_procedure(spark: SparkSession, data_dir: str, start_date: str = "2024-01-01",
                             end_date: str = "2024-06-30", min_order_value: float = 100.0,
                             top_n: int = 5) -> DataFrame:
    """One summary row for a date range: total, mean order total, orders, top products.

    The date range is written on the bare timestamp column so the scan can skip row
    groups; the minimum applies to each line.
    """
    t = Tables(spark, data_dir)
    start = dt.datetime.fromisoformat(start_date).replace(tzinfo=dt.timezone.utc)
    end = dt.datetime.fromisoformat(end_date).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    lines = (t("order_lines").where((F.col("order_ts") >= F.lit(start)) & (F.col("order_ts") < F.lit(end)))
             .withColumn("item_total", amount()).where(F.col("item_total") >= min_order_value))
    orders = lines.groupBy("order_id").agg(F.sum("item_total").alias("_ot"))
    summary = orders.agg(F.sum("_ot").alias("total_sales"), F.avg("_ot").alias("avg_order_value"),
                         F.count(F.lit(1)).alias("order_count"))
    prod = (lines.groupBy("product_id")
            .agg(F.sum("quantity").cast("long").alias("total_quantity"), F.sum("item_total").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col("product_id")).limit(top_n))
    top = prod.agg(F.expr(
        "array_sort(collect_list(struct(product_id, total_quantity, total_revenue)), "
        "(l, r) -> case when l.total_revenue > r.total_revenue then -1 "
        "when l.total_revenue < r.total_revenue then 1 "
        "when l.product_id < r.product_id then -1 when l.product_id > r.product_id then 1 else 0 end)"
    ).alias("top_products"))
    empty = F.lit(None)
    both = summary.select("total_sales", "avg_order_value", "order_count",
                          empty.cast(top.schema["top_products"].dataType).alias("top_products")) \
        .unionByName(top.select(empty.cast("double").alias("total_sales"),
                                empty.cast("double").alias("avg_order_value"),
                                empty.cast("bigint").alias("order_count"), "top_products"))
    return both.agg(F.max("total_sales").alias("total_sales"), F.max("avg_order_value").alias("avg_order_value"),
                    F.coalesce(F.max("order_count"), F.lit(0)).cast("long").alias("order_count"),
                    F.coalesce(F.first("top_products", ignorenulls=True),
                               F.array().cast(top.schema["top_products"].dataType)).alias("top_products"))


def customer_segmentation(spark: SparkSession, data_dir: str, high=(100, 5, 365), medium=(50, 3, 180)) -> DataFrame:
    """High / Medium / Low tiers from per-product spend, product count and lifetime days."""
    t = Tables(spark, data_dir)
    per_product = (t("order_lines").where(F.col("customer_id").isNotNull())
                   .groupBy("customer_id", "product_id")
                   .agg(F.sum(amount()).alias("_pt"), F.min(order_date()).alias("_d0"), F.max(order_date()).alias("_d1")))
    c = (per_product.groupBy("customer_id")
         .agg(F.avg("_pt").alias("average_purchase_amount"), F.sum("_pt").alias("total_purchase_amount"),
              F.count(F.lit(1)).alias("product_count"), F.min("_d0").alias("_first"), F.max("_d1").alias("_last"))
         .withColumn("lifetime_days", F.datediff("_last", "_first").cast("int")))

    def tier(th):
        return ((F.col("average_purchase_amount") > th[0]) & (F.col("product_count") > th[1])
                & (F.col("lifetime_days") > th[2]))
    seg = F.when(F.coalesce(tier(high), F.lit(False)), "High") \
        .when(F.coalesce(tier(medium), F.lit(False)), "Medium").otherwise("Low")
    return c.withColumn("segment", seg).select("customer_id", "average_purchase_amount", "total_purchase_amount",
                                               "product_count", "lifetime_days", "segment")


# Reference SQL (DuckDB) for the jobs above, over tables registered under their names.
_UTC_DATE = "CAST(timezone('UTC', order_ts) AS DATE)"

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH s AS (SELECT product_id, round(sum(quantity * unit_price), 2) AS total_sales FROM order_lines
           WHERE quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY product_id),
j AS (SELECT c.category_id, c.category_name, p.product_id, p.product_name, s.total_sales
      FROM s JOIN products p USING (product_id) JOIN categories c ON p.category_id = c.category_id)
SELECT category_name, product_id, product_name, total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY total_sales DESC, product_id) AS rn FROM j)
WHERE rn <= 2
"""

TOP_SPEND_CUSTOMERS_SQL = """
WITH t AS (SELECT customer_id, sum(quantity * unit_price) AS total_spend FROM order_lines
           WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1)
SELECT customer_id, total_spend, CAST(spend_rank AS INTEGER) AS spend_rank
FROM (SELECT *, dense_rank() OVER (ORDER BY total_spend DESC) AS spend_rank FROM t) WHERE spend_rank <= 3
"""

DAILY_RUNNING_SALES_SQL = f"""
SELECT order_id, line_number, product_id, {_UTC_DATE} AS order_date, quantity * unit_price AS amount,
       sum(quantity * unit_price) OVER (PARTITION BY product_id ORDER BY {_UTC_DATE}
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM order_lines
"""

SALES_BY_PRODUCT_TYPE_SQL = """
SELECT p.product_type, sum(p.list_price) AS total_list_price, count(*) AS sales_count
FROM order_lines o JOIN products p USING (product_id)
WHERE o.order_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND o.order_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY 1 ORDER BY 2 DESC
"""

CHANNEL_SALES_SUMMARY_SQL = """
SELECT channel, sum(quantity * unit_price) AS total_amount, avg(quantity * unit_price) AS mean_amount
FROM order_lines GROUP BY channel ORDER BY total_amount DESC
"""

ORDER_LINE_LATEST_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, line_number ORDER BY ingested_at DESC) AS rn FROM order_lines)
WHERE rn = 1
"""

_SHOPPER_KEY = "regexp_replace(customer_id, '^0+(.)', '\\1')"
CURRENT_SHOPPERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT {_SHOPPER_KEY} AS customer_key, *,
         row_number() OVER (PARTITION BY {_SHOPPER_KEY}
                            ORDER BY updated_at DESC, city DESC NULLS LAST, email DESC NULLS LAST,
                                     name DESC NULLS LAST) AS rn
  FROM shoppers) WHERE rn = 1
"""

ORDER_MART_DENORMALIZE_SQL = f"""
WITH d AS ({CURRENT_SHOPPERS_SQL}),
dn AS (SELECT TRY_CAST(customer_key AS BIGINT) AS num, name, email, country, city FROM d
       WHERE TRY_CAST(customer_key AS BIGINT) IS NOT NULL)
SELECT o.order_id, o.line_number, o.customer_id, o.product_id, o.quantity, o.unit_price,
       dn.name, dn.email, dn.country, dn.city
FROM order_lines o LEFT JOIN dn ON o.customer_id = dn.num
"""

ORDER_MART_COGROUP_SQL = f"""
WITH d AS (SELECT * FROM (
  SELECT {_SHOPPER_KEY} AS customer_key, *,
         row_number() OVER (PARTITION BY {_SHOPPER_KEY}
                            ORDER BY updated_at, city NULLS FIRST, email NULLS FIRST, name NULLS FIRST) AS rn
  FROM shoppers) WHERE rn = 1),
dn AS (SELECT TRY_CAST(customer_key AS BIGINT) AS num, name, email, country, city FROM d
       WHERE TRY_CAST(customer_key AS BIGINT) IS NOT NULL)
SELECT o.order_id, o.line_number, o.customer_id, o.product_id, o.quantity, o.unit_price,
       dn.name, dn.email, dn.country, dn.city
FROM order_lines o JOIN dn ON o.customer_id = dn.num
"""

CUSTOMER_FIRST_LAST_SPAN_SQL = f"""
SELECT customer_id, min(d) AS first_order_date, max(d) AS last_order_date,
       CAST(date_diff('day', min(d), max(d)) AS INTEGER) AS span_days
FROM (SELECT customer_id, {_UTC_DATE} AS d FROM order_lines WHERE customer_id IS NOT NULL) GROUP BY 1
"""

MISSING_ORDER_IDS_SQL = """
WITH d AS (SELECT DISTINCT order_id FROM order_lines),
g AS (SELECT order_id AS b, lag(order_id) OVER (ORDER BY order_id) AS a FROM d)
SELECT a + 1 AS gap_start, b - 1 AS gap_end, b - a - 1 AS missing_count FROM g WHERE b - a > 1
"""

ORDER_BATCH_AUDIT_SQL = """
SELECT batch_date, row_count, null_customer_id, null_quantity, null_unit_price, duplicate_rows,
       (null_customer_id = 0 AND null_quantity = 0 AND null_unit_price = 0 AND duplicate_rows = 0) AS passed
FROM (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS batch_date, count(*) AS row_count,
             count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
             count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
             count(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
             count(*) - count(DISTINCT CAST(order_id AS VARCHAR) || '_' || CAST(line_number AS VARCHAR))
               AS duplicate_rows
      FROM order_lines GROUP BY 1)
"""

TYPE_FILTERED_SALES_SQL = """
SELECT p.product_type, sum(o.unit_price) AS total_unit_price, count(*) AS line_count
FROM order_lines o JOIN products p USING (product_id) WHERE o.unit_price > 10 GROUP BY 1
"""

SHIP_DELAY_REPORT_SQL = f"""
SELECT delay_class, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(quantity * unit_price) AS total_sales
FROM (SELECT *, CASE WHEN date_diff('day', {_UTC_DATE}, ship_date) <= 3 THEN 'Low'
                     WHEN date_diff('day', {_UTC_DATE}, ship_date) <= 6 THEN 'Medium' ELSE 'High' END AS delay_class
      FROM order_lines) GROUP BY 1
"""

CUSTOMER_CATEGORY_TOTALS_SQL = """
SELECT o.customer_id, p.category_id, sum(o.quantity * o.unit_price) AS total_amount,
       avg(o.quantity * o.unit_price) AS mean_amount, count(o.quantity * o.unit_price) AS line_count
FROM order_lines o LEFT JOIN products p USING (product_id)
GROUP BY 1, 2 HAVING sum(o.quantity * o.unit_price) > 1000 ORDER BY total_amount DESC
"""

CUSTOMER_SEGMENTATION_SQL = f"""
WITH pp AS (SELECT customer_id, product_id, sum(quantity * unit_price) AS pt, min({_UTC_DATE}) AS d0,
                   max({_UTC_DATE}) AS d1
            FROM order_lines WHERE customer_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT customer_id, avg(pt) AS average_purchase_amount, sum(pt) AS total_purchase_amount,
             count(*) AS product_count, CAST(date_diff('day', min(d0), max(d1)) AS INTEGER) AS lifetime_days
      FROM pp GROUP BY 1)
SELECT *, CASE WHEN average_purchase_amount > 100 AND product_count > 5 AND lifetime_days > 365 THEN 'High'
               WHEN average_purchase_amount > 50 AND product_count > 3 AND lifetime_days > 180 THEN 'Medium'
               ELSE 'Low' END AS segment
FROM c
"""

PURCHASE_METRICS_JOB_SQL = f"""
WITH d AS ({CURRENT_SHOPPERS_SQL}),
cn AS (SELECT TRY_CAST(customer_key AS BIGINT) AS num, upper(trim(country)) AS country FROM d
       WHERE TRY_CAST(customer_key AS BIGINT) IS NOT NULL),
b AS (SELECT o.customer_id, o.quantity * o.unit_price AS amount, cn.country
      FROM order_lines o LEFT JOIN cn ON o.customer_id = cn.num WHERE o.quantity * o.unit_price > 0)
SELECT 'total_amount' AS metric, sum(amount) AS value FROM b
UNION ALL SELECT 'mean_amount', avg(amount) FROM b
UNION ALL SELECT 'purchase_count', CAST(count(*) AS DOUBLE) FROM b
UNION ALL SELECT 'customer_count', CAST(count(DISTINCT customer_id) AS DOUBLE) FROM b
UNION ALL SELECT 'country_count', CAST(count(DISTINCT country) AS DOUBLE) FROM b
"""

SALES_ANALYSIS_PROCEDURE_SQL = f"""
WITH l AS (SELECT *, quantity * unit_price AS item_total FROM order_lines
           WHERE {_UTC_DATE} BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND quantity * unit_price >= 100),
o AS (SELECT order_id, sum(item_total) AS ot FROM l GROUP BY 1),
p AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(item_total) AS total_revenue
      FROM l GROUP BY 1 ORDER BY total_revenue DESC, product_id LIMIT 5)
SELECT (SELECT sum(ot) FROM o) AS total_sales, (SELECT avg(ot) FROM o) AS avg_order_value,
       (SELECT count(*) FROM o) AS order_count,
       (SELECT coalesce(list({{'product_id': product_id, 'total_quantity': total_quantity,
                               'total_revenue': total_revenue}} ORDER BY total_revenue DESC, product_id), [])
        FROM p) AS top_products
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of products the orders that hold both, and the lift over chance.

    ``lift`` is orders_together × all orders / (orders_a × orders_b).  An order is reduced to
    its set of products first, so repeated and corrected lines count once and pairs are
    formed within one order only.
    """
    baskets = Tables(spark, data_dir)("order_lines").groupBy("order_id") \
        .agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    single = baskets.select(F.explode("basket").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    pairs = baskets.select(F.posexplode("basket").alias("at", "product_a"), "basket") \
        .select("product_a", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    total = baskets.agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a") \
        .join(single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b").crossJoin(total) \
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (F.col("orders_together") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, s.n AS orders_a, t.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM order_lines)::DOUBLE / (s.n * t.n) AS lift
FROM p JOIN s ON s.product_id = product_a JOIN s t ON t.product_id = product_b
"""
