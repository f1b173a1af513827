"""What customers do after a purchase: returns matched to purchases, and who orders again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.sales import latest_order_lines
from tessera.session import Tables


def match_returns(lines: DataFrame) -> DataFrame:
    """Every returned piece with the purchase that it came from, oldest purchase first.

    ``lines`` has one row per ``order_id, line_number``; a positive ``quantity`` buys and a
    negative one returns.  Lines without a customer or quantity are left out.

    Pieces are numbered by running totals per customer and product.  The n-th piece that finds
    a purchase is the n-th piece bought, so purchases and returns are two rulers along the same
    numbers, and each stretch between two marks belongs to one of either.  That takes one
    shuffle and no join, however often a customer buys a product; a long history is sorted on
    disk and read once in order.
    """
    product = Window.partitionBy("customer_id", "product_id")
    so_far = product.orderBy("order_ts", "order_id", "line_number").rowsBetween(Window.unboundedPreceding, 0)
    from_last = product.orderBy(F.col("mark").desc_nulls_last())
    line = F.struct("order_id", "line_number", "unit_price")
    # pieces that no purchase covered so far: the furthest that returns ever ran ahead of purchases
    marked = lines.where("customer_id is not null and quantity <> 0") \
        .withColumn("bought", F.sum(F.greatest("quantity", F.lit(0))).over(so_far)) \
        .withColumn("returned", F.sum(F.greatest(-F.col("quantity"), F.lit(0))).over(so_far)) \
        .withColumn("short", F.greatest(F.max(F.col("returned") - F.col("bought")).over(so_far), F.lit(0))) \
        .withColumn("unmatched", F.col("short") - F.coalesce(F.lag("short").over(product.orderBy("order_ts", "order_id", "line_number")), F.lit(0))) \
        .withColumn("mark", F.when(F.col("quantity") > 0, F.col("bought"))
                    .when(F.col("unmatched") < -F.col("quantity"), F.col("returned") - F.col("short")))
    marked = marked.withColumn("pieces", F.col("mark") - F.coalesce(F.lead("mark").over(from_last), F.lit(0)))
    for kind, sign in (("purchase", "quantity > 0"), ("return", "quantity < 0 and mark is not null")):
        marked = marked.withColumn(kind, F.last(F.when(F.expr(sign), line), True)
                                   .over(from_last.rowsBetween(Window.unboundedPreceding, 0)))
    taken = F.struct(F.col("return.order_id").alias("return_order_id"), F.col("return.line_number").alias("return_line_number"),
                     F.col("purchase.order_id").alias("purchase_order_id"), F.col("purchase.line_number").alias("purchase_line_number"),
                     F.col("pieces"), (F.col("pieces") * F.col("purchase.unit_price")).alias("refund"))
    missing = F.struct(F.col("order_id").alias("return_order_id"), F.col("line_number").alias("return_line_number"),
                       F.lit(None).cast("bigint").alias("purchase_order_id"), F.lit(None).cast("int").alias("purchase_line_number"),
                       F.col("unmatched").alias("pieces"), F.lit(None).cast("double").alias("refund"))
    return marked.select(F.inline(F.filter(F.array(taken, missing), lambda r: (r.pieces > 0) & r.return_order_id.isNotNull())))


def returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund of every returned piece at the price of the purchase it came from (see ``match_returns``)."""
    lines = latest_order_lines(Tables(spark, data_dir)("order_lines").select(
        "order_id", "line_number", "customer_id", "product_id", "quantity", "unit_price", "order_ts", "ingested_at"))
    return match_returns(lines)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the customers who first ordered in one month that order again in each later month.

    Customers are reduced to the months in which they ordered before anything is shuffled.
    """
    lines = Tables(spark, data_dir)("order_lines").where("customer_id is not null and order_ts is not null")
    months = lines.groupBy("customer_id").agg(F.collect_set(F.trunc("order_ts", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")) \
        .groupBy("cohort_month", "month").agg(F.count("*").alias("n"))
    # from here on there is at most one row per pair of calendar months
    cohorts = active.groupBy("cohort_month").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("seen"),
                                                 F.max("month").alias("until")) \
        .withColumn("until", F.max("until").over(Window.partitionBy(F.lit(0))))
    size, again = F.try_element_at("seen", "cohort_month"), F.coalesce(F.try_element_at("seen", "month"), F.lit(0))
    return cohorts.withColumn("month", F.explode(F.expr("sequence(cohort_month, until, interval 1 month)"))) \
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                size.alias("customers"), again.alias("active_customers"), (again / size).alias("retention"))


CUSTOMER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', order_ts)::date AS month FROM order_lines
                WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL),
     first AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
     cohorts AS (SELECT cohort_month, count(*) AS customers FROM first GROUP BY 1),
     grid AS (SELECT cohort_month, customers, unnest(generate_series(cohort_month::timestamp, (SELECT max(month) FROM active)::timestamp,
                                                                     INTERVAL 1 MONTH))::date AS month FROM cohorts)
SELECT g.cohort_month, datediff('month', g.cohort_month, g.month)::int AS months_since, g.customers,
       count(a.customer_id) AS active_customers, count(a.customer_id) / g.customers AS retention
FROM grid g LEFT JOIN (SELECT * FROM active JOIN first USING (customer_id)) a ON a.cohort_month = g.cohort_month AND a.month = g.month
GROUP BY g.cohort_month, g.month, g.customers
"""

RETURNS_TO_PURCHASES_SQL = """
WITH latest AS (
  SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_id, line_number ORDER BY ingested_at DESC NULLS LAST) = 1),
sums AS (
  SELECT *, sum(greatest(quantity, 0)) OVER w AS bought, sum(greatest(-quantity, 0)) OVER w AS returned
  FROM latest WHERE customer_id IS NOT NULL AND quantity <> 0
  WINDOW w AS (PARTITION BY customer_id, product_id ORDER BY order_ts NULLS FIRST, order_id, line_number ROWS UNBOUNDED PRECEDING)),
shorts AS (
  SELECT *, greatest(0, max(returned - bought) OVER w) AS short FROM sums
  WINDOW w AS (PARTITION BY customer_id, product_id ORDER BY order_ts NULLS FIRST, order_id, line_number ROWS UNBOUNDED PRECEDING)),
ends AS (
  SELECT *, returned - short AS matched, short - coalesce(lag(short) OVER w, 0) AS unmatched FROM shorts
  WINDOW w AS (PARTITION BY customer_id, product_id ORDER BY order_ts NULLS FIRST, order_id, line_number)),
pairs AS (
  SELECT r.order_id AS return_order_id, r.line_number AS return_line_number, p.order_id AS purchase_order_id,
         p.line_number AS purchase_line_number, p.unit_price,
         least(r.matched, p.bought) - greatest(r.matched + r.quantity + r.unmatched, p.bought - p.quantity) AS pieces
  FROM ends r JOIN ends p ON r.customer_id = p.customer_id AND r.product_id IS NOT DISTINCT FROM p.product_id
  WHERE r.quantity < 0 AND p.quantity > 0)
SELECT return_order_id, return_line_number, purchase_order_id, purchase_line_number, pieces::bigint AS pieces, pieces * unit_price AS refund
FROM pairs WHERE pieces > 0
UNION ALL
SELECT order_id, line_number, NULL, NULL, unmatched::bigint, NULL FROM ends WHERE unmatched > 0
"""
