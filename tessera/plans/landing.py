"""Landing-zone file events: delivery status, next month to fetch, newest file per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import full_match
from tessera.session import Tables, workspace
from tessera.sources.readers import read_if_present
from tessera.sources.sinks import write_table


def track_deliveries(events: DataFrame) -> DataFrame:
    """Per file: first success, the error that matters, later duplicate deliveries.

    Events are ordered by (event_ts, event_id).  After the first success later
    deliveries are only listed as duplicates (newest first); the error is the last
    failure before the first success, or the last failure when nothing succeeded.
    """
    fin = events.where(F.col("event_type") == "finalize") \
        .withColumn("_ord", F.struct("event_ts", "event_id")) \
        .withColumn("_ok", F.coalesce(F.col("status") == "success", F.lit(False)))
    first = fin.groupBy("file_name").agg(F.min(F.when(F.col("_ok"), F.col("_ord"))).alias("_first"))
    j = fin.join(first, "file_name")
    before = F.col("_first").isNull() | (F.col("_ord") < F.col("_first"))
    return j.groupBy("file_name").agg(
        F.max(F.col("_first").isNotNull()).alias("success"),
        F.max(F.col("_first.event_ts")).alias("first_success_ts"),
        F.max_by(F.col("error_message"), F.when(~F.col("_ok") & before, F.col("_ord"))).alias("error_message"),
        F.sort_array(F.collect_list(F.when(F.col("_ord") > F.col("_first"), F.col("event_ts"))), asc=False)
         .alias("duplication_attempts"),
        F.count(F.lit(1)).alias("attempt_count"))


def delivery_status_tracking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status table keyed by file name (files already succeeded are never loaded again)."""
    target = f"{out_dir or workspace(spark, 'delivery_status_tracking')}/delivery_status"
    write_table(track_deliveries(Tables(spark, data_dir)("file_events")), target, "truncate")
    return spark.read.parquet(target)


OUTCOMES = "event_id bigint, event_ts timestamp, source_file string, outcome string, error_message string"


def load_announced(notices: DataFrame, delivered: DataFrame, out: str) -> DataFrame:
    """Load each announced file once, at its first successful notice; return the loaded rows.

    ``notices(event_id, event_ts, source_file, status, error_message)`` may repeat and may
    have been handled before.  ``delivered`` holds the files' rows with their
    ``source_file``.  ``<out>/outcomes`` keeps one row per notice: ``loaded``, ``failed``
    with its message, or ``duplicate`` once the file was in.  Rows are written before
    outcomes, in one folder per file, so a run that stopped in between overwrites them.
    """
    spark = notices.sparkSession
    handled = read_if_present(spark, f"{out}/outcomes")
    handled = spark.createDataFrame([], OUTCOMES) if handled is None else handled
    order = F.struct("event_ts", "event_id")
    new = notices.join(handled.select("event_id"), "event_id", "left_anti")
    loaded = handled.where("outcome = 'loaded'").select("source_file", F.lit(True).alias("earlier"))
    first = new.where("status = 'success'").join(loaded, "source_file", "left_anti") \
        .groupBy("source_file").agg(F.min(order).alias("first"))

    rows = delivered.join(first, "source_file").select(
        *delivered.columns, F.col("first.event_id").alias("event_id"), F.col("first.event_ts").alias("loaded_at"),
        F.col("source_file").alias("file"))
    rows.hint("rebalance", "file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("file").parquet(f"{out}/rows")

    outcome = F.when(F.col("earlier") | (order > F.col("first")), "duplicate") \
        .when(order == F.col("first"), "loaded").otherwise("failed")
    new.join(first, "source_file", "left").join(loaded, "source_file", "left").select(
        "event_id", "event_ts", "source_file", outcome.alias("outcome"), "error_message") \
        .write.mode("append").parquet(f"{out}/outcomes")
    return spark.read.schema(rows.schema).parquet(f"{out}/rows").drop("file")


SHOPPER_NOTICE = r"landing/shoppers/shoppers_([0-9]{8})_"


def notice_gated_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of the shopper files that landing notices announced, each file loaded once.

    A notice names its file by feed and day.  Files already loaded are skipped, failed
    ones are tried again at their next notice.
    """
    t = Tables(spark, data_dir)
    day = F.regexp_extract("file_name", f"^{SHOPPER_NOTICE}", 1)
    notices = t("file_events").where((F.col("event_type") == "finalize") & (day != "")).select(
        "event_id", "event_ts", F.concat(F.lit("shoppers_"), day, F.lit(".csv")).alias("source_file"), "status", "error_message")
    return load_announced(notices, t("shoppers"), out_dir or workspace(spark, "notice_gated_load"))


MONTHLY_ARCHIVE = r"landing/flights/[0-9]{4}(0[1-9]|1[0-2])\.zip"


def next_period(events: DataFrame) -> DataFrame:
    """The month after the latest loaded monthly archive, as (year, month) text."""
    loaded = events.where((F.col("event_type") == "finalize") & (F.col("status") == "success")
                          & full_match("file_name", MONTHLY_ARCHIVE))
    latest = loaded.agg(F.max(F.regexp_extract("file_name", r"([0-9]{6})\.zip", 1)).alias("ym"))
    nxt = F.add_months(F.to_date(F.col("ym"), "yyyyMM"), 1)
    return latest.select(F.date_format(nxt, "yyyy").alias("year"), F.date_format(nxt, "MM").alias("month"))


def next_month_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month after the latest loaded monthly flight archive (earlier gaps ignored)."""
    return next_period(Tables(spark, data_dir)("file_events"))


# Landing feeds and the suffix their files must carry.
FEEDS = [("orders", ".parquet"), ("shoppers", ".parquet"), ("trips", ".parquet"), ("reviews", ".parquet"),
         ("flights", ".zip")]


def latest_file(spark: SparkSession, events: DataFrame, feeds=FEEDS) -> DataFrame:
    """Newest landed file of each feed, then its name check (no fallback to older files)."""
    feed_df = spark.createDataFrame(feeds, "feed string, suffix string")
    fin = events.where(F.col("event_type") == "finalize") \
        .withColumn("feed", F.regexp_extract("file_name", r"^landing/([^/]+)/", 1))
    newest = fin.groupBy("feed").agg(F.max(F.struct("event_ts", "file_name")).alias("_n"))
    j = feed_df.join(newest, "feed", "left")
    name = F.col("_n.file_name")
    valid = name.endswith(F.col("suffix")) & ~F.substring_index(name, "/", -1).startswith("_")
    return j.select("feed", name.alias("latest_file"), F.col("_n.event_ts").alias("event_ts"),
                    F.coalesce(valid, F.lit(False)).alias("valid"),
                    F.when(name.isNull(), "no file").when(~valid, "bad file name").alias("error"))


class BadLandingFile(ValueError):
    """The newest file of a feed has a bad name, or the feed has no file."""


def load_latest(spark: SparkSession, choices: DataFrame, feed: str, root: str) -> DataFrame:
    """Read the chosen newest file of ``feed`` under ``root``; never fall back to an older one.

    ``choices`` is the result of ``latest_file``.  A bad name or a missing file raises.
    """
    row = choices.where(F.col("feed") == feed).select("latest_file", "valid", "error").first()
    if row is None or not row["valid"]:
        raise BadLandingFile(f"{feed}: {row['error'] if row else 'unknown feed'}")
    path = f"{root.rstrip('/')}/{row['latest_file']}"
    return spark.read.parquet(path) if path.endswith(".parquet") else spark.read.format("binaryFile").load(path)


def latest_landing_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest landed file of each feed and whether its name is valid."""
    return latest_file(spark, Tables(spark, data_dir)("file_events"))


# Reference SQL (DuckDB) for the jobs above, over tables registered under their names.
NEXT_MONTH_TO_LOAD_SQL = r"""
WITH m AS (SELECT max(regexp_extract(file_name, '([0-9]{6})\.zip', 1)) AS ym FROM file_events
           WHERE event_type = 'finalize' AND status = 'success'
             AND regexp_full_match(file_name, 'landing/flights/[0-9]{4}(0[1-9]|1[0-2])\.zip'))
SELECT strftime(CAST(strptime(ym, '%Y%m') AS DATE) + INTERVAL 1 MONTH, '%Y') AS year,
       strftime(CAST(strptime(ym, '%Y%m') AS DATE) + INTERVAL 1 MONTH, '%m') AS month FROM m
"""

LATEST_LANDING_FILE_SQL = """
WITH feeds(feed, suffix) AS (VALUES ('orders', '.parquet'), ('shoppers', '.parquet'), ('trips', '.parquet'),
                                    ('reviews', '.parquet'), ('flights', '.zip')),
e AS (SELECT f.feed, x.file_name, x.event_ts,
             row_number() OVER (PARTITION BY f.feed ORDER BY x.event_ts DESC, x.file_name DESC) AS rn
      FROM feeds f JOIN file_events x
        ON starts_with(x.file_name, 'landing/' || f.feed || '/') AND x.event_type = 'finalize'),
n AS (SELECT f.feed, f.suffix, e.file_name, e.event_ts FROM feeds f LEFT JOIN e ON e.feed = f.feed AND e.rn = 1)
SELECT feed, file_name AS latest_file, event_ts,
       coalesce(ends_with(file_name, suffix) AND NOT starts_with(string_split(file_name, '/')[-1], '_'), false) AS valid,
       CASE WHEN file_name IS NULL THEN 'no file'
            WHEN NOT (ends_with(file_name, suffix) AND NOT starts_with(string_split(file_name, '/')[-1], '_'))
            THEN 'bad file name' END AS error
FROM n
"""

NOTICE_GATED_LOAD_SQL = f"""
WITH n AS (SELECT 'shoppers_' || regexp_extract(file_name, '^{SHOPPER_NOTICE}', 1) || '.csv' AS source_file, event_id, event_ts
           FROM file_events WHERE event_type = 'finalize' AND status = 'success' AND regexp_matches(file_name, '^{SHOPPER_NOTICE}')),
f AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY event_ts, event_id) = 1)
SELECT s.*, f.event_id, f.event_ts AS loaded_at FROM shoppers s JOIN f USING (source_file)
"""
