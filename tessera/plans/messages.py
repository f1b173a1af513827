"""Bounded jobs over bus messages: sensor readings, web-log hits and book reviews.

Redeliveries carry the same ``message_id`` with a later ``publish_time``; jobs that take
"one message per id" keep the first delivery (smallest publish time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.messages import parse_reading, review_text, with_review, with_weblog
from tessera.functions.text import char_signature, words
from tessera.operators.dedup import first_per_key
from tessera.operators.validate import require_keys_rule, split_valid
from tessera.operators.windows import neighbours
from tessera.session import Tables, workspace
from tessera.sources.sinks import route_by_column, write_table


def first_delivery(messages: DataFrame) -> DataFrame:
    """One row per message_id: its first delivery."""
    return first_per_key(messages, ["message_id"], [F.col("publish_time")])


def parsed_readings(readings: DataFrame) -> DataFrame:
    """(message_id, publish_time, key, value) of every reading that parses."""
    return (readings.withColumn("_r", parse_reading("data")).where(F.col("_r").isNotNull())
            .select("message_id", "publish_time", "_r.key", "_r.value"))


def reading_first_field_counts(spark: SparkSession, data_dir: str, needle: str = "sensor") -> DataFrame:
    """Among lines containing ``needle``, line counts by first comma-separated field."""
    r = Tables(spark, data_dir)("readings")
    return (r.where(F.col("data").contains(needle))
            .groupBy(F.substring_index("data", ",", 1).alias("first_field"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def reading_local_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings strictly above both time neighbours of the same sensor.

    Neighbours are found per (sensor, day) and stitched across days, so a sensor that
    sends a large share of all messages is still spread over many tasks.
    """
    r = parsed_readings(first_delivery(Tables(spark, data_dir)("readings")))
    n = neighbours(r, ["key"], F.to_date("publish_time"), [F.col("publish_time"), F.col("message_id")], "value")
    ninf = F.lit(float("-inf"))
    return (n.where((F.col("value") > F.coalesce("prev_value", ninf)) & (F.col("value") > F.coalesce("next_value", ninf)))
            .select("message_id", "key", "publish_time", "value"))


def reading_silence_gaps(spark: SparkSession, data_dir: str, limit_minutes: int = 30) -> DataFrame:
    """Sensor outages: per sensor key, consecutive parsed readings more than ``limit_minutes`` apart.

    Readings are first deliveries ordered by publish time; neighbours are found per
    (sensor, day) and stitched across days, as for local peaks.
    """
    r = parsed_readings(first_delivery(Tables(spark, data_dir)("readings")))
    n = neighbours(r, ["key"], F.to_date("publish_time"), [F.col("publish_time"), F.col("message_id")],
                   "publish_time", prev="gap_start", nxt="_next")
    seconds = F.unix_micros("publish_time") / 1e6 - F.unix_micros("gap_start") / 1e6
    return (n.where(F.col("gap_start").isNotNull() & (seconds > limit_minutes * 60))
            .select("key", "gap_start", F.col("publish_time").alias("gap_end"), seconds.alias("gap_seconds")))


def stamp_windows(readings: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Each parsed reading with its tumbling event-time window; stateless, nothing dropped."""
    p = parsed_readings(readings)
    w = F.window("publish_time", size)
    return p.select("message_id", "key", "value", F.col("publish_time").alias("event_time"),
                    w.start.alias("window_start"), w.end.alias("window_end"))


def reading_window_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed reading with its ten-second event-time window."""
    return stamp_windows(Tables(spark, data_dir)("readings"))


def hourly_ratings(reviews: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Mean rating per book per event-time hour with the book's category name."""
    valid = (with_review(first_delivery(reviews), "data", "_v").where(F.col("_v").isNotNull())
             .select("_v.book_id", "_v.rating", "_v.event_ts"))
    w = F.window("event_ts", "1 hour")
    agg = valid.groupBy("book_id", w.start.alias("window_start")) \
        .agg(F.round(F.avg("rating"), 2).alias("avg_rating"), F.count(F.lit(1)).alias("review_count"))
    cats = products.select("product_id", "category_id") \
        .join(categories.select("category_id", "category_name"), "category_id") \
        .select(F.col("product_id").alias("_pid"), "category_name")
    out = agg.join(cats, agg["book_id"].try_cast("bigint") == F.col("_pid"), "left")
    return out.select("book_id", "window_start", F.coalesce("category_name", F.lit("Unknown")).alias("category"),
                      "avg_rating", "review_count")


def hourly_book_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean rating per book per event-time hour with its category, written to a table."""
    t = Tables(spark, data_dir)
    target = f"{out_dir or workspace(spark, 'hourly_book_ratings')}/book_ratings_hourly"
    write_table(hourly_ratings(t("review_messages"), t("products"), t("categories")), target, "truncate")
    return spark.read.parquet(target)


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = first_delivery(Tables(spark, data_dir)("review_messages")).select(review_text("data").alias("t"))
    return texts.where(F.col("t").isNotNull()).select(F.explode(words("t")).alias("word"))


def review_word_count_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of review texts (count desc, then word)."""
    top = (review_words(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
           .orderBy(F.col("count").desc(), F.col("word")).limit(k))
    return top.select(F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word"))).alias("rank"),
                      "word", "count")


def word_anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of review texts grouped by character multiset."""
    vocab = review_words(spark, data_dir).distinct()
    return (vocab.groupBy(char_signature("word").alias("signature"))
            .agg(F.array_sort(F.collect_list("word")).alias("words"), F.count(F.lit(1)).cast("int").alias("word_count")))


def response_destination(log_col: str = "log") -> F.Column:
    code = F.col(f"{log_col}.http_response")
    return (F.when(F.col(log_col).isNull(), "unparsed")
            .when(code.between(200, 599), F.concat((F.floor(code / 100)).cast("string"), F.lit("xx")))
            .otherwise("other"))


def hit_response_routing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route each web-log record to its response-class folder and count per destination."""
    hits = with_weblog(first_delivery(Tables(spark, data_dir)("hit_messages")))
    routed = hits.withColumn("destination", response_destination())
    target = f"{out_dir or workspace(spark, 'hit_response_routing')}/routed"
    route_by_column(routed.select("message_id", "publish_time", "data", "destination"), "destination", target)
    return spark.read.parquet(target).groupBy("destination").agg(F.count(F.lit(1)).alias("row_count"))


# Keys a web-log message must carry to reach the log table.
REQUIRED_HIT_KEYS = ["ip", "user_id", "timestamp", "http_request"]


def weblog_required_fields(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Passing deliveries to the target; the rest to a dead-letter table."""
    out = out_dir or workspace(spark, "weblog_required_fields")
    hits = Tables(spark, data_dir)("hit_messages")
    valid, rejected = split_valid(hits, [require_keys_rule("data", REQUIRED_HIT_KEYS)])
    write_table(valid, f"{out}/hits", "append")
    dead = rejected.select(F.col("data").alias("message"), F.col("error_message").alias("error"),
                           F.col("publish_time").alias("timestamp"))
    write_table(dead, f"{out}/dead_letter", "append")
    return spark.read.parquet(f"{out}/dead_letter")


# Reference SQL (DuckDB) for the jobs above, over tables registered under their names.
READING_FIRST_FIELD_COUNTS_SQL = """
SELECT split_part(data, ',', 1) AS first_field, count(*) AS line_count FROM readings
WHERE contains(data, 'sensor') GROUP BY 1
"""

_PARSED_READINGS_SQL = r"""
SELECT message_id, publish_time, f[1] AS key, CAST(trim(f[2]) AS DOUBLE) AS value FROM (
  SELECT message_id, publish_time, string_split(regexp_replace(data, ',+$', ''), ',') AS f FROM {src})
WHERE len(f) = 2 AND regexp_full_match(trim(f[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

READING_WINDOW_STAMP_SQL = f"""
SELECT message_id, key, value, publish_time AS event_time,
       time_bucket(INTERVAL 10 SECOND, publish_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 10 SECOND, publish_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 10 SECOND
         AS window_end
FROM ({_PARSED_READINGS_SQL.format(src="readings")})
"""

_FIRST_READINGS = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY message_id
                     ORDER BY publish_time) AS rn FROM readings) WHERE rn = 1)"""

READING_LOCAL_PEAKS_SQL = f"""
WITH p AS ({_PARSED_READINGS_SQL.format(src=_FIRST_READINGS)}),
n AS (SELECT *, lag(value) OVER w AS pv, lead(value) OVER w AS nv FROM p
      WINDOW w AS (PARTITION BY key ORDER BY publish_time, message_id))
SELECT message_id, key, publish_time, value FROM n
WHERE value > coalesce(pv, '-inf'::DOUBLE) AND value > coalesce(nv, '-inf'::DOUBLE)
"""

_FIRST_REVIEWS = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY message_id
                     ORDER BY publish_time) AS rn FROM review_messages) WHERE rn = 1)"""

HOURLY_BOOK_RATINGS_SQL = f"""
WITH j AS (SELECT data FROM {_FIRST_REVIEWS} WHERE json_valid(data) AND json_type(data) = 'OBJECT'
             AND list_has_all(json_keys(data), ['book_id', 'title', 'author', 'review_text', 'rating', 'timestamp'])),
v AS (SELECT data ->> '$.book_id' AS book_id, TRY_CAST(data ->> '$.rating' AS DOUBLE) AS rating,
             json_type(data, '$.rating') AS rt, json_type(data, '$.timestamp') AS tt, data ->> '$.timestamp' AS tx
      FROM j),
t AS (SELECT book_id, rating,
             CASE WHEN tt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(tx AS BIGINT)
                  WHEN tt = 'DOUBLE' THEN CAST(trunc(TRY_CAST(tx AS DOUBLE)) AS BIGINT)
                  WHEN tt = 'VARCHAR' AND regexp_full_match(tx, '[+-]?[0-9]+') THEN TRY_CAST(tx AS BIGINT) END AS ts
      FROM v WHERE rt <> 'BOOLEAN' AND rating BETWEEN 0 AND 5),
a AS (SELECT book_id, time_bucket(INTERVAL 1 HOUR, to_timestamp(ts), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
             round(avg(rating), 2) AS avg_rating, count(*) AS review_count
      FROM t WHERE ts IS NOT NULL GROUP BY 1, 2),
c AS (SELECT p.product_id, c.category_name FROM products p JOIN categories c ON p.category_id = c.category_id)
SELECT a.book_id, a.window_start, coalesce(c.category_name, 'Unknown') AS category, a.avg_rating, a.review_count
FROM a LEFT JOIN c ON TRY_CAST(a.book_id AS BIGINT) = c.product_id
"""

REVIEW_WORD_COUNT_TOP_SQL = f"""
WITH t AS (SELECT data ->> '$.review_text' AS txt FROM {_FIRST_REVIEWS}
           WHERE json_valid(data) AND json_type(data) = 'OBJECT' AND json_type(data, '$.review_text') = 'VARCHAR'),
w AS (SELECT unnest(string_split_regex(txt, '[ \\t\\n\\x0B\\f\\r]+')) AS word FROM t),
c AS (SELECT word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt AS count
FROM c ORDER BY cnt DESC, word LIMIT 10
"""

WEBLOG_REQUIRED_FIELDS_SQL = """
SELECT data AS message, 'Invalid message' AS error, publish_time AS timestamp FROM hit_messages
WHERE NOT coalesce(CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
                        THEN list_has_all(json_keys(data), ['ip', 'user_id', 'timestamp', 'http_request']) END, false)
"""

WEBLOG_PARSES_SQL = """CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT'
     AND len(json_keys(data)) = 9 AND len(list_distinct(json_keys(data))) = 9
     AND list_has_all(json_keys(data), ['ip', 'user_id', 'lat', 'lng', 'timestamp', 'http_request', 'http_response',
                                        'num_bytes', 'user_agent'])
     THEN TRY_CAST(data ->> '$.lat' AS DOUBLE) IS NOT NULL AND TRY_CAST(data ->> '$.lng' AS DOUBLE) IS NOT NULL
          AND TRY_CAST(data ->> '$.http_response' AS BIGINT) IS NOT NULL
          AND TRY_CAST(data ->> '$.num_bytes' AS BIGINT) IS NOT NULL
          AND TRY_CAST(data ->> '$.timestamp' AS TIMESTAMPTZ) IS NOT NULL
     ELSE false END"""

HIT_RESPONSE_ROUTING_SQL = f"""
WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY publish_time)
                                        AS rn FROM hit_messages) WHERE rn = 1),
d AS (SELECT CASE WHEN NOT ({WEBLOG_PARSES_SQL}) THEN 'unparsed'
                  WHEN TRY_CAST(data ->> '$.http_response' AS BIGINT) BETWEEN 200 AND 599
                  THEN CAST(TRY_CAST(data ->> '$.http_response' AS BIGINT) // 100 AS VARCHAR) || 'xx'
                  ELSE 'other' END AS destination FROM f)
SELECT destination, count(*) AS row_count FROM d GROUP BY 1
"""

READING_SILENCE_GAPS_SQL = f"""
WITH p AS ({_PARSED_READINGS_SQL.format(src=_FIRST_READINGS)}),
n AS (SELECT key, publish_time, lag(publish_time) OVER (PARTITION BY key ORDER BY publish_time, message_id) AS gap_start
      FROM p)
SELECT key, gap_start, publish_time AS gap_end, epoch_us(publish_time) / 1e6 - epoch_us(gap_start) / 1e6 AS gap_seconds
FROM n WHERE gap_start IS NOT NULL AND epoch_us(publish_time) / 1e6 - epoch_us(gap_start) / 1e6 > 1800
"""


def weblog_user_visits(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's requests grouped into visits that end when no request follows within ``gap``.

    Of redelivered messages the first counts.  A session window is half open, so one more
    microsecond lets a request after exactly ``gap`` still belong to the visit.
    """
    first = Tables(spark, data_dir)("hit_messages").groupBy("message_id") \
        .agg(F.min(F.struct("publish_time", "data")).alias("m")).select("m.data")
    log = with_weblog(first).select("log.*").where(F.col("user_id").isNotNull())
    return log.groupBy("user_id", F.session_window("event_ts", f"{gap} 1 microsecond")).agg(
        F.min("event_ts").alias("visit_start"), F.max("event_ts").alias("visit_end"), F.count(F.lit(1)).alias("hits"),
        F.sum("num_bytes").alias("total_bytes")).drop("session_window")


WEBLOG_USER_VISITS_SQL = f"""
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY publish_time, data) AS rn
                          FROM hit_messages) WHERE rn = 1 AND {WEBLOG_PARSES_SQL}),
r AS (SELECT data ->> '$.user_id' AS user_id, TRY_CAST(data ->> '$.timestamp' AS TIMESTAMPTZ) AS ts,
             CAST(data ->> '$.num_bytes' AS BIGINT) AS bytes FROM f WHERE data ->> '$.user_id' IS NOT NULL),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM r),
v AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS hits, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM v GROUP BY user_id, visit
"""
