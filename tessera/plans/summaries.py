"""Small mergeable summaries of sensor values, kept per day so that long ranges need no raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dedup import first_per_key
from tessera.plans.messages import parsed_readings
from tessera.session import Tables, workspace

#: Size of a quantile sketch: a few thousand values at most, and a rank error below half a percent.
SKETCH_SIZE = 1000


def day_summaries(readings: DataFrame) -> DataFrame:
    """One row per (key, UTC day): count, smallest and largest value, and a KLL quantile sketch of bounded size.

    ``readings`` holds (key, publish_time, value).  Each task sketches its own rows first, so
    a sensor with most of the readings is never gathered anywhere.
    """
    return readings.groupBy("key", F.to_date("publish_time").alias("day")).agg(
        F.count("value").alias("reading_count"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.call_function("kll_sketch_agg_double", "value", F.lit(SKETCH_SIZE)).alias("sketch"))


def quantiles(summaries: DataFrame, **shares: float) -> DataFrame:
    """Per key the exact count and extremes, and one column for each of ``shares`` (``p50=0.5``), from summaries alone.

    Sketches of any number of days, or of several loads of one day, merge without losing accuracy.
    """
    merged = summaries.groupBy("key").agg(
        F.sum("reading_count").alias("reading_count"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
        F.call_function("kll_merge_agg_double", "sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    found = {name: F.call_function("kll_sketch_get_quantile_double", "sketch", F.lit(float(share))) for name, share in shares.items()}
    return merged.withColumns(found).drop("sketch")


def sensor_value_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Median, 95th and 99th percentile per sensor, from a stored summary per sensor and day.

    The first delivery of a message counts.  A reported percentile is a value of the sensor
    whose rank is off by less than one percent of its readings.
    """
    first = first_per_key(Tables(spark, data_dir)("readings"), ["message_id"], [F.col("publish_time"), F.col("data")])
    target = f"{out_dir or workspace(spark, 'sensor_value_quantiles')}/day_summaries"
    day_summaries(parsed_readings(first)).write.partitionBy("day").parquet(target)
    return quantiles(spark.read.parquet(target), p50=0.5, p95=0.95, p99=0.99)
