import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.plans.messages import parsed_readings
from tessera.operators.dedup import first_per_key
from tessera.plans.summaries import day_summaries, quantiles, sensor_value_quantiles

SHARES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def within_one_percent(row, values):
    n = len(values)
    assert (row.reading_count, row.min_value, row.max_value) == (n, min(values), max(values))
    for name, share in SHARES.items():
        assert row[name] in values
        assert sum(v <= row[name] for v in values) >= (share - 0.01) * n
        assert sum(v >= row[name] for v in values) >= (1 - share - 0.01) * n


def test_summaries_stay_small_and_merge(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    rows = [("busy", start + dt.timedelta(seconds=6 * i), round(rng.lognormvariate(0, 2), 3)) for i in range(60_000)]
    rows += [("rare", start, 1.5), ("pair", start, 1.0), ("pair", start + dt.timedelta(days=2), 2.0)]
    readings = spark.createDataFrame(rows, "key string, publish_time timestamp, value double").repartition(8)
    days = day_summaries(readings).cache()
    assert days.agg(F.max(F.length("sketch"))).first()[0] < 40_000
    late = day_summaries(readings.where("value < 0.5"))  # a second load of the same days
    for summaries, extra in ((days, 0), (days.unionByName(late), 1)):
        found = {r.key: r for r in quantiles(summaries, **SHARES).collect()}
        assert set(found) == {"busy", "rare", "pair"}
        values = [v for k, _, v in rows if k == "busy"]
        within_one_percent(found["busy"], values + extra * [v for v in values if v < 0.5])
        within_one_percent(found["pair"], [1.0, 2.0])


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_percentiles_of_all_sensors(spark, request, folder):
    folder = request.getfixturevalue(folder)
    first = first_per_key(spark.read.parquet(f"{folder}/readings.parquet"), ["message_id"], [F.col("publish_time"), F.col("data")])
    values = {r.key: r["values"] for r in parsed_readings(first).groupBy("key").agg(F.collect_list("value").alias("values")).collect()}
    found = sensor_value_quantiles(spark, folder).collect()
    assert {r.key for r in found} == set(values)
    for row in found:
        within_one_percent(row, values[row.key])
