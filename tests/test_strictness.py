"""Strict parsing, reads that must not fail open, and a stream that keeps running."""

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from tessera.functions.messages import with_weblog
from tessera.models.documents import kmeans_costs
from tessera.models.features import band
from tessera.operators.graph import level_order

# Made-up web-log payload for the test.
GOOD = ('{"ip": "1.2.3.4", "user_id": "u", "lat": 1.5, "lng": 2.5, "timestamp": "2024-03-04T00:00:01Z", '
        '"http_request": "GET /", "http_response": 200, "num_bytes": 10, "user_agent": "x"}')


def test_weblog_types_are_strict_and_parsed_once(spark):
    rows = [GOOD, GOOD.replace("200", "true"), GOOD.replace("200", "200.7"), GOOD.replace("1.5", "true"),
            GOOD.replace("2024-03-04T00:00:01Z", "12:30"), GOOD.replace("200", '"404"')]
    kept = with_weblog(spark.createDataFrame([(r,) for r in rows], "data string")).where(F.col("log").isNotNull()).select("log.http_response")
    assert sorted(r.http_response for r in kept.collect()) == [200, 404]
    plan = kept._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "filter isnotnull(log" in plan and plan.count("explode(") == 1  # the filter holds no second parse


def test_missing_coordinate_has_no_band(spark):
    out = spark.createDataFrame([(None,), (5.0,)], "x double").select(band("x", [0.0, 5.0, 9.0]).alias("b")).collect()
    assert [r.b for r in out] == [None, 2]


def test_clusters_cost_nothing_once_every_point_is_a_centre(spark):
    rows = [([0.0, 1.0],)] * 30 + [([4.0, 4.0],)] * 20 + [([9.0, 0.0],)] * 2
    costs = dict(kmeans_costs(spark.createDataFrame(rows, "v array<double>"), ks=(1, 2, 3, 5)))
    assert costs[1] > costs[2] > 0 and abs(costs[3]) < 1e-6 and abs(costs[5]) < 1e-6


def test_deep_trees_are_walked_to_the_end(spark):
    nodes = spark.createDataFrame([(i, i - 1 if i else None) for i in range(12)], "id int, parent int")
    assert [r.depth for r in level_order(nodes, "id", "parent").orderBy("id").collect()] == list(range(12))
