"""Jobs whose time or memory must not outgrow their input."""

import datetime as dt
import threading
import time
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd


def test_network_has_no_inputs_for_unused_buckets(spark, tmp_path):
    from pyspark.ml import PipelineModel
    from tessera.models.flights import flight_dnn_classifier
    rows = [(i, dt.date(2023, 9 + i % 2, 5), "AB"[i % 2], "XYZ"[i % 3], "ZXY"[i % 3], float(i % 7), 1.0 + i % 5, 100.0 + i, 1.0 * (i % 4), 2.0 * (i % 3),
             float(i % 7 < 4)) for i in range(120)]
    spark.createDataFrame(rows, "flight_id long, fl_date date, carrier string, origin string, dest string, dep_delay double, taxi_out double, "
                                "distance double, avg_dep_delay double, avg_arr_delay double, ontime double").write.parquet(f"{tmp_path}/flights.parquet")
    assert flight_dnn_classifier(spark, str(tmp_path), out_dir=f"{tmp_path}/out", max_iter=3).count() == 60
    assert PipelineModel.load(f"{tmp_path}/out/model").stages[-1].getLayers()[0] <= 5 + 2 + 6


def test_clusterings_are_fitted_side_by_side(spark, monkeypatch):
    from tessera.models import documents
    together = threading.Barrier(2, timeout=20)

    class Fit:
        def __init__(self, k, **_):
            self.k = k

        def fit(self, points):
            together.wait()
            return SimpleNamespace(summary=SimpleNamespace(trainingCost=10 - self.k))
    monkeypatch.setattr(documents, "KMeans", Fit)
    points = spark.createDataFrame([([0.0, 1.0],), ([2.0, 1.0],)], "v array<double>")
    assert documents.kmeans_costs(points, range(1, 6)) == [(1, 2.0), (2, 8.0), (3, 7.0), (4, 6.0), (5, 5.0)]


def test_totals_in_a_long_loop_take_few_seconds(spark):
    from tessera.operators.graph import totals_below
    staff = spark.range(300).selectExpr("id", "(id + 1) % 300 AS boss", "1 AS pay")
    start = time.perf_counter()
    assert {(r.below, r.total) for r in totals_below(staff, "id", "boss", "pay").collect()} == {(299, 299)}
    assert time.perf_counter() - start < 90


def test_scores_are_held_for_few_vectors_at_once():
    from tessera.retrieval.search import _partial_topk
    batch = pd.DataFrame({"vec_id": np.arange(10_000), "embedding": list(np.arange(20_000.0).reshape(-1, 2))})
    search = _partial_topk(np.arange(2_000), SimpleNamespace(value=np.ones((2_000, 2))), 1, False, None)
    tracemalloc.start()
    best = pd.concat(search([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(best) == 2_000 and set(best.vec_id) == {9_999}
    assert peak < 80e6  # all scores at once take 160 MB
