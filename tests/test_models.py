"""Model helpers against exact answers: least squares, k = 1 cost, metrics, fare gate."""

import datetime as dt

import numpy as np

from tessera.models.documents import kmeans_costs
from tessera.models.flights import classification_metrics, fit_linear


def test_least_squares_recovers_line(spark):
    xs = np.linspace(-5, 5, 200)
    df = spark.createDataFrame([(float(x), float(0.1 * x + 0.3)) for x in xs], "x double, y double")
    model = fit_linear(df, ["x"], "y")
    assert abs(model.coefficients[0] - 0.1) < 1e-9 and abs(model.intercept - 0.3) < 1e-9


def test_kmeans_cost_for_one_cluster_is_exact(spark):
    rng = np.random.default_rng(4)
    pts = rng.normal(size=(300, 5))
    df = spark.createDataFrame([([float(v) for v in p],) for p in pts], "v array<double>")
    costs = dict(kmeans_costs(df, ks=[1, 2, 3]))
    assert abs(costs[1] - ((pts - pts.mean(0)) ** 2).sum()) < 1e-6
    assert 0 <= costs[3] <= costs[1] and 0 <= costs[2] <= costs[1]


def test_classification_metrics(spark):
    df = spark.createDataFrame([(1.0, 0.9), (0.0, 0.2), (1.0, 0.4), (0.0, 0.6)], "ontime double, prob_ontime double")
    m = classification_metrics(df).first()
    assert m.accuracy == 0.5
    assert abs(m.rmse - np.sqrt((0.01 + 0.04 + 0.36 + 0.36) / 4)) < 1e-12
    assert abs(m.log_loss - (-np.log([0.9, 0.8, 0.4, 0.4]).mean())) < 1e-12


def test_retrain_skips_stale_data(spark, tmp_path):
    from tessera.models.fares import retrain_if_fresh
    old = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    trips = spark.createDataFrame([("k", old)], "unique_key string, trip_start_timestamp timestamp")
    status = retrain_if_fresh(spark, trips, str(tmp_path)).first()
    assert status.status == "stale" and status.rmse is None


def _trips(spark, n, noise, start):
    import random
    rng = random.Random(2)
    rows = []
    for i in range(n):
        lon, lat = -87.7 + rng.random() * 0.2, 41.8 + rng.random() * 0.2
        ts = start + dt.timedelta(hours=i)
        fare = 10 + 20 * (lon + 87.7) + rng.gauss(0, noise)
        rows.append((f"{i:028x}", ts, 1.0, max(fare, 3.5), None, lon, lat, lon + 0.01, lat + 0.01))
    return spark.createDataFrame(rows, "unique_key string, trip_start_timestamp timestamp, trip_miles double, "
                                       "fare double, tolls double, pickup_longitude double, pickup_latitude double, "
                                       "dropoff_longitude double, dropoff_latitude double")


def test_retrain_promotes_or_rejects_by_error(spark, tmp_path):
    from tessera.models.fares import retrain_if_fresh
    start = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    trips = _trips(spark, 30000, 1.0, start)
    good = retrain_if_fresh(spark, trips, str(tmp_path / "a"), version_name="v1").first()
    assert good.status == "promoted" and good.rmse <= 10 and good.train_rows > 0 and good.valid_rows > 0
    assert (tmp_path / "a" / "models" / "v1").exists()
    strict = retrain_if_fresh(spark, trips, str(tmp_path / "b"), limit=0.01, version_name="v2").first()
    assert strict.status == "rejected" and not (tmp_path / "b" / "models" / "v2").exists()
    metrics = spark.read.parquet(str(tmp_path / "b" / "model_metrics")).collect()
    assert [(r.version_name, round(r.rmse, 9)) for r in metrics] == [("v2", round(strict.rmse, 9))]
    tiny = retrain_if_fresh(spark, trips.limit(3), str(tmp_path / "c")).first()
    assert tiny.status == "empty" and tiny.rmse is None
