"""Taxi fare models: a gated linear retrain and a non-linear regressor."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.trips import AS_OF, check_freshness, clean_trips, hash_bucket
from tessera.session import Tables, workspace

FARE_FEATURES = ["dayofweek", "hourofday", "pickuplon", "pickuplat", "dropofflon", "dropofflat"]


def rmse(scored: DataFrame, label: str, prediction: str = "prediction") -> float | None:
    return scored.agg(F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2))).first()[0]


def retrain_if_fresh(spark: SparkSession, trips: DataFrame, out_dir: str, as_of: dt.datetime = AS_OF,
                     limit: float = 10.0, version_name: str | None = None) -> DataFrame:
    """Freshness check → clean → hash split → fit → RMSE gate → promote.

    Records (version_name, rmse) in the model metrics table and saves the model only
    when promoted.  Returns one status row.
    """
    version = version_name or f"fare_{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}"
    schema = "status string, rmse double, train_rows bigint, valid_rows bigint, version_name string"
    if not check_freshness(trips, "trip_start_timestamp", as_of).first()["passed"]:
        return spark.createDataFrame([("stale", None, 0, 0, version)], schema)
    cleaned = clean_trips(trips).withColumn("_b", hash_bucket("unique_key"))
    train = cleaned.where(F.col("_b").between(1, 4))
    valid = cleaned.where(F.col("_b") == 5)
    n_train, n_valid = train.count(), valid.count()
    if n_train == 0 or n_valid == 0:
        return spark.createDataFrame([("empty", None, n_train, n_valid, version)], schema)
    model = Pipeline(stages=[VectorAssembler(inputCols=FARE_FEATURES, outputCol="features"),
                             LinearRegression(labelCol="fare_amount", solver="normal")]).fit(train)
    error = rmse(model.transform(valid), "fare_amount")
    status = "promoted" if error <= limit else "rejected"
    spark.createDataFrame([(version, error)], "version_name string, rmse double") \
        .write.mode("append").parquet(f"{out_dir}/model_metrics")
    if status == "promoted":
        model.write().overwrite().save(f"{out_dir}/models/{version}")
    return spark.createDataFrame([(status, error, n_train, n_valid, version)], schema)


def taxi_fare_retrain(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gated retrain of the linear fare model on the trip table (see ``retrain_if_fresh``)."""
    return retrain_if_fresh(spark, Tables(spark, data_dir)("taxi_trips"),
                            out_dir or workspace(spark, "taxi_fare_retrain"))


def fare_nonlinear_regressor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             seed: int = 11) -> DataFrame:
    """Gradient-boosted trees on trip features; the saved model scores the validation trips."""
    trips = Tables(spark, data_dir)("taxi_trips")
    cleaned = clean_trips(trips).join(trips.select("unique_key", "trip_seconds"), "unique_key") \
        .withColumn("_b", hash_bucket("unique_key"))
    feats = ["trip_seconds", *FARE_FEATURES]
    train = cleaned.where(F.col("_b") < 2000)
    valid = cleaned.where(F.col("_b") >= 2000)
    model = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"),
                             GBTRegressor(labelCol="fare_amount", maxIter=40, maxDepth=5, seed=seed)]).fit(train)
    path = f"{out_dir or workspace(spark, 'fare_nonlinear_regressor')}/model"
    model.write().overwrite().save(path)
    return PipelineModel.load(path).transform(valid).select("unique_key", "fare_amount", "prediction")
