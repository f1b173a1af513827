"""On-time arrival classifiers and delay regressions on the flight table.

Features are built by a ``SQLTransformer`` inside each ``PipelineModel`` so a saved
model scores new records with exactly the transformation it was trained with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import (FeatureHasher, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexerModel,
                                VarianceThresholdSelector, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models.features import band, band_sql, boundaries
from tessera.session import Tables, workspace

NUMERIC = ["dep_delay", "taxi_out", "distance", "avg_dep_delay", "avg_arr_delay"]
SPLIT_DATE = dt.date(2023, 10, 1)
LAT_BOUNDS = boundaries(20.0, 50.0, 5)
LON_BOUNDS = boundaries(-120.0, -70.0, 5)


def flight_location_buckets(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Departure and arrival coordinates in evenly spaced latitude / longitude bands."""
    lat, lon = boundaries(20.0, 50.0, n), boundaries(-120.0, -70.0, n)
    f = Tables(spark, data_dir)("flights")
    return f.select("flight_id", band("dep_lat", lat).alias("d_dep_lat"), band("dep_lon", lon).alias("d_dep_lon"),
                    band("arr_lat", lat).alias("d_arr_lat"), band("arr_lon", lon).alias("d_arr_lon"))


def labelled_flights(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, evaluation) rows with a label: flights before / from the split date."""
    f = Tables(spark, data_dir)("flights").where(F.col("ontime").isNotNull())
    return f.where(F.col("fl_date") < F.lit(SPLIT_DATE)), f.where(F.col("fl_date") >= F.lit(SPLIT_DATE))


def carrier_vocabulary(train: DataFrame, size: int = 14) -> list[str]:
    """The ``size`` most frequent carrier codes of the training rows (ties by code)."""
    rows = train.groupBy("carrier").count().orderBy(F.col("count").desc(), "carrier").limit(size).collect()
    return sorted(r["carrier"] for r in rows)


def numeric_sql() -> str:
    """Numeric feature columns with NULL read as 0."""
    nums = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0D) AS n_{c}" for c in NUMERIC)
    return f"SELECT *, {nums} FROM __THIS__"


def carrier_encoder(vocab: list[str]) -> list:
    """One-hot carrier over a fixed vocabulary; unknown codes share one extra slot."""
    return [StringIndexerModel.from_labels(vocab, inputCol="carrier", outputCol="carrier_i", handleInvalid="keep"),
            OneHotEncoder(inputCols=["carrier_i"], outputCols=["carrier_v"], dropLast=False)]


def airport_hashers(buckets: int = 1000) -> list:
    """Sparse hashed one-hots of origin and destination (``buckets`` slots each)."""
    return [FeatureHasher(inputCols=["origin"], outputCol="origin_v", numFeatures=buckets),
            FeatureHasher(inputCols=["dest"], outputCol="dest_v", numFeatures=buckets)]


def scored(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    return out.select("flight_id", "ontime", vector_to_array("probability")[1].alias("prob_ontime"))


def classification_metrics(scores: DataFrame, label: str = "ontime", prob: str = "prob_ontime") -> DataFrame:
    """Accuracy at 0.5, log loss and RMSE of the positive-class probability, one pass."""
    p = F.least(F.greatest(F.col(prob), F.lit(1e-15)), F.lit(1 - 1e-15))
    return scores.agg(
        F.avg(F.when((F.col(prob) >= 0.5).cast("double") == F.col(label), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(-(F.col(label) * F.ln(p) + (1 - F.col(label)) * F.ln(1 - p))).alias("log_loss"),
        F.sqrt(F.avg((F.col(prob) - F.col(label)) ** 2)).alias("rmse"),
        F.greatest(F.avg(label), 1 - F.avg(label)).alias("majority_rate"))


def spread(df: DataFrame) -> DataFrame:
    """Give iterative training at least one partition per core (small inputs arrive as one)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _fit_and_score(spark, data_dir, build, job, out_dir):
    """Fit on the training months, save, reload and score the evaluation months."""
    train, evaluate = labelled_flights(spark, data_dir)
    train = spread(train)
    model = build(train).fit(train)
    out = out_dir or workspace(spark, job)
    model.write().overwrite().save(f"{out}/model")
    reloaded = PipelineModel.load(f"{out}/model")
    result = scored(reloaded, evaluate)
    classification_metrics(result).write.mode("overwrite").parquet(f"{out}/metrics")
    return result


def flight_ontime_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logistic on-time classifier: numerics, carrier vocabulary, hashed airports.

    L-BFGS converges within 20 iterations here (evaluation metrics equal to 100
    iterations at the larger scale); each iteration is one pass over the training rows.
    """
    def build(train):
        return Pipeline(stages=[
            SQLTransformer(statement=numeric_sql()), *carrier_encoder(carrier_vocabulary(train)), *airport_hashers(),
            VectorAssembler(inputCols=[f"n_{c}" for c in NUMERIC] + ["carrier_v", "origin_v", "dest_v"],
                            outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="ontime", maxIter=100, regParam=1e-4)])
    return _fit_and_score(spark, data_dir, build, "flight_ontime_classifier", out_dir)


def flight_dnn_classifier(spark: SparkSession, data_dir: str, hidden=(64, 16, 4), out_dir: str | None = None,
                          max_iter: int = 100, seed: int = 7) -> DataFrame:
    """Feed-forward network (sigmoid hidden layers) on scaled numerics and one-hot categoricals.

    The network keeps its input as dense blocks.  Hash buckets that are the same in all training
    rows, most of them because no airport falls into them, teach it nothing and are left out.
    """
    def fit(train):
        vocab = carrier_vocabulary(train)
        prefix = Pipeline(stages=[
            SQLTransformer(statement=numeric_sql()), *carrier_encoder(vocab), *airport_hashers(),
            VectorAssembler(inputCols=[f"n_{c}" for c in NUMERIC], outputCol="nums"),
            StandardScaler(inputCol="nums", outputCol="nums_s", withMean=True, withStd=True),
            VectorAssembler(inputCols=["origin_v", "dest_v"], outputCol="airports"),
            VarianceThresholdSelector(featuresCol="airports", outputCol="airports_v", varianceThreshold=0.0),
            VectorAssembler(inputCols=["nums_s", "carrier_v", "airports_v"], outputCol="features")]).fit(train)
        n_in = len(NUMERIC) + len(vocab) + 1 + len(prefix.stages[-2].selectedFeatures)
        network = MultilayerPerceptronClassifier(featuresCol="features", labelCol="ontime", layers=[n_in, *hidden, 2],
                                                 maxIter=max_iter, seed=seed).fit(prefix.transform(train))
        return PipelineModel(stages=[*prefix.stages, network])
    return _fit_and_score(spark, data_dir, lambda train: _Fitted(fit), "flight_dnn_classifier", out_dir)


CELLS = 25


def wide_sql() -> str:
    """Wide features: location bands, their crosses hashed to ``CELLS`` grid cells, cell-pair and route keys."""
    dla, dlo = band_sql("dep_lat", LAT_BOUNDS), band_sql("dep_lon", LON_BOUNDS)
    ala, alo = band_sql("arr_lat", LAT_BOUNDS), band_sql("arr_lon", LON_BOUNDS)
    dep_cell, arr_cell = f"pmod(hash({dla}, {dlo}), {CELLS})", f"pmod(hash({ala}, {alo}), {CELLS})"
    return (f"SELECT *, {dla} AS b_dla, {dlo} AS b_dlo, {ala} AS b_ala, {alo} AS b_alo, "
            f"{dep_cell} AS b_dep_cell, {arr_cell} AS b_arr_cell, "
            f"concat_ws('x', CAST({dep_cell} AS STRING), CAST({arr_cell} AS STRING)) AS cell_pair, "
            f"concat_ws('x', origin, dest) AS route FROM __THIS__")


BAND_COLS = ["b_dla", "b_dlo", "b_ala", "b_alo", "b_dep_cell", "b_arr_cell"]
WIDE_COLS = [f"w_{c[2:]}" for c in BAND_COLS] + ["w_cell_pair", "w_route"]


def fit_wide_deep(train: DataFrame, hidden=(64, 32), max_iter: int = 100, seed: int = 7) -> PipelineModel:
    """Stacked wide-and-deep, cross-fitted so the output layer never sees scores the
    network made on its own training rows.

    The network is trained on one half of the training rows (split by a hash of the
    flight id); the logistic output layer is trained on the other half over the
    network's scores, the scaled numerics and the crossed location features, with an
    L1 penalty that prunes the many sparse cross slots a small sample cannot support.
    """
    nums = [f"n_{c}" for c in NUMERIC]
    prefix = Pipeline(stages=[
        SQLTransformer(statement=numeric_sql()),
        SQLTransformer(statement=wide_sql()),
        OneHotEncoder(inputCols=BAND_COLS, outputCols=WIDE_COLS[:len(BAND_COLS)], dropLast=False,
                      handleInvalid="keep"),
        FeatureHasher(inputCols=["cell_pair"], outputCol="w_cell_pair", numFeatures=CELLS * CELLS),
        FeatureHasher(inputCols=["route"], outputCol="w_route", numFeatures=1000),
        VectorAssembler(inputCols=nums, outputCol="nums"),
        StandardScaler(inputCol="nums", outputCol="deep_in", withMean=True, withStd=True)]).fit(train)
    prepared = prefix.transform(train).withColumn("_half", F.pmod(F.xxhash64("flight_id"), F.lit(2)))
    deep = MultilayerPerceptronClassifier(featuresCol="deep_in", labelCol="ontime", layers=[len(NUMERIC), *hidden, 2],
                                          maxIter=max_iter, seed=seed, probabilityCol="deep_prob",
                                          predictionCol="deep_pred", rawPredictionCol="deep_raw") \
        .fit(prepared.where(F.col("_half") == 0))
    assemble = VectorAssembler(inputCols=["deep_raw", "deep_in", *WIDE_COLS], outputCol="features")
    wide = LogisticRegression(featuresCol="features", labelCol="ontime", maxIter=100, regParam=3e-3,
                              elasticNetParam=1.0) \
        .fit(assemble.transform(deep.transform(prepared.where(F.col("_half") == 1))))
    return PipelineModel(stages=[*prefix.stages, deep, assemble, wide])


class _Fitted:
    def __init__(self, fit):
        self.fit = fit


def flight_wide_deep_classifier(spark: SparkSession, data_dir: str, hidden=(64, 32), out_dir: str | None = None,
                                max_iter: int = 100, seed: int = 7) -> DataFrame:
    """On-time classifier combining crossed location features with a network on numerics."""
    return _fit_and_score(spark, data_dir, lambda train: _Fitted(lambda df: fit_wide_deep(df, hidden, max_iter, seed)),
                          "flight_wide_deep_classifier", out_dir)


def fit_linear(df: DataFrame, features: list[str], label: str):
    """Ordinary least squares with an intercept (normal equations, no regularisation)."""
    data = VectorAssembler(inputCols=features, outputCol="features").transform(df)
    return LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0,
                            fitIntercept=True, standardization=False).fit(data)


def linear_terms(spark: SparkSession, model, features: list[str]) -> DataFrame:
    rows = [("intercept", float(model.intercept))] + [(f, float(c)) for f, c in zip(features, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def delay_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """arr_delay = b0 + b1·dep_delay + b2·taxi_out + b3·distance by least squares."""
    feats = ["dep_delay", "taxi_out", "distance"]
    f = Tables(spark, data_dir)("flights").where(F.col("arr_delay").isNotNull()
                                                  & F.col("dep_delay").isNotNull()
                                                  & F.col("taxi_out").isNotNull()
                                                  & F.col("distance").isNotNull())
    return linear_terms(spark, fit_linear(f, feats, "arr_delay"), feats)


# Reference SQL (DuckDB) for the band job above, over tables registered under their names.
FLIGHT_LOCATION_BUCKETS_SQL = """
SELECT flight_id,
  CAST(CAST(dep_lat >= 20 AS INTEGER) + CAST(dep_lat >= 27.5 AS INTEGER) + CAST(dep_lat >= 35 AS INTEGER) + CAST(dep_lat >= 42.5 AS INTEGER) + CAST(dep_lat >= 50 AS INTEGER) AS INTEGER) AS d_dep_lat,
  CAST(CAST(dep_lon >= -120 AS INTEGER) + CAST(dep_lon >= -107.5 AS INTEGER) + CAST(dep_lon >= -95 AS INTEGER) + CAST(dep_lon >= -82.5 AS INTEGER) + CAST(dep_lon >= -70 AS INTEGER) AS INTEGER)
    AS d_dep_lon,
  CAST(CAST(arr_lat >= 20 AS INTEGER) + CAST(arr_lat >= 27.5 AS INTEGER) + CAST(arr_lat >= 35 AS INTEGER) + CAST(arr_lat >= 42.5 AS INTEGER) + CAST(arr_lat >= 50 AS INTEGER) AS INTEGER) AS d_arr_lat,
  CAST(CAST(arr_lon >= -120 AS INTEGER) + CAST(arr_lon >= -107.5 AS INTEGER) + CAST(arr_lon >= -95 AS INTEGER) + CAST(arr_lon >= -82.5 AS INTEGER) + CAST(arr_lon >= -70 AS INTEGER) AS INTEGER)
    AS d_arr_lon
FROM flights
"""
