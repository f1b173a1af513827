"""Document classification, embedding clustering and user-supplied row enrichment."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool
from typing import Callable

import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import Tables


def text_classifier(text: str = "text", label: str = "label", features: int = 1 << 18) -> Pipeline:
    """Words → hashed counts → IDF → multinomial naive Bayes, labels kept as text."""
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="_label"),
        RegexTokenizer(inputCol=text, outputCol="_words", pattern=r"[^\p{L}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=features),
        IDF(inputCol="_tf", outputCol="_features"),
        NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial", smoothing=1.0)])


def fit_text_classifier(train: DataFrame, text: str, label: str) -> PipelineModel:
    model = text_classifier(text, label).fit(train)
    labels = model.stages[0].labels
    return PipelineModel(stages=[*model.stages, IndexToString(inputCol="prediction", outputCol="predicted",
                                                              labels=labels)])


def classify_documents(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Top category and its probability per document; rows with no category dropped."""
    out = model.transform(docs)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability"))) \
        .where(F.col("predicted").isNotNull())


def usable_documents(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("text").isNotNull() & (F.length("text") > 0) & F.col("lang").isNotNull())


def train_and_classify(spark: SparkSession, train: DataFrame, score: DataFrame, model_dir: str) -> DataFrame:
    """Fit on ``train``, save the model, reload it and classify ``score``."""
    fit_text_classifier(train, "text", "lang").write().overwrite().save(model_dir)
    return classify_documents(PipelineModel.load(model_dir), score) \
        .select("doc_id", "lang", "predicted", "confidence")


def kmeans_costs(points: DataFrame, ks=range(1, 10), seed: int = 3, max_iter: int = 100) -> list[tuple[int, float]]:
    """Within-cluster sum of squared distances for each k.

    k = 1 is exact: Σ‖x‖² − ‖Σx‖²/n, from one aggregate.  k > 1 uses MLlib k-means
    with random initial centres drawn from the distinct points, each weighted by its
    number of rows, so the cost is 0 once every distinct point can be a centre.
    """
    vec = points.groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("rows")) \
        .select(array_to_vector("v").alias("features"), "rows").cache()
    dims = points.select(F.size("v")).first()[0]
    stats = points.agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("sq"),
                       *[F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(dims)]).first()
    n = stats["n"]

    def cost(k: int) -> tuple[int, float]:
        if k == 1:
            total = sum(stats[f"s{i}"] ** 2 for i in range(dims))
            return 1, float(stats["sq"] - total / n) if n else 0.0
        model = KMeans(k=k, initMode="random", weightCol="rows", maxIter=max_iter, seed=seed).fit(vec.where("rows > 0"))
        return k, float(model.summary.trainingCost)

    # Every iteration is a short job, so fits run side by side to keep the cores busy.  A filtered view of
    # the cached rows makes each fit hold its points as vectors, not unpack them anew in every iteration.
    with ThreadPool(4) as pool:
        costs = pool.map(inheritable_thread_target(points.sparkSession)(cost), ks, chunksize=1)
    vec.unpersist()
    return costs


def embedding_kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means cost for k = 1..9 over the embedding vectors (for an elbow choice)."""
    points = Tables(spark, data_dir)("embeddings").select(F.col("embedding").cast("array<double>").alias("v")) \
        .where(F.col("v").isNotNull())
    return spark.createDataFrame(kmeans_costs(points), "k int, cost double")


def enrich_rows(df: DataFrame, model: Callable[[pd.Series], pd.Series], source: str, out: str,
                needs_call: Column) -> DataFrame:
    """Add a user model's output to each row; rows that need no call pass through.

    The model is applied to Arrow batches inside the tasks (one model instance per
    batch, never per row on the driver); a batch whose call fails records the error in
    ``<out>_error`` instead of failing the job.
    """
    flagged = df.withColumn("_call", needs_call)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in flagged.schema.fields)}, " \
             f"`{out}` string, `{out}_error` string"

    def run(batches):
        for pdf in batches:
            result = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            error = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            mask = pdf["_call"].fillna(False).astype(bool)
            if mask.any():
                try:
                    result[mask] = model(pdf.loc[mask, source]).astype(object).values
                except Exception as exc:
                    error[mask] = f"{type(exc).__name__}: {exc}"
            yield pdf.assign(**{out: result, f"{out}_error": error})

    return flagged.mapInPandas(run, schema).drop("_call")


def keyword_labels(texts: pd.Series, n: int = 3) -> pd.Series:
    """A small example model: the ``n`` most frequent words of each text, comma-joined."""
    def top(t):
        counts: dict[str, int] = {}
        for w in str(t).lower().split():
            w = w.strip(".,;:!?\"'()")
            if w:
                counts[w] = counts.get(w, 0) + 1
        return ",".join(w for w, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:n])
    return texts.map(top)


def document_enrichment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword labels for every non-English document; English rows pass through uncalled."""
    docs = Tables(spark, data_dir)("documents").select("doc_id", "lang", "text")
    return enrich_rows(docs, keyword_labels, "text", "labels",
                       F.coalesce(F.col("lang") != "en", F.lit(True)) & F.col("text").isNotNull()) \
        .select("doc_id", "lang", "labels", "labels_error")
