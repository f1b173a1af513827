"""A stored index for nearest-neighbour search that new vectors are added to.

The space is divided once, into the cells around k-means centres.  Vectors lie in one
folder per cell, each with a short code (one signed byte a component) beside it.  A search
opens the folders of the cells nearest to its queries, ranks their vectors by codes, and
reads whole vectors only for the few candidates that it scores exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.retrieval.search import CANDIDATES, NEIGHBOURS, QUERY_BLOCK, _Best
from tessera.session import workspace
from tessera.sources.readers import read_if_present

#: Candidates per wanted neighbour that are scored exactly; codes round each component by up to 0.4 %.
SPARE = 4


def _encoded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Components as signed bytes, and each vector's scale."""
    scale = np.maximum(np.abs(vectors).max(axis=1), 1e-300) / 127
    return np.rint(vectors / scale[:, None]).astype(np.int8), scale


def _nearest(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    distance = (centres ** 2).sum(axis=1)[None, :] - 2 * vectors @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :count]


class VectorIndex:
    """An index in a folder that all executors share; opening it reads the centres alone."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        rows = spark.read.parquet(f"{self.path}/centres").orderBy("cell").collect()
        self.centres = np.array([r.centre for r in rows], np.float64)

    @classmethod
    def create(cls, vectors: DataFrame, path: str, cells: int = 64, sample: int = 100_000, seed: int = 5) -> VectorIndex:
        """Divide the space by at most ``sample`` of the vectors, chosen by a hash of the id, and store all of them."""
        spark = vectors.sparkSession
        usable = vectors.where((F.size("embedding") > 0) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
        chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample)
        found = KMeans(k=cells, seed=seed, maxIter=20).fit(chosen.select(array_to_vector(F.col("embedding").cast("array<double>")).alias("features")))
        centres = [(i, [float(x) for x in c]) for i, c in enumerate(found.clusterCenters())]
        spark.createDataFrame(centres, "cell int, centre array<double>").coalesce(1).write.parquet(f"{path.rstrip('/')}/centres")
        index = cls(spark, path)
        index.add(vectors)
        return index

    def stored(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.path}/vectors")

    def add(self, vectors: DataFrame) -> None:
        """Store the vectors whose ``vec_id`` is not in the index yet; earlier files stay as they are.

        So a load may be delivered again, or repeated after a failure.  Rows without an id
        or whose vector is null, incomplete or of another length than the centres are left
        out; of rows that repeat an id one is stored.
        """
        centres, size = self.centres, self.centres.shape[1]
        whole = (F.size("embedding") == size) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        rows = vectors.where(F.col("vec_id").isNotNull() & whole).groupBy(F.col("vec_id").cast("long")).agg(F.min("embedding").alias("embedding"))
        before = self.stored()
        if before is not None:
            rows = rows.join(before.select("vec_id"), "vec_id", "left_anti")

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
                code, scale = _encoded(own)
                yield pa.record_batch([batch.column(0), batch.column(1), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(scale),
                                       pa.array(_nearest(own, centres, 1)[:, 0], pa.int32())], names=["vec_id", "embedding", "code", "scale", "cell"])

        kind = rows.schema["embedding"].dataType.simpleString()
        placed = rows.mapInArrow(place, f"vec_id long, embedding {kind}, code binary, scale double, cell int")
        placed.hint("rebalance", "cell").write.mode("append").partitionBy("cell").parquet(f"{self.path}/vectors")

    def search(self, queries: DataFrame, k: int = 10, probes: int = 8, exclude_self: bool = True) -> DataFrame:
        """The ``k`` stored vectors with the highest dot product for each query, among those in its ``probes`` nearest cells.

        ``queries``: (query_id, embedding), one row per id.  Scores are exact; equal ones rank by smaller
        id.  Queries are taken in blocks of bounded size, and a block's result is written
        before the next one is loaded.
        """
        queries = queries.where(F.size("embedding") == self.centres.shape[1]).select("query_id", F.col("embedding").cast("array<double>").alias("query"))
        out, stored = workspace(self.spark, "vector-index-search"), self.stored()
        self.spark.createDataFrame([], NEIGHBOURS).write.parquet(f"{out}/block=-1")
        blocks = -(-queries.count() // QUERY_BLOCK) if stored is not None else 0
        for block in range(blocks):
            part = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block)
            rows = part.collect()
            if not rows:
                continue
            vectors = np.array([r.query for r in rows])
            near = _nearest(vectors, self.centres, probes)
            sent = self.spark.sparkContext.broadcast((np.array([r.query_id for r in rows]), vectors, near))
            opened = stored.where(F.col("cell").isin(np.unique(near).tolist()))
            likely = opened.select("vec_id", "code", "scale", "cell").mapInArrow(_by_code(sent, k * SPARE, exclude_self), CANDIDATES)
            best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
            likely = likely.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k * SPARE).select("query_id", "vec_id")
            product = F.aggregate(F.zip_with("query", "embedding", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
            scored = opened.select("vec_id", "embedding").join(likely, "vec_id").join(part, "query_id").select("query_id", "vec_id", product.alias("score"))
            scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
                .select("query_id", "rank", "vec_id", "score").write.parquet(f"{out}/block={block}")
            sent.destroy()
        return self.spark.read.schema(NEIGHBOURS).parquet(out).drop("block")


def _by_code(sent, most: int, exclude_self: bool):
    """Each query's best vectors of a task, by the dot product with their codes."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, near = sent.value
        best = [_Best(most) for _ in ids]
        for batch in batches:
            own, scale, cells = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2, 3))
            code = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int8).reshape(len(own), queries.shape[1])
            for cell in np.unique(cells):
                rows, asking = np.flatnonzero(cells == cell), np.flatnonzero((near == cell).any(axis=1))
                scores = queries[asking] @ (code[rows] * scale[rows, None]).T
                if exclude_self:
                    scores[ids[asking][:, None] == own[rows][None, :]] = -np.inf
                for query, found in zip(asking, scores):
                    best[query].add(own[rows], found)
        for query, top in zip(ids, best):
            kept = np.isfinite(top.scores)
            yield pa.record_batch([pa.array(np.full(kept.sum(), query)), pa.array(top.ids[kept]), pa.array(top.scores[kept])], names=["query_id", "vec_id", "score"])
    return rank
