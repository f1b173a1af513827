"""Exact and approximate top-k vector search without materialising query × corpus pairs.

Queries are taken in blocks of bounded size.  A block is broadcast; every corpus partition
scores its vectors against it with NumPy matrix products and carries one running top k per
query, so the final choice is made among at most ``partitions × k`` candidates.  For
approximate search the space is divided into k-means cells: every vector belongs to its
nearest few, and is scored only against the queries that probe one of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import workspace

CANDIDATES = "query_id long, vec_id long, score double"
NEIGHBOURS = "query_id long, rank int, vec_id long, score double"
# Queries that are broadcast at once.
QUERY_BLOCK = 10_000
# Corpus vectors that a task scores at once against a block, so that the scores take 160 MB at most.
SCORED_ROWS = 2_000


class _Best:
    """Running top k of one query: highest scores first, ties by smaller id, no id twice."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(self.ids) == self.k:
            hopeful = scores >= self.scores[-1]
        else:
            hopeful = np.isfinite(scores)
        if not hopeful.any():
            return
        ids, scores = ids[hopeful], scores[hopeful]
        order = np.lexsort((ids, -scores))
        ids, first = np.unique(np.concatenate([self.ids, ids[order]]), return_index=True)
        scores = np.concatenate([self.scores, scores[order]])[first]
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def _partial_topk(query_ids: np.ndarray, vectors, k: int, exclude_self: bool, index: Cells | None):
    def run(batches):
        queries = vectors.value
        best = [_Best(k) for _ in query_ids]
        probing = index.nearest(queries, index.probes) if index else None
        for pdf in (batch[start:start + SCORED_ROWS] for batch in batches for start in range(0, len(batch), SCORED_ROWS)):
            ids = pdf["vec_id"].to_numpy()
            corpus = np.stack(pdf["embedding"].to_numpy()).astype(np.float64)
            if index:
                members = index.nearest(corpus, index.copies)
                blocks = [(np.nonzero(members[:, c])[0], np.nonzero(probing[:, c])[0]) for c in range(len(index.centres))]
            else:
                blocks = [(np.arange(len(ids)), np.arange(len(query_ids)))]
            for rows, columns in blocks:
                if not len(rows) or not len(columns):
                    continue
                scores = queries[columns] @ corpus[rows].T
                if exclude_self:
                    scores[query_ids[columns][:, None] == ids[rows][None, :]] = -np.inf
                for query, found in zip(columns, scores):
                    best[query].add(ids[rows], found)
        for query, top in zip(query_ids, best):
            if len(top.ids):
                yield pd.DataFrame({"query_id": query, "vec_id": top.ids, "score": top.scores})
    return run


def _search(queries: DataFrame, corpus: DataFrame, k: int, exclude_self: bool, index: Cells | None = None) -> DataFrame:
    """Search block by block; a block's result is written before the next one is loaded."""
    spark = queries.sparkSession
    queries = queries.where(F.col("embedding").isNotNull()).select("query_id", "embedding")
    corpus = corpus.where(F.col("embedding").isNotNull()).select("vec_id", "embedding")
    out = workspace(spark, "vector_search")
    spark.createDataFrame([], NEIGHBOURS).write.parquet(f"{out}/block=-1")
    blocks = -(-queries.count() // QUERY_BLOCK)
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("vec_id"))
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect()
        ids = np.array([r["query_id"] for r in rows], dtype=np.int64)
        vectors = spark.sparkContext.broadcast(np.array([r["embedding"] for r in rows], dtype=np.float64))
        found = corpus.mapInPandas(_partial_topk(ids, vectors, k, exclude_self, index), CANDIDATES)
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k) \
            .select("query_id", "rank", "vec_id", "score").write.parquet(f"{out}/block={block}")
        vectors.destroy()
    return spark.read.schema(NEIGHBOURS).parquet(out).drop("block")


def nearest_neighbors(queries: DataFrame, corpus: DataFrame, k: int = 5, exclude_self: bool = True) -> DataFrame:
    """Exact top-``k`` corpus vectors by dot product per query, ties by smaller vec_id.

    ``queries``: (query_id, embedding); ``corpus``: (vec_id, embedding).  Rows without a
    vector cannot be scored and take no part; a repeated vec_id is returned once.
    """
    return _search(queries, corpus, k, exclude_self)


class Cells:
    """A division of the vector space: centres, cells per stored vector, cells per query."""

    def __init__(self, centres: np.ndarray, copies: int, probes: int):
        self.centres, self.copies, self.probes = centres, min(copies, len(centres)), min(probes, len(centres))

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """For every vector, which cells are its ``count`` nearest (vectors × cells, boolean)."""
        distance = (self.centres ** 2).sum(axis=1)[None, :] - 2 * vectors @ self.centres.T
        member = np.zeros(distance.shape, dtype=bool)
        np.put_along_axis(member, np.argsort(distance, axis=1, kind="stable")[:, :count], True, axis=1)
        return member


def build_cells(corpus: DataFrame, cells: int = 64, copies: int = 8, probes: int = 4, seed: int = 5) -> Cells:
    """Find the centres of ``cells`` clusters of the corpus with k-means."""
    vectors = corpus.where(F.col("embedding").isNotNull()) \
        .select(array_to_vector(F.col("embedding").cast("array<double>")).alias("features"))
    model = KMeans(k=cells, seed=seed, maxIter=50).fit(vectors)
    return Cells(np.array(model.clusterCenters(), dtype=np.float64), copies, probes)


def approx_neighbors(queries: DataFrame, corpus: DataFrame, k: int = 10, cells: int = 64, probes: int = 4,
                     copies: int = 8, exclude_self: bool = True, seed: int = 5) -> DataFrame:
    """Approximate top-``k``: each query sees only the vectors in its ``probes`` nearest cells.

    Every vector lies in its ``copies`` nearest cells; more copies or probes find more of
    the true neighbours and score more vectors.  Returned scores are exact dot products.
    """
    return _search(queries, corpus, k, exclude_self, build_cells(corpus, cells, copies, probes, seed))


def assemble_prompts(queries: DataFrame, neighbors: DataFrame, documents: DataFrame,
                     question: str = "What is document {id} about?") -> DataFrame:
    """One prompt per query from its neighbours' texts in rank order.

    A neighbour without a document or with NULL text is skipped; a doc_id held by
    several documents contributes its smallest text.
    """
    found = neighbors.select(F.col("vec_id").alias("doc_id")).distinct()
    texts = documents.where(F.col("text").isNotNull()).join(found, "doc_id", "left_semi") \
        .groupBy("doc_id").agg(F.min("text").alias("text"))
    ctx = neighbors.join(texts, neighbors["vec_id"] == texts["doc_id"]) \
        .groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_t"))
    data = F.coalesce(F.array_join(F.transform("_t", lambda x: x["text"]), "\n"), F.lit(""))
    head, tail = question.split("{id}")
    return queries.select("query_id").distinct().join(ctx, "query_id", "left").select(
        "query_id", F.concat(F.lit("Context:\n"), data, F.lit(f"\n\nQuestion: {head}"),
                             F.col("query_id").cast("string"), F.lit(tail)).alias("prompt"))


# Reference SQL (DuckDB): exact top five by dot product for the query vectors
# (vec_id divisible by 50), over the embeddings table.
EXACT_TOP5_DOT_SQL = """
WITH q AS (SELECT vec_id AS query_id, CAST(embedding AS DOUBLE[]) AS qe FROM embeddings
           WHERE vec_id % 50 = 0 AND embedding IS NOT NULL),
s AS (SELECT q.query_id, e.vec_id, list_dot_product(q.qe, CAST(e.embedding AS DOUBLE[])) AS score
      FROM q JOIN embeddings e ON e.vec_id <> q.query_id WHERE e.embedding IS NOT NULL)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM s) WHERE rank <= 5
"""
