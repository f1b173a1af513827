"""Document jobs over the whole corpus: passages, vectors, enrichment, clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.models.documents import document_enrichment_model, embedding_kmeans_elbow
from tessera.retrieval.passages import chunk_documents, embed_passages, export_vectors
from tessera.session import Tables, workspace
from tessera.sources.sinks import write_table

__all__ = ["document_chunking", "passage_embedding", "document_enrichment_model", "embedding_kmeans_elbow"]


def document_chunking(spark: SparkSession, data_dir: str, size: int = 1000, overlap: int = 200,
                      out_dir: str | None = None) -> DataFrame:
    """Overlapping numbered passages of every document, written keyed by (doc_id, chunk_index)."""
    passages = chunk_documents(Tables(spark, data_dir)("documents"), "text", size, overlap)
    target = f"{out_dir or workspace(spark, 'document_chunking')}/passages"
    write_table(passages, target, "truncate")
    return spark.read.parquet(target)


def passage_embedding(spark: SparkSession, data_dir: str, dims: int = 768, out_dir: str | None = None) -> DataFrame:
    """One lexical vector per passage (NULL when a passage has no terms), exported as JSON lines."""
    out = out_dir or workspace(spark, "passage_embedding")
    vectors = embed_passages(chunk_documents(Tables(spark, data_dir)("documents")), dims)
    write_table(vectors, f"{out}/vectors", "truncate")
    stored = spark.read.parquet(f"{out}/vectors")
    export_vectors(stored, f"{out}/vectors_json")
    return stored


# Reference SQL (DuckDB) for the chunking job, over the documents table.
DOCUMENT_CHUNKING_SQL = """
WITH d AS (SELECT doc_id, text, length(text) AS n FROM documents WHERE text IS NOT NULL AND length(text) > 0),
c AS (SELECT doc_id, text, unnest(range(0, greatest(1, CAST(ceil((n - 200) / 800.0) AS BIGINT)))) AS i FROM d)
SELECT doc_id, CAST(i AS INTEGER) AS chunk_index, substr(text, CAST(i * 800 + 1 AS BIGINT), 1000) AS passage FROM c
"""
