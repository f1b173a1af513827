"""Chunking documents into overlapping passages and embedding them."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chunk_documents(df: DataFrame, text: str = "text", size: int = 1000, overlap: int = 200,
                    id_col: str = "doc_id") -> DataFrame:
    """Numbered passages of ``size`` code points, each overlapping the previous by ``overlap``.

    Passage i starts at i·(size − overlap); passage 0 exists for any non-empty text and
    passage i > 0 when its start plus the overlap is still inside the text.
    """
    step = size - overlap
    length = F.length(F.col(text))
    count = F.greatest(F.lit(1), F.ceil((length - overlap) / F.lit(step)).cast("int"))
    # Cut inside the row: exploding numbers first would copy the whole text into every passage's row.
    passages = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(text, i * step + 1, F.lit(size)))
    return df.where(F.col(text).isNotNull() & (length > 0)) \
        .select(id_col, F.posexplode(passages).alias("chunk_index", "passage"))


def passage_id(doc_id: str = "doc_id", chunk: str = "chunk_index") -> F.Column:
    """The one id shared by a passage and its vector: ``<doc_id>_<chunk_index>``."""
    return F.concat_ws("_", F.col(doc_id).cast("string"), F.col(chunk).cast("string"))


def lexical_encoder(dims: int = 768) -> Pipeline:
    """Default encoder: hashed term counts, IDF weights, unit length (``dims`` values)."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="passage", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dims),
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="_unit", p=2.0)])


def embed_passages(passages: DataFrame, dims: int = 768) -> DataFrame:
    """(id, doc_id, chunk_index, embedding array<float>); NULL embedding when a passage
    yields no terms (the encoder has nothing to represent)."""
    model = lexical_encoder(dims).fit(passages)
    out = model.transform(passages)
    emb = vector_to_array("_unit", "float32")
    return out.select(passage_id().alias("id"), "doc_id", "chunk_index",
                      F.when(F.size("_tokens") > 0, emb).alias("embedding"))


def export_vectors(vectors: DataFrame, path: str) -> None:
    """JSON lines ``{id, embedding}``; rows without a vector are skipped."""
    vectors.where(F.col("embedding").isNotNull()).select("id", "embedding").write.mode("overwrite").json(path)
