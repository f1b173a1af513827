"""Token counts with a cache keyed by content and tokenizer version."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import staged, utf8
from tessera.llm.tokens import Encoder, TokenizerFile
from tessera.llm.words import slices

CACHE = "digest binary, tokenizer string, n_tokens long"
_SLICE_BYTES = 1 << 20


def read_cache(spark, path: str) -> DataFrame:
    """The counts stored so far; none if nothing was ever written there."""
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def token_counts(docs: DataFrame, tokenizer: TokenizerFile, cache_path: str, limit: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text, encoding only texts that ``cache_path`` does not know.

    Texts are looked up by the digest of their content together with the digest of the
    tokenizer's file.  Where the tokenizer drops white space, texts that differ only in
    it share an entry.  Of equal new texts one is encoded; its count is appended to the
    cache, which any later run with the same path can use.  Two runs that append the same
    text at once do no harm: equal entries are read as one.

    Null texts count as empty.  Ids need not be unique, and rows without an id are counted
    too.  Returns ``<id_col>, n_bytes, n_tokens, over_limit``, one row per input row.
    """
    spark, version = docs.sparkSession, tokenizer.digest
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ") if tokenizer.words_apart else text
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"),
                       F.unhex(F.sha2(content, 256)).alias("digest"))
    looked_up = staged(rows.drop("text"), "token-counts")
    known = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    missing = looked_up.join(known, "digest", "left_anti")
    # one row stands for each missing text, so copies of a text are never gathered
    chosen = staged(missing.groupBy("digest").agg(F.min("id").alias("id")), "token-counts")
    sent = spark.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Encoder(sent.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts, map(len, texts), _SLICE_BYTES):
                yield pa.record_batch([batch.column(0).slice(a, b - a), pa.array(own.counts(texts[a:b]))], names=["digest", "n_tokens"])

    chosen = chosen.select(F.col("digest").alias("missing"), F.col("id").alias("chosen"))
    new = rows.join(chosen, (F.col("digest") == F.col("missing")) & F.col("id").eqNullSafe(F.col("chosen")))
    new.select("digest", utf8("text")).mapInArrow(count, "digest binary, n_tokens long") \
        .select("digest", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)
    counts = read_cache(spark, cache_path).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return looked_up.join(counts, "digest").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
