"""Exact duplicates by a distributed sort of the texts' content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.staging import staged

HEAD_BYTES = 64
#: A text with more rows than this, and than one in ``SHARE`` of all rows, is sorted in several runs.
RUN_ROWS = 1000
SHARE = 100_000


def normalised(text: str) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the smallest id among the rows with the same normalised text.

    Spark samples splitters and range-partitions the rows by content, so equal texts
    become neighbours in an external sort, where whole texts are compared one with the
    next.  Splitters hold the first ``HEAD_BYTES`` characters and a hash, never whole texts.
    The few texts that very many rows share (``SHARE`` at most) are cut into runs of about
    ``RUN_ROWS`` rows or a ``SHARE``-th of the table, which may lie in different partitions;
    one short row per run then joins them.

    Returns ``<id_col>, keep_id, group_size, kept, text_sha256``, one row per input row.
    Null and empty texts are equal.  Of rows that repeat an id and its text one is kept.
    A row without an id stays only if no row of its group has one; then one of them does.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(text_col).alias("norm")).withColumn("hash", F.xxhash64("norm"))
    counts = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > RUN_ROWS)
    most = F.greatest(F.lit(RUN_ROWS), F.lit(docs.count() // SHARE))
    shared = counts.where(F.col("n") > most).select("hash", F.ceil(F.col("n") / most).alias("runs"))
    rows = rows.join(F.broadcast(shared), "hash", "left").select(
        "id", "norm", "hash", F.substring("norm", 1, HEAD_BYTES).alias("head"), F.coalesce(F.pmod(F.xxhash64("id"), "runs"), F.lit(-1)).alias("piece"))
    run = Window.partitionBy("head", "hash", "piece", "norm")
    in_order = run.orderBy(F.col("id").asc_nulls_last())
    compared = rows.repartitionByRange("head", "hash", "piece").select(
        "id", "piece", F.sha2("norm", 256).alias("digest"), F.row_number().over(in_order).alias("place"),
        F.min("id").over(run).alias("run_id"), F.count(F.lit(1)).over(run).alias("run_size"))
    compared = staged(compared, "exact-duplicates")
    groups = staged(compared.where("place = 1 and piece >= 0").groupBy("digest").agg(
        F.min("run_id").alias("keep_id"), F.sum("run_size").alias("group_size"), F.lit(True).alias("cut")), "exact-duplicates")
    joined = compared.join(groups, "digest", "left")
    keep_id = F.when(F.col("cut"), F.col("keep_id")).otherwise(F.col("run_id"))
    return joined.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(keep_id)).alias("kept"),
        F.col("digest").alias("text_sha256"))
