"""From raw documents to packed training sequences, in stages that each read what the last one kept.

Stages take and return the columns of ``documents``; the last one returns the pieces of
the packed sequences.  No stage drops a document without having found a reason: rows
whose id is null cannot be named by a decision on duplicates or leaks and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.exact_dups import exact_duplicates
from tessera.llm.jobs import MAX_TOKENS, word_tokenizer
from tessera.llm.language import UNKNOWN, fit, has_letter, identified
from tessera.llm.leaks import contained_items
from tessera.llm.near_dups import near_duplicates
from tessera.llm.packing import packed
from tessera.llm.staging import staged
from tessera.session import Tables


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``gone``, a written table whose size decides how it is joined."""
    return docs.join(staged(gone.select("doc_id").distinct(), "pipeline"), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in some language: those without text or without a letter go.

    The label ``und`` names no language.  If no label does, nothing can be learned and every
    text with a letter stays.
    """
    model = fit(docs.where(F.col("lang") != UNKNOWN))
    if not model.languages:
        return docs.where(has_letter("text"))
    columns = [F.col(c) for c in docs.columns]
    found = identified(docs.select(F.struct(*columns).alias("row"), "text"), model)
    return found.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of equal texts; a repeated row counts once."""
    found = staged(exact_duplicates(docs).where("not kept and doc_id is not null").select("doc_id", "keep_id"), "pipeline")
    repeated = found.where("doc_id = keep_id").select("doc_id").distinct()
    return _without(docs, found).unionByName(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates (80 % of five-word shingles in common)."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return _without(docs, contained_items(docs, Tables(spark, folder)("benchmark")))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of sequences of 2,048 tokens that hold all remaining documents."""
    return packed(docs, word_tokenizer(), MAX_TOKENS)


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("one_of_each_group", one_of_each_group),
    ("without_leaks", without_leaks),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written and read again."""
    docs = Tables(spark, folder)("documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, folder)
