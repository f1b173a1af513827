"""Joins and lookups.  Spark broadcasts a side when it has measured it to be small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup(df: DataFrame, dim: DataFrame, key: str, dim_key: str, value: str, out: str,
           default: str | None = None, strict: bool = False) -> DataFrame:
    """Add one column from a side table without ever multiplying rows.

    The side table is reduced to one row per key first.  Unmatched rows get ``default``;
    with ``strict`` an unmatched row fails the job instead.
    """
    side = dim.select(F.col(dim_key).alias("_lk"), F.col(value).alias("_lv")).dropDuplicates(["_lk"])
    joined = df.join(side, df[key] == F.col("_lk"), "left")
    matched = F.col("_lk").isNotNull()
    if strict:
        val = F.when(matched, F.col("_lv")).otherwise(
            F.raise_error(F.concat(F.lit("no match for "), F.coalesce(df[key].cast("string"), F.lit("NULL")))))
    else:
        val = F.when(matched, F.coalesce(F.col("_lv"), F.lit(default)) if default is not None else F.col("_lv")) \
            .otherwise(F.lit(default))
    return joined.withColumn(out, val).drop("_lk", "_lv")


def denormalize(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str,
                columns: list[str]) -> DataFrame:
    """Left-join ``columns`` of a one-row-per-key dimension onto every fact row.

    Unmatched facts are kept with NULLs; a matched dimension value is taken as stored,
    even when NULL.
    """
    side = dim.select(F.col(dim_key).alias("_dk"), *[F.col(c).alias(f"_d_{c}") for c in columns])
    joined = fact.join(side, fact_key == F.col("_dk"), "left")
    for c in columns:
        joined = joined.withColumn(c, F.col(f"_d_{c}"))
    return joined.drop("_dk", *[f"_d_{c}" for c in columns])


def group_mean_join(df: DataFrame, by: str, value: str, out: str, null_group: bool = True) -> DataFrame:
    """The group mean of ``value`` on every row, rows not collapsed.

    Computed as an aggregate joined back (one row per group), so a hot group costs a
    partial aggregate instead of one task holding the whole group.
    """
    means = df.groupBy(F.col(by).alias("_g")).agg(F.avg(value).alias(out))
    cond = df[by].eqNullSafe(F.col("_g")) if null_group else df[by] == F.col("_g")
    return df.join(means, cond, "left").drop("_g")


def grade_answers(answers: DataFrame, key: DataFrame, submission: str = "submission_id",
                  question: str = "question_id", answer: str = "answer",
                  correct: str = "correct_answer") -> DataFrame:
    """Share of the key's questions with at least one correct answer, per submission.

    Every submission is graded at once; submissions with no correct answer keep a
    score of 0.  A question may have several correct answers in ``key``.
    """
    n_questions = key.agg(F.count_distinct(question)).first()[0] or 0
    hits = (answers.join(key, [question])
            .where(F.col(answer) == F.col(correct))
            .groupBy(submission).agg(F.count_distinct(question).alias("correct_questions")))
    subs = answers.select(submission).distinct()
    return subs.join(hits, submission, "left").select(
        submission, F.coalesce("correct_questions", F.lit(0)).alias("correct_questions"),
        (F.coalesce("correct_questions", F.lit(0)) / F.lit(n_questions) if n_questions
         else F.lit(None).cast("double")).alias("score"))
