"""Grading of quiz submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import full_match
from tessera.session import Tables


def quiz_answer_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of its quiz's questions that each submission answered correctly at least once.

    Answers may be padded with blanks or zeros; other text is a wrong answer, and so is an
    answer to a question of another quiz.  Questions without a known answer are not
    counted.  Submissions with nothing right score 0; a quiz without questions gives NULL.
    """
    t = Tables(spark, data_dir)
    key = t("quiz_questions").where(F.col("correct_answer").isNotNull()).select("quiz", "question_id", "correct_answer")
    given = F.trim("answer")
    answers = t("quiz_answers").withColumn("choice", F.when(full_match(given, "[0-9]+"), given).try_cast("int"))
    right = answers.join(key, ["quiz", "question_id"]).where(F.col("choice") == F.col("correct_answer")) \
        .groupBy("submission_id", "quiz").agg(F.count_distinct("question_id").alias("correct_questions"))
    correct = F.coalesce("correct_questions", F.lit(0))
    return answers.select("submission_id", "quiz").distinct().join(right, ["submission_id", "quiz"], "left") \
        .join(key.groupBy("quiz").agg(F.count_distinct("question_id").alias("questions")), "quiz", "left") \
        .select("submission_id", "quiz", correct.alias("correct_questions"), (correct / F.col("questions")).alias("score"))


QUIZ_ANSWER_GRADING_SQL = """
WITH k AS (SELECT * FROM quiz_questions WHERE correct_answer IS NOT NULL),
n AS (SELECT quiz, count(DISTINCT question_id) AS questions FROM k GROUP BY 1)
SELECT a.submission_id, a.quiz, count(DISTINCT k.question_id) AS correct_questions,
       count(DISTINCT k.question_id) / max(n.questions) AS score
FROM quiz_answers a LEFT JOIN n ON n.quiz = a.quiz
LEFT JOIN k ON k.quiz = a.quiz AND k.question_id = a.question_id
           AND regexp_full_match(trim(a.answer), '[0-9]+') AND TRY_CAST(trim(a.answer) AS INT) = k.correct_answer
GROUP BY 1, 2
"""
