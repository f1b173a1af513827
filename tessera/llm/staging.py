"""Intermediate tables in the cluster's shared folder.

A written table survives a lost executor, lets Spark plan the next join by measured
size, and keeps plans short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import workspace

#: Rows in a batch sent to Python.  Rows are whole texts here, and a batch is held in both processes.
BATCH_ROWS = "1000"


def staged(df: DataFrame, job: str, *folders: str) -> DataFrame:
    """``df`` written once to a fresh folder of ``job``, split by the columns ``folders``, and read back."""
    path = workspace(df.sparkSession, job)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: str | Column) -> Column:
    """The text's UTF-8 bytes; a null text counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")
