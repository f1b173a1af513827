"""Hooks for user logic: scalar maps, flat maps, mergeable per-key combiners, chains and SQL.

Built-in column expressions are always preferred; these hooks exist for logic that has no
such expression.  All of them run vectorised over Arrow batches inside tasks.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def apply_scalar(df: DataFrame, fn: Callable[..., pd.Series], cols: list[str], out: str,
                 return_type: str) -> DataFrame:
    """Add ``out`` = ``fn(*series)`` computed batch by batch (a pandas UDF)."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def apply_flat_map(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: str) -> DataFrame:
    """Zero or more output rows per input row (``fn`` maps one row dict to row dicts)."""
    def run(batches):
        for pdf in batches:
            rows = [out for rec in pdf.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in schema.split(",")])
    return df.mapInPandas(run, schema)


def combine_per_key(df: DataFrame, keys: list[str], value: str,
                    create: Callable[[pd.Series], dict], merge_sql: dict[str, str],
                    finish: Callable, out: str) -> DataFrame:
    """A mergeable accumulator per key: partial states per task, merged by a shuffle.

    ``create`` turns one task's values of a key into a dict of numeric state fields;
    ``merge_sql`` names the SQL aggregate merging each field across tasks (``sum``,
    ``max``...); ``finish`` turns merged state columns into the result column.
    """
    fields = list(merge_sql)
    schema = ", ".join([f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys] +
                       [f"`{f}` double" for f in fields])

    def partial(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            rows = []
            for key, grp in pdf.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                rows.append({**dict(zip(keys, key)), **create(grp[value])})
            yield pd.DataFrame(rows, columns=keys + fields)

    states = df.select(*keys, value).mapInPandas(partial, schema)
    merged = states.groupBy(*keys).agg(*[F.expr(f"{fn}(`{f}`)").alias(f) for f, fn in merge_sql.items()])
    return merged.withColumn(out, finish(*[F.col(f) for f in fields]))


def compose(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a named chain of DataFrame → DataFrame steps in order."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame] | None = None,
            args: dict | None = None) -> DataFrame:
    """Parameterised Spark SQL over named DataFrames (``:name`` markers, ``IDENTIFIER``)."""
    for name, frame in (tables or {}).items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})
