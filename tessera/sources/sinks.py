"""Sinks: tables, files and databases, with the write dispositions batch loaders need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.readers import read_if_present


class SchemaChangeRefused(ValueError):
    """An append would change the type of an existing column."""


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, path: str, disposition: str = "append",
                partition_by: list[str] | None = None) -> None:
    """Write a Parquet table folder: ``append``, ``truncate`` (replace) or ``if_empty``.

    ``if_empty`` accepts an existing table that holds no rows, unlike ``errorifexists``.
    """
    spark = df.sparkSession
    if disposition == "if_empty":
        existing = read_if_present(spark, path)
        if existing is not None and not existing.isEmpty():
            raise ValueError(f"table at {path} is not empty")
        mode = "overwrite"
    elif disposition == "truncate":
        mode = "overwrite"
    else:
        mode = "append"
    write_parquet(df, path, mode, partition_by)


def append_evolving(df: DataFrame, path: str) -> None:
    """Append rows that may carry new columns; refuse a type change of an existing column.

    Earlier files keep their schema; readers merge schemas and see NULL in new columns.
    """
    current = read_if_present(df.sparkSession, path, merge_schema=True)
    if current is not None:
        have = {f.name: f.dataType for f in current.schema.fields}
        for f in df.schema.fields:
            if f.name in have and have[f.name] != f.dataType:
                raise SchemaChangeRefused(
                    f"column {f.name} is {have[f.name].simpleString()}, load has {f.dataType.simpleString()}")
    df.write.mode("append").parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", mode: str = "overwrite") -> None:
    """Sharded CSV; values keep their leading and trailing spaces."""
    (df.write.mode(mode).option("header", header).option("sep", sep)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_lines(df: DataFrame, path: str, fmt: str = "json", mode: str = "overwrite") -> None:
    """Text lines: ``json`` writes one JSON object per row, ``text`` needs one string column."""
    if fmt == "json":
        df.write.mode(mode).json(path)
    else:
        df.write.mode(mode).text(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_size: int = 1000, properties: dict | None = None) -> None:
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", mode == "overwrite"))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def route_by_column(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Send each record to the folder of its destination value (``<path>/<column>=<value>``)."""
    df.hint("rebalance", column).write.mode(mode).partitionBy(column).parquet(path)


def copy_tables(spark: SparkSession, manifest: list[tuple[str, str]], source_dir: str,
                dest_dir: str, staging_dir: str) -> DataFrame:
    """For each (source, dest) pair: export to a staging file set, then truncate-load dest.

    Returns (source, dest, rows_copied) counted from the destination after the load.
    """
    rows = []
    for source, dest in manifest:
        staged = f"{staging_dir}/{source}"
        spark.read.parquet(f"{source_dir}/{source}.parquet").write.mode("overwrite").parquet(staged)
        spark.read.parquet(staged).write.mode("overwrite").parquet(f"{dest_dir}/{dest}")
        rows.append((source, dest, spark.read.parquet(f"{dest_dir}/{dest}").count()))
    return spark.createDataFrame(rows, "source string, dest string, rows_copied bigint")


def with_lineage(df: DataFrame, load_time, file_col: str = "source_file") -> DataFrame:
    """Stamp rows with the file they came from and the load time."""
    return (df.withColumn(file_col, F.col("_metadata.file_name"))
              .withColumn("load_time", F.lit(load_time).cast("timestamp")))
