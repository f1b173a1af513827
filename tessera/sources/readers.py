"""Readers.  Each returns a DataFrame whose scan Spark can prune and push filters into."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_present(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there.  Any other error is raised."""
    try:
        return spark.read.option("mergeSchema", merge_schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True, sep: str = ",", infer: bool = False) -> DataFrame:
    """CSV with a declared schema (the default for production loads), all strings, or inferred."""
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Quoted text exports whose files each start with a header line; ``schema`` holds text columns.

    Quotes inside quoted fields are doubled and fields may hold line breaks.  Records with
    another number of fields than ``schema`` are dropped; empty fields are NULL.
    """
    rows = (spark.read.schema(f"{schema}, _malformed string").option("columnNameOfCorruptRecord", "_malformed")
            .option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return rows.where(F.col("_malformed").isNull()).drop("_malformed")


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per text line (column ``value``), optionally with the file it came from."""
    df = spark.read.text(path)
    if with_file:
        df = df.withColumn("source_path", F.col("_metadata.file_path"))
    return df


def read_json(spark: SparkSession, path: str, schema: StructType | str, per_file: bool = False) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", per_file).json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 1,
              properties: dict | None = None) -> DataFrame:
    """Full extract of a database table, split into key ranges read in parallel.

    Spark's range split covers every key: the first range is open below and the last
    open above, so rows outside ``[lower, upper]`` and NULL keys are still read once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """File listing (path, modificationTime, length) without reading file contents."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "modificationTime", "length")


def read_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """One row per whole file: path, modificationTime, length, content."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_messages(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Unbounded message source.  Files by default; ``fmt='kafka'`` with ``options`` for a bus."""
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path) if fmt != "kafka" else reader.load()
