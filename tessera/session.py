"""Session helpers: UTC time, table loading and a shared workspace for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def utc(spark: SparkSession) -> SparkSession:
    """Make calendar functions (dates, hours, windows) work in UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


class Tables:
    """Reads ``<base>/<name>.parquet`` tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = utc(spark)
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def __call__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When the setting is absent on one machine (a laptop or a test), a private folder is
    made and registered as the checkpoint directory so ``DataFrame.checkpoint`` works too.
    On a cluster executors could not see such a folder, so there the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        master = spark.conf.get("spark.master", "")
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder of ``job`` and read back.

    For loops of joins: a checkpoint hands on all that Spark has inferred about equal columns,
    which can double with every round until planning takes minutes.  A written table starts
    anew, and its size is known.
    """
    path = workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
