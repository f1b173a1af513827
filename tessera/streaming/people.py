"""Streaming load of person messages written ``id,name,age``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.lines import person_faults, person_fields
from tessera.session import workspace
from tessera.streaming.runner import message_stream, run


def load_person_messages(spark: SparkSession, folder: str, out_dir: str | None = None, trigger: dict | None = None,
                         glob: str = "*.parquet") -> DataFrame:
    """Load valid messages as typed rows and keep the others with every fault found.

    ``<out>/people`` and ``<out>/dead_letter`` get one folder per micro-batch, overwritten
    if the batch runs again, so a restart neither loses nor repeats messages.  Returns one
    row per message that has come in: ``message`` and ``errors`` (empty if it was loaded).
    """
    out = out_dir or workspace(spark, "person_messages")

    def load(batch: DataFrame, batch_id: int) -> None:
        checked = batch.select(F.col("data").alias("message"), person_faults("data").alias("errors"))
        fields = person_fields("message")
        checked.where(F.size("errors") == 0).select(
            "message", F.get(fields, 0).cast("int").alias("id"), F.get(fields, 1).alias("name"),
            F.get(fields, 2).cast("int").alias("age")).write.mode("overwrite").parquet(f"{out}/people/batch_id={batch_id}")
        checked.where(F.size("errors") > 0).write.mode("overwrite").parquet(f"{out}/dead_letter/batch_id={batch_id}")

    run(message_stream(spark, folder, glob).writeStream.foreachBatch(load), f"{out}/_checkpoints/people", trigger)
    loaded = spark.read.parquet(f"{out}/people").select("message", F.array().cast("array<string>").alias("errors"))
    return loaded.unionByName(spark.read.parquet(f"{out}/dead_letter").select("message", "errors"))
