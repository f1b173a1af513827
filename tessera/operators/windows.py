"""Ordered and ranked computations that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends a whole key group to one task.  The operators
here split each key's ordered sequence into buckets (a day, an id range), work inside
the buckets, and stitch bucket boundaries from a small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbours(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
               value: str, prev: str = "prev_value", nxt: str = "next_value") -> DataFrame:
    """Add the previous and next ``value`` of each row within its key, by ``order``.

    ``bucket`` must grow with ``order`` (e.g. the date of an ordering timestamp).  Rows
    are windowed per (key, bucket); the first and last row of a bucket take their outer
    neighbour from the adjacent non-empty bucket of the same key.  NULL when absent.
    """
    b = df.withColumn("_b", bucket).withColumn("_ord", F.struct(*order))
    wb = Window.partitionBy(*keys, "_b").orderBy("_ord")
    b = (b.withColumn("_rn", F.row_number().over(wb))
          .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_b")))
          .withColumn("_lag", F.lag(value).over(wb))
          .withColumn("_lead", F.lead(value).over(wb)))
    # Bucket ends come from the windowed rows themselves (at most two rows per bucket),
    # so the input is read and sorted once.
    ends = b.where((F.col("_rn") == 1) | (F.col("_rn") == F.col("_cnt")))
    summary = ends.groupBy(*keys, "_b").agg(F.min_by(value, "_ord").alias("_first"),
                                            F.max_by(value, "_ord").alias("_last"))
    ws = Window.partitionBy(*keys).orderBy("_b")
    summary = summary.select(*keys, "_b",
                             F.lag("_last").over(ws).alias("_prev_b"),
                             F.lead("_first").over(ws).alias("_next_b"))
    out = b.join(summary, [*keys, "_b"], "left")
    out = (out.withColumn(prev, F.when(F.col("_rn") == 1, F.col("_prev_b")).otherwise(F.col("_lag")))
              .withColumn(nxt, F.when(F.col("_rn") == F.col("_cnt"), F.col("_next_b")).otherwise(F.col("_lead"))))
    return out.drop("_b", "_ord", "_rn", "_cnt", "_lag", "_lead", "_prev_b", "_next_b")


def id_gaps(ids: DataFrame, id_col: str, bucket_size: int = 1 << 20) -> DataFrame:
    """Gaps in a set of integer ids as (gap_start, gap_end, missing_count).

    Ids are bucketed by ``id div bucket_size``: gaps inside a bucket come from a window
    over at most ``bucket_size`` ids; gaps between buckets from a window over one
    summary row per non-empty bucket.
    """
    d = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct() \
        .withColumn("_b", F.floor(F.col("id") / F.lit(bucket_size)))
    w = Window.partitionBy("_b").orderBy("id")
    inner = d.withColumn("_prev", F.lag("id").over(w)).where(F.col("id") - F.col("_prev") > 1) \
        .select((F.col("_prev") + 1).alias("gap_start"), (F.col("id") - 1).alias("gap_end"))
    summary = d.groupBy("_b").agg(F.min("id").alias("_lo"), F.max("id").alias("_hi"))
    cross = summary.withColumn("_prev_hi", F.lag("_hi").over(Window.orderBy("_b"))) \
        .where(F.col("_lo") - F.col("_prev_hi") > 1) \
        .select((F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end"))
    return inner.unionByName(cross).withColumn("missing_count", F.col("gap_end") - F.col("gap_start") + 1)


def merge_intervals(df: DataFrame, key: str, start: str, end: str, bucket: Column) -> DataFrame:
    """Merge overlapping or touching closed intervals per key → (key, start, end, _n).

    A parallel prefix scan, so one busy key never sits in one task: ``bucket`` (which
    must grow with ``start``, e.g. its date) splits each key's intervals.  Every bucket
    learns the greatest end of all earlier buckets from a one-row-per-bucket summary,
    finds its islands with windows over its own rows, and islands that continue an
    earlier bucket's last island are relabelled from the same small summary before a
    final aggregate merges them.
    """
    base = df.select(key, start, end, bucket.alias("_b"))
    per_bucket = base.groupBy(key, "_b").agg(F.max(end).alias("_bmax"))
    carry = per_bucket.select(key, "_b", F.max("_bmax").over(
        Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_cin"))
    w = Window.partitionBy(key, "_b").orderBy(start, end)
    rows = base.join(carry, [key, "_b"])
    running = F.greatest(F.col("_cin"), F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("_new", F.when(running.isNull() | (F.col(start) > running), 1).otherwise(0))
    rows = rows.withColumn("_seq", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    islands = rows.groupBy(key, "_b", "_seq").agg(F.min(start).alias(start), F.max(end).alias(end),
                                                  F.count(F.lit(1)).alias("_n"))
    # Per bucket: the label of its last island, inherited from earlier buckets when the
    # bucket holds only a continuation (seq 0).
    last = islands.groupBy(key, "_b").agg(F.max("_seq").alias("_mseq"))
    wb = Window.partitionBy(key).orderBy("_b")
    label = F.when(F.col("_mseq") > 0, F.struct(F.col("_b").alias("b"), F.col("_mseq").alias("s")))
    last = last.withColumn("_own", label).withColumn(
        "_prev", F.last("_own", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)))
    labelled = islands.join(last.select(key, "_b", "_prev"), [key, "_b"]).withColumn(
        "_label", F.when(F.col("_seq") == 0, F.col("_prev"))
        .otherwise(F.struct(F.col("_b").alias("b"), F.col("_seq").alias("s"))))
    return labelled.groupBy(key, "_label").agg(F.min(start).alias(start), F.max(end).alias(end),
                                               F.sum("_n").alias("_n")).drop("_label")


def rank_desc_by_levels(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """SQL ``RANK() OVER (PARTITION BY group ORDER BY value DESC NULLS LAST)``.

    Built from counts per (group, value) level: the rank is one plus the rows of the
    group at higher levels.  The window only sees distinct levels, never a whole group.
    """
    levels = df.groupBy(F.col(group).alias("_g"), F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("_g").orderBy(F.col("_v").desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn(out, (F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1).cast("int"))
    return df.join(levels, df[group].eqNullSafe(F.col("_g")) & df[value].eqNullSafe(F.col("_v")), "left") \
        .drop("_g", "_v", "_c")


def global_positions(df: DataFrame, order: list[str], out: str = "position") -> DataFrame:
    """1-based position of every row in the global order of ``order`` (a unique key).

    No single-partition window: rows are range-partitioned and sorted, materialised in the
    shared checkpoint folder (so ids stay stable if a task is retried), numbered within
    each partition, and shifted by the row counts of the partitions before it.
    """
    from tessera.session import cut_lineage
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_pid").orderBy("_mid")
    return ordered.join(F.broadcast(offsets), "_pid") \
        .withColumn(out, (F.col("_off") + F.row_number().over(w)).cast("int")) \
        .drop("_pid", "_mid", "_off")
