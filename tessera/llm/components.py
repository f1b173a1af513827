"""Connected components of a link table, kept distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``id, label`` for every node of ``links(a, b)``: the smallest id it can reach.

    Union-find as joins: each round hooks every node's neighbours to the smallest of
    them (first the larger neighbours, then the smaller ones), which shortens paths like
    path compression does.  It ends when a round changes nothing; then every node points
    straight at its root.  Nulls and self-links are ignored.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .distinct(), "components")
    before = None
    while True:
        both = edges.select("node", "low").unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
        larger = both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        larger = larger.where("node <> low").distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("root"))
        smaller = larger.join(least, "node")
        edges = staged(smaller.select("node", F.col("root").alias("low"))
                       .unionByName(smaller.select(F.col("low").alias("node"), F.col("root").alias("low")))
                       .where("node <> low").distinct(), "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("low").alias("id")).distinct()
    return edges.select(F.col("node").alias("id"), F.col("low").alias("label")) \
        .unionByName(roots.select("id", F.col("id").alias("label")))
