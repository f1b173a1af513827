"""Parent/child tables: level-order walk and never-ending reference chains.

All are iterative joins.  Each round's result is written to the shared folder so the plan
stays short and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.windows import global_positions
from tessera.session import cut_lineage, stored


def level_order(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Depth and left-to-right position of every node reached from a root (NULL parent).

    Within a depth, nodes are ordered by their parent's position, then by id.
    """
    edges = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    frontier = global_positions(edges.where(F.col("parent").isNull()).withColumn("depth", F.lit(0)), ["id"])
    frontier = cut_lineage(frontier)
    levels = [frontier]
    for depth in itertools.count(1):
        children = edges.alias("c").join(frontier.select(F.col("id").alias("pid"), F.col("position").alias("ppos")),
                                         F.col("c.parent") == F.col("pid"))
        children = global_positions(children.withColumn("depth", F.lit(depth)), ["ppos", "id"]) \
            .select("id", "parent", "depth", "position")
        children = cut_lineage(children)
        if children.isEmpty():
            break
        levels.append(children)
        frontier = children
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(F.col("id").alias(id_col), F.col("parent").alias(parent_col),
                      F.col("depth").cast("int"), F.col("position").cast("int"))


def endless_chains(nodes: DataFrame, id_col: str, next_col: str) -> DataFrame:
    """Nodes whose chain of ``next`` references never ends, with ``on_cycle``.

    A chain ends at a NULL reference or one naming no node.  Pointer doubling: after
    k rounds every node points 2^k steps ahead; once 2^k exceeds the node count, nodes
    still pointing somewhere are on or lead into a loop, and the nodes they point to
    are exactly the loop members.
    """
    ids = nodes.select(F.col(id_col).alias("id")).distinct()
    succ = nodes.select(F.col(id_col).alias("id"), F.col(next_col).alias("nxt")) \
        .join(ids.select(F.col("id").alias("nxt")), "nxt", "left_semi")
    n = ids.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    jump = stored(succ.select("id", "nxt"), "graph")
    for _ in range(rounds):
        jump = stored(jump.alias("a").join(jump.alias("b"), F.col("a.nxt") == F.col("b.id"))
                           .select(F.col("a.id").alias("id"), F.col("b.nxt").alias("nxt")), "graph")
    loop_members = jump.select(F.col("nxt").alias("id")).distinct()
    return jump.select("id").join(loop_members.withColumn("on_cycle", F.lit(True)), "id", "left") \
        .select(F.col("id").alias(id_col), F.coalesce("on_cycle", F.lit(False)).alias("on_cycle"))


def _rings(nodes: DataFrame) -> DataFrame:
    """``id, ring``: members of closed loops of ``id, parent`` with the smallest id of their loop."""
    members = endless_chains(nodes, "id", "parent").where("on_cycle").select("id")
    jump = stored(nodes.join(members, "id").select("id", F.col("parent").alias("nxt"), F.col("id").alias("ring")), "graph")
    for _ in range(math.ceil(math.log2(jump.count() + 1))):
        jump = stored(jump.alias("a").join(jump.alias("b"), F.col("a.nxt") == F.col("b.id"))
                           .select("a.id", "b.nxt", F.least("a.ring", "b.ring").alias("ring")), "graph")
    return jump.select("id", "ring")


def totals_below(nodes: DataFrame, id_col: str, parent_col: str, value_col: str) -> DataFrame:
    """For every node, how many others lead to it by their parents, and the sum of their values.

    A parent that is NULL, no node or the node itself counts as none.  All members of a closed
    loop lead to each other; a loop is taken as one node for the sums.

    After k rounds a node holds the sums of all nodes less than 2^k steps below it, and points to
    its ancestor 2^k steps up, where it is added next.  So rounds grow with the logarithm of the
    depth, and no round has more rows than there are nodes: pairs of nodes are never listed.

    ``nodes`` has unique ids.  Returns ``<id_col>, below, total``; a NULL value counts as 0.
    """
    rows = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"), F.coalesce(value_col, F.lit(0)).alias("value"))
    known = rows.select(F.col("id").alias("parent"))
    linked = rows.where("id <> parent").join(known, "parent", "left_semi").select("id", "parent")
    rows = stored(rows.drop("parent").join(linked, "id", "left"), "graph")
    rings = _rings(rows.select("id", "parent"))
    placed = rows.join(rings, "id", "left").join(rings.toDF("parent", "parent_ring"), "parent", "left") \
        .select("id", "value", F.coalesce("ring", "id").alias("node"), F.when(F.col("ring").isNull(), F.coalesce("parent_ring", "parent")).alias("up"))
    placed = stored(placed, "graph")
    tree = stored(placed.groupBy("node").agg(F.max("up").alias("up"), F.count("*").alias("n"), F.sum("value").alias("total")), "graph")
    while not tree.where("up is not null").isEmpty():
        arriving = tree.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("n").alias("more"), F.sum("total").alias("added"))
        above = tree.select(F.col("node").alias("up"), F.col("up").alias("next"))
        tree = stored(tree.join(above, "up", "left").join(arriving, "node", "left").select(
            "node", F.col("next").alias("up"), (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"),
            (F.col("total") + F.coalesce("added", F.lit(0))).alias("total")), "graph")
    return placed.join(tree.drop("up"), "node").select(F.col("id").alias(id_col), (F.col("n") - 1).alias("below"), (F.col("total") - F.col("value")).alias("total"))
