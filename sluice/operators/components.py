"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import StoredSteps


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each node of the edges with the smallest node that it is connected to: columns node and component.

    In each round a node joins the neighbour with the smallest random rank, if that is
    below its own, and the graph is contracted to the nodes that were joined. So the
    rounds grow with the logarithm of the longest chain, whatever the order of its nodes.
    Each round is stored and the one before it deleted, so no more than two are kept.
    """
    steps = StoredSteps(edges.sparkSession, "components")
    left = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    left = steps.store(left.union(left.select("b", "a")).distinct())
    members = steps.store(left.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct())
    turn = 0
    while not left.isEmpty():
        turn += 1

        def rank(column: str, turn: int = turn):
            return F.struct(F.xxhash64(F.col(column), F.lit(turn)), F.col(column))

        lowest = left.groupBy("a").agg(F.min(rank("b")).alias("low"))
        joined = lowest.select("a", F.when(F.col("low") < rank("a"), F.col("low")[left.columns[1]]).otherwise(F.col("a")).alias("up"))
        joined = steps.store(joined)
        parent = joined
        for _ in range(2):  # follow the joins of the nodes joined, too
            above = parent.select(F.col("a").alias("up"), F.col("up").alias("top"))
            parent = parent.join(above, "up").select("a", F.col("top").alias("up"))
        parent = steps.store(parent)
        moved = left.join(parent, "a").select(F.col("up").alias("from"), "b")
        moved = moved.join(parent.withColumnRenamed("a", "b"), "b").select(F.col("from").alias("a"), F.col("up").alias("b"))
        next_left = steps.store(moved.where("a <> b").distinct())
        next_members = members.join(parent.withColumnRenamed("a", "label"), "label", "left")
        next_members = steps.store(next_members.select("node", F.coalesce("up", "label").alias("label")))
        steps.drop(left, members, joined, parent)
        left, members = next_left, next_members
    steps.drop(left)
    named = members.groupBy("label").agg(F.min("node").alias("component"))
    return members.join(named, "label").select("node", "component")
