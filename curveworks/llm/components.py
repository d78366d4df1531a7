"""Connected components of a graph given by its links, in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curveworks.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a``, ``b`` bigint) its component: the smallest node in it.

    Each round hooks every node to its neighbour of the smallest hash, if that
    is smaller than its own, follows the hooks twice, and replaces the links
    by those between what the nodes hang on. The rounds grow with the
    logarithm of the graph. A node with many links is folded before it moves.
    """
    def order(node):
        return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("node"))

    edges = staged(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(), "links")
    member = staged(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                    .select("node", F.col("node").alias("root")), "roots")
    while not edges.isEmpty():
        hooks = edges.groupBy("a").agg(F.min(order("b")).alias("least")).select(
            F.col("a").alias("node"), F.least(order("a"), F.col("least"))["node"].alias("to"))
        hooks = staged(hooks, "hooks")
        for _ in range(2):
            ahead = hooks.select(F.col("node").alias("to"), F.col("to").alias("next"))
            hooks = hooks.join(ahead, "to").select("node", F.col("next").alias("to"))
        hooks = staged(hooks, "hooks")
        member = staged(member.join(hooks.select(F.col("node").alias("root"), "to"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root")), "roots")
        edges = staged(
            edges.join(hooks.withColumnsRenamed({"node": "a", "to": "from"}), "a")
            .join(hooks.withColumnRenamed("node", "b"), "b")
            .where(F.col("from") != F.col("to")).select(F.col("from").alias("a"), F.col("to").alias("b")).distinct(), "links")
    least = member.groupBy("root").agg(F.min("node").alias("component"))
    return member.join(least, "root").select("node", "component")
