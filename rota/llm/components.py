"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rota.llm.settled import settled_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b: long) with the smallest node it can reach (node, component).

    Nodes have a fixed order: by falling degree, then by a hash. Each round
    points every node to its first neighbour, unless it comes before all of
    them, follows the pointer of that neighbour as well, and keeps the edges
    between merged nodes. A star is merged in one round and chains of pointers
    halve, so the rounds grow with the logarithm of the graph. Edges and nodes stay in
    Spark; the shared checkpoint folder holds the state between rounds, so a
    lost executor repeats one round at most.

    Repeated edges are allowed; loops and nulls are ignored.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna().filter("a <> b")
    both = settled_table(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    degree = F.least(F.count(F.lit(1)), F.lit(1 << 22))
    order = both.groupBy("a").agg((F.pmod(F.xxhash64("a"), F.lit(1 << 40)) - degree * (1 << 40)).alias("order_a"))
    both = both.join(order, "a").join(order.select(F.col("a").alias("b"), F.col("order_a").alias("order_b")), "b")
    rounds = []
    while not rounds or not both.isEmpty():
        first = F.least(F.min(F.struct(F.col("order_b").alias("order"), F.col("b").alias("node"))),
                        F.struct(F.col("order_a").alias("order"), F.col("a").alias("node")))
        step = both.groupBy("a", "order_a").agg(first.alias("near")).select("a", "near")
        merged = settled_table(step.join(step.select(F.col("a").alias("via"), F.col("near").alias("to")),
                                   F.col("near.node") == F.col("via")).select("a", "to"))
        rounds.append(merged)
        both = settled_table(both.select("a", "b").join(merged, "a").select("b", F.col("to").alias("x"))
                       .join(merged.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
                       .filter("x.node <> y.node")
                       .select(F.col("x.node").alias("a"), F.col("x.order").alias("order_a"),
                               F.col("y.node").alias("b"), F.col("y.order").alias("order_b")).distinct())
    roots = rounds[0].select(F.col("a").alias("node"), F.col("to.node").alias("root"))
    for merged in rounds[1:]:
        later = merged.select(F.col("a").alias("root"), F.col("to.node").alias("up"))
        roots = roots.join(later, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
    roots = settled_table(roots)
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
